"""Operators on the redirect, link and category graphs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biograft.functions import markup
from biograft.operators import graphs, merge
from biograft.operators.pages import (
    CATEGORY_NAMESPACE,
    names_as_titles,
    select_titled_pages,
    get_distinct_titles,
)
from biograft.operators.profiles import extract_profiles
from biograft.runtime.joins import (
    skew_aware_join,
    flag_members,
    materialize_and_measure,
)
from biograft.runtime.scratch import materialize
from biograft.runtime.session import estimate_partition_count

CATEGORY_PREFIX = "Category:"


def resolve_redirects(pages: DataFrame) -> DataFrame:
    """Return each redirect ``title`` with its ``final_title``, ``hops`` and ``status`` (resolved, dangling or loop)."""
    redirects = (
        select_titled_pages(pages)
        .where(F.col("redirect_title").isNotNull())
        .groupBy(F.col("title").alias("node"))
        .agg(F.min("redirect_title").alias("target"))
    )
    chains = graphs.resolve_chains(redirects)
    existing_targets = (
        chains.select("target")
        .distinct()
        .join(get_distinct_titles(pages).toDF("target"), "target", "semi")
    )
    status = (
        F.when(F.isnull("target"), "loop")
        .when(F.col("exists"), "resolved")
        .otherwise("dangling")
    )
    return flag_members(chains, existing_targets, "target", "exists").select(
        F.col("node").alias("title"),
        status.alias("status"),
        F.col("target").alias("final_title"),
        F.col("hops").cast("int").alias("hops"),
    )


def enrich_aliases(people: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the curated rows whose name redirects to a page with a profile, merged with that profile."""
    resolved = resolve_redirects(pages).where(F.col("status") == "resolved")
    aliases = resolved.select(
        F.col("title").alias("alias"), F.col("final_title").alias("name"), "hops"
    )
    redirected = materialize(
        skew_aware_join(people.withColumnRenamed("name", "alias"), aliases, "alias")
    )
    enriched = merge.enrich(
        redirected, extract_profiles(pages, redirected), matched_only=True
    )
    return enriched.withColumnRenamed("name", "final_title").withColumnRenamed(
        "alias", "name"
    )


def compute_pagerank(
    people: DataFrame, pages: DataFrame, iterations: int = 20
) -> DataFrame:
    """Return each main-namespace ``title`` with its PageRank ``score`` and a ``curated`` flag.

    Titles are assigned numeric IDs first, so the iterations shuffle integers instead of strings.
    """
    nodes = materialize_and_measure(
        get_distinct_titles(pages).withColumn("node", F.monotonically_increasing_id())
    )
    links = select_titled_pages(pages).select(
        "title", F.explode(markup.link_targets("page_text")).alias("linked")
    )
    out_links = skew_aware_join(
        links.where(F.col("title") != F.col("linked")).distinct(), nodes, "title"
    )
    links_with_source_id = out_links.select(
        F.col("node").alias("source"), F.col("linked").alias("title")
    )
    edges = skew_aware_join(links_with_source_id, nodes, "title")
    ranked = graphs.page_rank(
        nodes, edges.select("source", F.col("node").alias("target")), iterations
    )
    return flag_members(ranked, names_as_titles(people), "title", "curated").select(
        "title", "score", "curated"
    )


def compute_category_coverage(people: DataFrame, pages: DataFrame) -> DataFrame:
    """Count each category's direct members, its members at any depth, and how many of the latter are curated.

    Categories on the same cycle have the same members, so they are collapsed before computing reachability.
    Titles with the same category set are aggregated into a group. Partitioning by group before the ancestor
    join lets multiple paths to the same category be deduplicated locally.
    """
    page_category = F.explode(markup.categories("page_text"))
    parent_edges = pages.where(
        (F.col("ns") == CATEGORY_NAMESPACE) & F.col("title").startswith(CATEGORY_PREFIX)
    ).select(F.substr("title", F.lit(len(CATEGORY_PREFIX) + 1)), page_category)
    members = materialize(
        select_titled_pages(pages)
        .select("title", page_category.alias("category"))
        .distinct()
    )
    components, component_edges = graphs.collapse_cycles(parent_edges)
    by_title = graphs.map_nodes_to_components(members, "category", components).groupBy(
        "title"
    )
    category_sets = by_title.agg(
        F.sort_array(F.collect_set("category")).alias("filing")
    )
    by_category_set = flag_members(
        category_sets, names_as_titles(people), "title", "curated"
    ).groupBy("filing")
    groups = by_category_set.agg(
        F.min("title").alias("group"),
        F.count("*").alias("titles"),
        F.count_if("curated").alias("curated"),
    )
    direct_categories = groups.repartition(
        estimate_partition_count(pages.sparkSession), "group"
    ).select("group", "titles", "curated", F.explode("filing").alias("source"))
    totals = materialize(
        skew_aware_join(
            direct_categories, graphs.reachable(component_edges), "source", "left"
        )
        .select(
            "group",
            "titles",
            "curated",
            F.explode(F.array("source", "target")).alias("component"),
        )
        .dropna()
        .distinct()
        .groupBy("component")
        .agg(
            F.sum("titles").alias("all_titles"),
            F.sum("curated").alias("curated_titles"),
        )
    )
    cycle_totals = (
        skew_aware_join(components.rows, totals, "component")
        .drop("component")
        .withColumnRenamed("node", "category")
    )
    category_totals = totals.withColumnRenamed("component", "category").unionByName(
        cycle_totals
    )
    return category_totals.join(
        members.groupBy("category").count(), "category", "left"
    ).select(
        "category",
        F.coalesce("count", F.lit(0)).alias("direct_titles"),
        "all_titles",
        "curated_titles",
    )
