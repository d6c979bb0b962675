"""Fuzzy-match curated names to page titles, and diagnose why exact matching fails."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biograft.functions import markup
from biograft.functions.text import folded, is_empty, normalize_text
from biograft.operators import infoboxes
from biograft.operators.edit_distance import join_by_edit_distance
from biograft.operators.graphs import connected_components
from biograft.operators.name_filter import flag_candidates
from biograft.operators.pages import (
    in_main_namespace,
    select_articles,
    select_titled_pages,
    get_distinct_titles,
)
from biograft.operators.profiles import extract_profiles
from biograft.runtime.joins import skew_aware_join, materialize_and_measure
from biograft.runtime.scratch import evaluate_once, materialize


def find_unmatched_people(people: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the curated rows without a matching profile, each with the first ``reason`` that applies.

    The reasons are ``no_name``, ``redirect``, ``unusable_page``, ``qualified_only`` (there are only
    titles like ``Name (painter)``) and ``no_page``.
    """
    statuses = ["matched", "redirect", "unusable_page", "qualified_only", "no_page"]
    matched, redirect, unusable_page, qualified_only, no_page = (
        F.lit(rank) for rank in range(len(statuses))
    )

    def build_status(name: Column, status: Column) -> Column:
        return F.struct(name.alias("name"), status.alias("finding"))

    title_status = build_status(
        F.col("title"),
        F.when(F.isnull("redirect_title"), unusable_page).otherwise(redirect),
    )
    base_name_status = build_status(markup.unqualified_name("title"), qualified_only)
    page_statuses = (
        select_titled_pages(pages)
        .select(F.inline(F.array(title_status, base_name_status)))
        .dropna()
    )
    profile_statuses = extract_profiles(pages, people).select(
        "name", matched.alias("finding")
    )
    best_statuses = (
        page_statuses.unionByName(profile_statuses)
        .groupBy("name")
        .agg(F.min("finding").alias("finding"))
    )
    status = F.coalesce("finding", no_page)
    reason = F.when(is_empty("name"), "no_name").otherwise(
        F.get(F.lit(statuses), status)
    )
    return (
        skew_aware_join(people.select("row_id", "name"), best_statuses, "name", "left")
        .where(status != matched)
        .select("row_id", "name", reason.alias("reason"))
    )


def match_normalized_names(people: DataFrame, pages: DataFrame) -> DataFrame:
    """Join each curated row to every title that matches its name, ignoring case, accents and punctuation."""

    def with_join_key(df: DataFrame, column: str) -> DataFrame:
        return evaluate_once(df, folded=folded(column)).where(F.col("folded") != "")

    names = materialize(with_join_key(people.select("row_id", "name"), "name"))
    return skew_aware_join(
        names, with_join_key(get_distinct_titles(pages), "title"), "folded"
    ).select(
        "row_id", "title", "folded", (F.col("name") == F.col("title")).alias("is_exact")
    )


def find_nearest_titles(people: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the nearest title and candidate count within edit distance 2 for curated names with no exact match."""
    titles = materialize(get_distinct_titles(pages))
    probes = people.where(~is_empty("name")).select(
        "row_id", F.col("name").alias("probe")
    )
    unmatched_names = (
        probes.select("probe").distinct().join(titles.toDF("probe"), "probe", "anti")
    )
    nearest = (
        join_by_edit_distance(unmatched_names, titles)
        .groupBy("probe")
        .agg(
            F.min(F.struct("distance", "target")).alias("best"),
            F.count("*").alias("candidates"),
        )
    )
    return skew_aware_join(probes, nearest, "probe").select(
        "row_id", F.col("best.target").alias("title"), "best.distance", "candidates"
    )


def disambiguate_by_birth_date(people: DataFrame, pages: DataFrame) -> DataFrame:
    """For each curated row whose name has qualified titles, return the title with a matching birth date, if unique."""
    titles = materialize(get_distinct_titles(pages))
    qualified = titles.select(
        markup.unqualified_name("title").alias("name"), "title"
    ).dropna()
    unqualified = titles.join(
        qualified.select(F.col("name").alias("title")).distinct(), "title", "semi"
    )
    candidates = materialize_and_measure(
        qualified.unionByName(unqualified.withColumn("name", F.col("title")))
    )
    infobox_pages = infoboxes.with_infobox(
        flag_candidates(select_titled_pages(pages), candidates.keys("title")).where(
            "candidate"
        )
    )
    birth_dates = evaluate_once(
        infobox_pages, born=infoboxes.extract_fact_values()["born"]
    ).select("title", "born")
    titles_by_birth_date = (
        skew_aware_join(birth_dates.where(F.col("born") != ""), candidates, "title")
        .groupBy("name", "born")
        .agg(
            F.count_distinct("title").cast("int").alias("agreeing"),
            F.min("title").alias("title"),
        )
    )
    candidate_counts = candidates.rows.groupBy("name").agg(
        F.count("*").cast("int").alias("candidates")
    )
    ambiguous = skew_aware_join(
        people.select("row_id", "name", F.trim("born").alias("born")),
        candidate_counts,
        "name",
    )
    return skew_aware_join(
        ambiguous, titles_by_birth_date, ["name", "born"], "left"
    ).select(
        "row_id",
        "candidates",
        F.coalesce("agreeing", F.lit(0)).alias("agreeing"),
        F.when(F.col("agreeing") == 1, F.col("title")).alias("title"),
    )


def find_uncurated_people(people: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the biography titles that match no curated name or alias, with the number of ``linking_pages``."""
    curated = (
        people.select(F.explode(F.array("name", "aka")).alias("title"))
        .dropna()
        .distinct()
    )
    biographies = infoboxes.with_facts(select_articles(pages)).where(
        (F.col("born") != "") | (F.col("birthplace") != "")
    )
    uncurated = materialize_and_measure(
        skew_aware_join(
            biographies.select("title").distinct(), curated, "title", "anti"
        )
    )
    links = pages.where(in_main_namespace()).select(
        "page_id", F.explode(markup.link_targets("page_text")).alias("title")
    )
    backlink_counts = (
        skew_aware_join(links, uncurated, "title", "semi")
        .distinct()
        .groupBy("title")
        .count()
    )
    return uncurated.rows.join(backlink_counts, "title", "left").select(
        "title", F.coalesce("count", F.lit(0)).alias("linking_pages")
    )


def group_duplicate_people(people: DataFrame) -> DataFrame:
    """Return each row's ``group_id`` and ``group_size``, grouping rows that share a birth date and a name or alias.

    Rows that share a name and date are linked to their minimum ``row_id`` instead of pairwise.
    Only rows with two names then add an edge to the graph, whose connected components are the groups.
    """
    born = F.trim("born")
    names = F.array_distinct(
        F.array_compact(F.array(normalize_text("name"), normalize_text("aka")))
    )
    match_keys = people.where(born.rlike(r"\A\d{4}-\d\d-\d\d\z")).select(
        "row_id", born.alias("born"), F.explode(names).alias("name")
    )
    duplicate_keys = (
        match_keys.groupBy("name", "born")
        .agg(F.min("row_id").alias("anchor"), F.count("*").alias("rows"))
        .where(F.col("rows") > 1)
    )
    row_edges = materialize(
        skew_aware_join(match_keys, duplicate_keys, ["name", "born"])
        .groupBy("row_id")
        .agg(F.min("anchor").alias("node"), F.max("anchor").alias("other"))
    )
    members = materialize(
        skew_aware_join(
            row_edges,
            connected_components(row_edges.select("node", "other")),
            "node",
            "left",
        ).select("row_id", F.coalesce("component", "node").alias("group_id"))
    )
    with_group_size = skew_aware_join(
        members, members.groupBy("group_id").count(), "group_id"
    )
    return (
        people.select("row_id")
        .join(with_group_size, "row_id", "left")
        .select(
            "row_id",
            F.coalesce("group_id", "row_id").alias("group_id"),
            F.coalesce("count", F.lit(1)).alias("group_size"),
        )
    )
