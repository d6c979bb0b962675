"""Extract person profiles (a description and infobox facts) from pages."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biograft.functions import markup
from biograft.operators.infoboxes import BASIC_FACTS, Fact, extract_fact_values
from biograft.operators.name_filter import flag_candidates
from biograft.operators.pages import (
    in_main_namespace,
    is_extraction_candidate,
    get_latest_per_title,
    names_as_titles,
    select_articles,
    select_titled_pages,
)
from biograft.runtime.joins import (
    skew_aware_join,
    flag_members,
    materialize_and_measure,
)
from biograft.runtime.scratch import evaluate_once

PROFILE_FIELDS = ("description", *BASIC_FACTS)


def with_description(pages: DataFrame) -> DataFrame:
    """Add the plain ``lead_text`` and its first sentence as ``description``, dropping pages with null text."""
    leads = evaluate_once(
        pages.where(F.col("page_text").isNotNull()),
        lead_text=markup.lead_text("page_text"),
    )
    return leads.withColumn("description", markup.extract_first_sentence("lead_text"))


def strip_templates(pages: DataFrame) -> DataFrame:
    """Strip nested templates, adding ``clean_text`` and the number of ``passes``; drop pages with null text."""
    text = F.col("page_text")
    cleaned = evaluate_once(
        pages.where(text.isNotNull()), cleaned=markup.without_templates(text)
    )
    return cleaned.select(*pages.columns, "cleaned.clean_text", "cleaned.passes")


def with_profile(
    pages: DataFrame, is_eligible: Column, facts: Mapping[str, Fact] = BASIC_FACTS
) -> DataFrame:
    """Add ``description``, the ``facts`` and ``has_profile`` to every page, parsing only where ``is_eligible``.

    A page has a profile if it has an infobox and at least one extracted value is not ``''``.
    """
    infobox_pages = evaluate_once(
        pages, infobox=F.when(is_eligible, markup.infobox("page_text"))
    )
    description = F.when(
        F.col("infobox").isNotNull(),
        markup.extract_first_sentence(markup.lead_text("page_text")),
    )
    parsed = evaluate_once(
        infobox_pages,
        description=description.otherwise(""),
        **extract_fact_values(facts),
    )
    return parsed.withColumn("has_profile", F.concat("description", *facts) != "").drop(
        "infobox"
    )


def extract_profiles(
    pages: DataFrame,
    people: DataFrame | None = None,
    facts: Mapping[str, Fact] = BASIC_FACTS,
) -> DataFrame:
    """Return one row per article with a profile: the page metadata, ``name``, ``description`` and the ``facts``.

    If ``people`` is given, only articles whose title is a curated name are included. Page text is never
    shuffled: a name filter selects the articles to parse, and only their profiles are joined.
    """

    def parse_profiles(articles: DataFrame) -> DataFrame:
        return (
            with_profile(articles, F.lit(True), facts)
            .where("has_profile")
            .drop("has_profile", "page_text")
        )

    if people is None:
        profiles = parse_profiles(select_articles(pages))
    else:
        names = materialize_and_measure(names_as_titles(people))
        candidates = (
            flag_candidates(select_articles(pages), names)
            .where("candidate")
            .drop("candidate")
        )
        profiles = skew_aware_join(parse_profiles(candidates), names, "title", "semi")
    return profiles.withColumnRenamed("title", "name")


def compute_extraction_funnel(pages: DataFrame, people: DataFrame) -> DataFrame:
    """Count the pages kept and dropped by each extraction filter, in a single pass over the dump."""
    stage_filters = {
        "namespace": in_main_namespace(),
        "text": F.col("page_text").isNotNull(),
        "marker": markup.has_infobox_marker("page_text"),
        "title": markup.is_plain_title("title"),
        "curated": F.col("candidate"),
        "infobox": F.col("has_profile") | markup.infobox("page_text").isNotNull(),
        "values": F.col("has_profile"),
    }
    names = materialize_and_measure(names_as_titles(people))
    stages_passed = F.lit(len(stage_filters))
    for stage_index, predicate in reversed(list(enumerate(stage_filters.values()))):
        stages_passed = F.when(predicate, stages_passed).otherwise(stage_index)
    stage_counts = [
        F.struct(
            F.lit(step).alias("step"),
            F.lit(stage).alias("stage"),
            F.count_if(F.col("passed") >= step).alias("kept"),
            F.count_if(F.col("passed") == step - 1).alias("lost"),
        )
        for step, stage in enumerate(stage_filters, start=1)
    ]
    parsed = with_profile(
        flag_candidates(pages, names), F.col("candidate") & is_extraction_candidate()
    )
    flagged = flag_members(
        evaluate_once(parsed, passed=stages_passed).select("title", "passed"),
        names,
        "title",
        "curated",
    )
    max_stages_passed = F.when(~F.col("curated"), list(stage_filters).index("curated"))
    corrected = flagged.withColumn("passed", F.least("passed", max_stages_passed))
    return corrected.agg(F.array(*stage_counts).alias("steps")).select(
        F.inline("steps")
    )


def diff_profiles(old_pages: DataFrame, new_pages: DataFrame) -> DataFrame:
    """Return the profile values that differ between two dumps, for titles in the newer, partial dump."""

    def extract_latest_profiles(pages: DataFrame, side: str) -> DataFrame:
        parsed = with_profile(get_latest_per_title(pages), is_extraction_candidate())
        return parsed.select(
            "title", F.when(F.col("has_profile"), F.struct(*PROFILE_FIELDS)).alias(side)
        )

    def build_field_comparison(field: str) -> Column:
        old_value, new_value = (
            F.col(side)[field].alias(f"{side}_value") for side in ("old", "new")
        )
        return F.struct(F.lit(field).alias("field"), old_value, new_value)

    new_profiles = materialize_and_measure(
        extract_latest_profiles(select_titled_pages(new_pages), "new")
    )
    old_profiles = extract_latest_profiles(
        flag_candidates(
            select_titled_pages(old_pages), new_profiles.select("title")
        ).where("candidate"),
        "old",
    )
    before = F.col("old_value")
    after = F.col("new_value")
    return (
        new_profiles.rows.join(old_profiles, "title", "left")
        .select(
            "title", F.inline(F.array(*map(build_field_comparison, PROFILE_FIELDS)))
        )
        .where(~before.eqNullSafe(after))
        .withColumn(
            "change",
            F.when(before.isNull(), "gained")
            .when(after.isNull(), "lost")
            .otherwise("changed"),
        )
    )
