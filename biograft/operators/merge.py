"""Merge profiles into the curated table and report merge metrics.

Each curated row joins to every profile with the same name. The reports derive pair counts from
value frequencies on each side, avoiding a many-to-many join on names that are frequent in both.
"""

from collections.abc import Mapping, Sequence
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biograft.functions.dates import extract_decade
from biograft.functions.text import is_empty, normalize_text
from biograft.operators.profiles import PROFILE_FIELDS
from biograft.runtime.joins import skew_aware_join, materialize_and_measure, quoted


class MergeRule(Enum):
    """Whether a page value overwrites a non-empty curated value or only fills an empty one."""

    OVERWRITE = "overwritten"
    FILL = "kept"


DEFAULT_MERGE_POLICY = {
    "born": MergeRule.OVERWRITE,
    "occupation": MergeRule.OVERWRITE,
    "birthplace": MergeRule.OVERWRITE,
    "description": MergeRule.FILL,
}
CONFLICTS = "conflicts"

_PAGE = "_page"


def get_overwritable_fields(policy: Mapping[str, MergeRule]) -> list[str]:
    """Return the fields in which a page value overwrites the curated value."""
    return [field for field, rule in policy.items() if rule is MergeRule.OVERWRITE]


def with_merged_columns(
    people: DataFrame, policy: Mapping[str, MergeRule] = DEFAULT_MERGE_POLICY
) -> DataFrame:
    """Validate the curated table's column names, and add any missing ``policy`` fields as null columns."""
    if "name" not in people.columns:
        raise ValueError(
            f"The curated table needs a column 'name'; it has {people.columns}"
        )
    for column in people.columns:
        if column.lower() in (CONFLICTS, _PAGE):
            raise ValueError(f"The column name '{column}' is reserved by the merge")
        if column != column.lower() and column.lower() in ("name", *policy):
            raise ValueError(
                f"The column '{column}' differs from '{column.lower()}' in case only"
            )
    return people.withColumns(
        {
            field: F.lit(None).cast("string")
            for field in policy
            if field not in people.columns
        }
    )


def _merged_value(field: str, rule: MergeRule) -> Column:
    page_value = F.col(_PAGE)[field]
    use_page_value = (
        is_empty(field) | ~is_empty(page_value)
        if rule is MergeRule.OVERWRITE
        else is_empty(field)
    )
    return F.when(use_page_value, page_value).otherwise(F.col(field))


def _is_conflict(field: str) -> Column:
    page_value = F.col(_PAGE)[field]
    return ~is_empty(field) & ~is_empty(page_value) & (F.col(field) != page_value)


def enrich(
    people: DataFrame,
    profiles: DataFrame,
    policy: Mapping[str, MergeRule] = DEFAULT_MERGE_POLICY,
    matched_only: bool = False,
    provenance: Sequence[str] = (),
) -> DataFrame:
    """Join curated rows to profiles on ``name`` and merge their values, returning one row per match.

    Unmatched rows appear once, unless ``matched_only`` is set. Empty curated values are always filled
    from the profile. ``conflicts`` counts the values that were overwritten with a different one.
    Other columns pass through, and the profile's ``provenance`` columns are added.
    """
    people = with_merged_columns(people, policy)
    page_values = profiles.select("name", *provenance, F.struct(*policy).alias(_PAGE))
    joined = skew_aware_join(
        people, page_values, "name", "inner" if matched_only else "left"
    )
    conflict_count = sum(
        (_is_conflict(field).cast("int") for field in get_overwritable_fields(policy)),
        F.lit(0),
    )
    columns = [
        (
            _merged_value(name, policy[name]).alias(name)
            if name in policy
            else F.col(quoted(name))
        )
        for name in people.columns
    ]
    return joined.select(*columns, *provenance, conflict_count.alias(CONFLICTS))


def find_conflicts(
    people: DataFrame,
    profiles: DataFrame,
    policy: Mapping[str, MergeRule] = DEFAULT_MERGE_POLICY,
) -> DataFrame:
    """Return one row per curated value that a page overwrites, flagged ``cosmetic`` if only case or padding differs.

    Curated values are first joined to the distinct page values for their name, so a row is never
    joined to the individual pages that agree with it.
    """
    fields = get_overwritable_fields(policy)
    curated_values = with_merged_columns(people, policy).unpivot(
        ["row_id", "name"], fields, "field", "curated_value"
    )
    page_values = materialize_and_measure(
        profiles.unpivot(["page_id", "name"], fields, "field", "page_value").where(
            ~is_empty("page_value")
        )
    )
    conflicts = skew_aware_join(
        curated_values.where(~is_empty("curated_value")),
        page_values.keys("name", "field", "page_value"),
        ["name", "field"],
    ).where(F.col("curated_value") != F.col("page_value"))
    return skew_aware_join(
        conflicts, page_values, ["name", "field", "page_value"]
    ).select(
        "row_id",
        "page_id",
        "field",
        "curated_value",
        "page_value",
        (normalize_text("curated_value") == normalize_text("page_value")).alias(
            "cosmetic"
        ),
    )


def _count_outcomes_by_name(
    people: DataFrame, profiles: DataFrame, fields: list[str]
) -> DataFrame:
    """For each curated name and field, count ``rows``, ``pages`` and row-page pairs by merge outcome."""

    def unpivot_fields(df: DataFrame, is_page: bool) -> DataFrame:
        unpivoted = df.unpivot("name", fields, "field", "value")
        value = F.when(~is_empty("value"), F.col("value"))
        return unpivoted.select(
            "name", "field", value.alias("value"), F.lit(is_page).alias("is_page")
        )

    def sum_non_empty(count: Column) -> Column:
        return F.sum(F.when(F.col("value").isNotNull(), count).otherwise(0))

    row_count = F.col("rows")
    page_count = F.col("pages")
    non_empty_rows = F.col("held")
    non_empty_pages = F.col("offered")
    equal_pairs = F.col("equal")
    return (
        unpivot_fields(people, False)
        .unionByName(unpivot_fields(profiles, True).where(F.col("name").isNotNull()))
        .groupBy("name", "field", "value")
        .agg(
            F.count_if(~F.col("is_page")).alias("rows"),
            F.count_if("is_page").alias("pages"),
        )
        .groupBy("name", "field")
        .agg(
            sum_non_empty(row_count).alias("held"),
            sum_non_empty(page_count).alias("offered"),
            sum_non_empty(row_count * page_count).alias("equal"),
            F.sum(row_count).alias("rows"),
            F.sum(page_count).alias("pages"),
        )
        .where(row_count > 0)
        .withColumns(
            {
                "unmatched": F.when(page_count == 0, row_count).otherwise(0),
                "both_empty": (row_count - non_empty_rows)
                * (page_count - non_empty_pages),
                "filled": (row_count - non_empty_rows) * non_empty_pages,
                "page_empty": non_empty_rows * (page_count - non_empty_pages),
                "confirmed": equal_pairs,
                "differing": non_empty_rows * non_empty_pages - equal_pairs,
            }
        )
    )


def count_outcomes(
    people: DataFrame,
    profiles: DataFrame,
    policy: Mapping[str, MergeRule] = DEFAULT_MERGE_POLICY,
) -> DataFrame:
    """Return the ``row_count`` per ``field`` and merge ``outcome``, such as filled, confirmed, overwritten or kept."""
    outcomes = [
        "unmatched",
        "both_empty",
        "filled",
        "page_empty",
        "confirmed",
        "differing",
    ]
    counts_by_name = _count_outcomes_by_name(
        with_merged_columns(people, policy), profiles, list(policy)
    )
    totals = counts_by_name.groupBy("field").agg(
        *(F.sum(outcome).alias(outcome) for outcome in outcomes)
    )
    rule_outcome = F.when(
        F.col("field").isin(get_overwritable_fields(policy)), MergeRule.OVERWRITE.value
    ).otherwise(MergeRule.FILL.value)
    return (
        totals.unpivot("field", outcomes, "outcome", "row_count")
        .where(F.col("row_count") > 0)
        .withColumn(
            "outcome",
            F.when(F.col("outcome") == "differing", rule_outcome).otherwise(
                F.col("outcome")
            ),
        )
    )


def build_report(
    people: DataFrame,
    profiles: DataFrame,
    policy: Mapping[str, MergeRule] = DEFAULT_MERGE_POLICY,
) -> DataFrame:
    """Build a one-row merge report with the match rate and counts of rows, names, profiles and overwritten fields."""
    fields = list(policy)

    def sum_over_fields(count: Column, field_names: list[str]) -> Column:
        return F.coalesce(
            F.sum(F.when(F.col("field").isin(field_names), count)), F.lit(0)
        )

    first_field = fields[:1]
    row_count = F.col("rows")
    page_count = F.col("pages")
    totals = _count_outcomes_by_name(
        with_merged_columns(people, policy), profiles, fields
    ).agg(
        sum_over_fields(row_count, first_field).alias("curated_rows"),
        sum_over_fields(F.lit(1), first_field).alias("distinct_names"),
        sum_over_fields(page_count, first_field).alias("profiles"),
        sum_over_fields(row_count - F.col("unmatched"), first_field).alias(
            "matched_rows"
        ),
        sum_over_fields(row_count * page_count + F.col("unmatched"), first_field).alias(
            "output_rows"
        ),
        sum_over_fields(F.col("differing"), get_overwritable_fields(policy)).alias(
            "fields_updated"
        ),
    )
    match_pct = F.try_divide(
        F.col("profiles").cast("decimal(20,0)") * 100, F.col("curated_rows")
    )
    return totals.withColumn("match_pct", F.round(match_pct, 2).cast("double"))


def compute_join_fanout(people: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return the curated names duplicated on either side of the join, with the ``output_rows`` each produces."""
    curated_counts = (
        people.dropna(subset="name")
        .groupBy("name")
        .agg(F.count("*").alias("curated_rows"))
    )
    profile_counts = (
        profiles.groupBy("name", *PROFILE_FIELDS)
        .count()
        .groupBy("name")
        .agg(F.sum("count").alias("profiles"), F.count("*").alias("distinct_profiles"))
    )
    return (
        curated_counts.join(profile_counts, "name", "left")
        .fillna(0, ["profiles", "distinct_profiles"])
        .where((F.col("curated_rows") > 1) | (F.col("profiles") > 1))
        .withColumn(
            "output_rows", F.col("curated_rows") * F.greatest("profiles", F.lit(1))
        )
    )


def occupation_decade_counts(people: DataFrame, profiles: DataFrame) -> DataFrame:
    """Count enriched people by occupation and birth decade, with subtotals under ``ALL``.

    Both sides are projected to these two dimensions and the profiles are deduplicated before
    the merge, so profiles that differ only in other details cause no join fan-out.
    """

    def select_dimensions(df: DataFrame, *extra_columns: str) -> DataFrame:
        decade = F.when(
            ~is_empty("born"), F.coalesce(extract_decade("born"), F.lit("unknown"))
        )
        return df.select(
            *extra_columns,
            "name",
            normalize_text("occupation").alias("occupation"),
            decade.alias("born"),
        )

    policy = {field: DEFAULT_MERGE_POLICY[field] for field in ("occupation", "born")}
    merged = enrich(
        select_dimensions(with_merged_columns(people), "row_id"),
        select_dimensions(profiles).distinct(),
        policy,
    )
    return (
        merged.select("row_id", "occupation", F.col("born").alias("decade"))
        .fillna("unknown")
        .cube("occupation", "decade")
        .agg(F.count_distinct("row_id").alias("people_count"))
        .fillna("ALL")
    )
