"""An exact similarity join that finds all string pairs within edit distance 2 without a cross join.

Two edits affect at most two segments of a string, so the other segments appear unchanged, at nearly
the same offsets, in any match (based on Li et al., "Pass-Join", VLDB 2011). Candidates come from an
equi-join on the hash of those unchanged segments. Skewed blocks, such as strings with a long common
prefix, are matched on deletion neighbourhoods instead (Bocek et al., "Fast Similarity Search in
Large Dictionaries", 2007), which overlap only for nearly identical strings. Neither method produces
false negatives, and any remaining hot keys are salted.
"""

from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biograft.runtime.joins import skew_aware_join, materialize_and_measure
from biograft.runtime.scratch import materialize
from biograft.runtime.session import estimate_partition_count

MAX_EDITS = 2
SEGMENTS = 5


def _enumerate_edit_layouts() -> list[tuple[int, int, int, int]]:
    """List every edit layout as the indices of the two edited segments and the length change of each."""
    layouts = []
    for first, second in combinations(range(SEGMENTS), 2):
        if second == first + 1:
            layouts += [
                (first, second, 0, length_delta)
                for length_delta in range(-MAX_EDITS, MAX_EDITS + 1)
            ]
        else:
            layouts += [
                (first, second, *length_deltas)
                for length_deltas in product((-1, 0, 1), repeat=2)
            ]
    return layouts


def _generate_segment_keys(
    df: DataFrame, column: str, layouts: list[tuple[int, int, int, int]]
) -> DataFrame:
    """Generate one join ``key`` per string and edit layout by hashing the segments the layout leaves unchanged."""
    text = F.col(column)
    layouts_sql = ", ".join(f"struct{layout}" for layout in layouts)
    exploded_df = df.withColumn("size", F.length(text)).select(
        column,
        "size",
        F.inline(F.expr(f"array({layouts_sql})")).alias(
            "first", "second", "shift", "growth"
        ),
    )
    first = F.col("first")
    second = F.col("second")
    shift = F.col("shift")
    total_shift = shift + F.col("growth")
    target_length = F.col("size") - total_shift

    def segment_start(segment: Column) -> Column:
        return (segment * target_length / SEGMENTS).cast("int")

    prefix = F.substr(text, F.lit(1), segment_start(first))
    middle = F.substr(
        text,
        segment_start(first + 1) + shift + 1,
        segment_start(second) - segment_start(first + 1),
    )
    suffix = F.substr(text, segment_start(second + 1) + total_shift + 1)
    key = F.xxhash64(target_length, first, second, prefix, middle, suffix)
    return exploded_df.where(target_length >= 0).select(column, key.alias("key"))


def _generate_deletion_keys(df: DataFrame, column: str) -> DataFrame:
    """Generate one join ``key`` for each distinct variant of a string with up to two code points deleted."""

    def delete_char(text: Column, position_column: str) -> Column:
        return F.concat(
            F.substr(text, F.lit(1), F.col(position_column) - 1),
            F.substr(text, F.col(position_column) + 1),
        )

    return (
        df.withColumn("later", F.explode(F.sequence(F.lit(0), F.length(column))))
        .withColumn("shorter", delete_char(F.col(column), "later"))
        .withColumn(
            "earlier",
            F.explode(F.sequence(F.lit(0), F.greatest(F.col("later") - 1, F.lit(0)))),
        )
        .select(
            column, F.xxhash64(delete_char(F.col("shorter"), "earlier")).alias("key")
        )
        .distinct()
    )


def join_by_edit_distance(
    probes_df: DataFrame, targets_df: DataFrame, skew_threshold: float = 1.0
) -> DataFrame:
    """Return the distinct ``probe`` and ``target`` pairs within two edits of each other, with their ``distance``.

    Both inputs have one string column; nulls and duplicates are ignored. An edit inserts, deletes
    or substitutes one code point. A block is considered skewed if the ratio of its candidate pairs to its
    estimated deletion keys, summed over both sides, exceeds ``skew_threshold``.
    """
    num_partitions = estimate_partition_count(probes_df.sparkSession)

    def deduplicate(df: DataFrame, column: str) -> DataFrame:
        return df.toDF(column).dropna().distinct().repartition(num_partitions, column)

    layouts = _enumerate_edit_layouts()
    unshifted_layouts = [layout for layout in layouts if layout[2:] == (0, 0)]
    probe_keys_df = _generate_segment_keys(
        materialize(deduplicate(probes_df, "probe")), "probe", layouts
    )
    target_keys_df = _generate_segment_keys(
        materialize(deduplicate(targets_df, "target")), "target", unshifted_layouts
    )
    skewed_keys = materialize_and_measure(
        _find_skewed_keys(probe_keys_df, target_keys_df, skew_threshold)
    )

    def rekey_skewed_rows(keys_df: DataFrame, column: str) -> DataFrame:
        if skewed_keys.count == 0:
            return keys_df
        skewed_df, non_skewed_df = (
            skew_aware_join(keys_df, skewed_keys, "key", how, rescan=True)
            for how in ("semi", "anti")
        )
        return non_skewed_df.unionByName(
            _generate_deletion_keys(
                deduplicate(skewed_df.select(column), column), column
            )
        )

    candidates_df = skew_aware_join(
        rekey_skewed_rows(target_keys_df, "target"),
        rekey_skewed_rows(probe_keys_df, "probe"),
        "key",
    )
    distances_df = candidates_df.select(
        "probe", "target", F.levenshtein("probe", "target", MAX_EDITS).alias("distance")
    )
    return distances_df.where(F.col("distance") >= 0).distinct()


def _find_skewed_keys(
    probe_keys_df: DataFrame, target_keys_df: DataFrame, skew_threshold: float
) -> DataFrame:
    num_deletion_keys = 1 + F.pow(F.length(F.coalesce("probe", "target")), 2) / 2
    blocks = probe_keys_df.unionByName(
        target_keys_df, allowMissingColumns=True
    ).groupBy("key")
    skew_df = blocks.agg(
        (
            F.count("probe").cast("double")
            * F.count("target")
            / F.sum(num_deletion_keys)
        ).alias("crowding")
    )
    return skew_df.where(F.col("crowding") > skew_threshold).select("key")
