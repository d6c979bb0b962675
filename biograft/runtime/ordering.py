"""Per-group ordering and ranking for skewed data, where one group may contain a large share of all rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from biograft.runtime.joins import skew_aware_join
from biograft.runtime.scratch import materialize
from biograft.runtime.session import estimate_partition_count


def top_k_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based ``rank``.

    Spark plans this as a partial window group limit: every task keeps at most ``k`` rows per
    group before the shuffle, so no single task receives all rows of a skewed group.
    """
    rank = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("rank", rank).where(F.col("rank") <= k)


def top_k_with_total(
    df: DataFrame, group_by: str, order_by: Sequence[Column | str], k: int, within: str
) -> DataFrame:
    """Compute ``top_k_per_group`` and each group's ``total`` row count in a single pass.

    Rows are first ranked and counted per value of the ``within`` column. If ``df`` is partitioned by that
    column, this step needs no shuffle, and only each value's top rows and count reach the final ranking.

    When ``k`` is 1 and ``order_by`` contains only column names, a ``min`` aggregate is used instead. It is
    cheaper than ranking and ignores ``within``: each task emits one row per group.
    """
    if k == 1 and all(isinstance(name, str) for name in order_by):
        sort_columns = [
            name for name in dict.fromkeys([*order_by, *df.columns]) if name != group_by
        ]
        min_rows = df.groupBy(group_by).agg(
            F.min(F.struct(*sort_columns)).alias("least"), F.count("*").alias("total")
        )
        return min_rows.select(group_by, "least.*", "total").select(
            *df.columns, F.lit(1).alias("rank"), "total"
        )

    def select_top_k(counted: DataFrame, *keys: str) -> DataFrame:
        rank_window = Window.partitionBy(*keys).orderBy(*order_by)
        total_window = rank_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        ranked = counted.withColumns(
            {
                "rank": F.row_number().over(rank_window),
                "total": F.sum("amount").over(total_window),
            }
        )
        return ranked.where(F.col("rank") <= k)

    partial_top_k = select_top_k(df.withColumn("amount", F.lit(1)), group_by, within)
    return select_top_k(
        partial_top_k.withColumn("amount", F.when(F.col("rank") == 1, F.col("total"))),
        group_by,
    ).drop("amount")


def get_latest_per_key(
    df: DataFrame, key_columns: Sequence[str], version_columns: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, ordering by ``version_columns`` descending with nulls last."""
    return top_k_per_group(
        df, key_columns, [F.desc_nulls_last(name) for name in version_columns], 1
    ).drop("rank")


def split_by_key_uniqueness(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows with a unique ``key``, which need no ordering, and rows with a duplicate or null key.

    Only the keys are shuffled for counting. ``df`` is read several times, so it should be materialized.
    """
    duplicate_keys = (
        df.groupBy(key).agg(F.count("*").alias("_copies")).where(F.col("_copies") > 1)
    )
    counted = skew_aware_join(df, duplicate_keys, key, "left", rescan=True)
    is_unique = F.isnotnull(key) & F.isnull("_copies")
    return counted.where(is_unique).select(df.columns), counted.where(
        ~is_unique
    ).select(df.columns)


def with_range_chunks(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition ``df`` evenly on ``order_by`` and add the partition ID as ``chunk``.

    A window over (group, chunk) processes a bounded slice of even the most skewed group. A second
    window over one summary row per chunk can then propagate results across chunks.
    """
    partitioned = df.repartitionByRange(
        estimate_partition_count(df.sparkSession), *order_by
    )
    return materialize(partitioned.withColumn("chunk", F.spark_partition_id()))


def rank_within_groups(
    df: DataFrame, group_by: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a 1-based ``rank`` per group without sorting a group in one task. Rows with a null group key are dropped.

    Only a group that starts in an earlier chunk needs a rank offset, so there is at most one offset per chunk.
    """
    chunks = with_range_chunks(df, [group_by, *order_by]).where(F.isnotnull(group_by))
    offset = F.sum("count").over(Window.partitionBy(group_by).orderBy("chunk")) - F.col(
        "count"
    )
    offsets = (
        chunks.groupBy(group_by, "chunk")
        .count()
        .select(group_by, "chunk", offset.alias("ahead"))
        .where("ahead > 0")
    )
    locally_ranked = chunks.withColumn(
        "place",
        F.row_number().over(Window.partitionBy(group_by, "chunk").orderBy(*order_by)),
    )
    rank = (F.coalesce("ahead", F.lit(0)) + F.col("place")).cast("int")
    return skew_aware_join(locally_ranked, offsets, [group_by, "chunk"], "left").select(
        *df.columns, rank.alias("rank")
    )
