"""Equi-joins that broadcast a side only if its measured size allows it, and otherwise salt hot keys."""

import re
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from biograft.runtime.scratch import materialize, materialize_with
from biograft.runtime.session import BROADCAST_BYTES, ROWS_PER_TASK

# Maximum number of keys to push down as a scan predicate, which lets Parquet skip row groups and pages.
MAX_PUSHDOWN_KEYS = 1000

_VARIABLE_WIDTH_TYPES = (StringType, BinaryType, ArrayType, MapType, StructType)


@dataclass(frozen=True)
class Measured:
    """A materialized join side with at most ``count`` rows. ``small`` is true if it can be broadcast."""

    rows: DataFrame
    count: int
    small: bool
    totals: Mapping

    @property
    def side(self) -> DataFrame:
        """The rows with a broadcast or sort-merge hint, based on the measured size rather than Spark's estimate."""
        return F.broadcast(self.rows) if self.small else self.rows.hint("merge")

    def select(self, *columns: Column | str) -> "Measured":
        """Select columns, optionally renaming them or adding a flag, and reuse the existing size statistics."""
        return replace(self, rows=self.rows.select(*columns))

    def where(self, condition: Column) -> "Measured":
        """Filter the rows and reuse the existing size statistics."""
        return replace(self, rows=self.rows.where(condition))

    def keys(self, *columns: str) -> "Measured":
        """Return the distinct values of ``columns``, measuring them only if this side is too large to broadcast."""
        distinct_keys = self.rows.select(*columns).distinct()
        return (
            replace(self, rows=distinct_keys)
            if self.small
            else materialize_and_measure(distinct_keys)
        )


def materialize_and_measure(rows: DataFrame, **metrics: Column) -> Measured:
    """Materialize ``rows``, check their size against ``spark.biograft.broadcastBytes`` and collect ``metrics``."""
    materialized, observed = materialize_with(
        rows, _count=F.count("*"), _bytes=F.sum(_estimate_row_bytes(rows)), **metrics
    )
    can_broadcast = (observed.pop("_bytes") or 0) <= BROADCAST_BYTES.of(
        rows.sparkSession
    )
    return Measured(materialized, observed.pop("_count"), can_broadcast, observed)


def measure_with_row_bound(rows: DataFrame, max_rows: int) -> Measured:
    """Wrap ``rows`` as a join side, skipping measurement if ``max_rows`` proves they fit the broadcast threshold."""
    is_fixed_width = not any(
        isinstance(field.dataType, _VARIABLE_WIDTH_TYPES) for field in rows.schema
    )
    if is_fixed_width and max_rows * _fixed_row_bytes(rows) <= BROADCAST_BYTES.of(
        rows.sparkSession
    ):
        return Measured(rows, max_rows, True, {})
    return materialize_and_measure(rows)


def _fixed_row_bytes(rows: DataFrame) -> int:
    return 16 + 8 * len(rows.columns)


def _estimate_row_bytes(rows: DataFrame) -> Column:
    """Estimate row size, using the string length of variable-width values plus overhead per array or map element."""
    size_exprs = [f"{_fixed_row_bytes(rows)}L"]
    for field in (
        field
        for field in rows.schema
        if isinstance(field.dataType, _VARIABLE_WIDTH_TYPES)
    ):
        size_exprs.append(f"coalesce(octet_length(string({quoted(field.name)})), 0)")
        if isinstance(field.dataType, (ArrayType, MapType)):
            slots_per_element = 3 + field.dataType.simpleString().count(",")
            size_exprs.append(
                f"{8 * slots_per_element}L * greatest(size({quoted(field.name)}), 0)"
            )
    return F.expr(" + ".join(size_exprs))


def quoted(column: str) -> str:
    """Quote a column name with backticks so that dots and spaces are treated literally."""
    return "`" + column.replace("`", "``") + "`"


def skew_aware_join(
    left: DataFrame,
    right: DataFrame | Measured,
    on: str | Sequence[str],
    how: str = "inner",
    rescan: bool = False,
    tasks: int | None = None,
) -> DataFrame:
    """Run an ``inner``, ``left``, ``semi`` or ``anti`` join without sending a hot key to a single task.

    A small right side is broadcast, so ``left`` is not shuffled. Above the broadcast threshold, the join
    keys on both sides are counted first, and keys whose output exceeds the per-task limit are salted,
    including null keys. ``left`` is materialized so that it is computed only once. Set ``rescan`` if it is
    a plain scan whose keys are cheaper to read again. Spark sizes a shuffle join by its input, so
    set ``tasks`` to a minimum partition count when the output is much larger.
    """
    keys = [on] if isinstance(on, str) else list(on)
    right = right if isinstance(right, Measured) else materialize_and_measure(right)
    is_semi_or_anti = how in ("semi", "anti")
    if is_semi_or_anti and not right.small and right.rows.columns != keys:
        right = right.keys(*keys)
    if right.small:
        return left.join(right.side, keys, how)
    left = left if rescan else materialize(left)
    non_null_right = right.rows.where(
        " AND ".join(f"{quoted(key)} IS NOT NULL" for key in keys)
    )
    if is_semi_or_anti:
        return _salted_join(
            left,
            non_null_right.distinct(),
            _find_hot_keys(left, non_null_right.limit(0), keys),
            keys,
            how,
            tasks,
        )
    return _salted_join(
        left,
        non_null_right,
        _find_hot_keys(left, non_null_right, keys),
        keys,
        how,
        tasks,
    )


def _sort_merge_join(
    left: DataFrame, right: DataFrame, keys: list[str], how: str, tasks: int | None
) -> DataFrame:
    if tasks:
        left = left.repartition(tasks, *keys)
        right = right.repartition(tasks, *keys)
    return left.join(right.hint("merge"), keys, how)


def _salted_join(
    left: DataFrame,
    right: DataFrame,
    hot: Measured,
    keys: list[str],
    how: str,
    tasks: int | None,
) -> DataFrame:
    if hot.count == 0:
        return _sort_merge_join(left, right, keys, how, tasks)
    salted_left = _salt_and_replicate(left, hot, keys, "_left", "_right")
    salted_right = _salt_and_replicate(right, hot, keys, "_right", "_left").drop(
        "_left", "_right"
    )
    salted_keys = [*keys, "_left_piece", "_right_piece"]
    joined = _sort_merge_join(
        salted_left,
        salted_right.withColumn("_matched", F.lit(True)),
        salted_keys,
        how,
        tasks,
    )
    if how == "left":
        # A key salted on the right always has matches, so drop the unmatched rows caused by empty salt buckets.
        joined = joined.where(F.col("_matched") | (F.col("_right") == 1))
    return joined.drop("_left", "_right", "_left_piece", "_right_piece", "_matched")


def _find_hot_keys(left: DataFrame, right: DataFrame, keys: list[str]) -> Measured:
    """Return the keys whose output exceeds the per-task limit, with salt bucket counts ``_left`` and ``_right``."""
    rows_per_task = ROWS_PER_TASK.of(left.sparkSession)
    left_counts = left.groupBy(keys).agg(F.count("*").alias("left_rows"))
    right_counts = (
        right.groupBy(keys)
        .agg(F.count("*").alias("right_rows"))
        .where(F.col("right_rows") > 1)
    )
    right_rows = F.coalesce("right_rows", F.lit(1))
    bucket_counts = left_counts.join(right_counts, keys, "left").select(
        *keys,
        F.ceil(
            F.least(right_rows / rows_per_task, F.lit(1.0)) * F.col("left_rows")
        ).alias("_left"),
        F.ceil(right_rows / rows_per_task).alias("_right"),
    )
    return materialize_and_measure(
        bucket_counts.where(F.greatest("_left", "_right") > 1)
    )


def _salt_and_replicate(
    rows: DataFrame, hot: Measured, keys: list[str], this_side: str, other_side: str
) -> DataFrame:
    """Assign each row to one salt bucket of ``this_side`` and replicate it for every bucket of ``other_side``."""
    key_aliases = {key: f"_hot_{key}" for key in keys}
    return (
        rows.withColumn(f"{this_side}_piece", _row_hash(rows))
        .join(
            hot.side.withColumnsRenamed(key_aliases),
            [F.equal_null(*pair) for pair in key_aliases.items()],
            "left",
        )
        .drop(*key_aliases.values())
        .withColumns(
            {side: F.coalesce(side, F.lit(1)) for side in (this_side, other_side)}
        )
        .withColumn(f"{this_side}_piece", F.pmod(f"{this_side}_piece", this_side))
        .withColumn(
            f"{other_side}_piece",
            F.explode(F.sequence(F.lit(0), F.col(other_side) - 1)),
        )
    )


def _row_hash(rows: DataFrame) -> Column:
    """Return a hash that is stable across task retries but differs for duplicate rows in different partitions."""
    hashable_columns = [
        rows[i]
        for i, (_, dtype) in enumerate(rows.dtypes)
        if not re.search("map<|variant", dtype)
    ]
    return F.xxhash64(F.spark_partition_id(), *hashable_columns)


def flag_members(
    rows: DataFrame, members: DataFrame | Measured, on: str, flag_column: str
) -> DataFrame:
    """Add a boolean ``flag_column`` indicating whether each row's ``on`` value exists in ``members``."""
    keys = (
        members.keys(on)
        if isinstance(members, Measured)
        else materialize_and_measure(members.select(on).distinct())
    )
    flagged_keys = keys.select(on, F.lit(True).alias(flag_column))
    return skew_aware_join(rows, flagged_keys, on, "left").withColumn(
        flag_column, F.col(flag_column).isNotNull()
    )


def lookup_by_keys(
    table: DataFrame, keys: DataFrame | Measured, column: str
) -> DataFrame:
    """Return stored rows whose ``column`` is in ``keys``. If sorted by that column, small lookups skip most data."""
    keys = (
        keys
        if isinstance(keys, Measured)
        else materialize_and_measure(keys.select(column).distinct())
    )
    if keys.small and keys.count <= MAX_PUSHDOWN_KEYS:
        return table.where(
            is_one_of(
                column, {key for [key] in keys.rows.select(column).dropna().collect()}
            )
        )
    return skew_aware_join(table, keys, column, "semi", rescan=True).select(
        table.columns
    )


def is_one_of(column: str, keys: Collection[str | int]) -> Column:
    """Build the equivalent of ``isin`` with a single JVM call instead of several per key."""
    literals = [
        f"string(x'{key.encode().hex()}')" if isinstance(key, str) else f"{key:d}L"
        for key in sorted(keys)
    ]
    return F.expr(f"{quoted(column)} IN ({', '.join(literals) or 'NULL'})")
