"""Tests for joins, ordering and file access, including skewed keys and paths with special characters."""

import random

import pytest
from pyspark.sql import functions as F

from biograft.runtime import files, scratch
from biograft.runtime.joins import (
    skew_aware_join,
    measure_with_row_bound,
    lookup_by_keys,
    materialize_and_measure,
)
from biograft.runtime.ordering import (
    rank_within_groups,
    split_by_key_uniqueness,
    top_k_per_group,
    top_k_with_total,
)
from biograft.runtime.session import (
    BROADCAST_BYTES,
    ROWS_PER_TASK,
    estimate_partition_count,
)
from tests.helpers import NO_BROADCAST_CONF, assert_rows, get_physical_plan, settings


def make_skewed_df(spark, num_rows):
    key = F.when(F.col("id") % 3 == 0, -1).when(F.col("id") % 7 != 0, F.col("id") % 500)
    return spark.range(num_rows).select(key.alias("key"), "id")


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_skew_aware_join_matches_plain_join(spark, join_strategy, how):
    left = make_skewed_df(spark, 300)
    right = make_skewed_df(spark, 40).withColumnRenamed("id", "other")
    assert_rows(
        skew_aware_join(left, right, "key", how), left.join(right, "key", how).collect()
    )


def test_broadcasts_only_when_measured_size_is_below_threshold(spark):
    right = spark.range(100).select(
        F.col("id").alias("key"), F.repeat(F.lit("x"), 1000).alias("text")
    )
    for threshold, expected in [(200_000, True), (50_000, False)]:
        with settings(spark, NO_BROADCAST_CONF | {BROADCAST_BYTES.key: threshold}):
            assert materialize_and_measure(right).small is expected
            assert (
                "Broadcast"
                in get_physical_plan(
                    skew_aware_join(make_skewed_df(spark, 10), right, "key")
                )
            ) is expected


def test_left_hot_key_is_spread_across_partitions(spark):
    with settings(
        spark,
        NO_BROADCAST_CONF
        | {ROWS_PER_TASK.key: 500, "spark.sql.adaptive.enabled": False},
    ):
        joined = skew_aware_join(
            make_skewed_df(spark, 30_000), spark.range(-1, 500).toDF("key"), "key"
        )
        partition_sizes = joined.groupBy(F.spark_partition_id()).count().collect()
    assert max(row["count"] for row in partition_sizes) < 6_000


@pytest.mark.parametrize("rows_per_task", [50, 50_000], ids=["salted", "plain"])
def test_shuffle_join_uses_requested_partition_count(spark, rows_per_task):
    left = make_skewed_df(spark, 300)
    right = make_skewed_df(spark, 40).withColumnRenamed("id", "other")
    with settings(spark, NO_BROADCAST_CONF | {ROWS_PER_TASK.key: rows_per_task}):
        partitions = skew_aware_join(left, right, "key", tasks=13).rdd.glom().collect()
    assert len(partitions) == 13
    assert_rows(
        left.join(right, "key"), [row for partition in partitions for row in partition]
    )


@pytest.mark.parametrize("how", ["left", "semi"])
def test_duplicate_rows_are_spread_across_partitions(spark, how):
    duplicates_df = spark.range(30_000, numPartitions=60).select(
        (F.col("id") * 0).alias("key")
    )
    with settings(
        spark,
        NO_BROADCAST_CONF
        | {ROWS_PER_TASK.key: 500, "spark.sql.adaptive.enabled": False},
    ):
        joined = skew_aware_join(duplicates_df, spark.range(5).toDF("key"), "key", how)
        partition_sizes = joined.groupBy(F.spark_partition_id()).count().collect()
    assert max(row["count"] for row in partition_sizes) < 15_000


@pytest.mark.parametrize("how", ["left", "anti"])
def test_null_keys_are_spread_across_partitions(spark, how):
    null_keys_df = spark.range(30_000).withColumn(
        "key", F.when(F.col("id") < 0, F.col("id"))
    )
    with settings(
        spark,
        NO_BROADCAST_CONF
        | {ROWS_PER_TASK.key: 500, "spark.sql.adaptive.enabled": False},
    ):
        joined = skew_aware_join(
            null_keys_df, make_skewed_df(spark, 50).select("key"), "key", how
        )
        partition_sizes = [
            row["count"]
            for row in joined.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 10_000


def test_expensive_left_side_is_evaluated_once(spark, join_strategy):
    calls = spark.sparkContext.accumulator(0)
    counting_udf = F.udf(lambda key: calls.add(1) or key, "long")
    left = spark.range(100).select(counting_udf("id").alias("key"))
    assert (
        len(skew_aware_join(left, spark.range(50).toDF("key"), "key", "left").collect())
        == calls.value
        == 100
    )


def test_lookup_pushes_down_small_key_sets(spark, tmp_path):
    spark.range(3000).selectExpr("id", "concat('é\\'', id) AS name").write.parquet(
        str(tmp_path / "table")
    )
    table_df = spark.read.parquet(str(tmp_path / "table"))
    for column, count in [("id", 3), ("name", 3), ("name", 0), ("name", 2000)]:
        result = lookup_by_keys(
            table_df, keys_df := table_df.where(f"id < {count}"), column
        )
        assert_rows(result, keys_df.collect())
        assert (f"PushedFilters: [In({column}" in get_physical_plan(result)) == (
            count == 3
        )


def test_small_row_bound_skips_measurement_for_fixed_width_rows(spark):
    numeric_df = spark.range(3)
    string_df = spark.range(3).selectExpr("string(id)")
    assert measure_with_row_bound(numeric_df, 10).rows is numeric_df
    assert (
        measure_with_row_bound(numeric_df, 10**9).count
        == measure_with_row_bound(string_df, 10).count
        == 3
    )


def test_right_hot_key_is_spread_across_partitions(spark):
    with settings(
        spark,
        NO_BROADCAST_CONF
        | {ROWS_PER_TASK.key: 500, "spark.sql.adaptive.enabled": False},
    ):
        joined = skew_aware_join(
            spark.range(-1, 501).toDF("key"),
            make_skewed_df(spark, 30_000),
            "key",
            "left",
        )
        partition_sizes = joined.groupBy(F.spark_partition_id()).count().collect()
    assert max(row["count"] for row in partition_sizes) < 6_000


def test_partition_count_scales_with_row_count(spark):
    cores = spark.sparkContext.defaultParallelism
    rows_per_task = ROWS_PER_TASK.of(spark)
    assert [
        estimate_partition_count(spark, n)
        for n in (0, 10, rows_per_task, 5000 * rows_per_task)
    ] == [1, 1, min(cores, 100), 5000]


def test_intermediate_results_are_written_to_shared_dir(spark):
    entries_before = set(files.child_names(spark, scratch.get_shared_dir(spark)))
    materialized_df = scratch.materialize(spark.range(3))
    assert (
        set(files.child_names(spark, scratch.get_shared_dir(spark))) - entries_before
        and materialized_df.count() == 3
    )
    assert spark.conf.get(scratch.CHECKPOINT_DIR_KEY, "") in scratch.new_scratch_path(
        spark, "result"
    )


def test_top_k_applies_partial_limit_before_shuffle(spark):
    assert "Partial" in get_physical_plan(
        top_k_per_group(make_skewed_df(spark, 1000), ["key"], ["id"], 10)
    )


def test_total_includes_rows_outside_top_k(spark):
    df = spark.range(1000).withColumns(
        {"big": F.col("id") > 0, "part": F.col("id") % 7}
    )
    top_k_df = top_k_with_total(df, "big", [F.desc("id")], 2, within="part").drop(
        "part"
    )
    assert_rows(top_k_df, [(0, False, 1, 1), (999, True, 1, 999), (998, True, 2, 999)])


def test_top_row_and_total_match_with_and_without_ranking(spark):
    rows = [
        (2, 1, 5, 0),
        (1, 1, 7, 1),
        (1, 1, None, 2),
        (3, None, 1, 0),
        (3, None, 1, 0),
        (None, 2, 9, 1),
    ]
    df = spark.createDataFrame(
        [*rows, (0, 2, 1, 0)], "cost int, grp int, id int, part int"
    )
    expected = [(1, 1, None, 2, 1, 3), (3, None, 1, 0, 1, 2), (None, 2, 9, 1, 1, 2)]
    for order in (["cost", "id"], [F.asc("cost"), "id"]):
        assert_rows(top_k_with_total(df, "grp", order, 1, within="part"), expected)
        assert top_k_with_total(df.limit(0), "grp", order, 1, within="part").isEmpty()


def test_ranks_are_consecutive_across_chunks(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice([1, 1, 1, 2, 3]), rng.randrange(5), row_id) for row_id in range(400)
    ]
    ranked = rank_within_groups(
        spark.createDataFrame(rows, "grp int, score int, id int"),
        "grp",
        [F.desc("score"), "id"],
    )
    sorted_rows = sorted(rows, key=lambda row: (-row[1], row[2]))
    groups = [[row for row in sorted_rows if row[0] == group] for group in (1, 2, 3)]
    assert_rows(
        ranked, [(*row, rank) for group in groups for rank, row in enumerate(group, 1)]
    )


def test_splits_unique_keys_from_duplicate_and_null_keys(spark, join_strategy):
    unique_rows = [("a", 1), ("b", 2)]
    non_unique_rows = [("c", 3), ("d", 3), ("e", None), ("f", None), *[("g", 4)] * 12]
    unique_df, non_unique_df = split_by_key_uniqueness(
        spark.createDataFrame(unique_rows + non_unique_rows, "text string, key int"),
        "key",
    )
    assert_rows(unique_df, unique_rows)
    assert_rows(non_unique_df, non_unique_rows)


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_local_temp_dir_is_rejected_on_cluster(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch._get_local_temp_dir(master)


def test_input_file_names_are_relative_to_root(spark, tmp_path):
    root = tmp_path / "in put"
    names = ["a b+c%20.txt", "sub/ü[1].txt"]
    for name in names:
        (root / name).parent.mkdir(exist_ok=True)
        (root / name).write_text("line")
    assert files.list_input_names(spark, str(root)) == names
    lines = spark.read.text(str(root), recursiveFileLookup=True)
    assert_rows(
        lines.select(files.input_name_column(spark, str(root))),
        [(name,) for name in names],
    )
