"""Test data builders and assertion helpers."""

import bz2
import math
import uuid
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from biograft.runtime.session import BROADCAST_BYTES, ROWS_PER_TASK
from biograft.sources.store import Commit
from biograft.sources.tables import (
    PAGE_EDITS_SCHEMA,
    PEOPLE_CHANGES_SCHEMA,
    PERSON_COLUMNS,
    SEARCH_REQUESTS_SCHEMA,
)

NO_BROADCAST_CONF = {
    BROADCAST_BYTES.key: -1,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}
LARGE_DATA_CONF = NO_BROADCAST_CONF | {ROWS_PER_TASK.key: 5}

NOON = datetime(2024, 3, 1, 12)
PEOPLE_SCHEMA = "row_id bigint, " + ", ".join(
    f"{name} string" for name in PERSON_COLUMNS
)
PAGES_SCHEMA = (
    "page_id bigint, title string, ns string, redirect_title string, "
    "revision_id bigint, revised_at timestamp_ntz, page_text string"
)


class ParquetTables:
    """A directory of Parquet tables that can be read as dictionaries or queried with DuckDB."""

    def __init__(self, folder):
        self.folder = folder
        self.database = duckdb.connect()
        for path in Path(folder).glob("*.parquet"):
            self.database.sql(f"CREATE VIEW {path.stem} AS FROM '{path}'")

    def rows(self, name):
        return pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()

    def sql(self, statement):
        return self.database.sql(statement).fetchall()


def _make_df_with_ids(spark, schema, rows, **defaults):
    """Create a DataFrame from dictionaries. The first column defaults to the 1-based row number."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        {arrow_schema.names[0]: row_number, **defaults, **row}
        for row_number, row in enumerate(rows, 1)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def make_people_df(spark, *rows):
    return _make_df_with_ids(spark, PEOPLE_SCHEMA, rows)


def make_pages_df(spark, *rows):
    return _make_df_with_ids(spark, PAGES_SCHEMA, rows, ns="0")


def make_changes_df(spark, *rows):
    return _make_df_with_ids(
        spark,
        PEOPLE_CHANGES_SCHEMA,
        rows,
        row_id=1,
        kind="upsert",
        changed_at=NOON,
        received_at=NOON,
    )


def make_edits_df(spark, *rows):
    page_defaults = {"page_id": 1, "title": "A", "ns": "0"}
    return _make_df_with_ids(
        spark,
        PAGE_EDITS_SCHEMA,
        rows,
        **page_defaults,
        kind="edit",
        edited_at=NOON,
        received_at=NOON,
    )


def make_requests_df(spark, *rows):
    return _make_df_with_ids(
        spark, SEARCH_REQUESTS_SCHEMA, rows, requested_at=NOON, received_at=NOON
    )


def make_queries_df(spark, texts):
    """Create a queries DataFrame with sequential IDs starting at 0."""
    rows = [
        {"query_id": query_id, "query_text": text}
        for query_id, text in enumerate(texts)
    ]
    return _make_df_with_ids(spark, "query_id bigint, query_text string", rows)


def make_page_xml(page_id, title=None, text="text", ns="0"):
    """Build a synthetic page record for an XML dump."""
    return (
        f"<page>\n <title>{title or f'P{page_id}'}</title><ns>{ns}</ns><id>{page_id}</id>\n <revision><id>7</id>"
        "<timestamp>2024-03-10T02:30:00Z</timestamp><contributor><ip>192.0.2.1</ip></contributor><minor/>"
        f'<text xml:space="preserve">{text}</text></revision>\n</page>'
    )


def write_dump(path, records):
    """Write records to an XML dump file, compressing it if the path ends in ``.bz2``."""
    content = "\n".join(["<pages>", *records, "</pages>"]).encode()
    path.write_bytes(bz2.compress(content, 1) if path.suffix == ".bz2" else content)


def make_biography(lead="A person.", **infobox_params):
    """Build the wikitext for a biography page with an infobox."""
    lines = "".join(f"| {key} = {value}\n" for key, value in infobox_params.items())
    return f"{{{{Infobox person\n| name = x\n{lines}}}}}\n{lead}\n== Life ==\nMore."


def evaluate_expression(spark, column_fn, texts):
    """Apply ``column_fn`` to a string column of ``texts`` and return the results in input order."""
    df = spark.createDataFrame(list(enumerate(texts)), "place int, text string")
    return [
        value for _, value in sorted(df.select("place", column_fn(df.text)).collect())
    ]


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session config, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@contextmanager
def failing_after_write(table):
    """Inject and expect a job failure after ``table`` is written but before it is committed."""
    original_write = Commit.write

    def write_then_fail(commit, name, *args):
        result = original_write(commit, name, *args)
        if name == table:
            raise InterruptedError
        return result

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Commit, "write", write_then_fail)
        yield


def get_physical_plan(table):
    """Return a DataFrame's physical plan as a string."""
    return table._jdf.queryExecution().executedPlan().toString()


def count_rows_read(spark, action):
    """Run ``action`` and return the number of input records read by its Spark jobs."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return sum(
        status_store.lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    )


def _sort_key(row):
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [value for value in row if isinstance(value, float)]


def _values_equal(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def assert_rows(table, expected):
    """Assert that a DataFrame's rows match the expected tuples, ignoring order and float rounding errors."""
    actual = sorted(map(tuple, table.collect()), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        ), f"got {row!r:.500}, wanted {expected_row!r:.500}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, wanted {len(expected)}"


def assert_matches_sql(table, tables, statement):
    expected = tables.database.sql(statement)
    assert table.columns == list(expected.columns)
    assert_rows(table, expected.fetchall())
