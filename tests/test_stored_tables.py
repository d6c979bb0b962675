"""Test that stored tables commit atomically and handle out-of-order change feeds."""

import json
import shutil
from datetime import datetime
from pathlib import Path

import pytest

from biograft.plans import upkeep
from biograft.runtime import files
from biograft.runtime.session import COMPACTION_THRESHOLD
from biograft.sources.ledger import AggregateTable
from biograft.sources.store import TableStore
from tests.helpers import (
    assert_rows,
    make_changes_df,
    make_edits_df,
    failing_after_write,
    make_pages_df,
    make_people_df,
    settings,
)


def march_datetime(day):
    return datetime(2024, 3, day)


def test_snapshots_are_isolated_from_failed_and_later_commits(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    with store.commit() as commit:
        commit.write("numbers", spark.range(2))
        assert not store.exists()
    first_snapshot = store.snapshot()
    with failing_after_write("numbers"), store.commit(replace=True) as commit:
        commit.write("numbers", spark.range(9))
    assert_rows(store.read("numbers"), [(0,), (1,)])
    with store.commit() as commit:
        commit.clear("numbers")
        commit.write("numbers", spark.range(5, 6))
    assert_rows(store.read("numbers"), [(5,)])
    assert first_snapshot.read("numbers").count() == 2


def test_run_deletes_own_superseded_commits_and_lists_others_as_unused(spark, tmp_path):
    with TableStore(spark, str(tmp_path / "earlier")).commit() as commit:
        commit.write("numbers", spark.range(1))
    shutil.copytree(tmp_path / "earlier", tmp_path / "store")
    store = TableStore(spark, str(tmp_path / "store"))
    for number in (1, 2):
        with store.commit(replace=True) as commit:
            commit.write("numbers", spark.range(number, number + 1))
    assert_rows(spark.read.parquet(f"{store.path}/numbers").select("id"), [(0,), (2,)])
    assert [Path(folder).parent.name for folder in store.unused_folders()] == [
        "commit_no=1"
    ]
    assert sorted(
        int(manifest.stem) for manifest in Path(store.path).rglob("*.json")
    ) == [1, 3]


def test_finds_latest_manifest_without_listing_all_manifests(
    spark, tmp_path, monkeypatch
):
    store = TableStore(spark, str(tmp_path))
    listed_names = []
    original_child_names = files.child_names
    for number in range(1, 10_100):
        manifest = Path(store._manifest_path(number))
        manifest.parent.mkdir(parents=True, exist_ok=True)
        manifest.write_text(json.dumps({"number": number, "notes": {}, "tables": {}}))
    Path(store._manifest_path(10_100)).parent.mkdir()
    monkeypatch.setattr(
        files,
        "child_names",
        lambda *args: listed_names.extend(names := original_child_names(*args))
        or names,
    )
    assert store.snapshot().number == 10_099 and len(listed_names) < 200


def test_second_concurrent_commit_fails(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    with pytest.raises(FileExistsError), store.commit() as slow_commit:
        slow_commit.notes["by"] = "slow"
        with store.commit() as fast_commit:
            fast_commit.notes["by"] = "fast"
    assert store.snapshot().notes == {"by": "fast"}


def test_aggregate_table_applies_retractions_and_compacts(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    aggregate_table = AggregateTable("totals", ["amount"])
    deltas = [
        ([("a", 2), ("b", 1)], []),
        ([("a", 1)], [("b", 1)]),
        ([("c", 4)], [("a", 1)]),
    ]
    deltas.append(([("b", 5)], [("b", 5)]))
    with settings(spark, {COMPACTION_THRESHOLD.key: 2}):
        for delta in deltas:
            with store.commit() as commit:
                aggregate_table.post(
                    commit,
                    *(
                        spark.createDataFrame(rows, "key string, amount bigint")
                        for rows in delta
                    ),
                )
    assert store.snapshot().parts("totals") == 1
    assert_rows(aggregate_table.balance(store.snapshot()), [("a", 2), ("c", 4)])


def test_page_edits_resume_and_late_edit_does_not_undo_delete(spark, tmp_path):
    pages = make_pages_df(
        spark,
        {"title": "Deleted"},
        {"title": "Moved"},
        {"page_id": 3, "title": "Older", "revision_id": None},
        {"page_id": 3, "title": "Newer", "revision_id": 1},
    )
    feed = [
        {
            "page_id": 1,
            "kind": "delete",
            "edited_at": march_datetime(2),
            "received_at": march_datetime(2),
        },
        {
            "page_id": 1,
            "title": "Deleted",
            "edited_at": march_datetime(1),
            "received_at": march_datetime(3),
        },
        {
            "page_id": 2,
            "kind": "move",
            "title": "Elsewhere",
            "edited_at": march_datetime(3),
            "received_at": march_datetime(3),
        },
        {
            "page_id": 9,
            "kind": "create",
            "title": "New",
            "edited_at": march_datetime(4),
            "received_at": march_datetime(4),
        },
    ]

    def apply_edits(edits, **options):
        merged = upkeep.apply_page_edits(
            pages, make_edits_df(spark, *edits), str(tmp_path), **options
        )
        return merged.select("page_id", "title", "last_edit_id")

    assert_rows(
        apply_edits(feed, stop_after=1), [(2, "Moved", None), (3, "Newer", None)]
    )
    with failing_after_write("rows"):
        apply_edits(feed)
    expected = [(2, "Elsewhere", 3), (3, "Newer", None), (9, "New", 4)]
    with settings(spark, {COMPACTION_THRESHOLD.key: 2}):
        assert_rows(apply_edits(feed), expected)
    commit_count = TableStore(spark, str(tmp_path)).snapshot().number
    late_edit = {
        "page_id": 8,
        "title": "Straggler",
        "edited_at": march_datetime(2),
        "received_at": march_datetime(2),
    }
    assert_rows(apply_edits([*feed, late_edit]), [*expected, (8, "Straggler", 5)])
    assert TableStore(spark, str(tmp_path)).snapshot().number == commit_count + 1


def test_upsert_replaces_whole_rows_and_is_idempotent(spark, tmp_path, join_strategy):
    people = make_people_df(
        spark, {"name": "A", "born": "1900"}, {"name": "B"}, {"name": "C"}
    )
    changes = make_changes_df(
        spark,
        {"row_id": 1, "name": "Loses the tie"},
        {"row_id": 1, "name": "A2"},
        {"row_id": 2, "kind": "delete", "changed_at": march_datetime(5)},
        {"row_id": 2, "name": "Too old"},
        {"row_id": 7, "kind": "delete"},
        {"row_id": 8},
    )
    with failing_after_write("rows"):
        upkeep.upsert_people(people, changes, str(tmp_path))
    for feed in (changes, changes.union(changes)):
        table = upkeep.upsert_people(people, feed, str(tmp_path)).select(
            "row_id", "name", "born", "last_change_id"
        )
        assert_rows(
            table, [(1, "A2", None, 2), (3, "C", None, None), (8, None, None, 6)]
        )
