"""Test each streaming job with restarts between batches, late and duplicate rows, and batch replay."""

import random
from datetime import datetime, timedelta
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from biograft.operators import history
from biograft.plans.index_job import index_people
from biograft.runtime.session import COMPACTION_THRESHOLD
from biograft.search.stored_index import StoredIndex, build_index
from biograft.sources.store import COMMIT_COLUMN
from biograft.streaming.changes import EnrichedPeopleJob, SearchAlertsJob
from biograft.streaming.edits import EditActivityJob, PageProfilesJob, TermStatisticsJob
from biograft.streaming.enriched_index import EnrichedIndexJob
from biograft.streaming.feeds import read_feed
from biograft.streaming.requests import SearchAnswersJob, SearchSessionsJob
from tests.brute_force import BM25Corpus
from tests.helpers import (
    assert_rows,
    make_biography,
    make_changes_df,
    make_edits_df,
    failing_after_write,
    make_pages_df,
    make_people_df,
    make_queries_df,
    make_requests_df,
    count_rows_read,
    settings,
)


def time_near_dst_gap(minutes):
    """Return a timestamp near the daylight saving gap in the session time zone."""
    return datetime(2024, 3, 10, 1) + timedelta(minutes=minutes)


@pytest.fixture
def streamed(spark, tmp_path):
    def run(make_job, *batches):
        """Restart the job for each batch, then replay the last batch to simulate a crash before its checkpoint."""
        feed_path = str(tmp_path / "feed")
        with settings(spark, {COMPACTION_THRESHOLD.key: 2}):
            for batch in batches:
                batch.coalesce(1).write.mode("append").parquet(feed_path)
                job = make_job(str(tmp_path / "job"))
                before_replay = job.catch_up(
                    read_feed(spark, feed_path, job.FEED_SCHEMA)
                ).collect()
            job.apply(batches[-1])
        assert_rows(job.read(), before_replay)
        return job.read()

    return run


def test_profiles_reflect_latest_edit(spark, streamed):
    def make_edit(edit_id, page_id, minutes, **overrides):
        text = make_biography(occupation=f"job {edit_id}")
        return {
            "edit_id": edit_id,
            "page_id": page_id,
            "edited_at": time_near_dst_gap(minutes),
            "page_text": text,
            **overrides,
        }

    first = [make_edit(page_id, page_id, 10) for page_id in range(1, 6)]
    second = [
        make_edit(11, 1, 5),
        make_edit(12, 2, 10),
        make_edit(13, 3, 20, kind="delete"),
        make_edit(14, 4, 20, title="A (b)"),
        first[0],
    ]
    third = [make_edit(15, 3, 15), make_edit(16, 5, 20, page_text=None)]
    batches = (make_edits_df(spark, *batch) for batch in (first, second, third))
    result = streamed(lambda path: PageProfilesJob(spark, path), *batches)
    assert_rows(
        result.select("page_id", "edit_id", "occupation"),
        [(1, 1, "job 1"), (2, 12, "job 12")],
    )


def test_enriched_index_applies_both_feeds_after_mid_batch_failure(spark, tmp_path):
    people = make_people_df(
        spark, *({"name": name, "occupation": "cook"} for name in "ABCDE")
    )
    pages = make_pages_df(
        spark,
        *(
            {"title": title, "page_text": make_biography(occupation="poet")}
            for title in "ABEZ"
        ),
    )
    move_edit = {
        "page_id": 2,
        "kind": "move",
        "title": "E",
        "page_text": make_biography("Also.", occupation="spy"),
    }
    edits = make_edits_df(spark, {"page_id": 1, "kind": "delete"}, move_edit)
    changes = make_changes_df(
        spark, {"row_id": 3, "name": "Z"}, {"row_id": 4, "kind": "delete"}
    )
    batch = edits.unionByName(changes, allowMissingColumns=True)
    job = EnrichedIndexJob(people, pages, str(tmp_path))
    with failing_after_write("postings"):
        job.apply(batch)
    assert job.read().count() == 5

    job = EnrichedIndexJob(make_people_df(spark), make_pages_df(spark), str(tmp_path))
    job.apply(batch)
    expected = [(1, "cook"), (2, "cook"), (3, "poet"), (5, "poet"), (5, "spy")]
    assert_rows(job.read().select("row_id", "occupation"), expected)
    hits = job.search(make_queries_df(spark, ["cook"]), plain_only=True)
    assert_rows(hits.select("rank", "row_id", "total_hits"), [(1, 1, 2), (2, 2, 2)])


def test_enriched_index_does_not_rewrite_postings_of_unchanged_documents(
    spark, tmp_path
):
    poet_text = make_biography(occupation="poet")
    people = make_people_df(
        spark, *({"name": name} for name in "ABCD"), {"name": "E", "aka": "cook"}
    )
    job = EnrichedIndexJob(
        people,
        make_pages_df(spark, *({"title": t, "page_text": poet_text} for t in "ABC")),
        str(tmp_path),
    )
    text_only_edit = {"page_id": 1, "title": "A", "page_text": f"{poet_text} And more."}
    occupation_edit = {
        "page_id": 2,
        "title": "B",
        "page_text": make_biography(occupation="spy"),
    }
    recreate_edits = [
        {"page_id": 3, "kind": "delete"},
        {"page_id": 9, "title": "C", "page_text": poet_text},
    ]
    changes = make_changes_df(
        spark,
        {"row_id": 4, "name": "D"},
        {"row_id": 5, "name": "E", "known_for": "cook"},
    )
    job.apply(
        make_edits_df(
            spark, text_only_edit, occupation_edit, *recreate_edits
        ).unionByName(changes, allowMissingColumns=True)
    )
    rewritten_postings = (
        job.store.snapshot().read("postings").where(f"{COMMIT_COLUMN} > 1")
    )
    assert_rows(
        rewritten_postings.select("doc_id.row_id").distinct(), [(2,), (3,), (5,)]
    )

    stale_edit = {"edit_id": 0, "page_id": 1, "title": "D", "page_text": poet_text}
    edits = make_edits_df(
        spark, stale_edit, {"edit_id": 5, "page_id": 9, "kind": "delete"}
    )
    job.apply(edits.unionByName(changes, allowMissingColumns=True))
    assert_rows(
        job.read().select("row_id", "occupation"),
        [(1, "poet"), (2, "spy"), (3, None), (4, None), (5, None)],
    )
    assert_rows(
        job.search(make_queries_df(spark, ["poet"]), plain_only=True).select(
            "row_id", "total_hits"
        ),
        [(1, 1)],
    )


def test_enriched_index_scans_batch_and_base_tables_once(spark, tmp_path):
    num_rows = 2000
    names = [f"P{number}" for number in range(num_rows)]
    people = make_people_df(spark, *({"name": name} for name in names))
    pages = make_pages_df(
        spark, *({"title": name, "page_text": make_biography()} for name in names)
    )
    job = EnrichedIndexJob(people, pages, str(tmp_path))
    edits = make_edits_df(
        spark,
        *(
            {"page_id": n + 1, "title": names[n], "page_text": make_biography()}
            for n in range(num_rows)
        ),
    )
    events = edits.unionByName(
        make_changes_df(spark, {"name": "New"}), allowMissingColumns=True
    )
    batch_rows_read = spark.sparkContext.accumulator(0)
    batch = events.rdd.map(lambda row: batch_rows_read.add(1) or row).toDF(
        events.schema
    )
    expected_scans = {
        "curated rows": 1,
        "loaded profiles": 1,
        "edited profiles": 2,
        "documents": 2,
    }
    assert count_rows_read(spark, lambda: job.apply(batch)) // num_rows == sum(
        expected_scans.values()
    )
    assert batch_rows_read.value == num_rows + 1


def test_enriched_index_distinguishes_feeds_with_null_and_duplicate_keys(
    spark, tmp_path, join_strategy
):
    people = make_people_df(
        spark,
        {"name": "A"},
        {"row_id": 1, "name": "B"},
        {"name": None},
        {"row_id": None, "name": "A"},
    )
    job = EnrichedIndexJob(people, make_pages_df(spark), str(tmp_path))
    poet_edit = {"page_id": None, "page_text": make_biography(occupation="poet")}
    edits = make_edits_df(
        spark,
        poet_edit,
        poet_edit | {"edit_id": None, "page_id": 7, "title": "B"},
        {"page_id": 5, "title": None},
    )
    changes = make_changes_df(
        spark,
        {"row_id": None, "name": "C"},
        {"row_id": 5, "name": "A"},
        {"change_id": None, "kind": "delete"},
    )
    job.apply(edits.union(edits).unionByName(changes, allowMissingColumns=True))
    expected = [(1, "A", "poet"), (1, "B", None), (3, None, None), (5, "A", "poet")]
    assert_rows(job.read().select("row_id", "name", "occupation"), expected)
    assert_rows(
        job.curated.read().where(F.isnull("row_id")).select("name"), [("A",), ("C",)]
    )


def test_enriched_index_stored_without_title_column_applies_edits(spark, tmp_path):
    job = EnrichedIndexJob(
        make_people_df(spark, {"name": "A"}), make_pages_df(spark), str(tmp_path)
    )
    build_index(
        StoredIndex(spark, str(tmp_path)).documents().drop("title"), str(tmp_path)
    )
    edits = make_edits_df(spark, {"page_text": make_biography(occupation="poet")})
    job.apply(edits.unionByName(make_changes_df(spark), allowMissingColumns=True))
    assert_rows(job.read().select("row_id", "occupation"), [(1, "poet")])


def test_term_counts_of_replaced_texts_are_retracted(spark, streamed):
    def make_edit(edit_id, page_id, minutes, text, **overrides):
        return {
            "edit_id": edit_id,
            "page_id": page_id,
            "edited_at": time_near_dst_gap(minutes),
            "page_text": text,
            **overrides,
        }

    first = [
        make_edit(1, 1, 10, "ant ant bat"),
        make_edit(2, 2, 10, "ant cat"),
        make_edit(3, 3, 10, "dog"),
        make_edit(4, 4, 10, "eel"),
    ]
    second = [
        make_edit(5, 1, 5, "late"),
        make_edit(6, 2, 20, "ant"),
        make_edit(7, 3, 20, None, kind="delete"),
        first[1],
    ]
    third = [
        make_edit(8, 3, 15, "ghost"),
        make_edit(9, 4, 20, "eel", ns="1"),
        make_edit(10, 2, 30, "Ant bat"),
        make_edit(11, 5, 0, None),
    ]
    batches = (make_edits_df(spark, *batch) for batch in (first, second, third))
    assert_rows(
        streamed(lambda path: TermStatisticsJob(spark, path), *batches),
        [("ant", 2, 3), ("bat", 2, 2)],
    )


def test_late_edits_update_their_event_time_window(spark, streamed):
    def make_edit(edit_id, edited_minute, received_minute, editor, **overrides):
        return {
            "edit_id": edit_id,
            "edited_at": time_near_dst_gap(edited_minute),
            "received_at": time_near_dst_gap(received_minute),
            "editor": editor,
            **overrides,
        }

    people = make_people_df(spark, {"name": "A"}, {"name": "A"})
    first = [
        make_edit(1, 5, 15, "x", page_text=make_biography()),
        make_edit(2, 70, 70, "x"),
        make_edit(3, 5, 5, "y", title="B"),
    ]
    second = [
        make_edit(4, 59, 4000, "x"),
        make_edit(5, 0, 4000, "y"),
        make_edit(6, 60, 71, None),
        make_edit(7, 5, 5, "z", ns="1"),
    ]
    batches = make_edits_df(spark, *first, first[0]), make_edits_df(
        spark, *second, first[1]
    )
    expected = [
        ("A", time_near_dst_gap(0), 3, 2, 2, 2),
        ("A", time_near_dst_gap(60), 2, 1, 2, 1),
    ]
    assert_rows(
        streamed(lambda path: EditActivityJob(people, path), *batches), expected
    )


def test_change_replaces_all_enriched_rows_for_its_key(spark, streamed):
    occupations = [("Twice", "cook"), ("Twice", "poet"), ("Later", "judge")]
    pages = make_pages_df(
        spark,
        *(
            {"title": title, "page_text": make_biography(occupation=occupation)}
            for title, occupation in occupations
        ),
    )
    people = make_people_df(
        spark, {"name": "Twice"}, {"name": "Twice"}, {"name": "Gone"}
    )
    first = make_changes_df(
        spark,
        {"row_id": 1, "name": "Later", "occupation": "spy"},
        {"row_id": 3, "kind": "delete"},
    )
    stale_change = {
        "change_id": 3,
        "row_id": 3,
        "name": "Back",
        "changed_at": datetime(2024, 1, 1),
    }
    second = make_changes_df(spark, stale_change, {"change_id": 4, "row_id": 4})
    result = streamed(
        lambda path: EnrichedPeopleJob(people, pages, path), first, second.union(first)
    )
    expected = [
        (1, "Later", "judge", 1),
        (2, "Twice", "cook", 0),
        (2, "Twice", "poet", 0),
        (4, None, None, 0),
    ]
    assert_rows(result.select("row_id", "name", "occupation", "conflicts"), expected)


def test_each_change_alerts_once(spark, streamed):
    searches = make_queries_df(spark, ["ant bat", "ANT ant", "ant bat", "ant OR bat"])
    first = make_changes_df(
        spark, {"name": "Ant", "known_for": "bat"}, {"kind": "delete", "name": "ant"}
    )
    second = make_changes_df(spark, {"change_id": 0, "aka": "ant"}, {"change_id": 5})
    result = streamed(
        lambda path: SearchAlertsJob(searches, path),
        first.union(first),
        second.union(first),
    )
    assert_rows(
        result.select("query_id", "change_id"), [(0, 1), (1, 1), (2, 1), (1, 0)]
    )


def test_each_request_is_answered_once(spark, streamed, tmp_path):
    documents = {1: {"name": "ant bat"}, 2: {"name": "ant"}, 3: {"name": "ant"}}
    index_people(make_people_df(spark, *documents.values()), str(tmp_path / "index"))
    first = make_requests_df(
        spark, *({"query_text": text} for text in ("ant", "cow", None, "ant"))
    )
    second = make_requests_df(
        spark,
        {"request_id": 1, "query_text": "ant"},
        {"request_id": 5, "query_text": "a*"},
    )
    hit_summary = (3, 2, round(BM25Corpus(documents).scores(["ant"])[2], 4))
    expected = [
        (1, "ok", *hit_summary),
        (2, "no_results", 0, None, None),
        (4, "ok", *hit_summary),
    ]
    expected += [(request_id, "unsupported", None, None, None) for request_id in (3, 5)]
    assert_rows(
        streamed(
            lambda path: SearchAnswersJob(spark, str(tmp_path / "index"), path),
            first,
            second,
        ),
        expected,
    )


def test_sessions_are_independent_of_arrival_order(spark, streamed):
    rng = random.Random(1)
    requests = [
        {
            "request_id": request_id,
            "visitor_id": rng.choice([1, 1, 2, 3, None]),
            "requested_at": time_near_dst_gap(10 * rng.randrange(100)),
            "query_text": rng.choice(["a", "A", None]),
        }
        for request_id in range(150)
    ]
    sessions = []
    identified_requests = (request for request in requests if request["visitor_id"])
    for visitor, requested_at, _, text in sorted(
        (r["visitor_id"], r["requested_at"], id(r), r["query_text"])
        for r in identified_requests
    ):
        if (
            not sessions
            or sessions[-1][0] != visitor
            or requested_at - sessions[-1][1][-1] > timedelta(minutes=30)
        ):
            sessions.append((visitor, [], set()))
        sessions[-1][1].append(requested_at)
        sessions[-1][2].add(text)
    expected = [
        (visitor, times[0], times[-1], len(times), len(texts - {None}))
        for visitor, times, texts in sessions
    ]
    batches = (
        make_requests_df(spark, *batch)
        for batch in (requests[:100], requests[90:145], requests[145:] * 2)
    )
    assert_rows(
        streamed(lambda path: SearchSessionsJob(spark, path), *batches), expected
    )


def test_empty_feed_returns_empty_result(spark, tmp_path):
    (tmp_path / "feed").mkdir()
    job = SearchSessionsJob(spark, str(tmp_path / "job"))
    assert job.catch_up(
        read_feed(spark, str(tmp_path / "feed"), job.FEED_SCHEMA)
    ).isEmpty()


def test_hot_page_history_is_continuous_across_chunks(spark, join_strategy):
    rng = random.Random(1)
    occupations = ["cook"] * 150 + rng.choices(["cook", "poet", ""], [6, 1, 1], k=250)
    edits = [
        {
            "edit_id": edit_id,
            "edited_at": time_near_dst_gap(edit_id // 3),
            "page_text": make_biography(occupation=occupation),
        }
        for edit_id, occupation in enumerate(occupations)
    ]
    runs = [
        list(run)
        for _, run in groupby(range(len(occupations)), occupations.__getitem__)
    ]
    start_times = [time_near_dst_gap(run[0] // 3) for run in runs] + [None]
    expected = [
        (
            1,
            n + 1,
            "",
            occupations[run[0]],
            "",
            start_times[n],
            start_times[n + 1],
            len(run),
        )
        for n, run in enumerate(runs)
    ]
    assert_rows(
        history.build_fact_history(
            make_edits_df(spark, *rng.sample(edits * 2, 2 * len(edits)))
        ),
        expected,
    )
