"""Tests for model quality on held-out labels, which must not leak into training."""

import math
from collections import Counter, defaultdict
from itertools import permutations
from statistics import mean

import pytest
from pyspark.sql import functions as F

from biograft.learning import (
    biographies,
    field_weights,
    occupations,
    page_matcher,
    themes,
)
from biograft.learning.common import is_held_out
from biograft.queries import learning
from biograft.search.index import ScannedIndex
from biograft.search.postings import as_documents
from biograft.sources.tables import read_pages, read_table
from tests.brute_force import BM25Corpus, is_plain_query, terms, top_hits
from tests.helpers import (
    assert_rows,
    make_biography,
    make_pages_df,
    make_people_df,
    make_queries_df,
)


def test_occupation_classifier_beats_majority_baseline_without_label_leakage(
    spark, tables
):
    labels = {
        row["row_id"]: (row["occupation"] or "").strip(" ").lower() or None
        for row in tables.rows("people")
    }
    train_labels = {
        row_id: label for row_id, label in labels.items() if label and row_id % 5
    }
    [(majority_label, _)] = Counter(train_labels.values()).most_common(1)
    rows = learning.predict_occupation(spark, tables.folder).collect()
    assert Counter((row.row_id, row.label) for row in rows) == Counter(
        labels.items() - train_labels.items()
    )
    assert all(
        row.predicted in train_labels.values() and 0 <= row.confidence <= 1
        for row in rows
    )
    assert (
        mean(
            (row.predicted == row.label) - (majority_label == row.label)
            for row in rows
            if row.label
        )
        >= 0.1
    )

    masked_label = F.when(is_held_out("row_id"), "hidden").otherwise(
        F.col("occupation")
    )
    masked_predictions = occupations.predict_occupations(
        read_table(spark, tables.folder, "people").withColumn(
            "occupation", masked_label
        )
    )
    assert_rows(
        masked_predictions.drop("label"),
        [(row.row_id, row.predicted, row.confidence) for row in rows],
    )


def test_occupation_predictions_are_null_without_training_rows(spark):
    people = make_people_df(
        spark, {"occupation": " "}, {"row_id": 5, "occupation": "Cook"}
    )
    assert_rows(
        occupations.predict_occupations(people),
        [(1, None, None, None), (5, "cook", None, None)],
    )


def test_biography_classifier_meets_balanced_accuracy_threshold(spark, tables):
    rows = learning.classify_biographies(spark, tables.folder).collect()
    assert all(row.label is None or row.page_id % 5 == 0 for row in rows)
    assert all(
        0 <= row.probability <= 1 and row.predicted == (row.probability >= 0.5)
        for row in rows
    )
    assert (
        mean(
            mean(row.predicted == label for row in rows if row.label == label)
            for label in (True, False)
        )
        >= 0.85
    )


def test_infobox_provides_label_but_is_excluded_from_features(spark):
    person_text = make_biography("A poet.", birth_date=1)
    town_text = make_biography("A town.", size=1)
    train_pages = [
        {"page_id": 5 * i + 1, "page_text": [person_text, town_text][i % 2]}
        for i in range(20)
    ]
    texts = [
        person_text,
        make_biography("A poet.", size=1),
        person_text.split("}}")[1],
        town_text,
    ]
    held_out_pages = [
        {"page_id": 5 * i, "page_text": text} for i, text in enumerate(texts)
    ]
    rows = sorted(
        biographies.classify_biographies(
            make_pages_df(spark, *train_pages, *held_out_pages)
        ).collect()
    )
    assert [(row.label, row.predicted) for row in rows] == [
        (True, True),
        (False, True),
        (None, True),
        (False, False),
    ]
    assert rows[0].probability == rows[1].probability == rows[2].probability


def test_page_matcher_meets_accuracy_threshold_without_label_leakage(spark, tables):
    rows = learning.learn_page_matcher(spark, tables.folder).collect()
    held_out_filter = "SEMI JOIN people USING (row_id) SEMI JOIN dump_pages USING (page_id) WHERE row_id % 5 = 0"
    assert sorted(row[:4] for row in rows) == tables.sql(
        f"FROM match_labels {held_out_filter} ORDER BY label_id"
    )
    assert mean(row.predicted == row.same_person for row in rows) >= 0.85

    labels, people = (
        read_table(spark, tables.folder, name) for name in ("match_labels", "people")
    )
    flipped_labels = labels.withColumn(
        "same_person", F.col("same_person") != is_held_out("row_id")
    )
    retrained_predictions = page_matcher.classify_labelled_pairs(
        flipped_labels, people, read_pages(spark, tables.folder)
    )
    probabilities = dict(
        retrained_predictions.select("label_id", "probability").collect()
    )
    assert probabilities == pytest.approx(
        {row.label_id: row.probability for row in rows}
    )


def test_learned_ranking_beats_equal_weights_on_pairwise_accuracy(spark, tables):
    corpus = BM25Corpus.of_people(tables.rows("people"))
    query_texts = {
        search["query_id"]: search["query_text"]
        for search in tables.rows("saved_searches")
    }
    rows_by_query = defaultdict(list)
    for row in sorted(
        learning.learn_ranking(spark, tables.folder).collect(),
        key=lambda row: (-row.score, row.row_id),
    ):
        rows_by_query[row.query_id].append(row)
        assert row.rank == len(rows_by_query[row.query_id]) and row.query_id % 5 == 0
    baseline_scores = {
        query_id: corpus.scores(terms(query_texts[query_id]))
        for query_id in rows_by_query
    }
    pairs = [
        (a, b)
        for rows in rows_by_query.values()
        for a, b in permutations(rows, 2)
        if a.gain > b.gain
    ]

    def compute_pairwise_accuracy(score_fn):
        return mean(
            (score_fn(a) > score_fn(b)) + (score_fn(a) == score_fn(b)) / 2
            for a, b in pairs
        )

    accuracy = compute_pairwise_accuracy(lambda row: row.score)
    assert accuracy >= 0.8 and accuracy > compute_pairwise_accuracy(
        lambda row: baseline_scores[row.query_id][row.row_id]
    )


def test_stored_weights_boost_most_predictive_field(spark, tmp_path):
    rows = [
        {"occupation": a, "description": b}
        for a, b in permutations(["cook", "poet", "spy"], 2)
    ]
    index = ScannedIndex(as_documents(make_people_df(spark, *rows), "row_id"))
    grades = [
        (0, doc_id, 3 * (row["occupation"] == "cook"))
        for doc_id, row in enumerate(rows, 1)
    ] + [(0, 99, 3)]
    judgments = spark.createDataFrame(
        grades, "query_id bigint, doc_id bigint, grade int"
    )
    field_weights.learn_field_weights(
        index, make_queries_df(spark, ["cook"]), judgments, str(tmp_path)
    )
    hits = field_weights.search_with_weights(
        index, make_queries_df(spark, ["spy", None]), str(tmp_path)
    )
    assert_rows(hits.select("rank", "doc_id"), [(1, 5), (2, 6), (3, 2), (4, 4)])


def test_learned_weights_improve_discounted_gain(spark, tables):
    corpus = BM25Corpus.of_people(tables.rows("people"))
    query_texts = {
        search["query_id"]: search["query_text"]
        for search in tables.rows("saved_searches")
    }
    baseline_scores = {
        query_id: corpus.scores(terms(text))
        for query_id, text in query_texts.items()
        if is_plain_query(text)
    }
    baseline_hits = [
        hit
        for query_id in baseline_scores
        for hit in top_hits(query_id, baseline_scores[query_id])
    ]
    learned_hits = learning.search_with_learned_weights(spark, tables.folder).collect()
    assert sorted(hit[:2] for hit in learned_hits) == sorted(
        hit[:2] for hit in baseline_hits
    )
    assert all(hit.row_id in baseline_scores[hit.query_id] for hit in learned_hits)
    grade_rows = tables.sql(
        "SELECT query_id, row_id, avg(grade) FROM search_judgments GROUP BY ALL"
    )
    grades = {(query_id, row_id): grade for query_id, row_id, grade in grade_rows}

    def compute_discounted_gain(hits):
        return sum(
            grades.get((query_id, row_id), 0) / rank
            for query_id, rank, row_id, _ in hits
        )

    assert compute_discounted_gain(learned_hits) > compute_discounted_gain(
        baseline_hits
    )


def l2_normalize(vector):
    norm = math.hypot(*vector.values())
    return {term: weight / norm for term, weight in vector.items()}


def compute_centroid_similarities(vectors, assignments):
    cluster_sums = defaultdict(Counter)
    for row_id, vector in vectors.items():
        cluster_sums[assignments[row_id]].update(vector)
    centroids = {
        cluster: l2_normalize(vector_sum)
        for cluster, vector_sum in cluster_sums.items()
    }
    return {
        row_id: sum(
            weight * centroids[assignments[row_id]][term]
            for term, weight in vector.items()
        )
        for row_id, vector in vectors.items()
    }


def test_theme_clusters_are_more_cohesive_than_single_cluster_baseline(spark, tables):
    texts = {
        row["row_id"]: " ".join(row[column] or "" for column in themes.THEME_COLUMNS)
        for row in tables.rows("people")
    }
    term_freqs = {
        row_id: Counter(terms(text)) for row_id, text in texts.items() if terms(text)
    }
    doc_freqs = Counter(term for counts in term_freqs.values() for term in counts)
    vectors = {
        row_id: l2_normalize(
            {
                term: tf * math.log(1 + len(term_freqs) / doc_freqs[term])
                for term, tf in counts.items()
            }
        )
        for row_id, counts in term_freqs.items()
    }
    rows = learning.cluster_people(spark, tables.folder).collect()
    assignments = {row.row_id: row.cluster for row in rows}
    assert set(assignments.values()) == set(range(8)) and len(rows) == len(vectors)
    assert {row.row_id: row.similarity for row in rows} == pytest.approx(
        compute_centroid_similarities(vectors, assignments)
    )
    assert mean(row.similarity for row in rows) >= 1.25 * mean(
        compute_centroid_similarities(vectors, defaultdict(int)).values()
    )
    bags_of_words = {
        row_id: frozenset(counts.items()) for row_id, counts in term_freqs.items()
    }
    assert len(
        {(bag, assignments[row_id]) for row_id, bag in bags_of_words.items()}
    ) == len(set(bags_of_words.values()))


def test_clustering_handles_fewer_distinct_vectors_than_clusters(spark):
    people = make_people_df(
        spark, {"occupation": "cook"}, {"known_for": "Cook cook"}, {"description": "?"}
    )
    assert_rows(themes.cluster_people(people), [(1, 0, 1.0), (2, 0, 1.0)])
