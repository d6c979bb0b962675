"""Test every query form against brute-force, per-document scoring."""

import fnmatch
import math
import random
import re

import pytest

from biograft.functions import query_forms as forms
from biograft.queries import searching, searching_sql
from biograft.runtime.session import ROWS_PER_TASK
from biograft.search import ranking
from biograft.search.index import ScannedIndex
from biograft.search.postings import as_documents
from tests.brute_force import (
    BM25Corpus,
    edit_distance,
    min_phrase_spread,
    terms,
    top_hits,
    find_within_two_edits,
)
from tests.helpers import (
    NO_BROADCAST_CONF,
    assert_rows,
    evaluate_expression,
    make_people_df,
    get_physical_plan,
    make_queries_df,
    settings,
)

WORDS = ["ant", "art", "arts", "bat", "cat", "cart", "dog", "1901", "1950"]
FIELDS = ["x", "y", "z"]
JOIN_STRATEGIES = {
    "broadcast": {},
    "salted": NO_BROADCAST_CONF | {ROWS_PER_TASK.key: 1000},
}


def make_index(spark, documents):
    rows = [{"id": doc_id, **cells} for doc_id, cells in documents.items()]
    return ScannedIndex(
        as_documents(
            spark.createDataFrame(rows, "id bigint, x string, y string, z string"), "id"
        )
    )


def random_documents(rng, count, length_bound):
    def random_cell():
        return rng.choice(
            [
                None,
                " ",
                *[", ".join(rng.choices(WORDS, k=rng.randrange(length_bound)))] * 6,
            ]
        )

    return {
        doc_id: {field: random_cell() for field in FIELDS} for doc_id in range(count)
    }


def random_leaf(rng, corpus):
    """Return the text of a random leaf clause and its (doc, field) scorer, which returns None for no match."""
    word, other_word = rng.choices(WORDS, k=2)

    def make_bm25_scorer(phrases):
        return (
            lambda doc, field: sum(
                corpus.weight(doc, field, phrase) for phrase in phrases
            )
            or None
        )

    def make_constant_scorer(predicate):
        return lambda doc, field: (
            1.0 if any(map(predicate, corpus.cells.get((doc, field), []))) else None
        )

    return rng.choice(
        [
            *[(word.upper(), make_bm25_scorer([[word]]))] * 4,
            (f"{word}-{other_word}", make_bm25_scorer([[word], [other_word]])),
            (f'"{word} {other_word}"', make_bm25_scorer([[word, other_word]])),
            (
                f"{word}~1",
                make_bm25_scorer(
                    [[term] for term in WORDS if edit_distance(word, term) <= 1]
                ),
            ),
            (
                f"{word[0]}?t*",
                make_constant_scorer(
                    lambda term: fnmatch.fnmatch(term, f"{word[0]}?t*")
                ),
            ),
            (
                f"/.*{word[-1]}|{other_word}/",
                make_constant_scorer(
                    lambda term: term.endswith(word[-1]) or term == other_word
                ),
            ),
            (
                f"{{{word} TO {other_word}]",
                make_constant_scorer(lambda term: word < term <= other_word),
            ),
            (f"[{word} TO *]", make_constant_scorer(lambda term: word <= term)),
        ]
    )


def random_query(rng, corpus, depth, explicit_field=None):
    """Return the text of a random query and its (doc, default_field) scorer.

    The scorer returns (default-field score, explicit-field score), or None if the query does not match.
    """
    if depth == 0:
        text, leaf_scorer = random_leaf(rng, corpus)

        def score_leaf(doc, default_field):
            score = leaf_scorer(doc, explicit_field or default_field)
            return score and ((0, score) if explicit_field else (score, 0))

        return text, score_leaf
    clauses = []
    for _ in range(rng.randint(1, 3)):
        sign, field = rng.choice(["", "", "", "+", "+", "-"]), rng.choice(
            [None] * 8 + [*FIELDS, "unknown"]
        )
        boost, child_depth = rng.choice([1, 1, 2, 0.5]), rng.randrange(depth)
        text, scorer = random_query(rng, corpus, child_depth, field or explicit_field)
        clause_text = f"{sign}{field + ':' if field else ''}{f'({text})' if child_depth else text}^{boost}"
        clauses.append((clause_text, sign, boost, scorer))

    def score_group(doc, default_field):
        clause_scores = [
            (sign, boost, scorer(doc, default_field))
            for _, sign, boost, scorer in clauses
        ]
        matched_scores = [
            (boost * score[0], boost * score[1])
            for _, boost, score in clause_scores
            if score
        ]
        if not matched_scores or any(
            sign == ("-" if score else "+") for sign, _, score in clause_scores
        ):
            return None
        return tuple(map(sum, zip(*matched_scores)))

    return " ".join(clause[0] for clause in clauses), score_group


def test_bm25_matches_hand_computed_scores(spark):
    index = make_index(
        spark, {1: {"x": "ant ant bat"}, 2: {"x": "bat"}, 3: {"x": "?", "y": "Ant"}}
    )
    x_score = math.log(1 + 1.5 / 1.5) * 2 / (2 + 1.2 * (0.25 + 0.75 * 3 / 2))
    y_score = math.log(1 + 0.5 / 1.5) / (1 + 1.2)
    expected = [(0, 1, 1, round(x_score, 4), 2), (0, 2, 3, round(y_score, 4), 2)]
    for search in (ranking.search, ranking.search_terms):
        assert_rows(
            search(index, make_queries_df(spark, ["ANT", "cow", None]), count=True),
            expected,
        )


@pytest.mark.parametrize("count", [False, True])
@pytest.mark.parametrize("way", JOIN_STRATEGIES)
def test_term_search_matches_brute_force(spark, way, count):
    rng = random.Random(3)
    words = [f"w{number}" for number in range(300)]

    def random_text(length_bound):
        return " ".join(
            rng.choices(
                words, [1 / n for n in range(1, 301)], k=rng.randrange(length_bound)
            )
        )

    documents = {
        doc_id: {"x": random_text(30), "y": random_text(4)} for doc_id in range(300)
    }
    documents |= {doc_id: documents[0] for doc_id in range(300, 450)}
    texts = [random_text(length_bound) for length_bound in [3, 5, 40] * 25] + [
        "w0 w0",
        "w0 unknown",
        documents[0]["x"],
    ] * 2
    corpus, expected = BM25Corpus(documents), []
    for query_id, query in enumerate(texts):
        scores = corpus.scores(terms(query))
        expected += [
            (*hit, len(scores)) if count else hit
            for hit in top_hits(query_id, scores, 3)
        ]
    index = make_index(spark, documents)
    queries = make_queries_df(spark, texts)
    with settings(spark, JOIN_STRATEGIES[way]):
        assert_rows(ranking.search_terms(index, queries, 3, count), expected)


@pytest.mark.parametrize("way", JOIN_STRATEGIES)
def test_top_hit_is_found_without_window_ranking(spark, way):
    rng = random.Random(5)
    rows = [
        (doc_id, " ".join(rng.choices(WORDS, k=rng.randrange(4))))
        for doc_id in range(60)
    ]
    rows += [
        (None, "eel"),
        (70, "eel"),
        (71, "fox"),
        (71, "fox"),
        (72, "fox"),
        (73, None),
    ]
    index = ScannedIndex(
        as_documents(spark.createDataFrame(rows, "id bigint, x string"), "id")
    )
    queries = make_queries_df(
        spark, [*WORDS, "ant bat ant", "eel", "fox", "unknown", "", None]
    )
    with settings(spark, JOIN_STRATEGIES[way]):
        top_hit_df = ranking.search_terms(index, queries, 1, count=True)
        assert_rows(
            top_hit_df,
            ranking.search_terms(index, queries, 2, count=True)
            .where("rank = 1")
            .collect(),
        )
    assert not re.search("Window|shard", get_physical_plan(top_hit_df))


def test_supports_deeply_nested_groups(spark):
    index = make_index(
        spark, {1: {"x": "ant bat"}, 2: {"x": "ant"}, 3: {"x": "ant", "y": "bat"}}
    )
    nested_query = "+ant +(" * 20 + "bat" + ")" * 20
    assert_rows(
        ranking.search(index, make_queries_df(spark, [nested_query])).select("doc_id"),
        [(1,)],
    )


def test_closer_proximity_match_scores_higher(spark):
    texts = ["bat ant cat dog", "ant bat cat dog", "ant cat bat dog", "bat cat dog ant"]
    index = make_index(
        spark, {doc_id: {"x": text} for doc_id, text in enumerate(texts)}
    )
    hits = (
        ranking.search(index, make_queries_df(spark, ['"ant bat"~2', '"ant bat"']))
        .orderBy("query_id", "rank")
        .collect()
    )
    assert [hit.doc_id for hit in hits] == [1, 2, 0, 1]
    assert hits[0].score == hits[3].score


def test_pattern_search_avoids_catastrophic_backtracking(spark):
    index = make_index(spark, {1: {"x": "a" * 50_000}, 2: {"x": "𠀑b"}})
    hits = ranking.search(
        index,
        make_queries_df(
            spark, ["/((a+)+)+b/", "/(a|b)*/", "a*a*a*a*a*a*a*c", "𠀑?", "/(/"]
        ),
    )
    assert_rows(hits.select("query_id", "doc_id"), [(1, 1), (3, 2)])


@pytest.mark.parametrize(
    "form, accepted, refused",
    [
        (
            forms.is_plain,
            ["a", " é  1 ", "and or", "ANDY"],
            ["", " ", "a AND b", "a-b", "a\tb", "a\n"],
        ),
        (forms.is_signed, ["+a b", " -a "], ["a b", "+ a", "a-b", "+AND", "++a"]),
        (
            forms.is_fielded_or_boosted,
            ["known_for:a b", "a^0.5"],
            ["a", "f:", "a^", "f:AND", "+f:a"],
        ),
        (
            forms.is_boolean_group,
            ["a OR b", "((a OR b) AND NOT c) OR (d AND e)"],
            ["a", "(a OR b)", "a OR b AND c", "(a) OR b"],
        ),
        (forms.is_phrase, ['""', '"a (b"'], ['"a" "b"', '"', '"a"~1']),
        (forms.is_proximity, ['"a b"~12'], ['"a b"~', '"a b"']),
        (forms.is_fuzzy, ["a~", "a~0"], ["a~3", "a b~"]),
        (forms.is_wildcard, ["a*", "195?"], ["*a", "a", "a* b"]),
        (
            forms.is_regex,
            ["/(a|b)s?/", "/1[0-4]+/", "/.*é/"],
            ["/A/", "/a**/", "/(?a)/", "/a{2}/", "//"],
        ),
        (forms.is_range, ["f:[a TO *}", "{1 TO 2]"], ["[a to b]", "[a TO b] c"]),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_query_forms(spark, form, accepted, refused):
    assert evaluate_expression(spark, form, accepted + refused) == [True] * len(
        accepted
    ) + [False] * len(refused)


def test_detects_syntax_errors(spark):
    cases = {" ": "blank", '"a': "open_quote", "a)(": "brackets", "[a": "brackets"}
    cases |= {"(a AND)": "dangling", "f:": "dangling", "(*a)": "leading_wildcard"}
    cases |= {
        '"(a"': None,
        "/(/ a": None,
        "[a}": None,
        "NOT a": None,
        "()": None,
        "BAND": None,
    }
    assert evaluate_expression(spark, forms.syntax_problem, list(cases)) == list(
        cases.values()
    )


def find_saved_searches(tables, pattern):
    matches = (
        (row["query_id"], re.fullmatch(pattern, row["query_text"]))
        for row in tables.rows("saved_searches")
    )
    return [(query_id, match) for query_id, match in matches if match]


def test_saved_boolean_searches_match_brute_force(spark, tables):
    corpus = BM25Corpus.of_people(tables.rows("people"))

    def score_group(tokens, doc, field):
        """Consume one group from ``tokens`` and return its score, or 0 if it does not match."""
        scores = []
        is_conjunction = False
        all_satisfied = True
        negated = False
        for token in tokens:
            if token == ")":
                break
            if token in ("AND", "OR", "NOT"):
                is_conjunction = token != "OR"
                negated = token == "NOT"
                continue
            score = (
                score_group(tokens, doc, field)
                if token == "("
                else corpus.weight(doc, field, [token.lower()])
            )
            all_satisfied &= bool(score) != negated
            scores.append(score)
        return sum(scores) if all_satisfied or not is_conjunction else 0

    expected = []
    for query_id, match in find_saved_searches(
        tables, r"(?:\w[\w ]*|\(.*\)) (?:AND|OR) (?:[\w ]+|[\w ]*\(.*\))"
    ):
        scores = {}
        for doc, field in corpus.cells:
            if score := score_group(
                iter(re.findall(r"[()]|\w+", match[0])), doc, field
            ):
                scores[doc] = scores.get(doc, 0) + score
        expected += top_hits(query_id, scores)
    assert_rows(searching.search_boolean_groups(spark, tables.folder), expected)


def test_saved_fuzzy_searches_match_brute_force(spark, tables):
    corpus = BM25Corpus.of_people(tables.rows("people"))
    expected = []
    for query_id, match in find_saved_searches(tables, r"(\w+)~([012]?)"):
        candidates = find_within_two_edits(
            match[1].lower(), {term for _, term in corpus.df}
        )
        expected += top_hits(
            query_id,
            corpus.scores(
                [
                    term
                    for distance, term in candidates
                    if distance <= int(match[2] or 2)
                ]
            ),
        )
    assert_rows(searching.search_fuzzy(spark, tables.folder), expected)


def test_saved_proximity_searches_match_brute_force(spark, tables):
    cells = BM25Corpus.of_people(tables.rows("people")).cells
    expected = [
        (query_id, doc, field, spread)
        for query_id, match in find_saved_searches(tables, r'"([^"]*)"~(\d+)')
        for (doc, field), cell in cells.items()
        if (spread := min_phrase_spread(terms(match[1]), cell)) <= int(match[2])
    ]
    assert_rows(searching.search_proximity(spark, tables.folder), expected)


def test_mixed_batch_matches_sql_for_each_query_form(spark, tables):
    hits = (
        searching.search_full_grammar(spark, tables.folder)
        .select("query_id", "rank", "row_id", "score")
        .collect()
    )
    for statement in (
        searching_sql.TOP_PEOPLE,
        searching_sql.TOP_REQUIRED_EXCLUDED_HITS,
        searching_sql.TOP_FIELDED_HITS,
        searching_sql.TOP_PHRASE_HITS,
        searching_sql.TOP_WILDCARD_HITS,
        searching_sql.TOP_REGEX_HITS,
        searching_sql.TOP_RANGE_HITS,
    ):
        expected = sorted(row[:4] for row in tables.sql(statement))
        query_ids = {row[0] for row in expected}
        assert sorted(hit for hit in hits if hit.query_id in query_ids) == expected


def test_word_boundary_search_distinguishes_names_with_apostrophes(spark, tmp_path):
    people = make_people_df(
        spark,
        {"name": "O'Brien"},
        {"name": "O'Neill", "born": "3.14"},
        {"aka": "東京都"},
        {},
    )
    people.write.parquet(str(tmp_path / "people.parquet"))
    texts = ["o'brien", "3", "3.1?", '"京都"', '"都京"', ""]
    make_queries_df(spark, texts).write.parquet(
        str(tmp_path / "saved_searches.parquet")
    )
    hits = searching.search_word_boundaries(spark, str(tmp_path))
    assert_rows(hits.select("query_id", "row_id"), [(0, 1), (2, 2), (3, 3)])


def test_nested_word_boundary_search_is_scored_in_small_partitions(spark, tmp_path):
    make_people_df(spark, *[{"name": "Ann O'Brien"}] * 200).write.parquet(
        str(tmp_path / "people.parquet")
    )
    make_queries_df(spark, ["+ann +(O'Brien -O'Neill)"]).write.parquet(
        str(tmp_path / "saved_searches.parquet")
    )
    with settings(spark, {ROWS_PER_TASK.key: 400}):
        hits = searching.search_word_boundaries(spark, str(tmp_path))
    assert re.findall(
        r"Exchange hashpartitioning\(shard#\w+, (\d+)\)", get_physical_plan(hits)
    ) == ["8"]
    assert_rows(
        hits.select("rank", "row_id", "total_hits"),
        [(rank, rank, 200) for rank in range(1, 11)],
    )
