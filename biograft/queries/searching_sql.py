"""Search queries in DuckDB SQL. Each query type is implemented separately and scores every match."""

from biograft.queries.indexing_sql import (
    ARTICLE_INDEX,
    PEOPLE_INDEX,
    build_index_ctes,
    build_person_cells_sql,
    terms,
)
from biograft.queries.merging_sql import ENRICHED_PEOPLE
from biograft.queries.storage_sql import PEOPLE_VALUE_COLUMNS

_WORD_PATTERN = r"[\pL\pM\pN]+"
_QUERY_TOKENS = "regexp_extract_all(query_text, '[^ ]+')"
_TOP_HIT_COLUMNS = "query_id, rank, doc_id AS row_id, score"

IS_PLAIN = f"""(regexp_full_match(query_text, ' *{_WORD_PATTERN}( +{_WORD_PATTERN})* *')
    AND NOT list_has_any({_QUERY_TOKENS}, ['AND', 'OR', 'NOT']))"""
PLAIN_SEARCHES = f"(SELECT * FROM saved_searches WHERE {IS_PLAIN})"


def build_query_terms_sql(queries_sql: str) -> str:
    """Build a subquery of (``query_id``, ``term``) pairs, keeping duplicate terms."""
    return (
        f"(SELECT query_id, unnest({terms('query_text')}) AS term FROM {queries_sql})"
    )


def build_term_scores_sql(queries_sql: str) -> str:
    """Build SQL that sums the matching term weights for each query and document."""
    return f"""
        SELECT query_id, doc_id, sum(weight) AS score
        FROM {build_query_terms_sql(queries_sql)} JOIN postings USING (term) GROUP BY ALL"""


def build_top_hits_sql(scores_sql: str) -> str:
    """Build a subquery that selects the ten highest-scoring hits per query."""
    return f"""(
        SELECT *, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, doc_id))::INT AS rank,
               count(*) OVER (PARTITION BY query_id) AS total_hits
        FROM (SELECT query_id, doc_id, round(score::DOUBLE, 4) AS score FROM ({scores_sql})) QUALIFY rank <= 10)"""


def _display_value(column: str) -> str:
    return f"coalesce(nullif({column}, ''), 'N/A')"


def _rank_by_matched_fields(queries_sql: str, join_condition: str) -> str:
    scores_sql = f"""
        SELECT query_id, doc_id, count(DISTINCT field) AS score
        FROM ({queries_sql}) JOIN postings ON {join_condition} GROUP BY ALL"""
    return f"WITH {PEOPLE_INDEX} SELECT {_TOP_HIT_COLUMNS}, total_hits FROM {build_top_hits_sql(scores_sql)}"


def _build_matched_rows_sql(people_sql: str) -> str:
    row_terms_sql = f"""(SELECT row_id, unnest({terms(f"concat_ws(' ', {PEOPLE_VALUE_COLUMNS})")}) AS term FROM {people_sql})"""
    return f"""(SELECT query_id, row_id, count(DISTINCT term) AS held
        FROM {build_query_terms_sql(PLAIN_SEARCHES)} JOIN {row_terms_sql} USING (term) GROUP BY ALL)"""


_TOP_PLAIN_HITS = build_top_hits_sql(build_term_scores_sql(PLAIN_SEARCHES))
_RESULT_COLUMNS = f"""
    query_id, rank, row_id, score, {_display_value("name")} AS name, {_display_value("description")} AS description, total_hits"""

TOP_PEOPLE = f"WITH {PEOPLE_INDEX} SELECT {_RESULT_COLUMNS} FROM {_TOP_PLAIN_HITS} JOIN people ON row_id = doc_id"


def build_enriched_search_sql(enriched_sql: str) -> str:
    """The best rows of an enriched table for each plain saved search."""
    return f"""
        WITH merged AS MATERIALIZED (
            SELECT *, row_number() OVER (ORDER BY row_id, {_display_value("description")}) AS copy_id FROM ({enriched_sql})),
        {build_index_ctes(build_person_cells_sql("merged", "copy_id"))}
        SELECT {_RESULT_COLUMNS} FROM {_TOP_PLAIN_HITS} JOIN merged ON copy_id = doc_id"""


TOP_ENRICHED_PEOPLE = build_enriched_search_sql(ENRICHED_PEOPLE)

TOP_ARTICLES = f"WITH {ARTICLE_INDEX} SELECT query_id, rank, doc_id AS page_id, score FROM {_TOP_PLAIN_HITS}"

_PASSAGE_QUERIES = "(SELECT item_id AS query_id, text AS query_text FROM benchmark)"
TOP_PASSAGE_HITS = f"""
    WITH {build_index_ctes("(SELECT doc_id, 'text' AS field, text FROM documents)")}
    SELECT query_id AS item_id, rank, doc_id, score FROM {build_top_hits_sql(build_term_scores_sql(_PASSAGE_QUERIES))}"""

TOP_REQUIRED_EXCLUDED_HITS = f"""
    WITH {PEOPLE_INDEX},
    words AS (
        SELECT query_id, regexp_extract(piece, '^[+-]') AS sign, lower(ltrim(piece, '+-')) AS term,
               count(*) FILTER (piece LIKE '+%') OVER (PARTITION BY query_id) AS required
        FROM (SELECT query_id, unnest({_QUERY_TOKENS}) AS piece FROM saved_searches
              WHERE regexp_full_match(query_text, ' *([+-]?{_WORD_PATTERN}( +|$))+') AND regexp_matches(query_text, '[+-]')
                AND NOT regexp_matches(query_text, '(^|[ +-])(AND|OR|NOT)( |$)'))),
    true_cells AS (
        SELECT query_id, doc_id, sum(weight) AS score FROM words JOIN postings USING (term)
        GROUP BY query_id, doc_id, field, required
        HAVING count(*) FILTER (sign = '+') = required AND count(*) FILTER (sign = '-') = 0)
    SELECT {_TOP_HIT_COLUMNS} FROM {build_top_hits_sql("SELECT query_id, doc_id, sum(score) AS score FROM true_cells GROUP BY ALL")}"""

_FIELDED_TERM_PATTERN = rf"(?:([\pL\pM\pN_]+):)?({_WORD_PATTERN})(?:\^(\d+(?:\.\d+)?))?"
TOP_FIELDED_HITS = rf"""
    WITH {PEOPLE_INDEX},
    words AS (
        SELECT query_id, regexp_extract(unnest({_QUERY_TOKENS}), '^{_FIELDED_TERM_PATTERN}$', ['field', 'word', 'boost']) AS part
        FROM saved_searches
        WHERE regexp_full_match(query_text, ' *({_FIELDED_TERM_PATTERN}( +|$))+') AND regexp_matches(query_text, '[:^]')
          AND NOT regexp_matches(query_text, '(^|[ :])(AND|OR|NOT)([ ^]|$)')),
    scores AS (
        SELECT query_id, doc_id, sum(weight * coalesce(nullif(part.boost, '')::DOUBLE, 1)) AS score
        FROM words JOIN postings ON term = lower(part.word) AND part.field IN ('', field) GROUP BY ALL)
    SELECT {_TOP_HIT_COLUMNS} FROM {build_top_hits_sql("FROM scores")}"""

TOP_PHRASE_HITS = f"""
    WITH {PEOPLE_INDEX},
    phrases AS (
        SELECT query_id, {terms("query_text")} AS phrase
        FROM saved_searches WHERE regexp_full_match(query_text, '"[^"]*"')),
    starts AS (
        SELECT query_id, phrase, doc_id, field, count(*) AS n
        FROM phrases JOIN tokens ON term = phrase[1] JOIN cells USING (doc_id, field)
        WHERE terms[position + 1 : position + len(phrase)] = phrase GROUP BY ALL),
    scores AS (
        SELECT query_id, doc_id, sum(idf * s.n / (s.n + damping)) AS score
        FROM (SELECT *, unnest(phrase) AS term FROM starts) AS s JOIN postings USING (doc_id, field, term) GROUP BY ALL)
    SELECT {_TOP_HIT_COLUMNS} FROM {build_top_hits_sql("FROM scores")}"""

TOP_WILDCARD_HITS = _rank_by_matched_fields(
    rf"FROM saved_searches WHERE regexp_full_match(query_text, '{_WORD_PATTERN}[*?][\pL\pM\pN*?]*')",
    "term LIKE translate(lower(query_text), '*?', '%_')",
)

TOP_REGEX_HITS = _rank_by_matched_fields(
    r"""FROM saved_searches WHERE regexp_full_match(query_text, '/[-\p{Ll}0-9.\[\]()|*+?]+/')
        AND NOT regexp_matches(query_text, '[(*+?][*+?]')""",
    "try(regexp_full_match(term, query_text[2:-2]))",
)

_RANGE_PATTERN = rf"^(?:([\pL\pM\pN_]+):)?([\[{{])({_WORD_PATTERN}|\*) TO ({_WORD_PATTERN}|\*)([\]}}])$"
TOP_RANGE_HITS = _rank_by_matched_fields(
    f"""SELECT query_id, regexp_extract(query_text, '{_RANGE_PATTERN}', ['field', 'opens', 'low', 'high', 'closes']) AS r
        FROM saved_searches WHERE regexp_matches(query_text, '{_RANGE_PATTERN}')""",
    """r.field IN ('', field)
        AND (r.low = '*' OR term > lower(r.low) OR (r.opens = '[' AND term = lower(r.low)))
        AND (r.high = '*' OR term < lower(r.high) OR (r.closes = ']' AND term = lower(r.high)))""",
)

SCORE_EXPLANATIONS = f"""
    WITH {PEOPLE_INDEX}
    SELECT query_id, doc_id AS row_id, field, term, tf, df, len, sum(weight) AS contribution
    FROM {_TOP_PLAIN_HITS} JOIN {build_query_terms_sql(PLAIN_SEARCHES)} USING (query_id) JOIN postings USING (doc_id, term)
    GROUP BY ALL"""

MORE_LIKE_THIS_HITS = f"""
    WITH {PEOPLE_INDEX},
    seeds AS (SELECT query_id, doc_id AS seed_row_id FROM {_TOP_PLAIN_HITS} WHERE rank = 1),
    scores AS (
        SELECT query_id, other.doc_id, sum(other.weight) AS score
        FROM seeds JOIN postings AS own ON own.doc_id = seed_row_id JOIN postings AS other USING (field, term)
        WHERE field IN ('occupation', 'description', 'known_for') AND other.doc_id <> seed_row_id GROUP BY ALL)
    SELECT query_id, rank, seed_row_id, doc_id AS row_id, score
    FROM {build_top_hits_sql("FROM scores")} JOIN seeds USING (query_id)"""

HIT_COUNTS = f"""
    SELECT query_id, count(row_id) AS total_hits,
           count(*) FILTER (held = list_unique({terms("query_text")})) AS all_terms_hits
    FROM {PLAIN_SEARCHES} LEFT JOIN {_build_matched_rows_sql("people")} USING (query_id) GROUP BY query_id"""

FACETS = f"""
    SELECT query_id, facet,
           (row_number() OVER (PARTITION BY query_id, facet ORDER BY count(*) DESC, value))::INT AS rank,
           value, count(*) AS hits
    FROM (SELECT query_id, unnest(['occupation', 'nationality']) AS facet,
                 lower(trim(unnest([occupation, nationality]), ' ')) AS value
          FROM {_build_matched_rows_sql("people")} JOIN people USING (row_id))
    WHERE value <> '' GROUP BY query_id, facet, value QUALIFY rank <= 5"""

ENRICHMENT_GAIN = f"""
    SELECT query_id, count(was) AS hits_before, count(now) AS hits_after,
           count(now) FILTER (was IS NULL) AS gained, count(was) FILTER (now IS NULL) AS lost
    FROM {PLAIN_SEARCHES} LEFT JOIN (
        SELECT query_id, b.held AS was, a.held AS now
        FROM {_build_matched_rows_sql("people")} AS b FULL JOIN {_build_matched_rows_sql(f"({ENRICHED_PEOPLE})")} AS a USING (query_id, row_id)
    ) USING (query_id) GROUP BY query_id"""

RANKING_QUALITY = f"""
    WITH {PEOPLE_INDEX},
    gains AS (
        SELECT query_id, row_id AS doc_id, avg(grade) AS gain
        FROM search_judgments SEMI JOIN {PLAIN_SEARCHES} USING (query_id) SEMI JOIN people USING (row_id) GROUP BY ALL),
    placed AS (
        SELECT query_id, gain, row_number() OVER (PARTITION BY query_id ORDER BY gain DESC) AS ideal,
               row_number() OVER (PARTITION BY query_id ORDER BY round(coalesce(score, 0), 4) DESC, doc_id) AS rank
        FROM gains LEFT JOIN ({build_term_scores_sql(PLAIN_SEARCHES)}) USING (query_id, doc_id))
    SELECT query_id, count(*) AS judged,
           sum(gain / log2(rank + 1)) FILTER (rank <= 10)
               / nullif(sum(gain / log2(ideal + 1)) FILTER (ideal <= 10), 0) AS ndcg,
           coalesce(1 / min(rank) FILTER (gain >= 2), 0) AS reciprocal_rank
    FROM placed GROUP BY query_id"""
