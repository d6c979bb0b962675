"""DuckDB reference SQL for tokenization, postings and term statistics."""

from biograft.queries.extraction_sql import PAGES
from biograft.queries.storage_sql import CHANGED_PEOPLE, PEOPLE_VALUE_COLUMNS


def terms(text: str) -> str:
    """Build a SQL expression that tokenizes ``text`` into a list of lowercase terms."""
    return rf"regexp_extract_all(lower({text}), '[\pL\pM\pN]+')"


def build_person_cells_sql(people: str, doc_id: str = "row_id") -> str:
    """Build a subquery that unpivots the nine string columns into ``doc_id``, ``field`` and ``text``."""
    field_names = ", ".join(f"'{name}'" for name in PEOPLE_VALUE_COLUMNS.split(", "))
    return f"(SELECT {doc_id} AS doc_id, unnest([{field_names}]) AS field, unnest([{PEOPLE_VALUE_COLUMNS}]) AS text FROM {people})"


def build_index_ctes(cells: str) -> str:
    """Build the ``tokens`` and ``postings`` CTEs; ``postings`` includes the BM25 scoring statistics."""
    return f"""
        cells AS (SELECT doc_id, field, {terms("text")} AS terms, len(terms) AS len FROM {cells} WHERE len > 0),
        tokens AS (
            SELECT doc_id, field, len, unnest(terms) AS term, (generate_subscripts(terms, 1) - 1)::INT AS position
            FROM cells),
        counted AS (
            SELECT doc_id, field, len::INT AS len, term, count(*)::INT AS tf,
                   list(position ORDER BY position) AS positions,
                   count(*) OVER (PARTITION BY field, term) AS df
            FROM tokens GROUP BY doc_id, field, len, term),
        postings AS (
            SELECT *, ln(1 + (n - df + 0.5) / (df + 0.5)) AS idf, 1.2 * (0.25 + 0.75 * len / avglen) AS damping,
                   idf * tf / (tf + damping) AS weight
            FROM counted
            JOIN (SELECT field, count(*) AS n, avg(len) AS avglen FROM cells GROUP BY field) USING (field))"""


PEOPLE_INDEX = build_index_ctes(build_person_cells_sql("people"))
ARTICLE_INDEX = build_index_ctes(
    f"""(
    SELECT page_id AS doc_id, 'text' AS field, page_text AS text FROM {PAGES}
    WHERE ns = '0' AND redirect_title IS NULL AND page_text IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY revision_id DESC NULLS LAST, page_text DESC) = 1)"""
)

TOKENS = (
    f"WITH {PEOPLE_INDEX} SELECT doc_id AS row_id, field, position, term FROM tokens"
)

TERM_DICTIONARY = f"""
    WITH {PEOPLE_INDEX} SELECT field, term, df, sum(tf)::BIGINT AS occurrences, idf FROM postings GROUP BY ALL"""

FIELD_OVERVIEW = f"""
    SELECT field, (SELECT count(*) FROM people) AS documents, count(*) AS stored_cells,
           count(*) FILTER (len(terms) > 0) AS cells_with_terms, sum(len(terms))::BIGINT AS total_terms,
           list_unique(flatten(list(terms)))::BIGINT AS distinct_terms, max(len(terms))::INT AS max_len,
           total_terms / nullif(cells_with_terms, 0) AS avg_len
    FROM (SELECT field, {terms("text")} AS terms FROM {build_person_cells_sql("people")} WHERE text <> '') GROUP BY field"""

COMPLETIONS = f"""
    WITH {PEOPLE_INDEX},
    held AS (SELECT term, count(DISTINCT doc_id) AS row_count FROM tokens WHERE field IN ('name', 'aka') GROUP BY term)
    SELECT prefix, (row_number() OVER (PARTITION BY prefix ORDER BY row_count DESC, term))::INT AS rank, term, row_count
    FROM (SELECT left(term, unnest(generate_series(1, length(term)))) AS prefix, * FROM held) QUALIFY rank <= 5"""

KEYWORDS = f"""
    WITH {ARTICLE_INDEX}
    SELECT page_id, (row_number() OVER (PARTITION BY page_id ORDER BY score DESC, term))::INT AS rank, term, score
    FROM (SELECT doc_id AS page_id, term, round(tf * idf, 4) AS score FROM postings) QUALIFY rank <= 5"""

ARTICLE_POSTINGS = f"WITH {ARTICLE_INDEX} SELECT term, doc_id AS page_id, tf, positions, len AS doc_len FROM postings"

UPDATED_POSTINGS = f"""
    WITH {build_index_ctes(build_person_cells_sql(f"({CHANGED_PEOPLE})"))} SELECT doc_id AS row_id, field, term, tf, df FROM postings"""

REINDEXED_CELLS = f"""
    SELECT doc_id AS row_id, field, text AS value, len({terms("text")})::INT AS terms
    FROM (FROM {build_person_cells_sql(f"({CHANGED_PEOPLE})")}
          UNION ALL SELECT row_id, 'row_id', row_id::VARCHAR FROM ({CHANGED_PEOPLE}))
    WHERE text <> ''"""
