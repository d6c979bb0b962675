"""DuckDB reference SQL for the search request reports."""

from biograft.queries.indexing_sql import PEOPLE_INDEX, terms
from biograft.queries.searching_sql import IS_PLAIN, build_query_terms_sql

SYNTAX_PROBLEMS = r"""
    WITH texts AS (
        SELECT coalesce(query_text, '') AS query_text, count(DISTINCT request_id) AS requests
        FROM search_requests GROUP BY 1),
    cut AS (
        SELECT *, regexp_replace(regexp_replace(query_text, '"[^"]*"', 'x', 'g'), '/[^/]*/', 'x', 'g') AS bare,
               regexp_extract_all(bare, '[^ ()]+') AS pieces, regexp_replace(bare, '[^()]', '', 'g') AS parentheses
        FROM texts)
    SELECT query_text, requests,
           CASE WHEN trim(query_text, ' ') = '' THEN 'blank'
                WHEN len(regexp_extract_all(query_text, '"')) % 2 = 1 THEN 'open_quote'
                WHEN list_reduce(string_split(parentheses, ''), lambda rest, _: replace(rest, '()', ''),
                                 parentheses) <> ''
                  OR len(regexp_extract_all(bare, '[\[{]')) <> len(regexp_extract_all(bare, '[\]}]')) THEN 'brackets'
                WHEN pieces[1] IN ('AND', 'OR') OR pieces[-1] IN ('AND', 'OR', 'NOT')
                  OR right(pieces[-1], 1) IN ('+', '-', ':', '^') THEN 'dangling'
                WHEN left(pieces[1], 1) IN ('*', '?') THEN 'leading_wildcard' END AS problem
    FROM cut"""

FAILED_SEARCHES = f"""
    WITH {PEOPLE_INDEX}, asked AS (SELECT DISTINCT *, request_id AS query_id FROM search_requests WHERE {IS_PLAIN})
    SELECT array_to_string(list_sort(list_distinct({terms("query_text")})), ' ') AS terms, count(*) AS requests,
           count(DISTINCT visitor_id) AS visitors, min(requested_at) AS first_at, max(requested_at) AS last_at
    FROM asked ANTI JOIN (FROM {build_query_terms_sql("asked")} SEMI JOIN tokens USING (term)) USING (query_id) GROUP BY 1"""
