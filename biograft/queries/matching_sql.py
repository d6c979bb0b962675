"""DuckDB reference SQL for name matching and page graphs. Uses brute force and recursion, so suits small data only."""

from biograft.queries.extraction_sql import (
    EXTRACTED_PAGES,
    PAGES,
    PROFILES,
    build_profiles_sql,
)
from biograft.queries.merging_sql import MERGED_VALUES

_MAIN_NAMESPACE_PAGES = f"(SELECT * FROM {PAGES} WHERE ns = '0' AND title IS NOT NULL)"
_TITLES = f"(SELECT DISTINCT title FROM {_MAIN_NAMESPACE_PAGES})"
_QUALIFIED_TITLES = rf"""(
    SELECT regexp_extract(title, '(?s)^(.*) \([^()]+\)$', 1) AS name, title
    FROM {_TITLES} WHERE regexp_matches(title, ' \([^()]+\)$'))"""

LINKS = rf"""
    SELECT page_id, title, trim(replace(regexp_extract(link, '^[^|#]*'), '_', ' '), ' ') AS target
    FROM (SELECT page_id, title, unnest(regexp_extract_all(page_text, '\[\[([^\[\]]*)\]\]', 1)) AS link
          FROM {PAGES} WHERE ns = '0')"""


def _normalize_name(text: str) -> str:
    """Normalize a name. Accent stripping equals dropping marks after NFD, except that Hangul stays composed."""
    return rf"trim(regexp_replace(lower(strip_accents({text})), '[^\pL\pN]+', ' ', 'g'), ' ')"


UNMATCHED_PEOPLE = f"""
    SELECT row_id, name,
           CASE WHEN coalesce(trim(name, ' '), '') = '' THEN 'no_name'
                WHEN name IN (SELECT title FROM {_MAIN_NAMESPACE_PAGES} WHERE redirect_title IS NOT NULL) THEN 'redirect'
                WHEN name IN (SELECT title FROM {_MAIN_NAMESPACE_PAGES}) THEN 'unusable_page'
                WHEN name IN (SELECT name FROM {_QUALIFIED_TITLES}) THEN 'qualified_only' ELSE 'no_page' END AS reason
    FROM people ANTI JOIN ({PROFILES}) USING (name)"""

NORMALIZED_NAME_MATCHES = f"""
    SELECT row_id, title, folded, name = title AS is_exact
    FROM (SELECT row_id, name, {_normalize_name("name")} AS folded FROM people)
    JOIN (SELECT title, {_normalize_name("title")} AS folded FROM {_TITLES}) USING (folded) WHERE folded <> ''"""

DISAMBIGUATED_MATCHES = f"""
    WITH candidates AS (
        SELECT * FROM {_QUALIFIED_TITLES} UNION SELECT name, name FROM {_QUALIFIED_TITLES} WHERE name IN {_TITLES}),
    births AS (SELECT DISTINCT title, born FROM {EXTRACTED_PAGES} WHERE ns = '0' AND born <> '')
    SELECT row_id, count(*)::INT AS candidates, count(b.title)::INT AS agreeing,
           if(count(b.title) = 1, min(b.title), NULL) AS title
    FROM people AS p JOIN candidates AS c USING (name)
    LEFT JOIN births AS b ON b.title = c.title AND b.born = trim(p.born, ' ') GROUP BY row_id"""

UNCURATED_PEOPLE = f"""
    SELECT m.title, count(DISTINCT l.page_id) AS linking_pages
    FROM (SELECT title FROM {build_profiles_sql(PAGES)} WHERE born <> '' OR birthplace <> ''
          EXCEPT SELECT name FROM people EXCEPT SELECT aka FROM people) AS m
    LEFT JOIN ({LINKS}) AS l ON l.target = m.title GROUP BY m.title"""

DUPLICATE_PEOPLE_GROUPS = r"""
    WITH RECURSIVE named AS (
        SELECT row_id, trim(born, ' ') AS birth, lower(trim(unnest([name, aka]), ' ')) AS called FROM people
        WHERE regexp_full_match(trim(born, ' '), '\d{4}-\d\d-\d\d')),
    linked AS (SELECT a.row_id, b.row_id AS other
               FROM named AS a JOIN named AS b USING (birth, called) WHERE called <> ''),
    reached AS (
        SELECT row_id, row_id AS origin FROM people
        UNION SELECT other, origin FROM reached JOIN linked USING (row_id) WHERE origin < other)
    SELECT row_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
    FROM reached GROUP BY row_id"""

RESOLVED_REDIRECTS = f"""
    WITH RECURSIVE pointers AS (
        SELECT title, min(redirect_title) AS target FROM {_MAIN_NAMESPACE_PAGES} WHERE redirect_title IS NOT NULL GROUP BY title),
    ends AS (
        SELECT title, target AS final_title, 1 AS hops FROM pointers WHERE target NOT IN (SELECT title FROM pointers)
        UNION ALL SELECT p.title, final_title, hops + 1 FROM pointers AS p JOIN ends AS e ON p.target = e.title)
    SELECT title, CASE WHEN hops IS NULL THEN 'loop' WHEN final_title IN {_TITLES} THEN 'resolved'
                       ELSE 'dangling' END AS status, final_title, hops
    FROM pointers LEFT JOIN ends USING (title)"""

ENRICHED_ALIASES = f"""
    SELECT c.row_id, c.name, final_title, hops, {MERGED_VALUES}
    FROM people AS c JOIN ({RESOLVED_REDIRECTS}) AS r ON r.title = c.name AND status = 'resolved'
    JOIN {build_profiles_sql(PAGES)} AS p ON p.name = final_title"""

CATEGORY_COVERAGE = rf"""
    WITH RECURSIVE filed AS (
        SELECT ns, title, unnest(regexp_extract_all(page_text, '\[\[Category:([^|\[\]]+)(\|[^\[\]]*)?\]\]', 1))
                          AS category
        FROM {PAGES} WHERE title IS NOT NULL),
    members AS (
        SELECT title, category, true AS direct FROM filed WHERE ns = '0'
        UNION SELECT m.title, f.category, false
        FROM members AS m JOIN filed AS f ON f.ns = '14' AND f.title = 'Category:' || m.category)
    SELECT category, count(DISTINCT title) FILTER (direct) AS direct_titles, count(DISTINCT title) AS all_titles,
           count(DISTINCT title) FILTER (title IN (SELECT name FROM people)) AS curated_titles
    FROM members GROUP BY category"""
