"""DuckDB reference SQL for the merge and its reports, joining each row to every matching profile."""

from biograft.queries.extraction_sql import PROFILES


def _is_empty(value: str) -> str:
    return f"(coalesce(trim({value}, ' '), '') = '')"


def _overwrite_expr(field: str) -> str:
    return f"if({_is_empty('c.' + field)} OR NOT {_is_empty('p.' + field)}, p.{field}, c.{field}) AS {field}"


def _conflict_flag(field: str) -> str:
    return f"(NOT {_is_empty('c.' + field)} AND NOT {_is_empty('p.' + field)} AND c.{field} <> p.{field})::INT"


MERGED_VALUES = f"""{_overwrite_expr("born")}, {_overwrite_expr("occupation")}, {_overwrite_expr("birthplace")},
    if({_is_empty("c.description")}, p.description, c.description) AS description"""


def enriched(people: str, profiles: str) -> str:
    """Build a query that merges ``profiles`` into ``people`` by name."""
    return f"""
        SELECT c.row_id, c.name, {MERGED_VALUES}, c.aka, c.died, c.nationality, c.known_for,
               {_conflict_flag("born")} + {_conflict_flag("occupation")} + {_conflict_flag("birthplace")} AS conflicts
        FROM {people} AS c LEFT JOIN {profiles} AS p ON c.name = p.name"""


ENRICHED_PEOPLE = enriched("people", f"({PROFILES})")

_PAIRED_VALUES = f"""(
    SELECT row_id, page_id, unnest(['born', 'occupation', 'birthplace', 'description']) AS field,
           unnest([c.born, c.occupation, c.birthplace, c.description]) AS curated_value,
           unnest([p.born, p.occupation, p.birthplace, p.description]) AS page_value
    FROM people AS c LEFT JOIN ({PROFILES}) AS p ON c.name = p.name)"""

REPORT = f"""
    WITH found AS ({PROFILES}), merged AS ({ENRICHED_PEOPLE})
    SELECT *, round(100 * profiles / nullif(curated_rows, 0), 2) AS match_pct
    FROM (SELECT (SELECT count(*) FROM people) AS curated_rows,
                 (SELECT count(*) FROM (SELECT DISTINCT name FROM people)) AS distinct_names,
                 (SELECT count(*) FROM found) AS profiles,
                 (SELECT count(*) FROM people WHERE name IN (SELECT name FROM found)) AS matched_rows,
                 (SELECT count(*) FROM merged) AS output_rows,
                 (SELECT coalesce(sum(conflicts), 0)::BIGINT FROM merged) AS fields_updated)"""

CONFLICTS = f"""
    SELECT *, lower(trim(curated_value, ' ')) = lower(trim(page_value, ' ')) AS cosmetic FROM {_PAIRED_VALUES}
    WHERE field <> 'description' AND NOT {_is_empty("curated_value")} AND NOT {_is_empty("page_value")}
      AND curated_value <> page_value"""

OUTCOMES = f"""
    SELECT field, CASE WHEN page_id IS NULL THEN 'unmatched'
                       WHEN {_is_empty("curated_value")} AND {_is_empty("page_value")} THEN 'both_empty'
                       WHEN {_is_empty("curated_value")} THEN 'filled' WHEN {_is_empty("page_value")} THEN 'page_empty'
                       WHEN curated_value = page_value THEN 'confirmed'
                       WHEN field = 'description' THEN 'kept' ELSE 'overwritten' END AS outcome,
           count(*) AS row_count
    FROM {_PAIRED_VALUES} GROUP BY ALL"""

NAME_FANOUT = f"""
    SELECT name, curated_rows, coalesce(pages, 0) AS profiles, coalesce(different, 0) AS distinct_profiles,
           curated_rows * coalesce(pages, 1) AS output_rows
    FROM (SELECT name, count(*) AS curated_rows FROM people WHERE name IS NOT NULL GROUP BY name)
    LEFT JOIN (SELECT name, count(*) AS pages, count(DISTINCT [description, born, occupation, birthplace]) AS different
               FROM ({PROFILES}) GROUP BY name) USING (name)
    WHERE curated_rows > 1 OR pages > 1"""

OCCUPATION_DECADE_COUNTS = rf"""
    SELECT coalesce(trade, 'ALL') AS occupation, coalesce(period, 'ALL') AS decade,
           count(DISTINCT row_id) AS people_count
    FROM (SELECT row_id, coalesce(nullif(lower(trim(occupation, ' ')), ''), 'unknown') AS trade,
                 coalesce(nullif(regexp_extract(born, '\d{{4}}'), '')[:3] || '0', 'unknown') AS period
          FROM ({ENRICHED_PEOPLE}))
    GROUP BY CUBE (trade, period) HAVING count(*) > 0"""
