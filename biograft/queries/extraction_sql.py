"""DuckDB reference SQL for the extraction queries, written independently of the Spark code to test it."""

_INFOBOX_PATTERN = r"'(?is)\{\{infobox\s+.*?\n\}\}'"
_TEMPLATE_PATTERN = r"'\{\{[^{}]*\}\}'"
_NUMERIC_DATE_PATTERN = r"'(\d{4})\D+(\d{1,2})\D+(\d{1,2})'"
_MONTH_PATTERN = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"
_PADDING = "' ' || chr(9)"

PAGES = """(
    SELECT page_id, title, ns, redirect._title AS redirect_title, revision.id AS revision_id,
           revision.timestamp AS revised_at, revision.text._value AS page_text
    FROM dump_pages)"""
HAS_INFOBOX_MARKER = (
    "(contains(page_text, '{{Infobox') OR contains(page_text, '{{infobox'))"
)
_IS_UNQUALIFIED_TITLE = (
    r"(title = trim(title, ' ') AND NOT regexp_matches(title, '\([^)]+\)$'))"
)
_IS_ARTICLE = f"ns = '0' AND {HAS_INFOBOX_MARKER} AND {_IS_UNQUALIFIED_TITLE}"


def _apply_replacements(text: str, *replacements: tuple[str, str]) -> str:
    for pattern, replacement in replacements:
        text = f"regexp_replace({text}, {pattern}, '{replacement}', 'g')"
    return text


def _date_from_parts(parts: str) -> str:
    year, month, day = (f"try_cast({parts}[{index}] AS INT)" for index in (1, 2, 3))
    return f"try(make_date(nullif({year}, 0), {month}, {day}))"


def _parse_numeric_date(value: str) -> str:
    return _date_from_parts(
        rf"regexp_split_to_array(regexp_extract({value}, {_NUMERIC_DATE_PATTERN}), '\D+')"
    )


def _extract_clean_value(key: str) -> str:
    value = rf"regexp_extract(infobox, '(?i){key}\s*=[ \t]*([^\n|]*)', 1)"
    cleaned = _apply_replacements(
        value, ("'<.*?>'", ""), (r"'\[\[([^\]]+)\]\]'", r"\1"), (_TEMPLATE_PATTERN, "")
    )
    return f"trim({cleaned}, ' ')"


_LEAD_TEXT = _apply_replacements(
    "page_text",
    (_INFOBOX_PATTERN, ""),
    ("'(?s)==[^=].*'", ""),
    (_TEMPLATE_PATTERN, ""),
    (r"'\[https?://[^\s\]]+\s*([^\]]*)\]'", r"\1"),
    (r"'\[\[([^\]|]+)\]\]|\[\[[^\]|]+\|([^\]]+)\]\]'", r"\1\2"),
    (r"'\[\d+\]'", ""),
    ("'<.*?>'", ""),
    (r"'[\s\v]+'", " "),
)


def build_extraction_sql(pages: str) -> str:
    """Build a subquery that extracts all fields from the ``page_text`` column of ``pages``."""
    return rf"""(
        SELECT *, trim({_LEAD_TEXT}, ' ') AS lead_text,
               regexp_extract(lead_text, '^[^.!?]*[.!?]') AS description,
               trim(regexp_extract(infobox, '(?i)birth[_ ]?date\s*=([^\n|]*)', 1), {_PADDING}) AS birth_raw,
               coalesce({_parse_numeric_date("birth_raw")}::VARCHAR, '') AS born,
               {_extract_clean_value("occupation")} AS occupation,
               {_extract_clean_value("birth_?place")} AS birthplace,
               lower(trim(regexp_extract(infobox[10:], '^[^|\n]*'), ' ')) AS infobox_type
        FROM (SELECT *, coalesce(regexp_extract(regexp_split_to_array(page_text, '==[^=]')[1], {_INFOBOX_PATTERN}), '')
                        AS infobox
              FROM {pages}))"""


def build_profiles_sql(pages: str) -> str:
    """Build a subquery that extracts profiles from ``pages``, including those not in the curated table."""
    return f"""(
        SELECT *, title AS name FROM {build_extraction_sql(pages)}
        WHERE {_IS_ARTICLE} AND infobox <> '' AND description || born || occupation || birthplace <> '')"""


EXTRACTED_PAGES = build_extraction_sql(PAGES)
_PAGES_WITH_INFOBOX = f"(SELECT * FROM {EXTRACTED_PAGES} WHERE infobox <> '')"

SELECTED_ARTICLES = f"SELECT page_id, title, page_text FROM {PAGES} WHERE {_IS_ARTICLE}"

MATCHED_TITLES = f"SELECT page_id, title FROM {PAGES} WHERE {_IS_ARTICLE} AND title IN (SELECT name FROM people)"

LATEST_PAGES = f"""
    SELECT ns, title, page_id, revision_id, revised_at, page_text, count(*) OVER (PARTITION BY ns, title) AS copies
    FROM {PAGES} WHERE ns IS NOT NULL AND title IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ns, title ORDER BY revised_at DESC NULLS LAST,
        revision_id DESC NULLS LAST, page_id DESC, page_text DESC NULLS LAST) = 1"""

INFOBOXES = f"SELECT page_id, title, infobox_type, infobox FROM {_PAGES_WITH_INFOBOX}"

DESCRIPTIONS = f"SELECT page_id, title, lead_text, description FROM {EXTRACTED_PAGES} WHERE page_text IS NOT NULL"

TEXTS_WITHOUT_TEMPLATES = f"""
    WITH RECURSIVE stripped AS (
        SELECT page_id, page_text AS clean_text, 0 AS passes FROM {PAGES} WHERE page_text IS NOT NULL
        UNION ALL
        SELECT page_id, regexp_replace(clean_text, {_TEMPLATE_PATTERN}, '', 'g'), passes + 1
        FROM stripped WHERE regexp_matches(clean_text, {_TEMPLATE_PATTERN}))
    SELECT * FROM stripped WHERE NOT regexp_matches(clean_text, {_TEMPLATE_PATTERN})"""

BIRTH_DATES = f"SELECT page_id, title, birth_raw, born FROM {_PAGES_WITH_INFOBOX}"

WRITTEN_BIRTH_DATES = rf"""
    WITH found AS (
        SELECT page_id, title, regexp_extract(infobox, '(?i)birth[_ ]?date\s*=(.*)', 1) AS line,
               regexp_extract(line, '(?i)\{{\{{ *birth date( and age)? *(\|.*?)\}}\}}', 2) AS arguments,
               list_filter(string_split(arguments[2:], '|'), lambda a: NOT contains(a, '=')) AS unnamed,
               regexp_extract(line, '(?:^|\D)(\d\d? {_MONTH_PATTERN} \d{{4}})(?:\D|$)', 1) AS day_first,
               regexp_extract(line, '({_MONTH_PATTERN} \d\d?, \d{{4}})(?:\D|$)', 1) AS month_first
        FROM {_PAGES_WITH_INFOBOX})
    SELECT page_id, title,
           CASE WHEN arguments <> '' THEN 'template' WHEN day_first <> '' THEN 'day_first'
                WHEN month_first <> '' THEN 'month_first'
                WHEN regexp_matches(line, {_NUMERIC_DATE_PATTERN}) THEN 'numeric' ELSE 'none' END AS form,
           CASE form WHEN 'template' THEN {_date_from_parts("unnamed")}
                WHEN 'day_first' THEN try_strptime(day_first, '%d %B %Y')::DATE
                WHEN 'month_first' THEN try_strptime(month_first, '%B %d, %Y')::DATE
                WHEN 'numeric' THEN {_parse_numeric_date("line")} END AS born
    FROM found"""

INFOBOX_FIELDS = (
    f"SELECT page_id, title, occupation, birthplace FROM {_PAGES_WITH_INFOBOX}"
)

_PARAMETER_CTES = rf"""
    boxes AS MATERIALIZED (SELECT row_number() OVER () AS box, page_id, infobox_type, infobox FROM {_PAGES_WITH_INFOBOX}),
    parameters AS (
        SELECT *, lower(trim(regexp_extract(line, '^ *\|([^=]*)=', 1), {_PADDING})) AS parameter,
               trim(regexp_extract(line, '=(.*)', 1), {_PADDING}) AS value
        FROM (SELECT box, page_id, infobox_type, unnest(string_split(infobox, chr(10))) AS line,
                     generate_subscripts(string_split(infobox, chr(10)), 1) AS line_no FROM boxes)
        WHERE parameter <> '')"""

PARAMETERS = f"""
    WITH {_PARAMETER_CTES}
    SELECT page_id, (row_number() OVER (PARTITION BY box ORDER BY line_no))::INT AS position, parameter, value
    FROM parameters"""

PARAMETER_USAGE = f"""
    WITH {_PARAMETER_CTES}
    SELECT infobox_type, parameter, count(DISTINCT box) AS infoboxes,
           count(DISTINCT box) FILTER (value <> '') AS filled,
           count(DISTINCT value) FILTER (value <> '') AS distinct_values, filled / any_value(of_type) AS fill_rate
    FROM parameters JOIN (SELECT infobox_type, count(*) AS of_type FROM boxes GROUP BY 1) USING (infobox_type)
    GROUP BY 1, 2"""

PROFILES = f"""
    SELECT page_id, name, description, born, occupation, birthplace
    FROM {build_profiles_sql(PAGES)} WHERE name IN (SELECT name FROM people)"""

FUNNEL = f"""
    WITH judged AS (
        SELECT list_position([ns IS NOT DISTINCT FROM '0', page_text IS NOT NULL, {HAS_INFOBOX_MARKER},
                   coalesce({_IS_UNQUALIFIED_TITLE}, false), coalesce(title IN (SELECT name FROM people), false),
                   infobox <> '', description || born || occupation || birthplace <> '', false], false) AS failed
        FROM {EXTRACTED_PAGES})
    SELECT step, stage, (SELECT count(*) FROM judged WHERE failed > step) AS kept,
           (SELECT count(*) FROM judged WHERE failed = step) AS lost
    FROM (VALUES (1, 'namespace'), (2, 'text'), (3, 'marker'), (4, 'title'), (5, 'curated'), (6, 'infobox'),
                 (7, 'values')) AS stages(step, stage)"""

_EDITS = """(
    SELECT DISTINCT edit_id, page_id, edited_at, if(kind = 'delete', NULL, page_text) AS page_text
    FROM page_edits)"""

FACT_HISTORY = f"""
    WITH marked AS (
        SELECT *, [born, occupation, birthplace] IS DISTINCT FROM lag([born, occupation, birthplace])
                  OVER (PARTITION BY page_id ORDER BY edited_at, edit_id) AS opens
        FROM {build_extraction_sql(_EDITS)}),
    numbered AS (
        SELECT *, (sum(opens::INT) OVER (PARTITION BY page_id ORDER BY edited_at, edit_id))::INT AS version FROM marked)
    SELECT page_id, version, born, occupation, birthplace, min(edited_at) AS valid_from,
           lead(min(edited_at)) OVER (PARTITION BY page_id ORDER BY version) AS valid_to, count(*) AS edits
    FROM numbered GROUP BY page_id, version, born, occupation, birthplace"""
