"""DuckDB SQL for the expected table contents after each storage job."""

from biograft.queries.extraction_sql import PAGES

PEOPLE_VALUE_COLUMNS = (
    "name, born, occupation, birthplace, description, aka, died, nationality, known_for"
)

LATEST_EDITS = """(
    SELECT * FROM page_edits
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY edited_at DESC, edit_id DESC) = 1)"""

EXPORTED_PEOPLE = (
    "SELECT row_id, "
    + ", ".join(f"nullif({c}, '') AS {c}" for c in PEOPLE_VALUE_COLUMNS.split(", "))
    + " FROM people"
)

EDITED_PAGES = f"""
    SELECT page_id, title, ns, page_text, edit_id AS last_edit_id FROM {LATEST_EDITS} WHERE kind <> 'delete'
    UNION ALL
    SELECT page_id, title, ns, page_text, NULL FROM {PAGES} ANTI JOIN page_edits USING (page_id)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY revision_id DESC NULLS LAST, title DESC NULLS LAST,
        ns DESC NULLS LAST, page_text DESC NULLS LAST) = 1"""

CHANGED_PEOPLE = f"""
    SELECT row_id, {PEOPLE_VALUE_COLUMNS}, change_id AS last_change_id FROM people_changes
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY changed_at DESC, change_id DESC) = 1 AND kind <> 'delete'
    UNION ALL
    SELECT row_id, {PEOPLE_VALUE_COLUMNS}, NULL FROM people ANTI JOIN people_changes USING (row_id)"""
