"""Column expressions for parsing encyclopedia titles and page markup. All of them run inside the JVM."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Substrings used to detect an infobox, and patterns for the infobox keys to extract.
INFOBOX_MARKERS = ("{{Infobox", "{{infobox")
BIRTH_DATE_KEY = "birth[_ ]?date"
OCCUPATION_KEY = "occupation"
BIRTHPLACE_KEY = "birth_?place"
DEATH_DATE_KEY = "death[_ ]?date"

# Regex patterns for markup elements.
_INFOBOX_OPENING = r"\{\{(?i:infobox)\s"
_INFOBOX_BODY = r"\s*+(?:(?s:.*?)\n|(?<=\s\n))\}\}"
_FLAT_TEMPLATE = r"\{\{[^{}]*+\}\}"
_LINK_TARGET = r"\[\[([^\[\]|#]*+)[^\[\]]*+\]\]"
_CATEGORY = r"\[\[Category:([^\[\]|]++)(?:\|[^\[\]]*+)?\]\]"
_PARAMETER_LINE = r"\n *+\|[ \t]*+([^=\n]++=[^\n]*+)"


def _build_delimited_pattern(opening: str, closed: str, unclosed: str) -> str:
    """Build a regex that matches ``opening`` followed by ``closed``, falling back to ``unclosed``.

    The fallback captures ``opening`` and ``unclosed`` as the last two groups. Restoring them in the
    replacement skips all unclosed delimiters, so malformed pages take linear time. The lookahead
    comes first because Java retains lookbehind captures from failed match attempts.
    """
    return f"{opening}(?:{closed}|(?={unclosed})(?<=({opening}))({unclosed}))"


# Regex substitutions as (pattern, replacement) pairs.
_DROP_INFOBOXES = (
    _build_delimited_pattern(_INFOBOX_OPENING, _INFOBOX_BODY, "(?s:.*)"),
    "$1$2",
)
_DROP_SECTIONS = (r"(?s)==[^=].*", "")
_DROP_TEMPLATES = (_FLAT_TEMPLATE, "")
_UNWRAP_EXTERNAL_LINKS = (
    _build_delimited_pattern(
        r"\[http", r"s?://[^\s\]]++\s*+([^\]]*+)\]", r"s?://[^\]]*+\z"
    ),
    "$1$2$3",
)
_UNWRAP_LINKS = (
    _build_delimited_pattern(
        r"\[\[", r"(?:([^\]|]++)|[^\]|]++\|([^\]]++))\]\]", r"[^\]]*+(?!\]\])"
    ),
    "$1$2$3$4",
)
_DROP_CITATIONS = (r"\[\d++\]", "")
_DROP_TAGS = (_build_delimited_pattern("<", r"[^>\n]*+>", r"[^>\n]*+"), "$1$2")
_COLLAPSE_WHITESPACE = (r"\s+", " ")

# Additional substitutions for values parsed from a full infobox line.
_DROP_REF_TAGS = (r"(?i)<ref[^<>/]*+>[^<]*+</ref>", "")
_BREAKS_TO_COMMAS = (r"(?i),? ?<br */?> *+", ", ")
_DROP_LINK_LABELS = (r"(\[\[[^\[\]|]++)\|[^\[\]]*+", "$1")
_UNWRAP_LISTS = (
    r"(?i)\{\{ *+(?:hlist|ubl|unbulleted list|nowrap) *+\|([^{}]*+)\}\}",
    "$1",
)
_DROP_NEXT_PARAMETERS = (r"(?s)\|[^|=]*+=.*", "")
_PIPES_TO_COMMAS = (r" ?\| *+(?=[^|])", ", ")


def _apply_replacements(
    text: Column | str, replacements: Iterable[tuple[str, str]]
) -> Column:
    for pattern, replacement in replacements:
        text = F.regexp_replace(text, pattern, replacement)
    return text


def has_infobox_marker(text: Column | str) -> Column:
    """Check for an infobox marker (false for null). This cheap prefilter avoids regex matching on most pages."""
    has_upper, has_lower = (
        F.contains(text, F.lit(marker)) for marker in INFOBOX_MARKERS
    )
    return F.isnotnull(text) & (has_upper | has_lower)


def is_plain_title(title: Column | str) -> Column:
    """Check that the title has no surrounding spaces and no trailing qualifier such as ``(painter)``."""
    return ~F.regexp_like(title, F.lit(r"\A | \z|\([^)]++\)\z"))


def unqualified_name(title: Column | str) -> Column:
    """Extract ``Name`` from a title like ``Name (painter)``, or null if the title has no qualifier."""
    return F.get(F.regexp_extract_all(title, F.lit(r"(?s)\A(.*) \([^()]++\)\z")), 0)


def infobox(text: Column | str) -> Column:
    """Extract the first infobox that ends before the first heading, or null if there is none."""
    lead = _apply_replacements(text, [_DROP_SECTIONS])
    first_infobox_pattern = (
        rf"(?s)\A(?>.*?(?={_INFOBOX_OPENING}))({_INFOBOX_OPENING}{_INFOBOX_BODY})"
    )
    return F.get(F.regexp_extract_all(lead, F.lit(first_infobox_pattern)), 0)


def extract_infobox_type(infobox_text: Column | str) -> Column:
    """Extract the lowercased infobox type, e.g. ``person`` from ``{{Infobox Person``."""
    return F.lower(
        F.trim(F.regexp_extract(infobox_text, r"(?i)\{\{infobox([^|\n]*)", 1))
    )


def extract_infobox_line(infobox_text: Column | str, key: str) -> Column:
    """Extract the rest of the line after the first ``key =``, or ``''`` if the key is absent."""
    return F.regexp_extract(infobox_text, rf"(?i){key}\s*+=[ \t]*+([^\n]*)", 1)


def truncate_at_pipe(line: Column) -> Column:
    """Truncate an infobox line at its first ``|``, the value delimiter under the basic parsing rules."""
    return F.substring_index(line, "|", 1)


def plain_value(line: Column) -> Column:
    """Truncate an infobox line at its first ``|`` and strip tags, link brackets and non-nested templates."""
    return F.trim(
        _apply_replacements(
            truncate_at_pipe(line), [_DROP_TAGS, _UNWRAP_LINKS, _DROP_TEMPLATES]
        )
    )


def plain_list(line: Column) -> Column:
    """Convert a full infobox line to comma-separated plain text, keeping link targets and dropping footnotes."""
    replacements = [
        _DROP_REF_TAGS,
        _BREAKS_TO_COMMAS,
        _DROP_TAGS,
        _DROP_LINK_LABELS,
        _UNWRAP_LINKS,
        _UNWRAP_LISTS,
        _DROP_TEMPLATES,
        _DROP_NEXT_PARAMETERS,
        _PIPES_TO_COMMAS,
    ]
    return F.btrim(_apply_replacements(line, replacements), F.lit(" \t\r|"))


def extract_parameter_lines(infobox_text: Column | str) -> Column:
    """Extract ``key = value`` from each infobox line that starts with ``|`` and has a key."""
    return F.regexp_extract_all(infobox_text, F.lit(_PARAMETER_LINE))


def lead_text(text: Column | str) -> Column:
    """Extract the text before the first heading as a single line without markup."""
    replacements = [
        _DROP_INFOBOXES,
        _DROP_SECTIONS,
        _DROP_TEMPLATES,
        _UNWRAP_EXTERNAL_LINKS,
        _UNWRAP_LINKS,
        _DROP_CITATIONS,
        _DROP_TAGS,
        _COLLAPSE_WHITESPACE,
    ]
    return F.trim(_apply_replacements(text, replacements))


def extract_first_sentence(plain_text: Column | str) -> Column:
    """Extract the text up to and including the first ``.``, ``!`` or ``?``, or ``''`` if there is none."""
    return F.regexp_extract(plain_text, r"\A[^.!?]*+[.!?]", 0)


def link_targets(text: Column | str) -> Column:
    """Extract the distinct link target titles, without labels or section anchors."""
    raw_targets = F.regexp_extract_all(text, F.lit(_LINK_TARGET))
    return F.array_distinct(
        F.transform(
            raw_targets,
            lambda target: F.trim(F.replace(target, F.lit("_"), F.lit(" "))),
        )
    )


def categories(text: Column | str) -> Column:
    """Extract the distinct category names from page markup."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit(_CATEGORY)))


def without_templates(text: Column) -> Column:
    """Strip templates at any nesting depth, returning a struct with ``clean_text`` and the number of ``passes``.

    Each pass removes the innermost templates (at least four bytes), which bounds the iteration count.
    Passes run in blocks that double in size. Once a pass finds no template, the remaining blocks are skipped.
    """

    def build_state(clean_text: Column, passes: Column, converged: bool) -> Column:
        return F.struct(
            clean_text.alias("clean_text"),
            passes.alias("passes"),
            F.lit(converged).alias("settled"),
        )

    def run_pass(state: Column, _: Column) -> Column:
        next_state = build_state(
            _apply_replacements(state.clean_text, [_DROP_TEMPLATES]),
            state.passes + 1,
            False,
        )
        return (
            F.when(state.settled, state)
            .when(state.clean_text.rlike(_FLAT_TEMPLATE), next_state)
            .otherwise(build_state(state.clean_text, state.passes, True))
        )

    def run_block(state: Column, exponent: Column) -> Column:
        passes = F.array_repeat(F.lit(0), F.pow(2, exponent).cast("int"))
        return F.when(state.settled, state).otherwise(
            F.aggregate(passes, state, run_pass)
        )

    block_exponents = F.sequence(
        F.lit(0), F.floor(F.log2(F.octet_length(text) / 4 + 1))
    )
    return F.aggregate(block_exponents, build_state(text, F.lit(0), False), run_block)
