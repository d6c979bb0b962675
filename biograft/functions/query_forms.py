"""Predicates for classifying search query strings by syntax."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from biograft.functions.text import WORD, WORD_CHARACTERS

_OPERAND = rf"(?!(?:AND|OR|NOT)(?![{WORD_CHARACTERS}])){WORD}"
_FIELD = rf"(?:[{WORD_CHARACTERS}_]++:)?"
_LOWER = r"[\p{Ll}0-9]"


def _is_full_match(text: Column | str, pattern: str) -> Column:
    return F.regexp_like(text, F.lit(rf"\A(?:{pattern})\z"))


def _is_list_of(text: Column | str, item_pattern: str) -> Column:
    return _is_full_match(text, rf" *+(?:{item_pattern}(?: ++|\z))++")


def is_plain(text: Column | str) -> Column:
    """Check for space-separated terms with no operators, e.g. ``film director``."""
    return _is_list_of(text, _OPERAND)


def is_signed(text: Column | str) -> Column:
    """Check for a term list with at least one required or excluded term, e.g. ``+actor -singer``."""
    return _is_list_of(text, rf"[+-]?{_OPERAND}") & ~is_plain(text)


def is_fielded_or_boosted(text: Column | str) -> Column:
    """Check for a term list with at least one field prefix or boost, e.g. ``occupation:actor singer^2``."""
    return _is_list_of(text, rf"{_FIELD}{_OPERAND}(?:\^\d+(?:\.\d+)?)?") & ~is_plain(
        text
    )


def is_boolean_group(text: Column | str) -> Column:
    """Check for a boolean query whose groups each use either ``OR``, or ``AND`` and ``AND NOT``.

    Nesting is flattened by replacing the innermost groups with a placeholder term, once per opening parenthesis.
    """
    group = rf" *+{_OPERAND}(?:(?: ++OR ++{_OPERAND})++|(?: ++AND ++(?:NOT ++)?{_OPERAND})++) *+"
    open_parens = F.regexp_extract_all(text, F.lit(r"\("), 0)
    flattened = F.aggregate(
        open_parens, text, lambda acc, _: F.regexp_replace(acc, rf"\({group}\)", " x ")
    )
    return _is_full_match(flattened, group)


def is_phrase(text: Column | str) -> Column:
    """Check for a single quoted phrase, e.g. ``"film director"``."""
    return _is_full_match(text, r'"[^"]*"')


def is_proximity(text: Column | str) -> Column:
    """Check for a single quoted phrase with a slop value, e.g. ``"actor singer"~3``."""
    return _is_full_match(text, r'"[^"]*"~\d+')


def is_fuzzy(text: Column | str) -> Column:
    """Check for a single fuzzy term with an optional maximum edit distance, e.g. ``actr~1``."""
    return _is_full_match(text, rf"{WORD}~[012]?")


def is_wildcard(text: Column | str) -> Column:
    """Check for a single term with non-leading wildcards, e.g. ``ch?mi*``."""
    return _is_full_match(text, rf"{WORD}[*?][{WORD_CHARACTERS}*?]*")


def is_regex(text: Column | str) -> Column:
    """Check for a single regex of letters, digits, classes, groups and simple quantifiers, e.g. ``/197[0-4]/``."""
    atom = rf"(?:{_LOWER}|[.)]|\[(?:{_LOWER}(?:-{_LOWER})?)++\])"
    return _is_full_match(text, rf"/(?:[(|]|{atom}[*+?]?)++/")


def is_range(text: Column | str) -> Column:
    """Check for a single term range, e.g. ``born:[1931 TO 1939}``."""
    bound = rf"(?:{WORD}|\*)"
    return _is_full_match(text, rf"{_FIELD}[\[{{]{bound} TO {bound}[\]}}]")


def syntax_problem(text: Column) -> Column:
    """Check a query string for common syntax errors and return the first error code, or null.

    In order of precedence: ``blank``, ``open_quote``, unbalanced ``brackets``, a
    ``dangling`` operator, and a ``leading_wildcard``.
    """

    def count_matches(column: Column, pattern: str) -> Column:
        return F.regexp_count(column, F.lit(pattern))

    def update_depth(depth: Column, parenthesis: Column) -> Column:
        return (
            F.when(depth < 0, depth)
            .when(parenthesis == "(", depth + 1)
            .otherwise(depth - 1)
        )

    masked = F.regexp_replace(F.regexp_replace(text, r'"[^"]*"', "x"), r"/[^/]*/", "x")
    final_depth = F.aggregate(
        F.regexp_extract_all(masked, F.lit(r"[()]"), 0), F.lit(0), update_depth
    )
    dangling_pattern = (
        r"\A[ ()]*+(?:AND|OR)(?![^ ()])|(?:(?<![^ ()])(?:AND|OR|NOT)|[-+:^])[ ()]*+\z"
    )
    return (
        F.when(F.trim(text) == "", "blank")
        .when(count_matches(text, '"') % 2 == 1, "open_quote")
        .when(
            (final_depth != 0)
            | (count_matches(masked, r"[\[{]") != count_matches(masked, r"[\]}]")),
            "brackets",
        )
        .when(masked.rlike(dangling_pattern), "dangling")
        .when(masked.rlike(r"\A[ ()]*+[*?]"), "leading_wildcard")
    )
