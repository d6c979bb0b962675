"""Parsers for free-form infobox dates. Invalid dates return null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTHS = "January February March April May June July August September October November December".split()

_MONTH = "|".join(MONTHS)
_NUMERIC = r"\d{4}\D++\d{1,2}\D++\d{1,2}"
_DAY_FIRST = rf"(?<!\d)(\d{{1,2}}) ({_MONTH}) (\d{{4}})(?!\d)"
_MONTH_FIRST = rf"({_MONTH}) (\d{{1,2}}), (\d{{4}})(?!\d)"


def _parse_valid_date(date_str: Column) -> Column:
    return F.regexp_extract(date_str, r"\A(?!0000)\d{4}-\d\d?-\d\d?\z", 0).try_cast(
        "date"
    )


def _date_from_parts(year: Column, month: Column, day: Column) -> Column:
    return _parse_valid_date(
        F.format_string(
            "%04d-%d-%d", *(part.try_cast("int") for part in (year, month, day))
        )
    )


def parse_numeric_date(value: Column | str) -> Column:
    """Parse the first numeric year-month-day date, allowing any non-digit separators."""
    return _parse_valid_date(
        F.regexp_replace(F.regexp_extract(value, _NUMERIC, 0), r"\D+", "-")
    )


def _parse_template_date(value: Column, pattern: str) -> Column:
    args = F.split(F.regexp_extract(value, pattern, 1), r"\|")
    positional_args = F.filter(args, lambda arg: ~arg.contains("="))
    return _date_from_parts(*(F.get(positional_args, index) for index in range(3)))


def _parse_named_month_date(
    value: Column, pattern: str, day_group: int, month_group: int
) -> Column:
    month = F.array_position(
        F.lit(MONTHS), F.regexp_extract(value, pattern, month_group)
    )
    return _date_from_parts(
        F.regexp_extract(value, pattern, 3),
        month,
        F.regexp_extract(value, pattern, day_group),
    )


def written_date(value: Column, event: str = "birth") -> Column:
    """Parse a free-form date into a struct of the detected format (``form``) and the ``date``.

    Formats are tried in order: ``template`` (the date template for ``event``), ``day_first``,
    ``month_first``, ``numeric``. The first matching format is used, even if its date is invalid.
    If no format matches, ``form`` is ``none``.
    """
    template = rf"(?i)\{{\{{ *{event} date(?: and age)? *\|([^\n]*?)\}}\}}"

    def build_result(form: str, date: Column) -> Column:
        return F.struct(F.lit(form).alias("form"), date.alias("date"))

    return (
        F.when(
            value.rlike(template),
            build_result("template", _parse_template_date(value, template)),
        )
        .when(
            value.rlike(_DAY_FIRST),
            build_result("day_first", _parse_named_month_date(value, _DAY_FIRST, 1, 2)),
        )
        .when(
            value.rlike(_MONTH_FIRST),
            build_result(
                "month_first", _parse_named_month_date(value, _MONTH_FIRST, 2, 1)
            ),
        )
        .when(value.rlike(_NUMERIC), build_result("numeric", parse_numeric_date(value)))
        .otherwise(build_result("none", F.lit(None).cast("date")))
    )


def extract_decade(value: Column | str) -> Column:
    """Extract the decade from the first four consecutive digits (``1879`` -> ``1870``), or null if absent."""
    return F.concat(F.regexp_substr(value, F.lit(r"\d{3}(?=\d)")), F.lit("0"))
