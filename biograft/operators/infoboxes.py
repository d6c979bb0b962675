"""Find infoboxes and extract their biographical facts and parameters."""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biograft.functions import dates, markup
from biograft.runtime.joins import skew_aware_join, materialize_and_measure
from biograft.runtime.scratch import evaluate_once

_PADDING = " \t"


class Fact(NamedTuple):
    """An infobox field: ``key`` is a regex for its name, and ``read`` parses the rest of the line."""

    key: str
    read: Callable[[Column], Column]


# Default facts for a merge. Values are truncated at the first pipe, and dates must start with the year.
BASIC_FACTS = {
    "born": Fact(
        markup.BIRTH_DATE_KEY,
        lambda line: dates.parse_numeric_date(markup.truncate_at_pipe(line)),
    ),
    "occupation": Fact(markup.OCCUPATION_KEY, markup.plain_value),
    "birthplace": Fact(markup.BIRTHPLACE_KEY, markup.plain_value),
}

# The same facts plus the death date, parsed from whole lines. Supports date templates, month names, piped links and lists.
WHOLE_LINE_FACTS = {
    "born": Fact(markup.BIRTH_DATE_KEY, lambda line: dates.written_date(line).date),
    "occupation": Fact(rf"\b{markup.OCCUPATION_KEY}s?", markup.plain_list),
    "birthplace": Fact("birth[_ ]?place", markup.plain_list),
    "died": Fact(
        markup.DEATH_DATE_KEY, lambda line: dates.written_date(line, "death").date
    ),
}


def with_infobox(pages: DataFrame) -> DataFrame:
    """Filter to pages with an infobox in the lead section, and add its text as ``infobox``."""
    return evaluate_once(pages, infobox=markup.infobox("page_text")).where(
        F.col("infobox").isNotNull()
    )


def raw_birth_date() -> Column:
    """Extract the unparsed birth date from the ``infobox`` column."""
    return F.btrim(
        markup.truncate_at_pipe(
            markup.extract_infobox_line("infobox", markup.BIRTH_DATE_KEY)
        ),
        F.lit(_PADDING),
    )


def extract_fact_values(facts: Mapping[str, Fact] = BASIC_FACTS) -> dict[str, Column]:
    """Extract each fact from the ``infobox`` column as a string (dates as yyyy-MM-dd), or ``''`` if missing."""
    return {
        name: F.coalesce(
            fact.read(markup.extract_infobox_line("infobox", fact.key)).cast("string"),
            F.lit(""),
        )
        for name, fact in facts.items()
    }


def with_facts(pages: DataFrame, facts: Mapping[str, Fact] = BASIC_FACTS) -> DataFrame:
    """Filter to pages with an infobox, and add a column for each fact."""
    return with_infobox(pages).withColumns(extract_fact_values(facts))


def with_written_birth_date(pages: DataFrame) -> DataFrame:
    """Filter to pages with an infobox, and add the parsed birth date (``born``) and its format (``form``).

    Unlike the ``with_facts`` default, this parses the whole line and supports date templates and month names.
    """
    lines = evaluate_once(
        with_infobox(pages),
        line=markup.extract_infobox_line("infobox", markup.BIRTH_DATE_KEY),
    )
    parsed = evaluate_once(lines, written=dates.written_date(F.col("line")))
    return parsed.select(
        *pages.columns, "written.form", F.col("written.date").alias("born")
    )


def _parameter_name(line: Column) -> Column:
    return F.lower(F.btrim(F.substring_index(line, "=", 1), F.lit(_PADDING)))


def _value(line: Column) -> Column:
    return F.btrim(F.substr(line, F.instr(line, "=") + 1), F.lit(_PADDING))


def extract_parameters(pages: DataFrame) -> DataFrame:
    """Return one row per ``| key = value`` line of each infobox, with its 1-based ``position``."""
    lines = with_infobox(pages).select(
        "page_id",
        F.posexplode(markup.extract_parameter_lines("infobox")).alias("at", "line"),
    )
    return lines.select(
        "page_id",
        (F.col("at") + 1).alias("position"),
        _parameter_name(F.col("line")).alias("parameter"),
        _value(F.col("line")).alias("value"),
    )


def summarize_parameter_usage(pages: DataFrame) -> DataFrame:
    """Compute usage counts, distinct value counts and fill rates per infobox type and parameter."""
    parsed = evaluate_once(
        with_infobox(pages),
        infobox_type=markup.extract_infobox_type("infobox"),
        lines=markup.extract_parameter_lines("infobox"),
    )
    parsed = evaluate_once(
        parsed,
        keys=F.transform("lines", _parameter_name),
        values=F.transform("lines", _value),
    )
    parsed = evaluate_once(
        parsed,
        filled_keys=F.zip_with(
            "keys", "values", lambda key, value: F.when(value != "", key)
        ),
    )

    def build_occurrence(key: Column, index: Column) -> Column:
        """Build a parameter struct, flagging first occurrences so that duplicate keys count once per infobox."""
        return F.struct(
            key.alias("parameter"),
            F.col("values")[index].alias("value"),
            (F.array_position("keys", key) == index + 1).alias("given"),
            (F.array_position("filled_keys", key) == index + 1).alias("filled"),
        )

    # Append a null sentinel row per infobox so that the same pass also counts the infoboxes of each type.
    occurrences = parsed.select(
        "infobox_type",
        F.inline(F.array_append(F.transform("keys", build_occurrence), F.lit(None))),
    )
    value_counts = occurrences.groupBy("infobox_type", "parameter", "value").agg(
        F.count_if(F.coalesce("given", F.lit(True))).alias("given"),
        F.count_if("filled").alias("filled"),
    )
    usage = materialize_and_measure(
        value_counts.groupBy("infobox_type", "parameter").agg(
            F.sum("given").alias("infoboxes"),
            F.sum("filled").alias("filled"),
            F.count_if(F.col("value") != "").alias("distinct_values"),
        )
    )
    type_totals = usage.where(F.isnull("parameter")).select(
        "infobox_type", F.col("infoboxes").alias("of_type")
    )
    return skew_aware_join(
        usage.rows.where(F.isnotnull("parameter")), type_totals, "infobox_type"
    ).select(
        *usage.rows.columns, (F.col("filled") / F.col("of_type")).alias("fill_rate")
    )
