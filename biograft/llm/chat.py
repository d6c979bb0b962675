"""Convert chat logs to training text, dropping conversations that are prefixes of longer ones.

Services often log a full snapshot of a conversation after every turn. A rolling hash over the turns identifies
each prefix of each conversation. A conversation whose full hash matches a proper prefix of another is such a
snapshot, and is removed with an anti-join before rendering.

Long conversations are processed in bounded parts, so none has to fit in a single task, regardless of turn
numbering. Parts exchange only one aggregate each, and text is shuffled before template markup is added.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from biograft.llm.arrays import let, prefix_scan
from biograft.runtime.joins import skew_aware_join
from biograft.runtime.scratch import evaluate_once, materialize

_CHUNK_KEY = ["conv_id", "stretch"]
_HASH_HALVES = ["high", "low"]
_PREFIX_KEY = ["n_turns", *_HASH_HALVES]


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: ``opening``, role, ``after_role``, text, then ``closing``. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>\n"
    trained_role: str = "assistant"

    def defused(self, content: Column) -> Column:
        """Escape template markers in ``content`` by inserting a space, so it cannot inject a fake turn."""
        for marker in filter(None, (self.opening.strip(), self.closing.strip())):
            content = F.replace(
                content, F.lit(marker), F.lit(f"{marker[0]} {marker[1:]}")
            )
        return content


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Deduplicate and render conversations from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns one row per zero-based ``part``; concatenating the parts in order gives the full conversation. A part
    covers a range of ``turns_per_part`` turn numbers, or a subset of that range if many rows share turn numbers.
    The output has the columns of ``deduplicate_conversations`` plus ``text`` and ``trained``: the zero-based,
    end-exclusive character spans that cover the trained role's text and closing markers.
    """
    chunked_df = _assign_chunks(turns_df, turns_per_part)
    parts_df = _hash_parts(chunked_df)
    deduped_df = parts_df.select(*_CHUNK_KEY, "part").join(
        _drop_duplicates_and_prefixes(parts_df), "conv_id"
    )
    retained_df = skew_aware_join(chunked_df, deduped_df, _CHUNK_KEY, rescan=True)
    grouped_df = retained_df.groupBy(deduped_df.columns).agg(
        F.collect_set(F.struct("turn", "role", "text")).alias("turns")
    )
    return _render_parts(grouped_df.drop("stretch"), template)


def deduplicate_conversations(
    turns_df: DataFrame, turns_per_part: int = 1024
) -> DataFrame:
    """Return ``conv_id``, ``n_turns`` and ``n_copies`` for each distinct conversation that is not a prefix of another.

    Conversations are compared by role and text in ``turn`` order, ignoring the turn numbers themselves. Among
    duplicates, the smallest id is kept. Null text is treated as empty, a null role as ``unknown``, and null turn
    numbers sort first. Duplicate rows count once; distinct rows with the same turn number all count and are
    ordered by hash. Rows with a null ``conv_id`` are dropped. Other columns are ignored.
    """
    return _drop_duplicates_and_prefixes(
        _hash_parts(_assign_chunks(turns_df, turns_per_part))
    )


def _assign_chunks(turns_df: DataFrame, turns_per_part: int) -> DataFrame:
    """Add ``stretch``, a chunk key that splits a conversation into parts and sorts in conversation order.

    Ranges with more than ``2 * turns_per_part`` rows are split further by turn number, then by digest range.
    """
    cleaned_df = turns_df.where(F.isnotnull("conv_id")).select(
        "conv_id",
        "turn",
        F.floor(F.greatest("turn", F.lit(0)) / turns_per_part).alias("range"),
        F.coalesce("role", F.lit("unknown")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    ranges_df = cleaned_df.groupBy("conv_id", "range").agg(
        F.ceil(F.count("*") / turns_per_part).alias("pieces")
    )
    joined_df = skew_aware_join(
        cleaned_df,
        ranges_df.where(F.col("pieces") > 2),
        ["conv_id", "range"],
        "left",
        rescan=True,
    )
    leading_bits = F.conv(
        F.substring(_hash_turn(F.col("role"), F.col("text")), 1, 8), 16, 10
    ).cast("long")
    bucket = F.struct(
        "turn", F.shiftright(leading_bits * F.col("pieces"), 32).alias("digests")
    )
    return joined_df.withColumn(
        "stretch",
        F.struct("range", F.when(F.isnotnull("pieces"), bucket).alias("piece")),
    )


def _hash_parts(turns_df: DataFrame) -> DataFrame:
    """Return one row per chunk with its ``part`` index, ``turns_before`` and per-turn terms for each hash half.

    Each term depends on the position of its turn. The hash of a prefix is the XOR of its terms.
    """
    turn = F.struct(
        "turn", F.unhex(_hash_turn(F.col("role"), F.col("text"))).alias("digest")
    )
    parts_df = materialize(
        turns_df.groupBy(_CHUNK_KEY).agg(
            F.sort_array(F.collect_set(turn)).digest.alias("digests")
        )
    )
    indexed_df = _with_preceding_totals(
        parts_df, F.sum, part=F.lit(1), turns_before=F.size("digests")
    )

    def build_hash_terms(half: str) -> Column:
        return F.transform(
            "digests",
            lambda digest, i: F.xxhash64(
                F.lit(half), F.col("turns_before") + i, digest
            ),
        )

    return indexed_df.withColumns(
        {half: build_hash_terms(half) for half in _HASH_HALVES}
    ).drop("digests")


def _drop_duplicates_and_prefixes(parts_df: DataFrame) -> DataFrame:
    part_hashes = {
        half: F.aggregate(half, F.lit(0).cast("long"), _xor) for half in _HASH_HALVES
    }
    conversations_df = parts_df.groupBy("conv_id").agg(
        F.sum(F.size("high")).alias("n_turns"),
        *(F.bit_xor(expr).alias(half) for half, expr in part_hashes.items()),
    )
    distinct_df = conversations_df.groupBy(_PREFIX_KEY).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies")
    )

    def hash_prefixes(half: str) -> Column:
        preceding_terms = F.concat(
            F.array(f"{half}_before"), F.slice(half, 1, F.size(half) - 1)
        )
        return let(preceding_terms, lambda terms: prefix_scan(terms, _xor)).alias(half)

    cumulative_df = _with_preceding_totals(
        parts_df,
        F.bit_xor,
        **{f"{half}_before": expr for half, expr in part_hashes.items()},
    )
    prefix_hashes = F.posexplode(F.arrays_zip(*map(hash_prefixes, _HASH_HALVES))).alias(
        "place", "hash"
    )
    prefixes_df = cumulative_df.select("turns_before", prefix_hashes).selectExpr(
        "turns_before + place AS n_turns", "hash.*"
    )
    proper_prefixes_df = prefixes_df.where(F.col("n_turns") > 0).distinct()
    return distinct_df.join(proper_prefixes_df, _PREFIX_KEY, "anti").select(
        "conv_id", "n_turns", "n_copies"
    )


def _with_preceding_totals(
    parts_df: DataFrame, agg_func: Callable[[str], Column], **totals: Column
) -> DataFrame:
    """Add ``agg_func`` of each of ``totals`` over the conversation's preceding parts, or 0 if there are none."""
    window = (
        Window.partitionBy("conv_id")
        .orderBy("stretch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals_df = parts_df.select(
        *_CHUNK_KEY, *(total.alias(name) for name, total in totals.items())
    )
    preceding_df = totals_df.withColumns(
        {name: agg_func(name).over(window) for name in totals}
    ).dropna(subset=list(totals))
    return skew_aware_join(
        parts_df, preceding_df, _CHUNK_KEY, "left", rescan=True
    ).fillna(0, list(totals))


def _render_parts(parts_df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Replace each part's unordered ``turns`` with its rendered ``text`` and ``trained`` spans."""

    def render_turn(turn: Column) -> Column:
        header = F.concat(
            F.lit(template.opening),
            template.defused(turn.role),
            F.lit(template.after_role),
        )
        body = F.concat(template.defused(turn.text), F.lit(template.closing))
        sort_key = F.struct(turn.turn, _hash_turn(turn.role, turn.text))
        return F.struct(
            sort_key.alias("order"),
            turn.role.alias("role"),
            header.alias("header"),
            body.alias("body"),
        )

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc.length + F.length(turn.header)
        stop = start + F.length(turn.body)
        extended_spans = F.array_append(
            acc.spans, F.struct(start.alias("start"), stop.alias("stop"))
        )
        spans = F.when(turn.role == template.trained_role, extended_spans).otherwise(
            acc.spans
        )
        return F.struct(stop.alias("length"), spans.alias("spans"))

    initial = F.struct(
        F.lit(0).alias("length"),
        F.array().cast("array<struct<start int, stop int>>").alias("spans"),
    )
    text = F.array_join(
        F.transform("marked", lambda turn: F.concat(turn.header, turn.body)), ""
    )
    trained_spans = F.aggregate("marked", initial, accumulate_spans).spans
    rendered_df = evaluate_once(
        parts_df, marked=F.sort_array(F.transform("turns", render_turn))
    )
    return rendered_df.withColumns({"text": text, "trained": trained_spans}).drop(
        "turns", "marked"
    )


def _hash_turn(role: Column, text: Column) -> Column:
    return F.md5(F.concat_ws(":", F.length(role), role, text))


def _xor(one: Column, other: Column) -> Column:
    return one.bitwiseXOR(other)
