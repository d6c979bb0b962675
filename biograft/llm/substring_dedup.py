"""Substring deduplication: remove passages found in an earlier document, using difference-cover anchors.

A difference cover modulo a period is a set of residues whose differences produce every residue. For any
two copies of a passage, there is therefore an offset below the period at which both fall on a cover
position. It is thus enough to hash a short anchor at each cover position, 6 of every 31 words.

1. Shuffle the anchors to find those shared by at least two documents.
2. Extend each shared anchor in both directions to every full window that contains it. Compare the windows
   by 128-bit digest in a second shuffle, which avoids pairwise comparison of duplicates.
3. Merge windows that also occur in a document with a smaller id into spans, and remove them from the text.

Before both shuffles, duplicates are resolved within each batch. If many documents in a batch share a
passage, only one document's copy is compared across batches, so no passage becomes a hot key.
"""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_digest, xxh3_128_digest

from biograft.llm.batches import (
    with_arrow_columns,
    ddl_to_arrow_schema,
    limit_arrow_batch_size,
    build_record_batch,
    iter_slices,
)
from biograft.llm.documents import (
    WORD_PATTERN,
    document_key,
    with_document_key,
    text_bytes,
)
from biograft.runtime.joins import skew_aware_join

_ANCHORS_SCHEMA = "anchor long, holder long, position int, shared boolean"
_WINDOWS_SCHEMA = "high long, low long, doc_id long, text_hash long, start int, windows int, repeated boolean"
_REMOVAL_SCHEMA = "n_words long, n_removed long, removed array<struct<start int, stop int>>, kept_text binary"
_EXTENDED_BYTES = 2 * 1024 * 1024


@dataclass(frozen=True)
class DifferenceCover:
    """A set of ``residues`` whose pairwise differences cover every value modulo ``period``."""

    period: int = 31
    residues: tuple[int, ...] = (0, 1, 3, 8, 12, 18)

    def __post_init__(self) -> None:
        if (
            len({(a - b) % self.period for a in self.residues for b in self.residues})
            < self.period
        ):
            raise ValueError(
                f"{self.residues} is no difference cover modulo {self.period}"
            )

    def positions(self, stop: int) -> np.ndarray:
        """Return the cover positions in ``[0, stop)``, in ascending order."""
        candidates = np.add.outer(
            np.arange(0, stop, self.period),
            np.unique(np.mod(self.residues, self.period)),
        )
        return candidates[candidates < stop]


def annotate_duplicate_spans(
    documents: DataFrame, window: int = 50, cover: DifferenceCover = DifferenceCover()
) -> DataFrame:
    """Mark for removal every run of ``window`` words that also occurs in a document with a smaller ``doc_id``.

    Adds ``n_words``, ``n_removed``, the ``removed`` spans (zero-based word offsets, ``stop`` exclusive) and
    ``kept_text``, which preserves the original whitespace between the remaining words. Windows are matched
    on the input text, and repeats within a single document are kept.

    All rows are returned, and input columns are preserved unless an output column has the same name. A null text
    has no words and stays null. Rows with equal ids are not deduplicated against each other, and rows with a
    null id are excluded from matching.
    """
    added_columns = ddl_to_arrow_schema(_REMOVAL_SCHEMA).names
    annotated_document = F.col("document").dropFields(*added_columns)
    for name in added_columns:
        annotated_document = annotated_document.withField(name, F.col(name))
    return (
        _with_removal_columns(documents, window, cover)
        .select(annotated_document.alias("document"))
        .select("document.*")
    )


def remove_duplicate_spans(
    documents: DataFrame, window: int = 50, cover: DifferenceCover = DifferenceCover()
) -> DataFrame:
    """Replace ``text`` with the ``kept_text`` of ``annotate_duplicate_spans``, updating ``n_chars`` if present.

    Documents whose words are all removed are dropped. Documents with no words removed are unchanged.
    """
    has_removals = F.col("n_removed") > 0
    updated_document = F.col("document").withField("text", F.col("kept_text"))
    for field in documents.schema:
        if field.name == "n_chars":
            n_chars = F.when(
                has_removals, F.length("kept_text").cast(field.dataType)
            ).otherwise(F.col("document.n_chars"))
            updated_document = updated_document.withField("n_chars", n_chars)
    remaining_documents = _with_removal_columns(documents, window, cover).where(
        ~has_removals | (F.col("n_removed") < F.col("n_words"))
    )
    return remaining_documents.select(updated_document.alias("document")).select(
        "document.*"
    )


def _with_removal_columns(
    documents: DataFrame, window: int, cover: DifferenceCover
) -> DataFrame:
    """Return each input row as a ``document`` struct, along with the ``_REMOVAL_SCHEMA`` columns."""
    if window < cover.period:
        raise ValueError(
            f"A window must have at least the {cover.period} words of the cover's period"
        )
    keyed_texts = documents.where(F.isnotnull("doc_id")).select(
        document_key().alias("identity"), text_bytes().alias("data")
    )
    texts = keyed_texts.select(
        "identity.*", F.xxhash64("identity").alias("holder"), "data"
    )
    candidates = skew_aware_join(
        texts, _find_shared_anchors(texts, window, cover), "holder", rescan=True
    )
    documents_with_spans = skew_aware_join(
        with_document_key(documents),
        _find_duplicate_spans(candidates, window),
        "identity",
        "left",
        rescan=True,
    )

    def remove_spans(encoded_texts: pa.Array, spans: pa.Array) -> list[tuple]:
        return list(zip(*map(_cut, encoded_texts.to_pylist(), spans.to_pylist())))

    results = with_arrow_columns(
        documents_with_spans,
        remove_spans,
        [F.col("document.text").cast("binary"), "spans"],
        _REMOVAL_SCHEMA,
    )
    return results.withColumn("kept_text", F.col("kept_text").cast("string"))


def _find_shared_anchors(
    texts: DataFrame, window: int, cover: DifferenceCover
) -> DataFrame:
    """Return, per document (``holder``), the ``spans`` of start offsets of windows that contain a shared anchor."""
    anchor_words = window - cover.period + 1
    schema = ddl_to_arrow_schema(_ANCHORS_SCHEMA)

    def hash_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in map(_deduplicate_batch, batches):
            rows, positions, digests = _hash_ngrams(
                batch["data"],
                lambda _, stop: cover.positions(stop),
                anchor_words,
                xxh3_64_digest,
            )
            doc_keys = batch["holder"].to_numpy()[rows]
            min_keys, max_keys = _min_max_ids_by_digest(digests, doc_keys)
            # Duplicates within the batch are already resolved, so shuffle them by document to avoid a hot anchor key.
            shuffle_keys = np.where(doc_keys > min_keys, doc_keys, digests[:, 0])
            yield build_record_batch(
                [shuffle_keys, doc_keys, positions, min_keys < max_keys], schema
            )

    by_anchor = Window.partitionBy("anchor")
    in_multiple_documents = F.min("holder").over(by_anchor) < F.max("holder").over(
        by_anchor
    )
    anchors = limit_arrow_batch_size(texts.select("holder", "data")).mapInArrow(
        hash_anchors, _ANCHORS_SCHEMA
    )
    shared_anchors = anchors.withColumn(
        "shared", F.col("shared") | in_multiple_documents
    ).where("shared")
    span_columns = {
        "start": F.greatest(F.col("position") - cover.period + 1, F.lit(0)),
        "stop": F.col("position") + 1,
    }
    return _merge_spans(shared_anchors.withColumns(span_columns), "holder")


def _find_duplicate_spans(candidates: DataFrame, window: int) -> DataFrame:
    """Return, per ``identity``, the word ``spans`` covered by windows that also occur under a smaller ``doc_id``."""
    schema = ddl_to_arrow_schema(_WINDOWS_SCHEMA)

    def extend_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        deduplicated_batches = map(_deduplicate_batch, batches)
        for batch in (
            full_batch[row_slice]
            for full_batch in deduplicated_batches
            for row_slice in iter_slices(full_batch["data"], _EXTENDED_BYTES)
        ):
            yield from (
                build_record_batch(columns, schema)
                for columns in _extend_anchors(batch, window)
            )

    in_earlier_document = F.col("doc_id") > F.min("doc_id").over(
        Window.partitionBy("high", "low")
    )
    windows = limit_arrow_batch_size(candidates).mapInArrow(
        extend_anchors, _WINDOWS_SCHEMA
    )
    duplicate_windows = windows.withColumn(
        "repeated", F.col("repeated") | in_earlier_document
    ).where("repeated")
    span_columns = {
        "identity": F.struct("doc_id", "text_hash"),
        "stop": F.col("start") + F.col("windows") + window - 1,
    }
    return _merge_spans(duplicate_windows.withColumns(span_columns), "identity")


def _extend_anchors(batch: pa.RecordBatch, window: int) -> Iterator[list[np.ndarray]]:
    """Yield the ``_WINDOWS_SCHEMA`` columns for the windows around a batch's shared anchors.

    A window's occurrences with the smallest ``doc_id`` in the batch are keyed by digest for comparison across
    batches. The rest are known duplicates, so they are run-length encoded and keyed by document instead.
    """
    spans = batch["spans"].to_pylist()
    doc_ids = batch["doc_id"].to_numpy()
    text_hashes = batch["text_hash"].to_numpy()
    rows, starts, digests = _hash_ngrams(
        batch["data"],
        lambda row, stop: _expand_spans(spans[row], stop),
        window,
        xxh3_128_digest,
    )
    is_first = doc_ids[rows] == _min_max_ids_by_digest(digests, doc_ids[rows])[0]
    doc_keys = [doc_ids[rows[is_first]], text_hashes[rows[is_first]]]
    unit_lengths = np.ones(is_first.sum(), np.int32)
    yield [
        *digests[is_first].T,
        *doc_keys,
        starts[is_first],
        unit_lengths,
        np.full(len(unit_lengths), False),
    ]

    rows, starts, run_lengths = _find_consecutive_runs(
        rows[~is_first], starts[~is_first]
    )
    doc_keys = [doc_ids[rows], text_hashes[rows]]
    yield [*doc_keys, *doc_keys, starts, run_lengths, np.full(len(rows), True)]


def _merge_spans(ranges: DataFrame, key: str) -> DataFrame:
    """Merge the ``[start, stop)`` ranges of each ``key`` into sorted, disjoint ``spans``."""
    window_spec = Window.partitionBy(key).orderBy("start", "stop")
    previous_max_stop = F.max("stop").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_ranges = ranges.select(
        key, "start", "stop", (F.col("start") > previous_max_stop).alias("after_gap")
    )
    span_id = F.count_if("after_gap").over(
        window_spec.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    grouped_ranges = flagged_ranges.withColumn("span", span_id).groupBy(key, "span")
    spans = grouped_ranges.agg(
        F.struct(F.min("start").alias("start"), F.max("stop").alias("stop")).alias(
            "range"
        )
    )
    return spans.groupBy(key).agg(F.sort_array(F.collect_list("range")).alias("spans"))


def _hash_ngrams(
    texts: pa.Array,
    select_starts: Callable[[int, int], np.ndarray],
    ngram_size: int,
    hash_fn: Callable[[bytes], bytes],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start and digest of word n-grams. ``select_starts`` picks a row's starts below a limit."""
    starts_by_row, digests = [], []
    for row, text in enumerate(texts):
        normalized_text = b" ".join([b"", *text.as_py().split(), b""])
        space_offsets = np.flatnonzero(
            np.frombuffer(normalized_text, np.uint8) == ord(" ")
        )
        starts = select_starts(row, len(space_offsets) - ngram_size)
        ngram_slices = map(
            slice,
            space_offsets[starts].tolist(),
            space_offsets[starts + ngram_size].tolist(),
        )
        starts_by_row.append(starts.astype(np.int32))
        digests.append(
            b"".join(map(hash_fn, map(normalized_text.__getitem__, ngram_slices)))
        )
    rows = np.arange(len(starts_by_row), dtype=np.int32).repeat(
        list(map(len, starts_by_row))
    )
    return (
        rows,
        np.concatenate(starts_by_row),
        np.frombuffer(b"".join(digests), np.int64).reshape(-1, len(hash_fn(b"")) // 8),
    )


def _deduplicate_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    return batch.take(np.unique(batch["holder"].to_numpy(), return_index=True)[1])


def _min_max_ids_by_digest(
    digests: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each entry, the minimum and maximum id among entries with the same digest."""
    ids_by_digest = pd.Series(ids).groupby(list(digests.T), sort=False)
    return (
        ids_by_digest.transform("min").to_numpy(),
        ids_by_digest.transform("max").to_numpy(),
    )


def _expand_spans(spans: list[dict], stop: int) -> np.ndarray:
    return np.concatenate(
        [np.arange(span["start"], min(span["stop"], stop)) for span in spans]
    )


def _find_consecutive_runs(
    rows: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, first offset and length of each run of consecutive start offsets."""
    run_boundaries = np.flatnonzero(
        (np.diff(rows, prepend=-1) != 0) | (np.diff(starts, prepend=0) != 1)
    )
    return (
        rows[run_boundaries],
        starts[run_boundaries],
        np.diff(run_boundaries, append=len(rows)),
    )


def _cut(
    text: bytes | None, spans: list[dict] | None
) -> tuple[int, int, list[dict], bytes | None]:
    """Remove the words in ``spans`` and their trailing whitespace, returning the ``_REMOVAL_SCHEMA`` values."""
    if not spans:
        return len((text or b"").split()), 0, [], text
    word_offsets = [
        *(word.start() for word in re.finditer(WORD_PATTERN.encode(), text)),
        len(text),
    ]
    boundaries = [
        0,
        *(word_offsets[span[bound]] for span in spans for bound in ("start", "stop")),
        len(text),
    ]
    kept_text = b"".join(
        text[begin:end] for begin, end in zip(boundaries[::2], boundaries[1::2])
    )
    n_removed = sum(span["stop"] - span["start"] for span in spans)
    return (
        len(word_offsets) - 1,
        n_removed,
        spans,
        kept_text.rstrip() if boundaries[-2] == len(text) else kept_text,
    )
