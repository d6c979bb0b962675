"""Pack tokenized documents into training sequences with balanced compute cost.

Attention does not cross document boundaries, so each piece's cost has a linear and a quadratic term in
its length, and sequences with the same token count can have very different runtimes. Pieces are therefore
assigned longest first, each to the lowest-cost sequence with enough remaining capacity.

This greedy algorithm is sequential, so it runs on pools with a bounded token count, built
within each partition. No shuffle of text or tokens is required.
"""

import heapq
import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biograft.llm.batches import (
    ddl_to_arrow_schema,
    limit_arrow_batch_size,
    build_record_batch,
    iter_slices,
)
from biograft.llm.documents import sanitized_text
from biograft.llm.tokenizer import Tokenizer, load_tokenizer

_TOKEN_ID_DTYPE = np.dtype("<u4")
_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, cost double, ids binary"
_SEQUENCES_PER_PARTITION = 2**32

_Document = tuple[int | None, np.ndarray]


@dataclass(frozen=True)
class AttentionCost:
    """Cost model for a piece. By default, attention over 12,288 tokens costs as much as all other layers combined."""

    linear: float = 1.0
    quadratic: float = 1 / 12_288

    def of(self, n_tokens: int) -> float:
        """Return the estimated cost of a piece with ``n_tokens`` tokens."""
        return self.linear * n_tokens + self.quadratic * n_tokens * n_tokens


class Piece(NamedTuple):
    """A document slice of ``length`` tokens beginning at ``start``, placed in a sequence at ``offset``."""

    document: int
    start: int
    length: int
    sequence: int
    offset: int


def pack_documents(
    documents_df: DataFrame,
    tokenizer_path: str,
    separator_id: int,
    capacity: int = 2048,
    cost_model: AttentionCost = AttentionCost(),
    pool_tokens: int = 2_000_000,
) -> DataFrame:
    """Tokenize and pack documents into sequences of at most ``capacity`` tokens, returning one row per piece.

    Each document is encoded as its token ids followed by ``separator_id`` (``doc_tokens`` in total), and every
    token belongs to exactly one piece. A piece has its ``start`` and ``length`` in the document, its ``sequence_id``
    and ``offset`` in the sequence, its ``cost``, and its ``ids`` as little-endian uint32 values. Pieces are contiguous
    within a sequence, and each pool of about ``pool_tokens`` tokens needs less than one sequence of padding.

    Null or empty text is encoded as just the separator. Each row is a separate document, even with a null
    or duplicate id; other columns are ignored. The result depends on partitioning but not on row order
    within a partition, so task retries produce the same sequences.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    tokenizer = load_tokenizer(tokenizer_path)
    schema = ddl_to_arrow_schema(_PIECES_SCHEMA)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base_sequence_id = TaskContext.get().partitionId() * _SEQUENCES_PER_PARTITION
        for pool in _iter_pools(
            _tokenize_batches(batches, tokenizer, separator_id), pool_tokens
        ):
            pieces, rows = (
                balance([len(ids) for _, ids in pool], capacity, cost_model),
                [],
            )
            for doc_idx, start, length, seq_idx, offset in pieces:
                doc_id, ids = pool[doc_idx]
                piece_bytes = ids[start : start + length].tobytes()
                rows.append(
                    (
                        doc_id,
                        start,
                        length,
                        len(ids),
                        base_sequence_id + seq_idx,
                        offset,
                        cost_model.of(length),
                        piece_bytes,
                    )
                )
            yield build_record_batch(list(zip(*rows)), schema)
            base_sequence_id += max(piece.sequence for piece in pieces) + 1

    texts_df = documents_df.select(
        F.col("doc_id").cast("long").alias("doc_id"), sanitized_text().alias("text")
    )
    sorted_df = texts_df.sortWithinPartitions(F.xxhash64("doc_id", "text"), "doc_id")
    return limit_arrow_batch_size(sorted_df).mapInArrow(pack_partition, _PIECES_SCHEMA)


def assemble_sequences(
    pieces_df: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Concatenate the pieces from ``pack_documents`` into one row per sequence.

    The output columns are ``sequence_id``, ``n_tokens``, ``cost``, the piece ``lengths`` and ``ids``.
    ``ids`` is padded to ``capacity`` unless the token count is a power of two, which can be batched without padding.
    """
    sequences_df = pieces_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sum("cost").alias("cost"),
        F.sort_array(F.collect_list(F.struct("offset", "length", "ids"))).alias(
            "pieces"
        ),
    )
    pad_length = (
        F.when(F.bit_count("n_tokens") == 1, 0)
        .otherwise(capacity - F.col("n_tokens"))
        .cast("int")
    )
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padding = F.unhex(
        F.repeat(F.lit(np.array(pad_id, _TOKEN_ID_DTYPE).tobytes().hex()), pad_length)
    )
    return sequences_df.withColumns(
        {"lengths": F.col("pieces.length"), "ids": F.concat(token_ids, padding)}
    ).drop("pieces")


def balance(
    doc_lengths: Sequence[int], capacity: int, cost_model: AttentionCost
) -> list[Piece]:
    """Assign documents to the minimum number of sequences, greedily balancing their cost.

    The longest pending piece goes to the lowest-cost sequence it fits in, with ties broken by lowest index.
    If it fits in none, it is split to fill the sequence with the most free space and the remainder is requeued.
    """
    n_sequences = math.ceil(sum(doc_lengths) / capacity)
    seq_lengths = [0] * n_sequences
    seq_costs = [0.0] * n_sequences
    pending = [(-length, doc_idx, 0) for doc_idx, length in enumerate(doc_lengths)]
    heapq.heapify(pending)
    eligible_seqs = []
    ineligible_seqs = [(0, seq_idx) for seq_idx in range(n_sequences)]
    pieces = []
    while pending:
        _, doc_idx, start = heapq.heappop(pending)
        remaining_tokens = doc_lengths[doc_idx] - start
        while ineligible_seqs and ineligible_seqs[0][0] + remaining_tokens <= capacity:
            _, seq_idx = heapq.heappop(ineligible_seqs)
            heapq.heappush(eligible_seqs, (seq_costs[seq_idx], seq_idx))
        _, seq_idx = heapq.heappop(eligible_seqs or ineligible_seqs)
        length = min(remaining_tokens, capacity - seq_lengths[seq_idx])
        pieces.append(Piece(doc_idx, start, length, seq_idx, seq_lengths[seq_idx]))
        seq_lengths[seq_idx] += length
        seq_costs[seq_idx] += cost_model.of(length)
        heapq.heappush(ineligible_seqs, (seq_lengths[seq_idx], seq_idx))
        if length < remaining_tokens:
            heapq.heappush(
                pending, (length - remaining_tokens, doc_idx, start + length)
            )
    return pieces


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch], tokenizer: Tokenizer, separator_id: int
) -> Iterator[_Document]:
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            encoded = tokenizer.encode(batch["text"][row_slice].to_pylist())
            end_offsets = encoded.offsets.to_numpy()[1:]
            ids = np.insert(
                encoded.values.to_numpy().astype(_TOKEN_ID_DTYPE),
                end_offsets,
                separator_id,
            )
            yield from zip(
                batch["doc_id"][row_slice].to_pylist(),
                np.split(ids, end_offsets + np.arange(1, len(end_offsets) + 1)),
            )


def _iter_pools(
    documents: Iterable[_Document], pool_tokens: int
) -> Iterator[list[_Document]]:
    pool, n_tokens = [], 0
    for document in documents:
        pool.append(document)
        n_tokens += len(document[1])
        if n_tokens >= pool_tokens:
            yield pool
            pool, n_tokens = [], 0
    if pool:
        yield pool
