"""SimHash near-duplicate detection using meet-in-the-middle Hamming ball hashing.

Two fingerprints within a given Hamming radius share a variant within half that radius of both.
Each distinct fingerprint therefore emits every variant in its half-radius ball, and similar fingerprints
collide when shuffled by variant. Bucket size is bounded by the size of that ball (65 for a radius
of 2), regardless of how many duplicates a document has.
"""

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from biograft.llm.batches import with_arrow_columns
from biograft.llm.components import find_duplicate_clusters
from biograft.llm.documents import document_key, with_document_key, text_bytes
from biograft.runtime.joins import skew_aware_join, materialize_and_measure
from biograft.runtime.scratch import materialize

_BITS = 64
_SEED = 42


def with_fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add a SimHash ``fingerprint``: each bit is set if it is set in more than half of the XXH64 shingle hashes.

    Shingles are ``shingle_words`` consecutive words, ASCII-lowercased and joined by spaces; duplicates are
    counted. A shorter text forms a single shingle. Null texts and texts without words have fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> list[np.ndarray]:
        return [
            np.frombuffer(
                b"".join(
                    _compute_fingerprint(text, shingle_words)
                    for text in texts.to_pylist()
                ),
                "<i8",
            )
        ]

    return with_arrow_columns(
        documents, compute_fingerprints, [text_bytes()], "fingerprint long"
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[shift:] for shift in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, _BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).tobytes()


def link_similar_fingerprints(fingerprints: DataFrame, radius: int = 2) -> DataFrame:
    """Return edges (``fingerprint``, ``other``) connecting distinct fingerprints within Hamming distance ``radius``.

    Bucket members link only to the member nearest the bucket's variant. This preserves connectivity: two similar
    fingerprints share a variant within ``radius // 2`` bit flips of one of them, so the nearest member is within
    ``radius`` of both.
    """
    masks = [
        int(np.uint64(sum(1 << bit for bit in bits)).view(np.int64))
        for n_flips in range((radius + 1) // 2 + 1)
        for bits in combinations(range(_BITS), n_flips)
    ]
    mask_array = F.from_json(F.lit(str(masks)), "array<long>")
    variants = fingerprints.select(
        "fingerprint", F.explode(mask_array).alias("mask")
    ).select(F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("variant"), "mask")
    bucket_window = Window.partitionBy("variant").orderBy(F.bit_count("mask"), "mask")
    nearest_mask = F.first("mask").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    collisions = variants.withColumn("nearest", nearest_mask).where(
        F.col("mask") != F.col("nearest")
    )
    endpoints = [
        F.col("variant").bitwiseXOR(F.col(mask_col)) for mask_col in ("mask", "nearest")
    ]
    candidate_pairs = collisions.select(
        F.least(*endpoints).alias("fingerprint"), F.greatest(*endpoints).alias("other")
    ).distinct()
    return candidate_pairs.where(
        F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other"))) <= radius
    )


def near_duplicates(
    documents: DataFrame, radius: int = 2, shingle_words: int = 3
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints are linked if they differ in at most ``radius`` bits. Texts without words share fingerprint 0
    and are linked like any other. Duplicate rows are preserved. ``component_id`` is null only if every id
    in the component is null. Other columns are ignored, and no text is shuffled.
    """
    return _assign_clusters(documents, radius, shingle_words).select(
        "identity.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, radius: int = 2, shingle_words: int = 3
) -> DataFrame:
    """Keep exactly one row per ``near_duplicates`` cluster, with all its columns.

    The row with the smallest id is kept. Ties are broken by text hash, and null ids sort last.
    """
    is_representative = F.col("identity") == F.col("leader")
    key_counts = (
        _assign_clusters(documents, radius, shingle_words)
        .groupBy("identity", is_representative.alias("leads"))
        .count()
    )
    duplicate_keys = materialize_and_measure(
        key_counts.where(~F.col("leads") | (F.col("count") > 1)),
        repeated=F.count_if("leads"),
    )
    deduplicated = skew_aware_join(
        with_document_key(documents),
        duplicate_keys.select("identity"),
        "identity",
        "anti",
        rescan=True,
    )
    if duplicate_keys.totals["repeated"]:
        representative_keys = duplicate_keys.where(F.col("leads")).select("identity")
        representative_copies = skew_aware_join(
            with_document_key(documents),
            representative_keys,
            "identity",
            "semi",
            rescan=True,
        )
        deduplicated = deduplicated.unionByName(
            representative_copies.dropDuplicates(["identity"])
        )
    return deduplicated.select("document.*")


def _assign_clusters(
    documents: DataFrame, radius: int, shingle_words: int
) -> DataFrame:
    """Return each row's key (``identity``), ``fingerprint`` and cluster representative's key (``leader``)."""
    texts = documents.select(document_key().alias("identity"), "text")
    fingerprints = materialize(
        with_fingerprints(texts, shingle_words).select(
            "identity", F.col("fingerprint").alias("node")
        )
    )
    sort_key = F.struct(F.isnull("identity.doc_id").alias("unnamed"), "identity")
    nodes = materialize(
        fingerprints.groupBy("node").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("copies")
        )
    )
    edges = link_similar_fingerprints(
        nodes.select(F.col("node").alias("fingerprint")), radius
    )
    representatives = find_duplicate_clusters(nodes, edges).select("node", "leader")
    return skew_aware_join(fingerprints, representatives, "node", "left").select(
        "identity",
        F.col("node").alias("fingerprint"),
        F.coalesce("leader.identity", "identity").alias("leader"),
    )
