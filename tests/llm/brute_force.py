"""Brute-force reference implementations used to verify the LLM data operators."""

import hashlib
import re
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import tokenizers
import xxhash

from biograft.llm.tokenizer import get_tokenizer_path

LICENSE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text):
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@cache
def library(name):
    return tokenizers.Tokenizer.from_file(get_tokenizer_path(name))


def token_ids(name, texts):
    encodings = library(name).encode_batch_fast(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def find_connected_components(ids, adjacency):
    """Return the smallest ID in each node's connected component, given a boolean adjacency matrix."""
    labels = np.arange(len(ids))
    while (
        (
            min_labels := np.where(adjacency, labels, labels[:, None]).min(
                axis=1, initial=len(ids)
            )
        )
        < labels
    ).any():
        labels = np.minimum(labels, min_labels)
    ids_by_label = defaultdict(list)
    for label, node_id in zip(labels, ids):
        ids_by_label[label] += [] if node_id is None else [node_id]
    return [min(ids_by_label[label], default=None) for label in labels]


def compute_simhash(text):
    words = split_words(lowercase_ascii(text))
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        format(xxhash.xxh64_intdigest(shingle.encode(), 42), "064b")
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def build_hamming_adjacency(fingerprints, radius):
    values = np.array(fingerprints, np.uint64)
    return np.bitwise_count(values[:, None] ^ values) <= radius


def expected_simhash_rows(rows):
    ids = [doc_id for doc_id, _ in rows]
    fingerprints = [compute_simhash(text) for _, text in rows]
    return list(
        zip(
            ids,
            (f"{value:016x}" for value in fingerprints),
            find_connected_components(ids, build_hamming_adjacency(fingerprints, 2)),
        )
    )


def expected_embedding_rows(ids, vectors, threshold=0.9):
    unit_vectors = np.array(vectors, np.float32).astype(float)
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= threshold
    component_ids = find_connected_components(ids, adjacency)
    return [
        (vec_id, int(degree) - 1, component_id, vec_id == component_id)
        for vec_id, degree, component_id in zip(
            ids, adjacency.sum(axis=1), component_ids
        )
    ]


def deduplicate_substrings(rows, window=50):
    """Yield (doc_id, words, remaining words), removing n-grams that also occur in a document with a smaller ID."""
    tokenized_docs = [(doc_id, split_words(text)) for doc_id, text in rows]
    min_id_by_ngram = {}

    def get_ngrams(doc_id, words):
        count = 0 if doc_id is None else len(words) - window + 1
        return [" ".join(words[i : i + window]) for i in range(count)]

    for doc_id, words in tokenized_docs:
        for ngram in get_ngrams(doc_id, words):
            min_id_by_ngram[ngram] = min(min_id_by_ngram.get(ngram, doc_id), doc_id)
    for doc_id, words in tokenized_docs:
        starts = [
            i
            for i, ngram in enumerate(get_ngrams(doc_id, words))
            if min_id_by_ngram[ngram] < doc_id
        ]
        duplicate_positions = {
            pos for start in starts for pos in range(start, start + window)
        }
        yield doc_id, words, [
            word for pos, word in enumerate(words) if pos not in duplicate_positions
        ]


def compute_base_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    n_repeated_words = len(
        {
            pos
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for pos in range(i, i + 3)
        }
    )
    n_symbols, is_low_quality = len(re.findall(r"[#*$%&|<>]", text or "")), len(
        words
    ) < 50 or 2 * n_repeated_words > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        is_low_quality,
    )


def summarize_phrase_matches(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))
    matches = [
        (pos, label)
        for phrase, label in zip(
            map(str.split, LICENSE_PHRASES), LICENSE_PHRASES.values()
        )
        for pos, word in enumerate(words)
        if word == phrase[0] and words[pos : pos + len(phrase)] == phrase
    ]
    positions = [pos for pos, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(positions, default=None),
        max(positions, default=None),
        labels,
    )


def deduplicate_chat_prefixes(rows):
    """Return turns by conversation ID, dropping prefixes of other conversations. Exact duplicates keep the smallest ID."""
    conversations = defaultdict(list)
    for conv_id, _, role, text in sorted(rows):
        conversations[conv_id].append((role, text))
    return {
        conv_id: turns
        for conv_id, turns in conversations.items()
        if not any(
            other_turns[: len(turns)] == turns
            and (len(other_turns) > len(turns) or other_id < conv_id)
            for other_id, other_turns in conversations.items()
        )
    }


def resolve_overlapping_matches(matches):
    """Drop matches contained in another match, then those that overlap a remaining match of higher priority."""
    spans = {
        match: set(range(match.first_word, match.last_word + 1)) for match in matches
    }

    def subsumes(match, other):
        has_precedence = (match.priority, -match.rule) > (other.priority, -other.rule)
        return spans[match] > spans[other] or (
            spans[match] == spans[other] and has_precedence
        )

    outermost = [
        match
        for match in matches
        if not any(subsumes(other, match) for other in matches)
    ]
    return [
        match
        for match in outermost
        if all(
            other.priority <= match.priority
            for other in outermost
            if spans[other] & spans[match]
        )
    ]
