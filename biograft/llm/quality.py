"""Document quality filtering based on divergence from per-language reference distributions.

Prose has a stable distribution of character classes and common words, unlike menus, symbol noise and
all-caps text. A reference profile for each language is fitted on the whole corpus, and each document is
compared with it by Jensen-Shannon distance. Basic length and repetition checks are applied first.
"""

import string
import sys
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_digest

from biograft.llm.batches import (
    with_arrow_columns,
    ddl_to_arrow_schema,
    limit_arrow_batch_size,
    build_record_batch,
)
from biograft.llm.documents import sanitized_text
from biograft.runtime.ordering import top_k_per_group
from biograft.runtime.scratch import materialize

CHARACTER_CLASSES = (
    "lower",
    "upper",
    "uncased",
    "digit",
    "space",
    "punctuation",
    "exclamation",
    "symbol",
)

_DIGIT = CHARACTER_CLASSES.index("digit")
_CLASS_OF_CATEGORY = {
    "Ll": "lower",
    "Lu": "upper",
    "L": "uncased",
    "M": "uncased",
    "N": "digit",
    "P": "punctuation",
}
_SYMBOLS = b"#*$%&|<>"
_WHITE_SPACE = string.whitespace.encode()
_NON_LETTERS = (string.punctuation + string.digits).encode()
_NON_LETTERS_TO_SPACES = bytes.maketrans(_NON_LETTERS, b" " * len(_NON_LETTERS))
_HASH_MULTIPLIER = 0x61C8864680B583EB

# Number of histogram bins used to approximate the median share of each character class.
_HISTOGRAM_BINS = 1000

# A duplicate group that exceeds this share of its language's documents would bias the profile.
_DOMINANT_SHARE = 0.02

_COUNTS_SCHEMA = "language string, word binary, share struct<class int, step int>, signature long, amount long"
_QUALITY_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
    "reference_language string, character_distance double, word_distance double, kept boolean"
)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds that a document must meet.

    Short texts deviate from their profile through sampling noise alone, so each maximum distance is relaxed by
    ``noise_allowance`` times the divergence expected for a sample of that many characters or words.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_character_distance: float = 0.16
    max_word_distance: float = 0.3
    noise_allowance: float = 2.0

    def fails_base(self, n_words: int, n_repeat_words: int) -> bool:
        """Return whether a text is too short or too repetitive for a meaningful histogram comparison."""
        return (
            n_words < self.min_words
            or 100 * n_repeat_words > self.max_repeat_percent * n_words
        )

    def excess(self, counts: np.ndarray, distance: float, max_distance: float) -> float:
        """Return the ratio of a histogram's divergence to the threshold for its sample size."""
        sampling_noise = (len(counts) - 1) / (8 * np.log(2) * max(counts.sum(), 1))
        return distance**2 / (max_distance**2 + self.noise_allowance * sampling_noise)


@dataclass(frozen=True)
class LanguageProfile:
    """A language's ``class_shares``, most frequent ``words``, and ``word_shares`` with a last bin for all other words."""

    class_shares: np.ndarray
    words: tuple[bytes, ...]
    word_shares: np.ndarray


class _ProfileComparison(NamedTuple):
    excess: float
    language: str | None
    character_distance: float | None
    word_distance: float | None


def jensen_shannon_distance(counts: np.ndarray, shares: np.ndarray) -> float:
    """Return a histogram's distance to ``shares``, from 0 (same proportions) to 1 (empty or no overlap)."""
    if not counts.any():
        return 1.0
    distributions = np.stack([counts / counts.sum(), shares])
    ratios = np.divide(
        distributions,
        distributions.mean(axis=0),
        out=np.ones_like(distributions),
        where=distributions > 0,
    )
    return float(np.sqrt(max((distributions * np.log2(ratios)).sum() / 2, 0.0)))


def fit_language_profiles(
    documents: DataFrame,
    rules: QualityRules = QualityRules(),
    words: int = 24,
    min_documents: int = 10,
    max_languages: int = 1000,
) -> dict[str, LanguageProfile]:
    """Fit a profile for each ``lang`` value from all of its documents that pass the basic checks.

    Class shares are medians across documents, so they are robust to a minority of low-quality texts. If duplicates
    or near-duplicates of one text dominate a language, the profiles are refitted without them. A null language is
    treated as ``""``. A language needs at least ``min_documents``, and only the ``max_languages`` largest get a
    profile, which bounds the result size. See ``evaluate_quality`` for how the others are handled.
    """

    def summarize_top_languages(totals: DataFrame) -> DataFrame:
        language_stats = totals.groupBy("language").agg(
            F.sum(F.when(F.isnotnull("signature"), F.col("amount"))).alias("documents"),
            F.sum(F.when(F.isnotnull("word"), F.col("amount")).otherwise(0)).alias(
                "terms"
            ),
            F.collect_list(
                F.when(F.isnotnull("share"), F.struct("share.*", "amount"))
            ).alias("steps"),
        )
        medians = language_stats.where(F.col("documents") >= min_documents).withColumn(
            "steps", _median_bins()
        )
        return materialize(
            medians.orderBy(F.desc("documents"), "language").limit(max_languages)
        )

    language_stats = summarize_top_languages(
        totals := _aggregate_language_counts(documents, rules, set())
    )
    duplicate_groups = totals.where(
        F.isnotnull("signature") & (F.col("amount") > min_documents)
    )
    dominant_groups = duplicate_groups.join(
        F.broadcast(language_stats), "language"
    ).where(f"amount > {_DOMINANT_SHARE} * documents")
    if excluded_signatures := set(
        map(tuple, dominant_groups.select("language", "signature").collect())
    ):
        language_stats = summarize_top_languages(
            totals := _aggregate_language_counts(documents, rules, excluded_signatures)
        )

    top_words = top_k_per_group(
        totals.where(F.isnotnull("word")),
        ["language"],
        [F.desc("amount"), "word"],
        words,
    )
    words_by_language = top_words.groupBy("language").agg(
        F.collect_list(F.struct("word", "amount")).alias("words")
    )
    profile_rows = language_stats.join(words_by_language, "language", "left").collect()
    return {
        row.language: _build_profile(
            row.steps, dict(sorted(row.words or [])), row.terms
        )
        for row in sorted(profile_rows)
    }


def _aggregate_language_counts(
    documents: DataFrame, rules: QualityRules, excluded_signatures: set[tuple[str, int]]
) -> DataFrame:
    """Count each language's occurrences per ``word``, and its documents per class ``share`` and ``signature``."""
    schema = ddl_to_arrow_schema(_COUNTS_SCHEMA)
    class_lookup = _build_class_lookup()

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counters = defaultdict(Counter)
            for language, text in zip(
                batch["language"].to_pylist(), map(pa.StringScalar.as_py, batch["text"])
            ):
                trigram_hashes = _hash_trigrams(words := text.encode().split())
                base_failed = rules.fails_base(
                    len(words), _count_repeated_words(trigram_hashes)
                )
                signature = _compute_minhash_signature(trigram_hashes)
                if (
                    base_failed
                    or not words
                    or (language, signature) in excluded_signatures
                ):
                    continue
                class_counts = _count_character_classes(text, class_lookup)
                counters[language, "share"].update(
                    enumerate(
                        (class_counts * _HISTOGRAM_BINS // class_counts.sum()).tolist()
                    )
                )
                counters[language, "word"].update(_extract_terms(text))
                counters[language, "signature"][signature] += 1
            for (language, feature), counts in counters.items():
                columns = {
                    "language": [language] * len(counts),
                    feature: list(counts),
                    "amount": list(counts.values()),
                }
                yield build_record_batch(
                    [columns.get(name, pa.nulls(len(counts))) for name in schema.names],
                    schema,
                )

    texts = documents.select(
        _language_column(documents), sanitized_text().alias("text")
    )
    partial_counts = limit_arrow_batch_size(texts).mapInArrow(
        count_features, _COUNTS_SCHEMA
    )
    return materialize(
        partial_counts.groupBy(schema.names[:-1]).agg(F.sum("amount").alias("amount"))
    )


def _median_bins() -> Column:
    """Return, for each class, the first bin whose cumulative count reaches half of the language's documents."""

    def accumulate(acc: Column, bin_count: Column) -> Column:
        bin_index = F.when(2 * acc.seen < F.col("documents"), bin_count.step).otherwise(
            acc.step
        )
        return F.struct(
            (acc.seen + bin_count.amount).alias("seen"), bin_index.alias("step")
        )

    def find_median_bin(class_index: Column) -> Column:
        histogram = F.sort_array(
            F.filter("steps", lambda bin_count: bin_count["class"] == class_index)
        )
        return F.aggregate(
            histogram,
            F.struct(F.lit(0).cast("long").alias("seen"), F.lit(0).alias("step")),
            accumulate,
        ).step

    return F.transform(
        F.sequence(F.lit(0), F.lit(len(CHARACTER_CLASSES) - 1)), find_median_bin
    )


def _build_profile(
    median_bins: list[int], top_word_counts: dict[bytes, int], total_terms: int
) -> LanguageProfile:
    class_counts = np.array(median_bins)
    word_counts = np.array(
        [*top_word_counts.values(), total_terms - sum(top_word_counts.values())]
    )
    return LanguageProfile(
        class_counts / max(class_counts.sum(), 1),
        tuple(top_word_counts),
        word_counts / max(total_terms, 1),
    )


def evaluate_quality(
    documents: DataFrame,
    profiles: Mapping[str, LanguageProfile] | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Add basic text statistics, distances from a language profile, and a ``kept`` flag.

    The statistics are ``n_words``, ``word_chars``, ``n_symbols`` (any of ``#*$%&|<>``), ``n_dup_lines`` (non-blank
    lines that duplicate an earlier one) and ``n_repeat_words`` (words in a repeated trigram). Texts that
    fail the basic checks, including null and empty ones, are flagged ``base_failed`` and have null
    distances. Any other text is kept if both distances are within the thresholds for its own language or,
    if it was mislabelled, for another; ``reference_language`` records the profile used. If its language has
    no profile, only character classes are compared. With no profiles at all, only the basic checks apply.

    ``profiles`` are fitted on ``documents`` unless provided. A table without ``lang`` is treated as one language.
    No text is shuffled, and duplicate rows get identical results. Input columns are preserved unless an output
    column has the same name.
    """
    profiles, class_lookup = (
        fit_language_profiles(documents, rules) if profiles is None else profiles
    ), _build_class_lookup()

    def evaluate_document(text: str, language: str) -> tuple:
        encoded = text.encode()
        words = encoded.split()
        lines = [line for line in encoded.split(b"\n") if line.strip()]
        n_repeat_words = _count_repeated_words(_hash_trigrams(words))
        word_chars = (
            len(text) - len(encoded) + len(encoded.translate(None, _WHITE_SPACE))
        )
        n_symbols = len(encoded) - len(encoded.translate(None, _SYMBOLS))
        base_stats = (
            len(words),
            word_chars,
            n_symbols,
            len(lines) - len(set(lines)),
            n_repeat_words,
        )
        if rules.fails_base(len(words), n_repeat_words):
            return *base_stats, True, None, None, None, False
        divergence_ratio, *match_fields = _compare_to_nearest_profile(
            _count_character_classes(text, class_lookup),
            Counter(_extract_terms(text)),
            language,
            profiles,
            rules,
        )
        return *base_stats, False, *match_fields, bool(divergence_ratio <= 1)

    def evaluate_batch(texts: pa.Array, languages: pa.Array) -> list[tuple]:
        return list(
            zip(*map(evaluate_document, texts.to_pylist(), languages.to_pylist()))
        )

    return with_arrow_columns(
        documents,
        evaluate_batch,
        [sanitized_text(), _language_column(documents)],
        _QUALITY_SCHEMA,
    )


def drop_low_quality(
    documents: DataFrame,
    profiles: Mapping[str, LanguageProfile] | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with only their original columns."""
    wrapped = documents.select(
        "text",
        _language_column(documents).alias("lang"),
        F.struct("*").alias("document"),
    )
    return evaluate_quality(wrapped, profiles, rules).where("kept").select("document.*")


def _compare_to_nearest_profile(
    class_counts: np.ndarray,
    term_counts: Counter,
    language: str,
    profiles: Mapping[str, LanguageProfile],
    rules: QualityRules,
) -> _ProfileComparison:
    def compare_to_profile(profile_language: str) -> _ProfileComparison:
        profile = profiles[profile_language]
        top_word_counts = [term_counts[word] for word in profile.words]
        word_counts = np.array([*top_word_counts, total_terms - sum(top_word_counts)])
        character_distance = jensen_shannon_distance(class_counts, profile.class_shares)
        divergence_ratio = rules.excess(
            class_counts, character_distance, rules.max_character_distance
        )
        if language not in profiles:
            return _ProfileComparison(
                divergence_ratio, profile_language, character_distance, None
            )
        word_distance = jensen_shannon_distance(word_counts, profile.word_shares)
        return _ProfileComparison(
            max(
                divergence_ratio,
                rules.excess(word_counts, word_distance, rules.max_word_distance),
            ),
            profile_language,
            character_distance,
            word_distance,
        )

    total_terms = term_counts.total()
    if (
        language in profiles
        and (comparison := compare_to_profile(language)).excess <= 1
    ):
        return comparison
    return min(
        map(compare_to_profile, profiles),
        default=_ProfileComparison(0.0, None, None, None),
    )


def _language_column(documents: DataFrame) -> Column:
    declared_language = (
        F.col("lang").cast("string")
        if "lang" in map(str.lower, documents.columns)
        else F.lit(None)
    )
    return F.make_valid_utf8(F.coalesce(declared_language, F.lit(""))).alias("language")


def _extract_terms(text: str) -> list[bytes]:
    return text.lower().encode().translate(_NON_LETTERS_TO_SPACES).split()


def _hash_trigrams(words: list[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each word trigram."""
    hashes = np.frombuffer(b"".join(map(xxh3_64_digest, words)), np.int64)
    return (hashes[:-2] * _HASH_MULTIPLIER ^ hashes[1:-1]) * _HASH_MULTIPLIER + hashes[
        2:
    ]


def _count_repeated_words(trigram_hashes: np.ndarray) -> int:
    order = np.argsort(trigram_hashes)
    duplicate_indices = np.flatnonzero(np.diff(trigram_hashes[order]) == 0)
    starts = np.sort(
        np.concatenate(
            [
                order[duplicate_indices],
                order[duplicate_indices + 1],
                [len(trigram_hashes) + 2],
            ]
        )
    )
    return int(np.minimum(np.diff(starts), 3).sum())


def _compute_minhash_signature(trigram_hashes: np.ndarray) -> int:
    """Sum the two smallest hashes, which most near-duplicates of a text share."""
    return int(np.sort(trigram_hashes)[:2].sum())


def _count_character_classes(text: str, class_lookup: np.ndarray) -> np.ndarray:
    """Count characters per class. A digit run counts once so that long numbers or keys do not outweigh the prose."""
    class_indices = class_lookup.take(np.frombuffer(text.encode("utf-32-le"), np.int32))
    counts = np.bincount(class_indices, minlength=len(CHARACTER_CLASSES))
    is_digit = class_indices == _DIGIT
    counts[_DIGIT] -= np.count_nonzero(is_digit[1:] & is_digit[:-1])
    return counts


@cache
def _build_class_lookup() -> np.ndarray:
    """Build a lookup table from Unicode code point to character class index."""
    return np.fromiter(
        (
            CHARACTER_CLASSES.index(_classify_character(chr(code)))
            for code in range(sys.maxunicode + 1)
        ),
        np.uint8,
    )


def _classify_character(character: str) -> str:
    if character.isspace():
        return "space"
    if character in "!#*%&@\\":
        return "exclamation" if character == "!" else "symbol"
    category = unicodedata.category(character)
    return _CLASS_OF_CATEGORY.get(category) or _CLASS_OF_CATEGORY.get(
        category[0], "symbol"
    )
