"""A blocked Bloom filter of the curated names, stored as a table so that it scales beyond a single machine.

Each name sets a few bits of one 64-bit word (Putze et al., "Cache-, Hash- and Space-Efficient
Bloom Filters", 2007). Building is therefore a grouped ``bit_or`` and probing is an equi-join.
Four names per word costs three bytes per name, including the index, and gives about 0.5% false positives.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biograft.runtime.joins import Measured, skew_aware_join
from biograft.runtime.session import BROADCAST_BYTES
from biograft.sources.store import COMMIT_COLUMN, TableStore

NAMES_PER_WORD = 4
BITS_PER_NAME = 6
MIN_WORDS = 16

_BLOOM_FILTER_TABLE = "summary"
_WORD_ROW_BYTES = 32


def _word_index(column: str, num_words: int) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(num_words)).cast(
        "int" if num_words < 2**31 else "long"
    )


def _bit_mask(column: str) -> Column:
    """Build a 64-bit mask in which each six-bit slice of a second hash selects one bit."""
    second_hash = F.xxhash64(F.lit("bits"), column)
    positions = [
        F.shiftright(second_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(BITS_PER_NAME)
    ]
    masks = [
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in positions
    ]
    return reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)


def _build_bloom_filter(names: DataFrame, column: str, num_words: int) -> DataFrame:
    return names.groupBy(_word_index(column, num_words).alias("word")).agg(
        F.bit_or(_bit_mask(column)).alias("bits")
    )


def _might_contain_title() -> Column:
    return F.col("bits").bitwiseAND(_bit_mask("title")) == _bit_mask("title")


def flag_candidates(pages: DataFrame, titles: Measured) -> DataFrame:
    """Add a ``candidate`` flag for pages whose title is in the distinct ``titles``, allowing a few false positives.

    The pages are never shuffled. If ``titles`` is too large to broadcast, a Bloom filter sized
    to fit the broadcast limit is used instead.
    """
    if titles.small:
        title_flags = titles.select("title", F.lit(True).alias("candidate"))
        return pages.join(title_flags.side, "title", "left").withColumn(
            "candidate", F.isnotnull("candidate")
        )
    max_words = BROADCAST_BYTES.of(pages.sparkSession) // _WORD_ROW_BYTES
    num_words = max(min(titles.count // NAMES_PER_WORD, max_words), MIN_WORDS)
    bloom_filter = F.broadcast(_build_bloom_filter(titles.rows, "title", num_words))
    probed = pages.withColumn("word", _word_index("title", num_words)).join(
        bloom_filter, "word", "left"
    )
    return probed.select(
        *pages.columns,
        F.coalesce(_might_contain_title(), F.lit(False)).alias("candidate")
    )


def write_bloom_filter(people: DataFrame, path: str) -> None:
    """Write the Bloom filter to ``path`` as (``word``, ``bits``) rows, overwriting any existing filter."""
    names = people.select("name").dropna()
    num_words = max(names.count() // NAMES_PER_WORD, MIN_WORDS)
    with TableStore(people.sparkSession, path).commit(replace=True) as commit:
        commit.write(_BLOOM_FILTER_TABLE, _build_bloom_filter(names, "name", num_words))
        commit.notes["words"] = num_words


def apply_bloom_filter(pages: DataFrame, path: str) -> DataFrame:
    """Return the pages whose title passes the Bloom filter stored at ``path``, with no false negatives."""
    snapshot = TableStore(pages.sparkSession, path).finished("name filter")
    probes = pages.withColumn("word", _word_index("title", snapshot.notes["words"]))
    probed = skew_aware_join(
        probes, snapshot.read(_BLOOM_FILTER_TABLE).drop(COMMIT_COLUMN), "word"
    )
    return probed.where(_might_contain_title()).select(pages.columns)
