"""The BM25 relevance weight (Robertson and Zaragoza, 2009), with statistics taken per field."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The customary saturation and length normalisation, and the decimals that scores are ranked by.
K1 = 1.2
B = 0.75
SCORE_DECIMALS = 4


def idf() -> Column:
    """The rarity of a term that ``df`` of a field's ``cells`` hold; always positive."""
    return F.log(1 + (F.col("cells") - F.col("df") + 0.5) / (F.col("df") + 0.5))


def weight() -> Column:
    """The weight of ``tf`` occurrences of a term of rarity ``idf``, given ``length`` and ``avg_length``."""
    tf = F.col("tf")
    return (
        F.col("idf")
        * tf
        / (tf + K1 * (1 - B + B * F.col("length") / F.col("avg_length")))
    )


def round_score(score: Column) -> Column:
    """A score to ``SCORE_DECIMALS``, without the detour through decimals that ``round`` takes for every row."""
    return F.rint(score * 10**SCORE_DECIMALS) / 10**SCORE_DECIMALS
