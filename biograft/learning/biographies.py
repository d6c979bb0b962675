"""Biography text classifier for finding people whose pages lack a usable infobox.

The model is a distributed table with one weight per training term, so it scales with the vocabulary and is
never collected to one machine. A logistic regression maps an article's two weight sums to a probability.
"""

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biograft.functions import markup
from biograft.functions.text import terms
from biograft.learning.common import classify, is_held_out
from biograft.runtime.joins import skew_aware_join
from biograft.runtime.scratch import evaluate_once, materialize, materialize_with

_TERM_KEY = ("zone", "term")


def _with_terms(pages: DataFrame) -> DataFrame:
    """Extract the distinct terms of two ``zones``: the first sentence and the full ``prose``."""
    texts = evaluate_once(
        pages,
        texts=F.array(
            markup.extract_first_sentence(markup.lead_text("prose")), "prose"
        ),
    )
    zones = F.transform("texts", lambda text: F.array_distinct(terms(text)))
    return texts.select("page_id", "label", zones.alias("zones"))


def _compute_term_weights(
    page_terms: DataFrame, positives: int, negatives: int
) -> DataFrame:
    """Weight each term by its signed squared correlation with the label, so the few discriminative terms dominate."""
    rates = page_terms.groupBy(*_TERM_KEY).agg(
        (F.count_if("label") / max(positives, 1)).alias("among_true"),
        (F.count_if(~F.col("label")) / max(negatives, 1)).alias("among_false"),
    )
    rate_diff = F.col("among_true") - F.col("among_false")
    rate_sum = F.col("among_true") + F.col("among_false")
    return rates.where(rate_diff != 0).select(
        *_TERM_KEY,
        (rate_diff * F.abs(rate_diff) / (rate_sum * (2 - rate_sum))).alias("weight")
    )


def classify_biographies(articles: DataFrame) -> DataFrame:
    """Return ``page_id``, ``label``, ``probability`` and ``predicted`` for each article outside the training set.

    Labels come from infoboxes: an article is a biography if its infobox mentions a birth. Features
    use only the text outside the infobox, so the model also works for pages without one.
    """
    infobox_text = F.col("infobox")
    prose = F.overlay(
        "page_text",
        F.lit(""),
        F.position(infobox_text, "page_text"),
        F.length(infobox_text),
    )
    labelled = evaluate_once(articles, infobox=markup.infobox("page_text")).select(
        "page_id",
        F.lower(infobox_text).contains("birth").alias("label"),
        F.coalesce(prose, "page_text").alias("prose"),
    )
    is_training = F.isnotnull("label") & ~is_held_out("page_id")
    label = F.col("label")
    count_exprs = {
        "true": F.count_if(is_training & label),
        "false": F.count_if(is_training & ~label),
    }
    tokenized, class_counts = materialize_with(_with_terms(labelled), **count_exprs)
    zones = tokenized.select(
        "page_id", "label", F.posexplode("zones").alias("zone", "terms")
    )
    page_terms = zones.select(
        "page_id", "label", "zone", F.explode_outer("terms").alias("term")
    )
    weights = _compute_term_weights(
        page_terms.where(is_training).dropna(),
        class_counts["true"],
        class_counts["false"],
    )
    # Round off floating-point error from summation order so identical texts get identical probabilities.
    zone_scores = [
        F.round(F.sum(F.when(F.col("zone") == zone, F.zeroifnull("weight"))), 9)
        for zone in (0, 1)
    ]
    articles = skew_aware_join(
        page_terms, weights, _TERM_KEY, "left", rescan=True
    ).groupBy("page_id", "label")
    features = materialize(
        articles.agg(array_to_vector(F.array(*zone_scores)).alias("features"))
    )
    return classify(
        features.where(is_training), features.where(~is_training), balanced=True
    )
