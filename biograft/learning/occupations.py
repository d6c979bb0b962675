"""Predict a person's occupation from descriptive text.

Every spelling of an occupation can be a separate label, so a dense term-by-label matrix would
not fit on one machine. Instead, the model is a table with one rule per term, similar to a
decision list (Yarowsky, 1994). It is trained by aggregation and applied with a join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biograft.functions.text import distinct_terms, normalize_text
from biograft.learning.common import is_held_out
from biograft.runtime.joins import skew_aware_join, materialize_and_measure

EVIDENCE_COLUMNS = ("description", "known_for")

# Pseudocount of negative examples per term, to avoid overconfidence in rare terms.
_SMOOTHING = 3


def _explode_terms(df: DataFrame, *keep_columns: str) -> DataFrame:
    return df.select(
        *keep_columns, F.explode(distinct_terms(*EVIDENCE_COLUMNS)).alias("term")
    )


def predict_occupations(people: DataFrame) -> DataFrame:
    """Return ``row_id``, ``label``, ``predicted`` and ``confidence`` for held-out and unlabelled rows.

    Each term votes for its most frequent label, weighted by its squared lift over that label's base
    rate. ``confidence`` is the precision of the best rule supporting the predicted label. Rows
    with no predictive term fall back to the majority class.
    """
    examples = people.select(
        "row_id", normalize_text("occupation").alias("label"), *EVIDENCE_COLUMNS
    )
    is_training = F.isnotnull("label") & ~is_held_out("row_id")
    training_df = examples.where(is_training)
    scoring_df = examples.where(~is_training)
    label_counts = materialize_and_measure(
        training_df.groupBy(F.col("label").alias("predicted")).count()
    )
    total, majority_class = label_counts.rows.agg(
        F.sum("count"), F.max(F.struct("count", "predicted"))
    ).first()
    if not total:
        null_predictions = {
            "predicted": F.lit(None).cast("string"),
            "confidence": F.lit(None).cast("double"),
        }
        return scoring_df.select("row_id", "label").withColumns(null_predictions)
    rules = (
        _explode_terms(training_df, "label")
        .groupBy("term", "label")
        .count()
        .groupBy("term")
        .agg(
            F.max(F.struct("count", "label")).label.alias("predicted"),
            (F.max("count") / (F.sum("count") + _SMOOTHING)).alias("confidence"),
        )
    )
    lift = F.col("confidence") - F.col("count") / total
    predictive_rules = (
        skew_aware_join(rules, label_counts, "predicted")
        .where(lift > 0)
        .withColumn("vote", lift * lift)
        .drop("count")
    )
    top_predictions = (
        skew_aware_join(_explode_terms(scoring_df, "row_id"), predictive_rules, "term")
        .groupBy("row_id", "predicted")
        .agg(
            F.round(F.sum("vote"), 9).alias("votes"),
            F.max("confidence").alias("confidence"),
        )
        .groupBy("row_id")
        .agg(F.max(F.struct("votes", "predicted", "confidence")).alias("winner"))
    )
    return (
        scoring_df.join(top_predictions, "row_id", "left")
        .select("row_id", "label", "winner.predicted", "winner.confidence")
        .fillna(
            {
                "predicted": majority_class["predicted"],
                "confidence": majority_class["count"] / total,
            }
        )
    )
