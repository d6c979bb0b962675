"""Learn per-field ranking weights from relevance judgments.

Each field contributes two features to a score: its BM25 weight and its query term coverage.
A ridge regression of the judged gain on these features gives two weights per field. The weights
are stored in a small table that any later search can apply.
"""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biograft.learning.common import is_held_out
from biograft.runtime.joins import Measured, skew_aware_join
from biograft.runtime.ordering import rank_within_groups
from biograft.runtime.scratch import materialize, materialize_with
from biograft.search import bm25
from biograft.search.evaluation import aggregate_judgments
from biograft.search.index import Index
from biograft.search.matching import (
    Matches,
    build_query_term_boosts,
    match,
    group_by_hit,
)
from biograft.search.ranking import DEFAULT_TOP_K, get_top_hits
from biograft.sources.store import TableStore

_WEIGHTS_TABLE = "field_weights"
_PAIR_KEY = ["query_id", "doc_id"]
_RIDGE_PENALTY = 0.01


def _term_feature_columns() -> dict[str, Column]:
    """Return expressions for a matched term's contribution to its field's two features."""
    return {
        "bm25_weight": F.col("boost") * bm25.weight(),
        "coverage_weight": F.col("boost") / F.col("query_length"),
    }


def _build_training_examples(
    matches: Matches, training: Measured, fields: list[str]
) -> DataFrame:
    """Return the ``gain`` and a ``features`` vector, ordered by field, for each judged query-document pair."""
    features = _term_feature_columns().values()
    sums = [
        F.sum(F.when(F.col("field") == name, feature).otherwise(0.0))
        for name in fields
        for feature in features
    ]
    matched = (
        matches.within(training).groupBy(_PAIR_KEY).agg(F.array(*sums).alias("sums"))
    )
    vector = array_to_vector(F.coalesce("sums", F.array_repeat(F.lit(0.0), len(sums))))
    return training.rows.join(matched, _PAIR_KEY, "left").select(
        "gain", vector.alias("features")
    )


def _fit_weights(matches: Matches, training: Measured) -> DataFrame:
    """Fit one row of weights per field, falling back to plain BM25 with fewer than two distinct gains."""
    fields = materialize(matches.fields.select("field"))
    field_names = sorted(row.field for row in fields.collect())
    weights = {"bm25_weight": F.lit(1.0), "coverage_weight": F.lit(0.0)}
    examples, metrics = materialize_with(
        _build_training_examples(matches, training, field_names),
        spread=F.max("gain") - F.min("gain"),
    )
    if field_names and metrics["spread"]:
        model = LinearRegression(labelCol="gain", regParam=_RIDGE_PENALTY).fit(examples)
        coefficients = (
            model.coefficients.toArray()
            .reshape(len(field_names), len(weights))
            .T.tolist()
        )
        position = F.array_position(F.lit(field_names), F.col("field")).cast("int")
        weights = {
            feature: F.element_at(F.lit(values), position)
            for feature, values in zip(weights, coefficients)
        }
    return fields.withColumns(weights)


def _save_weights(weights: DataFrame, path: str) -> DataFrame:
    with TableStore(weights.sparkSession, path).commit(replace=True) as commit:
        return commit.write(_WEIGHTS_TABLE, weights)


def _compute_weighted_scores(matched: DataFrame, weights: DataFrame) -> DataFrame:
    """Score each hit with the field weights, rounding so identical documents tie regardless of summation order."""
    score = F.sum(
        sum(F.col(name) * value for name, value in _term_feature_columns().items())
    )
    return group_by_hit(skew_aware_join(matched, weights, "field")).agg(
        F.round(score, 9).alias("score")
    )


def learn_field_weights(
    index: Index, queries: DataFrame, judgments: DataFrame, path: str
) -> None:
    """Fit field weights on all judgments and save them to ``path``, overwriting any existing weights."""
    matches = match(index, build_query_term_boosts(index, queries))
    _save_weights(
        _fit_weights(matches, aggregate_judgments(index, queries, judgments)), path
    )


def validate_field_weights(
    index: Index, queries: DataFrame, judgments: DataFrame, path: str
) -> DataFrame:
    """Fit and save weights on 80% of queries, then return the held-out judged pairs with ``score`` and ``rank``."""
    pairs = aggregate_judgments(index, queries, judgments)
    matches = match(index, build_query_term_boosts(index, queries))
    weights = _save_weights(
        _fit_weights(matches, pairs.where(~is_held_out("query_id"))), path
    )
    held_out = pairs.where(is_held_out("query_id"))
    scored = held_out.rows.join(
        _compute_weighted_scores(matches.within(held_out), weights), _PAIR_KEY, "left"
    )
    return rank_within_groups(
        scored.fillna(0.0, "score"), "query_id", [F.desc("score"), "doc_id"]
    )


def search_with_weights(
    index: Index, queries: DataFrame, path: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the top ``k`` hits for each query's terms, using the field weights stored at ``path``."""
    weights = TableStore(queries.sparkSession, path).read(_WEIGHTS_TABLE)
    return get_top_hits(
        _compute_weighted_scores(
            match(index, build_query_term_boosts(index, queries)).everywhere(), weights
        ),
        k,
    )
