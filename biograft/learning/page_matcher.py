"""Record linkage between curated rows and pages, going beyond exact name matches.

Both sides are converted to match tokens: normalized names, name words, birth dates and terms. For each
token type, a pair's features measure the fraction of the row's tokens found in the page. Tokens are
compared with a join, so a long or frequently labelled page is tokenized once rather than once per label.
"""

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biograft.functions import dates, markup
from biograft.functions.text import distinct_terms, folded
from biograft.learning.common import classify, is_held_out
from biograft.runtime.joins import skew_aware_join, materialize_and_measure
from biograft.runtime.scratch import evaluate_once, materialize


def _prefix_values(prefix: str, values: Column) -> Column:
    return F.transform(
        F.array_compact(values),
        lambda value: F.concat(F.lit(f"{prefix}:"), value.cast("string")),
    )


def _person_match_tokens() -> dict[str, Column]:
    def extract_years(column: str) -> Column:
        return F.regexp_extract_all(column, F.lit(r"\d{4}"), 0)

    return {
        "name": _prefix_values("name", F.array("folded_name")),
        "alias": _prefix_values("name", F.array("folded_aka")),
        "name_words": _prefix_values("word", distinct_terms("folded_name")),
        "birth_date": _prefix_values("born", F.array(dates.parse_numeric_date("born"))),
        "birth_year": extract_years("born"),
        "death_year": extract_years("died"),
        **{
            column: distinct_terms(column)
            for column in ("occupation", "birthplace", "nationality", "known_for")
        },
    }


def _page_match_tokens(pages: DataFrame) -> DataFrame:
    parsed_pages = evaluate_once(
        pages,
        name=folded(F.coalesce(markup.unqualified_name("title"), "title")),
        birth_line=markup.extract_infobox_line("page_text", markup.BIRTH_DATE_KEY),
    )
    tokens = F.concat(
        _prefix_values("name", F.array("name")),
        _prefix_values("word", distinct_terms("name")),
        _prefix_values("born", F.array(dates.written_date(F.col("birth_line")).date)),
        distinct_terms("page_text"),
    )
    return parsed_pages.select("page_id", F.explode(tokens).alias("clue")).distinct()


def _build_pair_features(
    pairs: DataFrame, people: DataFrame, pages: DataFrame
) -> DataFrame:
    """Build one feature per pair and token type, from -1 (no tokens match) to 1 (all match); 0 if the row has none."""
    tokens_by_type = _person_match_tokens()
    paired_people = evaluate_once(
        pairs.join(people, "row_id"),
        folded_name=folded("name"),
        folded_aka=folded("aka"),
    )
    person_tokens = paired_people.select(
        "row_id",
        "page_id",
        F.posexplode(F.array(*tokens_by_type.values())).alias("kind", "clues"),
    ).select("row_id", "page_id", "kind", F.explode_outer("clues").alias("clue"))
    page_tokens = _page_match_tokens(pages).withColumn("confirmed", F.lit(True))
    match_score = F.when(F.col("confirmed"), 1.0).when(F.isnotnull("clue"), -1.0)
    features = [
        F.coalesce(F.avg(F.when(F.col("kind") == type_index, match_score)), F.lit(0.0))
        for type_index in range(len(tokens_by_type))
    ]
    return (
        person_tokens.join(page_tokens.hint("merge"), ["page_id", "clue"], "left")
        .groupBy("row_id", "page_id")
        .agg(array_to_vector(F.array(*features)).alias("features"))
    )


def classify_labelled_pairs(
    labels: DataFrame, people: DataFrame, pages: DataFrame
) -> DataFrame:
    """Train on the labels of 80% of the rows and return the held-out pairs with ``probability`` and ``predicted``.

    Labels that reference an unknown row or page are dropped.
    """
    labelled_pages = skew_aware_join(
        pages, labels.select("page_id").distinct(), "page_id", "semi", rescan=True
    )
    known_pages = materialize_and_measure(labelled_pages.select("page_id").distinct())
    pairs = skew_aware_join(
        labels.select("row_id", "page_id").distinct(), known_pages, "page_id", "semi"
    )
    examples = materialize(
        labels.join(
            materialize(_build_pair_features(pairs, people, labelled_pages)),
            ["row_id", "page_id"],
        )
    )
    held_out = is_held_out("row_id")
    predictions = classify(
        examples.where(~held_out).withColumnRenamed("same_person", "label"),
        examples.where(held_out),
    )
    return predictions.select(*labels.columns, "probability", "predicted")
