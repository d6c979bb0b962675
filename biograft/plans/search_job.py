"""The search command: run a table of queries using only a stored index."""

from pyspark.sql import DataFrame

from biograft.functions.query_forms import is_plain
from biograft.search import ranking
from biograft.search.stored_index import StoredIndex


def search_index(
    queries: DataFrame,
    index_path: str,
    k: int = ranking.DEFAULT_TOP_K,
    plain_only: bool = False,
) -> DataFrame:
    """Return the top ``k`` hits per ``query_id`` and ``query_text``, with name, description and ``total_hits``.

    With ``plain_only``, queries that use any operator are skipped. Raises ``FileNotFoundError``
    if there is no committed index at ``index_path``; an empty index returns no rows.
    """
    index = StoredIndex(queries.sparkSession, index_path)
    selected_queries, search_fn = (
        queries.select("query_id", "query_text"),
        ranking.search,
    )
    if plain_only:
        selected_queries, search_fn = (
            selected_queries.where(is_plain("query_text")),
            ranking.search_terms,
        )
    hits = ranking.search_distinct_queries(
        selected_queries,
        lambda distinct_queries: search_fn(index, distinct_queries, k, count=True),
        k,
    )
    return ranking.with_stored_fields(hits, index)
