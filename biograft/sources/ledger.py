"""Running totals maintained by appending signed deltas instead of rewriting rows."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biograft.sources.store import COMMIT_COLUMN, Commit, Snapshot


class AggregateTable:
    """A stored table that sums ``measure_cols``, grouped by all other columns.

    A key is dropped when all of its measures sum to zero.
    """

    def __init__(self, table: str, measure_cols: Sequence[str]):
        self.table = table
        self.amounts = measure_cols

    def _net(self, deltas: DataFrame) -> DataFrame:
        group_cols = [
            name
            for name in deltas.columns
            if name not in (*self.amounts, COMMIT_COLUMN)
        ]
        totals = deltas.groupBy(group_cols).agg(
            *(F.sum(measure).alias(measure) for measure in self.amounts)
        )
        return totals.where(
            reduce(or_, (F.col(measure) != 0 for measure in self.amounts))
        )

    def post(
        self, commit: Commit, deltas: DataFrame, retractions: DataFrame | None = None
    ) -> None:
        """Add ``deltas`` to the totals and subtract ``retractions``."""
        if retractions is not None:
            negated = retractions.withColumns(
                {measure: -F.col(measure) for measure in self.amounts}
            )
            deltas = self._net(deltas.unionByName(negated))
        commit.append(self.table, deltas, self._net)

    def balance(self, snapshot: Snapshot) -> DataFrame:
        """Return the totals as of ``snapshot``."""
        deltas = snapshot.read(self.table)
        return (
            self._net(deltas)
            if snapshot.parts(self.table) > 1
            else deltas.drop(COMMIT_COLUMN)
        )
