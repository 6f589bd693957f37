"""Row count metrics collected by observing a job's existing queries, avoiding extra scans."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count_if, expr


class Meter:
    """Row counts for a single run.

    Counts are exact if there is no shuffle between the observation and the write. Upstream of a
    shuffle, a task that is retried because its output was lost can double-count its rows.
    """

    def __init__(self):
        self._watches: list[tuple[Observation, DataFrame]] = []

    def watch(self, rows: DataFrame, **conditions: str) -> DataFrame:
        """Return `rows` with an observation that counts the rows matching each condition.

        The counts come from the first action on the result, which must read every row.
        """
        counts = [
            count_if(expr(condition)).alias(name)
            for name, condition in conditions.items()
        ]
        observation = Observation()
        self._watches.append((observation, rows.agg(*counts)))
        return rows.observe(observation, *counts)

    def readings(self) -> dict[str, int]:
        """Return all counts by name, blocking until every observed query has run."""
        counts = {}
        for observation, fallback_df in self._watches:
            # If a downstream step is empty, Spark prunes the upstream plan and its observations.
            was_pruned = observation._jo.getRow().length() == 0
            counts |= fallback_df.first().asDict() if was_pruned else observation.get
        return counts
