"""Company rating history, partitioned by as-of date."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.reports.timeline import compute_score_history
from riskframe.storage import files, filesystem

_SCHEMA = (
    "company_name string, risk_score double, risk_level string, event_count bigint, "
    "score_change double, as_of date"
)


class RatingHistory:
    """Stores every company's rating on the ``start`` date and at each ``step`` after it."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        start: date,
        step: timedelta = timedelta(weeks=1),
    ):
        self._spark = spark
        self._path = str(path)
        self._start = start
        self._step = step

    def backfill(self, events: DataFrame, until: date) -> None:
        """Compute and write ratings for all dates up to ``until`` in one pass.

        Only partitions that receive rows are overwritten; :meth:`run_date` can also clear one.
        """
        history = compute_score_history(events, self._start, until, self._step).hint(
            "rebalance", "as_of"
        )
        files.write(
            history, self._path, "parquet", "as_of", partitionOverwriteMode="dynamic"
        )

    def run_date(self, events: DataFrame, as_of: date) -> None:
        """Create or overwrite the ``as_of`` partition, leaving other partitions unchanged."""
        if as_of < self._start or (as_of - self._start) % self._step:
            raise ValueError(f"{as_of} is not one of the history's dates")
        lookback_start = max(self._start, as_of - self._step)
        ratings = compute_score_history(
            events, lookback_start, as_of, self._step
        ).filter(F.col("as_of") == as_of)
        files.write(
            ratings.drop("as_of"),
            filesystem.join(self._path, f"as_of={as_of}"),
            "parquet",
        )

    def read(self) -> DataFrame:
        """Read the full rating history."""
        history = files.read(self._spark, self._path, "parquet", _SCHEMA)
        return history.select("company_name", "as_of", *history.columns[1:-1])
