"""The log of loads: which ones are planned, stored or finished, kept with the workspace.

A load that stopped after it was planned must be finished before another is
planned: its facts may refer to entities that are not stored yet, whose ids the
next load would give to others.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LOG_SCHEMA = "run_key string, attempt string, phase string, logged_at timestamp"

PLANNED = "planned"      # the result is staged
DONE = "done"            # everything is stored, and the run's caller has the result
COMPLETED = "completed"  # everything is stored, but by another run after this one had stopped
DISCARDED = "discarded"  # the tables it was planned for are gone


def is_missing_path(error: AnalysisException) -> bool:
    """Whether reading failed only because nothing has been written there yet."""
    return error.getCondition() == "PATH_NOT_FOUND"


class RunLog:
    def __init__(self, store):
        self.store = store
        self.path = store.run_path("log")

    def _attempts(self) -> DataFrame:
        """``run_key, attempt, at, phases`` of every attempt."""
        spark = self.store.spark
        try:
            log = spark.read.schema(LOG_SCHEMA).parquet(self.path)
        except AnalysisException as error:
            if not is_missing_path(error):
                raise
            log = spark.createDataFrame([], LOG_SCHEMA)
        return log.groupBy("run_key", "attempt").agg(F.max("logged_at").alias("at"), F.collect_set("phase").alias("phases"))

    def write(self, run_key: str, attempt: str, phase: str) -> None:
        row = self.store.spark.createDataFrame([(run_key, attempt, phase)], "run_key string, attempt string, phase string")
        row.withColumn("logged_at", F.current_timestamp()).write.mode("append").parquet(self.path)

    def finished(self, prefix: str) -> DataFrame:
        """``run_key, attempt`` of the attempts that stored everything, of runs whose key starts with ``prefix``."""
        stored = F.array_contains("phases", DONE) | F.array_contains("phases", COMPLETED)
        return self._attempts().where(F.col("run_key").startswith(prefix) & stored).select("run_key", "attempt")

    def unfinished(self) -> list[tuple[str, str]]:
        """(run_key, attempt) of the planned attempts that are not stored completely, the oldest first."""
        over = F.arrays_overlap("phases", F.array(*map(F.lit, (DONE, COMPLETED, DISCARDED))))
        rows = self._attempts().where(F.array_contains("phases", PLANNED) & ~over).orderBy("at").collect()
        return [(row.run_key, row.attempt) for row in rows]

    def completed_by_another(self, run_key: str) -> str | None:
        """The last attempt of ``run_key`` if another run stored what it had left, and its own has not been started since."""
        rows = self._attempts().where(F.col("run_key") == run_key).orderBy(F.desc("at")).limit(1).collect()
        return rows[0].attempt if rows and COMPLETED in rows[0].phases and DONE not in rows[0].phases else None

    def discard_unfinished(self) -> None:
        """Give up all unfinished attempts, because the tables they were planned for are about to go."""
        for run_key, attempt in self.unfinished():
            self.write(run_key, attempt, DISCARDED)
