"""State of a stream as partial results of its batches, in a bounded number of folders."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from recitalytics.sources.tables import path_exists


@dataclass(frozen=True)
class BatchState:
    """Partial results with a ``batch_id``, which ``merge`` turns into fewer rows that say the same.

    Each batch has one of ``recent`` folders, used in turn.  Before the first of them is used again, all
    earlier batches are merged into one of two further folders; the other one keeps the merge before until
    this one is complete.  A batch that is delivered again replaces its own rows, so a stop at any point
    neither loses nor repeats any.
    """

    path: str
    schema: StructType
    merge: Callable[[DataFrame], DataFrame]
    recent: int = 32

    def _merged(self, spark: SparkSession, before: int | None) -> tuple[int, DataFrame | None]:
        """The newest complete merge of batches before ``before``, and its last batch (-1 if there is none)."""
        newest: tuple[int, DataFrame | None] = (-1, None)
        for folder in (f"{self.path}/merged/{i}" for i in range(2)):
            if path_exists(spark, f"{folder}/_SUCCESS"):
                rows = spark.read.schema(self.schema).parquet(folder)
                last = rows.agg(F.max("batch_id")).first()[0]
                if last is not None and last > newest[0] and (before is None or last < before):
                    newest = last, rows
        return newest

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """Partial results of all batches, or of those before ``before``."""
        last, merged = self._merged(spark, before)
        rows = spark.createDataFrame([], self.schema) if merged is None else merged
        if path_exists(spark, f"{self.path}/recent"):
            later = spark.read.schema(self.schema).parquet(f"{self.path}/recent/*").where(F.col("batch_id") > last)
            rows = rows.unionByName(later if before is None else later.where(F.col("batch_id") < before))
        return rows

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Store the partial results of a batch, in place of those that an earlier delivery of it left."""
        spark = rows.sparkSession
        turn, place = divmod(batch_id, self.recent)
        if turn and not place and self._merged(spark, batch_id)[0] < batch_id - 1:
            self._store(self.merge(self.read(spark, batch_id)), batch_id - 1, f"merged/{turn % 2}")
        self._store(rows, batch_id, f"recent/{place}")

    def _store(self, rows: DataFrame, batch_id: int, folder: str) -> None:
        numbered = rows.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        numbered.write.mode("overwrite").parquet(f"{self.path}/{folder}")
