"""Micro-batch bookkeeping for exactly-once stream jobs.

The stream jobs run their per-batch work in ``foreachBatch``. Everything
a batch writes (output rows, the rows it has seen, carried state) goes
to a folder named after the batch id. Spark replays a batch with the
same input after a failure, so a batch folder that is already complete
(it has ``_SUCCESS``) is left alone and one left half-written by a
failed attempt of the same batch is replaced. Readers take every batch
folder up to a given batch id, so a restarted job neither loses nor
repeats rows.

Rows that are still open when the input ends are emitted under
``FINAL_BATCH``. They are kept apart, named after the newest batch, and only
count until another batch arrives: a job that goes on after its end of input
gives the same table as one that never stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from acctlens.sources.files import folder_names, path_exists

FINAL_BATCH = 1 << 40  # batch id used for rows emitted at end of input


class BatchStore:
    """Batch-numbered folders of one stream job below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def path(self, name: str, batch_id: int) -> str:
        if batch_id == FINAL_BATCH:
            newest = max(self.committed_batches("rows"), default=-1)
            return f"{self.root}/{name}_end/after={newest}"
        return f"{self.root}/{name}/batch_id={batch_id}"

    def done(self, name: str, batch_id: int) -> bool:
        return path_exists(self.spark, f"{self.path(name, batch_id)}/_SUCCESS")

    def write(self, df: DataFrame, name: str, batch_id: int,
              partition: str | None = None) -> None:
        """Write a batch's rows once; a replayed, completed batch is skipped."""
        if self.done(name, batch_id):
            return
        writer = df.write.mode("overwrite")
        if partition:
            writer = writer.partitionBy(partition)
        writer.parquet(self.path(name, batch_id))

    def read(self, name: str, schema: StructType, upto: int | None = None,
             only: int | None = None) -> DataFrame:
        """Rows of all batches with the end of input, of those up to one, or of one."""
        base = f"{self.root}/{name}"
        if only is not None and only != FINAL_BATCH:
            # Its own folder: listing all batches would take longer the older a stream is.
            if not path_exists(self.spark, self.path(name, only)):
                return self.spark.createDataFrame([], schema)
            return self.spark.read.schema(schema).parquet(self.path(name, only))
        df = self.spark.createDataFrame([], schema)
        if only != FINAL_BATCH and path_exists(self.spark, base):
            full = StructType(list(schema.fields) + [StructField("batch_id", LongType())])
            df = self.spark.read.schema(full).option("basePath", base).parquet(base)
            if upto is not None:
                df = df.where(F.col("batch_id") <= upto)
            df = df.drop("batch_id")
        if only == FINAL_BATCH or (only is None and upto is None):
            if self.done(name, FINAL_BATCH):
                df = df.unionByName(self.spark.read.schema(schema).parquet(
                    self.path(name, FINAL_BATCH)))
        return df

    def near(self, name: str, schema: StructType, before: int, rows: DataFrame,
             date: str) -> DataFrame:
        """Earlier batches' rows on the dates that ``rows`` has.

        The table is partitioned by ``date``, and a batch has few dates, so
        only their folders are read, however long the stream has run.
        """
        dates = [r[0] for r in rows.select(date).distinct().collect()]
        return self.read(name, schema, upto=before - 1).where(F.col(date).isin(dates))

    def latest(self, name: str, schema: StructType, before: int) -> DataFrame:
        """State written by the newest batch before ``before`` (empty if none)."""
        for b in range(before - 1, -1, -1):
            if self.done(name, b):
                return self.read(name, schema, only=b)
        return self.spark.createDataFrame([], schema)

    def latest_value(self, name: str, before: int):
        """A carried scalar (one-row state) from the newest batch before ``before``."""
        for b in range(before - 1, -1, -1):
            if self.done(name, b):
                row = self.spark.read.parquet(self.path(name, b)).first()
                return None if row is None else row[0]
        return None

    def write_value(self, value, name: str, batch_id: int, type_: str) -> None:
        df = self.spark.createDataFrame([(value,)], f"v {type_}")
        self.write(df, name, batch_id)

    def committed_batches(self, name: str) -> list[int]:
        ids = [int(folder.split("=")[1]) for folder in
               folder_names(self.spark, f"{self.root}/{name}") if folder.startswith("batch_id=")]
        return sorted(n for n in ids if self.done(name, n))


def run_available(stream: DataFrame, fn, checkpoint: str,
                  output_mode: str = "append") -> None:
    """Process everything available now with ``fn`` per batch, then stop."""
    query = (stream.writeStream.foreachBatch(fn).outputMode(output_mode)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
