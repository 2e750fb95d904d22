"""Write streams to output tables with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamWriter

from postvigil.operators.groups import get_latest_per_key
from postvigil.operators.sizing import spread
from postvigil.sources.folders import make_run_path
from postvigil.sources.store import MergedTable, Transform, unchanged
from postvigil.sources.tables import TableReader


class StreamRun:
    """Manages the sources, checkpoint and output tables of a streaming job.

    Every streaming job forwards its keyword options to this class:

    * ``output_dir`` holds the checkpoint and the output tables. Pass the same directory again to resume.
    * ``interval``, such as ``"1 minute"``, sets a processing-time trigger that keeps the job running. Without it,
      the job processes the files that are currently available and returns.
    * ``files_per_batch`` limits the number of new files read per micro-batch.
    * ``landing_dir`` holds the streaming source tables, if they are stored separately from the lookup tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        name: str,
        *,
        output_dir: str | None = None,
        interval: str | None = None,
        files_per_batch: int | None = None,
        landing_dir: str | None = None,
    ):
        self.spark = spark
        self.tables = TableReader(spark, data_dir)
        self._landed = TableReader(spark, landing_dir or data_dir)
        self.folder = output_dir or make_run_path(spark, name)
        self._trigger = (
            {"processingTime": interval} if interval else {"availableNow": True}
        )
        self._files_per_batch = files_per_batch

    def source(self, table: str) -> DataFrame:
        """Read an input table as a stream, using its declared schema."""
        return spread(
            self._landed.stream(table, self._files_per_batch),
            like=self._landed.read(table),
        )

    def table(
        self,
        name: str,
        schema: StructType | str,
        merge_fn: Transform = unchanged,
        sort_by: str | None = None,
    ) -> MergedTable:
        """Return a table in this job's output directory."""
        return MergedTable(
            self.spark, f"{self.folder}/{name}", schema, merge_fn, sort_by=sort_by
        )

    def for_each_batch(
        self,
        stream: DataFrame,
        batch_fn: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> None:
        """Call ``batch_fn`` on each micro-batch. After a restart, an interrupted batch is replayed with the same ID.

        If the stream is stateful, ``batch_fn`` must fully consume every batch, or the state isn't committed.
        """
        self._run(stream.writeStream.outputMode(mode).foreachBatch(batch_fn))

    def append(self, stream: DataFrame, name: str) -> DataFrame:
        """Append ``stream`` to a Parquet directory and return the directory's full contents."""
        path = f"{self.folder}/{name}"
        self._run(stream.writeStream.format("parquet").option("path", path))
        return self.spark.read.schema(stream.schema).parquet(path)

    def merge(
        self, stream: DataFrame, name: str, merge_fn: Transform, mode: str = "append"
    ) -> DataFrame:
        """Merge ``stream`` into a table and return the table. ``merge_fn`` also receives the ``batch`` column."""

        def with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
            return df.withColumn("batch", F.lit(batch_id).cast("long"))

        table = self.table(name, merge_fn(with_batch_id(stream, 0)).schema, merge_fn)

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            if table.holds(batch_id):
                # This batch was written before the restart, but must still be evaluated to commit its state.
                batch_df.write.format("noop").mode("append").save()
            table.merge(batch_id, with_batch_id(batch_df, batch_id))

        self.for_each_batch(stream, write_batch, mode)
        return table.read().drop("batch")

    def upsert(self, aggregate: DataFrame, name: str, keys: Sequence[str]) -> DataFrame:
        """Upsert a streaming aggregate into a table, writing only the changed keys, and return the table."""
        return self.merge(
            aggregate,
            name,
            lambda df: get_latest_per_key(df, keys, ["batch"]),
            "update",
        )

    def _run(self, writer: DataStreamWriter) -> None:
        query = (
            writer.option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**self._trigger)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
