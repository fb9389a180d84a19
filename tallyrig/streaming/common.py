"""Plumbing shared by the streaming jobs: sources, sinks and running a query to completion."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyrig.sources.tables import SCHEMAS

KEPT_VERSIONS = 3


def arrivals(spark: SparkSession, landing: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the rows of ``table`` as its Parquet files land in ``landing``."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def _publish(output: str):
    made: list[str] = []  # tables that this run wrote

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        table = f"{output}/tables/{batch_id}-{uuid.uuid4().hex}"
        batch.write.parquet(table)
        # one small row, committed as a whole, makes the finished table the current one
        entry = spark.range(1).select(F.lit(batch_id).cast("long").alias("batch"), F.current_timestamp().alias("at"), F.lit(table).alias("table"))
        entry.write.mode("append").parquet(f"{output}/versions")
        made.append(table)
        if len(made) > KEPT_VERSIONS:
            old = spark._jvm.org.apache.hadoop.fs.Path(made.pop(0))
            old.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(old, True)

    return write


def read_current(spark: SparkSession, output: str) -> DataFrame:
    """The last complete result that a stream published in ``output``."""
    last = spark.read.parquet(f"{output}/versions").orderBy(F.desc("batch"), F.desc("at")).first()
    return spark.read.parquet(last.table)


def current_table(result: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Starts a complete-mode aggregation that publishes its full result in ``output`` every batch.

    ``read_current`` reads it. A batch that fails while writing leaves the table before it in place,
    and the last few tables stay for readers that have begun.
    ``output`` belongs to the stream, like its checkpoint: point it at a folder used for
    nothing else.
    """
    writer = (
        result.writeStream.outputMode("complete")
        .foreachBatch(_publish(output))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def appended(rows: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Starts an append-only Parquet sink; the file sink's log makes every batch land once."""
    writer = rows.writeStream.outputMode("append").format("parquet").option("path", output).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def finish(*queries: StreamingQuery) -> None:
    """Waits until every query has consumed all available input and stopped."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
