"""Restart-safe streaming outputs.

Appended rows go to a file sink, whose commit log makes each micro-batch
land exactly once.  Running aggregates are written as an *update log*: every
micro-batch writes the rows it changed into its own ``batch_id=N`` folder,
replacing that folder when a batch is replayed after a failure, so the log is
idempotent.  Readers take, per key, the row of the latest batch.  Progress
and aggregation state live in the checkpoint folder, so a restarted query
continues from its last committed batch without recounting.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

BATCH_COLUMN = "batch_id"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def _start(spark: SparkSession, writer: DataStreamWriter, available_now: bool, interval: str | None,
           partitions: int | None) -> StreamingQuery:
    """Start a query, with its state in ``partitions`` parts if given.  A query copies
    the session's settings when it starts, so the session has its own back at once."""
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif interval:
        writer = writer.trigger(processingTime=interval)
    if partitions is None:
        return writer.start()
    before = spark.conf.get(SHUFFLE_PARTITIONS)
    spark.conf.set(SHUFFLE_PARTITIONS, partitions)
    try:
        return writer.start()
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, before)


def append_to_table(stream: DataFrame, table_dir: str, checkpoint: str, available_now: bool = True,
                    interval: str | None = None, name: str | None = None,
                    partitions: int | None = None) -> StreamingQuery:
    """Append the stream's rows to a Parquet table, exactly once."""
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("path", table_dir).option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    return _start(stream.sparkSession, writer, available_now, interval, partitions)


def write_batch(batch: DataFrame, table_dir: str, batch_id: int) -> None:
    """Write one micro-batch into its own folder of an update log."""
    batch.write.mode("overwrite").parquet(f"{table_dir}/{BATCH_COLUMN}={batch_id}")


def update_log(stream: DataFrame, table_dir: str, checkpoint: str, output_mode: str = "update",
               available_now: bool = True, interval: str | None = None,
               after_batch: Callable[[DataFrame, int], None] | None = None,
               partitions: int | None = None) -> StreamingQuery:
    """Write each micro-batch's changed rows to ``table_dir/batch_id=N``.

    ``after_batch(batch, batch_id)`` runs once the batch is written, for
    outputs derived from the whole log (such as a refreshed report).
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, table_dir, batch_id)
        if after_batch is not None:
            after_batch(batch, batch_id)

    writer = (stream.writeStream.outputMode(output_mode).foreachBatch(handle)
              .option("checkpointLocation", checkpoint))
    return _start(stream.sparkSession, writer, available_now, interval, partitions)


def latest_rows(spark: SparkSession, table_dir: str, keys: list[str]) -> DataFrame:
    """Per key, the row written by the latest batch of an update log."""
    log = spark.read.parquet(table_dir)
    values = [c for c in log.columns if c not in keys and c != BATCH_COLUMN]
    best = F.max(F.struct(F.col(BATCH_COLUMN), *[F.col(c) for c in values])).alias("_last")
    return log.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_last.{c}").alias(c) for c in values])


def latest_snapshot(spark: SparkSession, table_dir: str) -> DataFrame:
    """The rows of the latest batch of a log whose batches are full snapshots."""
    log = spark.read.parquet(table_dir)
    last = log.agg(F.max(BATCH_COLUMN)).scalar()
    return log.where(F.col(BATCH_COLUMN) == last).drop(BATCH_COLUMN)
