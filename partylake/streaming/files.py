"""Continuous append of newly arriving files to a Parquet sink (Structured Streaming).

The file source reads with a fixed schema and records which files it has
taken in its checkpoint; the Parquet sink commits each micro-batch through
its own metadata log.  Restarting with the same checkpoint therefore neither
loses nor duplicates rows.  ``trigger(availableNow=True)`` processes all
available input and stops, for scheduled runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def start_append(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint_dir: str, schema: T.StructType,
                 source_format: str = "parquet", available_now: bool = True, max_files_per_trigger: int | None = None):
    """Start the append stream; returns the running query."""
    reader = spark.readStream.format(source_format).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.load(source_dir)
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_dir).option("path", sink_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def append_available(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint_dir: str,
                     schema: T.StructType, source_format: str = "parquet") -> None:
    """Process every file not yet taken, then stop."""
    query = start_append(spark, source_dir, sink_dir, checkpoint_dir, schema, source_format)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_sink(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The sink as a table (only committed files are read, through the sink's log)."""
    return spark.read.parquet(sink_dir)
