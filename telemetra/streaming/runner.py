"""Start a ``foreachBatch`` operator on a stream and drive it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from telemetra.sources.sinks import path_exists
from telemetra.streaming.keyed import state_store


def read_table_stream(spark: SparkSession, folder: str, schema: StructType,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving in ``folder`` as a stream, oldest first."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def start(stream: DataFrame, operator, checkpoint: str, available_now: bool = True,
          processing_time: str | None = None, output_mode: str = "append") -> StreamingQuery:
    """Run ``operator.process`` on every micro-batch, with a checkpoint so a
    restarted query resumes after the last committed batch."""
    writer = (stream.writeStream.foreachBatch(operator.process).option("checkpointLocation", checkpoint)
              .outputMode(output_mode))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    with state_store(stream.sparkSession):
        return writer.start()


def run_available(stream: DataFrame, operator, checkpoint: str, end_of_input: bool = False,
                  output_mode: str = "append") -> None:
    """Process everything available now; optionally treat it as the end of
    input and release what the operator still holds."""
    finish(start(stream, operator, checkpoint, output_mode=output_mode))
    if end_of_input and hasattr(operator, "flush"):
        operator.flush()
    if hasattr(operator, "release"):
        finish(operator.release())


def finish(query: StreamingQuery | None) -> None:
    """Wait for the end of a query, if there is one; its failure is raised."""
    if query is not None:
        query.awaitTermination()


def append_stream(stream: DataFrame, folder: str, checkpoint: str, available_now: bool = True,
                  kind: str = "parquet", partition_by: Sequence[str] = ()) -> StreamingQuery:
    """Start appending what a stream gives to files in ``folder``, each row once, restarts included."""
    writer = (stream.writeStream.format(kind).option("path", folder).option("checkpointLocation", checkpoint)
              .outputMode("append").partitionBy(*partition_by))
    with state_store(stream.sparkSession):
        return (writer.trigger(availableNow=True) if available_now else writer).start()


def append_available(stream: DataFrame, folder: str, checkpoint: str) -> None:
    """Append what a stream gives for all input available now to a Parquet table."""
    finish(append_stream(stream, folder, checkpoint))


def append_text(lines: DataFrame, folder: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start writing a stream's column ``text`` as lines, in a folder per hour of processing."""
    hour = F.date_format(F.current_timestamp(), "yyyy-MM-dd--HH").alias("bucket")
    return append_stream(lines.select("text", hour), folder, checkpoint, available_now, "text", ["bucket"])


def read_appended(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """What a stream has appended to a Parquet table so far."""
    if not path_exists(spark, f"{folder}/_spark_metadata"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(folder)
