"""Stream sources and exactly-once micro-batch sinks shared by the streaming jobs.

Sinks are written by ``foreachBatch`` into folders keyed by the micro-batch
id with overwrite semantics: when a stopped query restarts from its
checkpoint and replays a batch, Spark hands it the same input under the same
id, and the replay replaces that batch's output instead of adding to it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.sources.tables import table_path

BATCH = "batch_id"


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def table_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the parquet files of a landed table in arrival order.

    A table stored as a folder is streamed file by file; a table stored as one
    file is picked out of ``root`` by name.
    """
    path = table_path(root, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Replace the output of one micro-batch under ``folder/batch_id=<id>``."""
    df.write.mode("overwrite").parquet(f"{folder}/{BATCH}={batch_id}")


def read_batch(spark: SparkSession, folder: str, batch_id: int, schema: str) -> DataFrame:
    """The output of one earlier micro-batch (empty when there is none)."""
    path = f"{folder}/{BATCH}={batch_id}"
    if batch_id >= 0 and _is_dir(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def read_batches(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """All micro-batch outputs under ``folder`` with their ``batch_id`` (empty when none)."""
    if _is_dir(spark, folder):
        return spark.read.parquet(folder)
    return spark.createDataFrame([], f"{schema}, {BATCH} int")


def run_to_completion(
    stream: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "append",
) -> StreamingQuery:
    """Process everything available now through ``handle`` and wait for the end.

    Progress is kept in ``checkpoint``; running again with the same checkpoint
    resumes after the last committed batch.
    """
    query = (
        stream.writeStream.foreachBatch(handle)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def latest_per_key(updates: DataFrame, keys: list[str], fields: list[str]) -> DataFrame:
    """From batch-tagged update rows, each key's row of the highest batch id."""
    best = updates.groupBy(*keys).agg(F.max(F.struct(F.col(BATCH), *[F.col(f) for f in fields])).alias("_v"))
    return best.select(*keys, *[F.col(f"_v.{f}").alias(f) for f in fields])
