"""Streaming sources and the micro-batch plumbing shared by the jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ..schemas import SOURCE_SCHEMAS


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A source table read as a stream with its declared schema.

    ``<folder>/<name>.parquet`` may be one file or a folder of files; new files
    are picked up as they land.
    """
    path = f"{folder.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(SOURCE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_file(spark, path):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
    return reader.parquet(path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether Spark's file system, which needn't be this machine's, has a single file at ``path``."""
    there = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = there.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.exists(there) and files.getFileStatus(there).isFile()


@dataclass
class StreamRun:
    """Where a streaming job keeps its checkpoint and its outputs."""

    base: str

    @property
    def checkpoint(self) -> str:
        return f"{self.base}/checkpoint"

    def out(self, name: str) -> str:
        return f"{self.base}/{name}"


def run_to_end(writer) -> None:
    """Process everything available now, then stop (a resumable batch run)."""
    q = writer.trigger(availableNow=True).start()
    q.awaitTermination()


def write_batch(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet", partition_by: list[str] = ()) -> None:
    """Write one micro-batch's output to its own folder, replacing it on replay."""
    w = df.write.mode("overwrite").format(fmt)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(f"{path}/batch_id={batch_id}")


def read_batches(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """Everything the batches wrote so far (None before the first batch)."""
    from pyspark.sql.utils import AnalysisException

    try:
        r = spark.read
        if schema is not None:
            r = r.schema(schema)
        return r.parquet(path)
    except AnalysisException:
        return None
