"""Streams equal their batch meaning however the input is cut into
micro-batches, and survive a restart from the checkpoint."""

import os
import shutil
import tempfile
import time

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from oracle import rows
from wardflow import jobs
from wardflow.schemas import LEDGER, READINGS
from wardflow.streaming import ledger as sledger
from wardflow.streaming import ticks
from wardflow.streaming.sources import StreamRun, run_to_end, stream_table

TABLES = ["encounters", "labs", "roster", "label_catalogue", "resp_orders"]


def split_source(spark, src, table, schema, order, parts):
    """Copy a table into a new folder as several files in arrival order."""
    dst = tempfile.mkdtemp(prefix="stream-src-")
    for t in TABLES:
        shutil.copy(os.path.join(src, f"{t}.parquet"), os.path.join(dst, f"{t}.parquet"))
    df = spark.read.schema(schema).parquet(os.path.join(src, f"{table}.parquet"))
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order)))
    files = []
    for i in range(1, parts + 1):
        out = tempfile.mkdtemp(prefix="part-")
        ranked.filter(F.col("_part") == i).drop("_part").coalesce(1).write.mode("overwrite").parquet(out)
        files.append([os.path.join(out, f) for f in os.listdir(out) if f.endswith(".parquet")][0])
    os.makedirs(os.path.join(dst, f"{table}.parquet"))
    return dst, files


def land(files, dst, table, upto):
    """Land the first ``upto`` parts; modification times follow arrival order,
    which is the order the file source reads them in."""
    base = time.time() - 3600
    for i, f in enumerate(files[:upto]):
        target = os.path.join(dst, f"{table}.parquet", f"part-{i:03d}.parquet")
        if not os.path.exists(target):
            shutil.copy(f, target)
            os.utime(target, (base + i * 10, base + i * 10))


def as_rows(df):
    return rows(df.toPandas())


@pytest.fixture(scope="module")
def split_readings(spark, sf001):
    return split_source(spark, sf001, "readings", READINGS, "stored_at", 4)


def test_window_medians_stream_across_batches_and_restart(spark, sf001, split_readings):
    dst, files = split_readings
    run = StreamRun(tempfile.mkdtemp(prefix="run-"))
    land(files, dst, "readings", 2)
    ticks.stream_window_medians(spark, dst, run, max_files_per_trigger=1)
    land(files, dst, "readings", 4)
    resumed = ticks.stream_window_medians(spark, dst, run, max_files_per_trigger=1)
    whole = jobs.stream_window_medians(spark, sf001)
    assert as_rows(resumed) == as_rows(whole)
    assert resumed.groupBy("patient", "tick").count().filter("count > 1").count() == 0


def test_status_stream_across_batches_and_restart(spark, sf001):
    dst, files = split_source(spark, sf001, "ledger", LEDGER, "sent_at", 3)
    run = StreamRun(tempfile.mkdtemp(prefix="run-"))
    land(files, dst, "ledger", 1)
    sledger.stream_status(spark, dst, run, max_files_per_trigger=1)
    land(files, dst, "ledger", 3)
    resumed = sledger.stream_status(spark, dst, run, max_files_per_trigger=1)
    assert as_rows(resumed) == as_rows(jobs.dispatch_status(spark, sf001))
    alerts = sledger.stream_dispatch_monitor(spark, dst, StreamRun(tempfile.mkdtemp(prefix="run-")),
                                             max_files_per_trigger=1)
    assert as_rows(alerts) == as_rows(jobs.stream_dispatch_monitor(spark, sf001))


def test_feed_stream_equals_its_batch_meaning(spark, sf001, split_readings):
    dst, files = split_readings
    land(files, dst, "readings", 4)
    run = StreamRun(tempfile.mkdtemp(prefix="run-"))
    cut = ticks.stream_feed(spark, dst, run, max_files_per_trigger=2)
    whole = jobs.stream_feed(spark, sf001)
    assert as_rows(cut) == as_rows(whole)


def test_order_of_rows_changes_nothing(spark, sf001):
    """The later half of the readings comes in the first file."""
    dst, files = split_source(spark, sf001, "readings", READINGS, F.col("stored_at").desc(), 4)
    land(files, dst, "readings", 4)
    for one in (ticks.stream_feed, ticks.stream_window_medians):
        run = StreamRun(tempfile.mkdtemp(prefix="run-"))
        turned = as_rows(one(spark, dst, run, max_files_per_trigger=1))
        assert turned == as_rows(getattr(jobs, one.__name__)(spark, sf001))
        assert turned == as_rows(one(spark, dst, run))  # nothing new, nothing twice


def test_table_folder_that_only_spark_can_open(spark, sf001):
    """The default file system maps /tables to a folder that this machine has elsewhere."""
    home = tempfile.mkdtemp(prefix="store-")
    labs = spark.read.parquet(os.path.join(sf001, "labs.parquet"))
    labs.repartition(2).write.parquet(f"{home}/labs.parquet")
    shutil.copy(os.path.join(sf001, "encounters.parquet"), home)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    before = conf.get("fs.defaultFS")
    settings = {"fs.defaultFS": "viewfs://tables/", "fs.viewfs.mounttable.tables.link./tables": f"file://{home}"}
    out = tempfile.mkdtemp(prefix="out-")
    try:
        for k, v in settings.items():
            conf.set(k, v)
        for name in ("labs", "encounters"):
            stream = stream_table(spark, "/tables", name)
            run_to_end(stream.writeStream.format("parquet").option("checkpointLocation", f"file://{out}/{name}-state").option("path", f"file://{out}/{name}"))
    finally:
        conf.set("fs.defaultFS", before)
    for name in ("labs", "encounters"):
        assert spark.read.parquet(f"file://{out}/{name}").count() == spark.read.parquet(os.path.join(sf001, f"{name}.parquet")).count()


def test_readings_are_staged_by_the_tasks_that_read_them(spark, split_readings):
    dst, files = split_readings
    land(files, dst, "readings", 4)
    run = StreamRun(tempfile.mkdtemp(prefix="run-"))
    ticks.stream_window_medians(spark, dst, run)
    staged = spark.read.parquet(run.out("staged"))
    assert staged.select(F.regexp_extract(F.input_file_name(), "part-([0-9]+)-", 1).alias("task")).distinct().count() > 1
