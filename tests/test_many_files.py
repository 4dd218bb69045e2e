"""Ingesting many small files takes far fewer tasks than files, so what tasks report stays small."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from strata.session import fresh_dir
from strata.sources.schemas import ENVELOPE
from strata.streaming.publish import publish_stream

FILES = 120


def tasks_of_jobs(spark, run) -> int:
    """Number of tasks in the jobs that ``run`` starts."""
    context = spark.sparkContext
    tracker = context.statusTracker()
    group = fresh_dir(spark, "marker")
    context.setJobGroup(group, "marks the first job")
    context.parallelize([0], 1).count()
    context.setLocalProperty("spark.jobGroup.id", None)
    job, tasks = max(tracker.getJobIdsForGroup(group)) + 1, 0
    run()
    while (info := tracker.getJobInfo(job)) is not None:
        stages = [tracker.getStageInfo(s) for s in info.stageIds]
        tasks += sum(s.numTasks for s in stages if s is not None)
        job += 1
    return tasks


def land(folder: str, ending: str, text) -> None:
    os.makedirs(folder, exist_ok=True)
    for i in range(FILES):
        with open(f"{folder}/{i:03d}.{ending}", "w", encoding="utf-8") as f:
            f.write(text(i))


def land_events(spark, root):
    """One made-up message per file."""
    rows = spark.range(0, FILES, 1, FILES).selectExpr(
        "cast(id as string) key", """encode('{"event_id": "e"}', 'utf-8') value""", "'marketing' topic",
        "0 partition", "id offset")
    rows.select(*[F.col(f.name).cast(f.dataType) for f in ENVELOPE.fields]).write.parquet(f"{root}/events")


def land_customers(root):
    land(f"{root}/customers", "json", lambda i: f'{{"customer_id": {i}, "operation": "NEW", "timestamp": 1}}\n')


@pytest.fixture
def small_tasks(spark):
    """A session whose tasks read little each, so that many files would need many tasks."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "8m")
    return session


def test_publishing_many_small_files_takes_few_tasks(spark):
    root = fresh_dir(spark, "many-files")
    spark.range(0, FILES, 1, FILES).write.parquet(f"{root}/silver")
    schema = spark.read.parquet(f"{root}/silver").schema
    tasks = tasks_of_jobs(spark, lambda: publish_stream(spark, f"{root}/silver", schema, f"{root}/gold",
                                                        f"{root}/checkpoint"))
    assert spark.read.parquet(f"{root}/gold").count() == FILES
    assert 0 < tasks < FILES
