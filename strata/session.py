"""Session settings shared by all jobs: time zone, run clock and work folders."""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: Conf key through which a caller can pin the run clock of every job in a session.
CLOCK_CONF = "strata.run.clock"


def local_session(app: str = "strata", cores: int | str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session configured the way the jobs expect (UTC, AQE, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


#: What opening a file counts for when files are dealt to tasks: about the size of a small landed file.  Spark's own
#: 4 MB lets 32 files at most share a task, and each task reports more to the driver than the names of its files.
SMALL_FILE_OPEN_COST = 16 << 10


def small_files_session(spark: SparkSession, files: int) -> SparkSession:
    """A session with the settings of ``spark`` that looks up to ``files`` input paths up without a job.

    By default Spark starts one task per path once there are more than 32 of them, and each task's answer is several
    times as large as the path.  Small files are read in about as many tasks as there are cores, however many they
    are.  The given session keeps its settings, also while other threads use it.
    """
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            session.conf.set(key, value)
    session.conf.set("spark.sql.sources.parallelPartitionDiscovery.threshold", str(files))
    session.conf.set("spark.sql.files.openCostInBytes", str(SMALL_FILE_OPEN_COST))
    return session


def run_clock(spark: SparkSession, clock: _dt.datetime | str | None = None) -> Column:
    """The run clock as a TIMESTAMP column.

    An explicit ``clock`` wins, then the session setting ``strata.run.clock``
    (ISO 8601; a time without zone is UTC); otherwise the query's own
    ``current_timestamp()`` is used, which Spark evaluates once per query so
    every row of a run carries the same value.
    """
    if clock is None:
        clock = spark.conf.get(CLOCK_CONF, None) or None
    if clock is None:
        return F.current_timestamp()
    if not isinstance(clock, _dt.datetime):
        clock = _dt.datetime.fromisoformat(str(clock).replace("Z", "+00:00"))
    if clock.tzinfo is None:
        clock = clock.replace(tzinfo=_dt.timezone.utc)
    micros = int(round(clock.timestamp() * 1_000_000))
    return F.timestamp_micros(F.lit(micros))


def start_clock(spark: SparkSession, clock: _dt.datetime | str | None = None) -> _dt.datetime | str:
    """The run clock to pass to every query of one run: as given, as set for the session, or now."""
    return clock or spark.conf.get(CLOCK_CONF, None) or _dt.datetime.now(_dt.timezone.utc)


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this is the place every executor can read and write, so jobs
    that must materialise intermediate tables or streaming positions put them
    there.  Only when the session names no such folder (local runs, tests) is a
    private one created and registered.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="strata-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared root for one run of one job."""
    return f"{shared_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
