"""Intermediate tables of one run, kept in the shared folder so that lost executors cost no results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.session import fresh_dir, shared_root


def settled(df: DataFrame) -> DataFrame:
    """The rows of ``df``, computed once and kept in the checkpoint folder (meant for narrow rows)."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def measured(df: DataFrame) -> DataFrame:
    """The rows of ``df``, written to the shared folder and read back, so that Spark knows their size.

    A join with them then moves the other side's rows only if these are too many to broadcast.
    """
    path = fresh_dir(df.sparkSession, "measured")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Staging:
    """Parquet tables written during one run; leaving the ``with`` block removes the run's own folder.

    Results that outlive the block must be :func:`settled` first.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.root = fresh_dir(spark, purpose)

    def __enter__(self) -> "Staging":
        return self

    def __exit__(self, *_) -> None:
        self._delete(self.root)

    def _delete(self, path: str) -> None:
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)

    def table(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.root}/{name}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def discard(self, name: str) -> None:
        """Remove a table of this run that is no longer read."""
        self._delete(f"{self.root}/{name}")


def unused_name(rows: DataFrame, name: str) -> str:
    """``name``, or with more underscores in front where ``rows`` has such a column already."""
    taken = {c.lower() for c in rows.columns}
    while name.lower() in taken:
        name = "_" + name
    return name
