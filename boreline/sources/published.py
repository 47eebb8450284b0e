"""Sets of tables that readers always see whole, all from the same run."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def _folder(spark: SparkSession, path: str):
    """The Hadoop file system of a folder, and a function that makes paths in it."""
    make = spark._jvm.org.apache.hadoop.fs.Path
    return make(path).getFileSystem(spark._jsc.hadoopConfiguration()), make


def published_runs(spark: SparkSession, mart_dir: str) -> list[str]:
    """Names of the finished runs, oldest first."""
    files, path = _folder(spark, mart_dir)
    return sorted(f.getPath().getName() for f in files.globStatus(path(f"{mart_dir}/published/*")) or [])


def read_published(spark: SparkSession, mart_dir: str, run: str | None = None) -> dict[str, DataFrame]:
    """All tables of one finished run, the latest by default.

    The run is chosen once, so its tables belong together however many runs finish meanwhile.
    """
    run = run or next(reversed(published_runs(spark, mart_dir)), None)
    if run is None:
        raise FileNotFoundError(f"nothing has been published below {mart_dir}")
    files, path = _folder(spark, mart_dir)
    names = sorted(f.getPath().getName() for f in files.listStatus(path(f"{mart_dir}/runs/{run}")))
    return {name: spark.read.parquet(f"{mart_dir}/runs/{run}/{name}") for name in names}


def publish(spark: SparkSession, mart_dir: str, tables: Mapping[str, DataFrame]) -> str:
    """Write a set of tables and then switch readers to it; returns the run's name.

    Tables go to a new folder that no reader looks into.  Creating one empty
    file with the run's name publishes them all, which every file system does at once or not at
    all.  A run that fails or is stopped before leaves the previous set in place, and its folder unused.
    """
    number = int(next(reversed(published_runs(spark, mart_dir)), "0").split("-")[0]) + 1
    run = f"{number:09d}-{uuid.uuid4().hex[:8]}"
    for name, table in tables.items():
        table.write.parquet(f"{mart_dir}/runs/{run}/{name}")
    files, path = _folder(spark, mart_dir)
    files.create(path(f"{mart_dir}/published/{run}"), False).close()
    return run
