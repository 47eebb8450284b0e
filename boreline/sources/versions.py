"""Tables that grow by deliveries, kept as whole versions so that a stopped run leaves the last one readable."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from boreline.session import materialize


def last_version(spark: SparkSession, table: str) -> tuple[int, DataFrame | None]:
    """The highest version number in use, and the rows of the last version written completely."""
    path = spark._jvm.org.apache.hadoop.fs.Path
    files = path(table).getFileSystem(spark._jsc.hadoopConfiguration())
    found = sorted(int(f.getPath().getName().split("=")[1]) for f in files.globStatus(path(f"{table}/version=*")) or [])
    whole = [n for n in found if files.exists(path(f"{table}/version={n}/_SUCCESS"))]
    return (found or [0])[-1], spark.read.parquet(f"{table}/version={whole[-1]}") if whole else None


def update_table(spark: SparkSession, table: str, delivered: DataFrame,
                 merge: Callable[[DataFrame | None, DataFrame], DataFrame]) -> DataFrame:
    """Merge delivered rows into a table and return it; a delivery that brings nothing new writes nothing."""
    number, stored = last_version(spark, table)
    merged = merge(stored, delivered)
    if stored is not None:
        merged = materialize(merged, "merged")
        if merged.exceptAll(stored).isEmpty():
            return stored
    merged.write.parquet(f"{table}/version={number + 1}")
    return spark.read.parquet(f"{table}/version={number + 1}")
