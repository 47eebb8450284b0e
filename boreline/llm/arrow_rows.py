"""Helpers for tasks that work on Arrow batches."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def with_columns(docs: DataFrame, id_column: str, ddl: str) -> T.StructType:
    """The id column as it is in ``docs``, then the columns of ``ddl``."""
    own = T.StructField(id_column, docs.schema[id_column].dataType)
    return T.StructType([own, *T.StructType.fromDDL(ddl).fields])


def one_task_each(rows: DataFrame, key: str) -> DataFrame:
    """Spread few rows that stand for much work, such as file names, over as many tasks.

    The number is given because adaptive execution would join tasks whose rows are short.
    """
    return rows.repartitionByRange(max(1, rows.count()), key)


@contextmanager
def short_batches(spark: SparkSession, rows: int):
    """What is computed meanwhile moves at most so many rows at once between Spark and Python, for rows that are long."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = int(spark.conf.get(setting))
    spark.conf.set(setting, min(before, rows) if before > 0 else rows)
    try:
        yield
    finally:
        spark.conf.set(setting, before)
