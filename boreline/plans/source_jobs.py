"""Loading the drilling sources into typed copies."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boreline.functions.columns import nan_count_deep, nan_to_null_deep
from boreline.session import fresh_output_dir
from boreline.sources.schemas import SCHEMAS, SOURCE_TABLES
from boreline.sources.tables import read_table


def typed_copy(df: DataFrame) -> DataFrame:
    """The table with NaN turned into NULL in every DOUBLE value, nested ones included."""
    return df.select(*[nan_to_null_deep(F.col(f.name), f.dataType).alias(f.name)
                       for f in df.schema.fields])


def nan_total(df: DataFrame):
    parts = [nan_count_deep(F.col(f.name), f.dataType) for f in df.schema.fields]
    return reduce(lambda a, b: a + b, parts)


def drilling_sources_load(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read the eight sources with their declared schemas and write typed copies.

    A table whose stored columns or types differ from the declared schema
    fails the job.  Every row is kept; NaN becomes NULL.  Returns one row per
    table with its row count and the number of values changed.
    """
    target = out_dir or fresh_output_dir(spark, "sources")
    summaries = []
    for name in SOURCE_TABLES:
        df = read_table(spark, source_dir, name)
        typed_copy(df).write.mode("overwrite").parquet(f"{target}/{name}")
        summaries.append(df.agg(F.count(F.lit(1)).alias("row_count"),
                                F.coalesce(F.sum(nan_total(df)), F.lit(0)).cast("long").alias("nan_to_null"))
                         .select(F.lit(name).alias("table_name"), "row_count", "nan_to_null"))
    return reduce(DataFrame.unionByName, summaries)


def read_typed_copy(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{out_dir}/{name}")
