"""Reading the drilling source tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from boreline.sources.schemas import SCHEMAS


class SchemaMismatch(ValueError):
    """A source table's columns or types differ from its declared schema."""


def _strip_nullability(dtype: T.DataType) -> T.DataType:
    if isinstance(dtype, T.StructType):
        return T.StructType([T.StructField(f.name, _strip_nullability(f.dataType), True)
                             for f in dtype.fields])
    if isinstance(dtype, T.ArrayType):
        return T.ArrayType(_strip_nullability(dtype.elementType), True)
    if isinstance(dtype, T.MapType):
        return T.MapType(_strip_nullability(dtype.keyType),
                         _strip_nullability(dtype.valueType), True)
    return dtype


def check_schema(name: str, actual: T.StructType, declared: T.StructType) -> None:
    """Fail unless ``actual`` has exactly the declared columns and types.

    Nullability is ignored; names, order and types, nested ones included,
    must match, so that nothing is coerced silently.
    """
    if _strip_nullability(actual) != _strip_nullability(declared):
        raise SchemaMismatch(
            f"table {name}: found {actual.simpleString()}, expected {declared.simpleString()}")


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str, check: bool = True) -> DataFrame:
    """Read one source table in Parquet with its declared schema.

    The stored schema (from file footers only) is checked first; the data is
    then read with the declared schema, so later scans skip inference and
    prune columns and push filters into the Parquet reader.
    """
    declared = SCHEMAS[name]
    path = table_path(source_dir, name)
    if check:
        check_schema(name, spark.read.parquet(path).schema, declared)
    return spark.read.schema(declared).parquet(path)


def read_tables(spark: SparkSession, source_dir: str, names, check: bool = True) -> dict[str, DataFrame]:
    return {n: read_table(spark, source_dir, n, check) for n in names}
