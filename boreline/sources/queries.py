"""Stored SQL texts with named parameters, run over the source tables."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from boreline.sources.schemas import SCHEMAS
from boreline.sources.tables import check_schema, read_table


class QueryRefused(ValueError):
    """A stored query isn't a single reading query, or its values don't fit its parameters."""


def _require_one_query(spark: SparkSession, text: str) -> None:
    """Let Spark's parser judge: the text must be one statement, and one that can stand in a FROM clause.

    Only queries can.  Nothing is run before both are known.
    """
    parser = spark._jsparkSession.sessionState().sqlParser()
    for form in (text, f"SELECT * FROM (\n{text}\n)"):
        try:
            parser.parsePlan(form)
        except ParseException as error:
            raise QueryRefused(f"not exactly one query that only reads: {error}") from error


def _query_session(spark: SparkSession, source_dir: str, text: str) -> SparkSession:
    """A session of its own with the caller's settings, where only the source tables have names."""
    own = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if own.conf.isModifiable(key):
            own.conf.set(key, value)
    for name in SCHEMAS:
        if re.search(rf"\b{name}\b", text, re.IGNORECASE):
            read_table(own, source_dir, name).createOrReplaceTempView(name)
    return own


def scan_query(spark: SparkSession, source_dir: str, text: str, values: Mapping[str, object],
               columns: str | T.StructType) -> DataFrame:
    """The rows of a stored query over the source tables, for reports that start from one reviewed text.

    ``text`` names parameters as ``:name``.  Spark binds ``values`` to them as
    literals after parsing, so quotes, comment marks or SQL words in a value
    stay part of the value.  Filters on parameters reach the table scans.

    Fails before any row is read if the text isn't exactly one query that only
    reads, if a parameter has no value or a value no parameter (``QueryRefused``), or if
    the result's columns differ from ``columns`` in name, order or type (``SchemaMismatch``).
    """
    text = text.strip().removesuffix(";")
    _require_one_query(spark, text)
    own = _query_session(spark, source_dir, text)

    def bound(given: Mapping[str, object]) -> DataFrame | None:
        """The analysed query, or None if a parameter is left without a value."""
        try:
            return own.sql(text, args=dict(given))
        except AnalysisException as error:
            if error.getCondition() == "UNBOUND_SQL_PARAMETER":
                return None
            raise

    result = bound(values)
    if result is None:
        raise QueryRefused(f"a parameter of the query has no value; given are {sorted(values)}")
    surplus = [name for name in values if bound({k: v for k, v in values.items() if k != name}) is not None]
    if surplus:
        raise QueryRefused(f"the query has no parameters named {surplus}")
    expected = T.StructType.fromDDL(columns) if isinstance(columns, str) else columns
    check_schema("of the query", result.schema, expected)
    return result
