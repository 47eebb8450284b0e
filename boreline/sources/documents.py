"""Nested documents exported as JSON lines, read with their declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from boreline.session import fresh_output_dir
from boreline.sources.schemas import SCHEMAS


def parse_documents(lines: DataFrame, schema: T.StructType, key: str) -> DataFrame:
    """Parse each line of ``value`` into ``document``; ``reason`` says why one can't be used, else it is null.

    A line is broken if it isn't one JSON object or a value doesn't have its
    declared type, however deep it lies.  A document without its key can't be
    joined to anything and is set aside too.  Fields that the schema lacks are ignored.
    """
    wanted = T.StructType([*schema.fields, T.StructField("_broken", T.StringType())])
    parsed = F.from_json("value", wanted, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_broken"})
    rows = lines.where(F.trim("value") != "").select("value", parsed.alias("_parsed"))
    reason = (F.when(F.col("_parsed").isNull() | F.col("_parsed._broken").isNotNull(), "broken")
              .when(F.col(f"_parsed.{key}").isNull(), f"no {key}"))
    return rows.select("value", F.struct(*(F.col(f"_parsed.{c}").alias(c) for c in schema.names)).alias("document"), reason.alias("reason"))


def load_json_documents(spark: SparkSession, path: str, out_dir: str | None = None, table: str = "bha_performance",
                        key: str = "uid") -> tuple[DataFrame, DataFrame]:
    """Load a JSON-lines export of a document collection; returns the documents and the lines set aside.

    Good documents are written to ``out_dir/documents`` in the table's schema,
    all others to ``out_dir/set_aside`` with their text and the ``reason``, so no
    line is lost and a corrected one can be delivered again.  Empty lines say nothing and are skipped.
    """
    out = out_dir or fresh_output_dir(spark, "json_documents")
    parsed = parse_documents(spark.read.text(path), SCHEMAS[table], key)
    parsed.where("reason IS NULL").select("document.*").write.mode("overwrite").parquet(f"{out}/documents")
    parsed.where("reason IS NOT NULL").select("value", "reason").write.mode("overwrite").parquet(f"{out}/set_aside")
    return spark.read.schema(SCHEMAS[table]).parquet(f"{out}/documents"), spark.read.parquet(f"{out}/set_aside")
