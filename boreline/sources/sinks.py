"""Writing reports and tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Standard CSV quoting: quote fields holding the separator, quotes or line
# breaks, double inner quotes, keep blanks, write NULL as an empty field.
CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
}


def write_single_csv(df: DataFrame, folder: str, labels: list[str] | None = None) -> None:
    """Replace ``folder`` with one CSV file holding a header line and all rows.

    Meant for bounded reports.  The rows are moved into one task only after
    all upstream work ran in parallel, so the single file costs one small
    shuffle instead of a serial upstream stage.
    """
    out = df if labels is None else df.toDF(*labels)
    (out.repartition(1).write.mode("overwrite").options(**CSV_OPTIONS)
        .option("header", "true").csv(folder))


def append_csv(df: DataFrame, folder: str) -> None:
    """Add CSV files without a header to ``folder``; existing files stay as they are."""
    df.write.mode("append").options(**CSV_OPTIONS).option("header", "false").csv(folder)


def read_csv(spark, folder: str, schema, header: bool) -> DataFrame:
    return spark.read.schema(schema).options(**CSV_OPTIONS).option("multiLine", "true").option(
        "header", str(header).lower()).csv(folder)


def join_text(c) -> F.Column:
    """An array of texts as one comma-joined text without spaces, NULL kept."""
    return F.array_join(c, ",")


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
