"""The completed sensor record stored by day, so that jobs read only the days they need."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from boreline.operators.cleaning import KEY, finite_readings
from boreline.operators.completed_record import completed_marks
from boreline.operators.phases import rows_in_windows
from boreline.session import materialize, path_exists
from boreline.sources.schemas import SCHEMAS, TRACE_VALUE_COLUMNS

STORED = T.StructType([SCHEMAS["traces"][c] for c in (*KEY, *TRACE_VALUE_COLUMNS)]).add("source", "string").add("day", "date")


def _stored(spark: SparkSession, archive: str, part: str) -> DataFrame:
    path = f"{archive}/{part}"
    rows = spark.read.schema(STORED).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], STORED)
    return rows.select(*STORED.names)


def _day_digests(rows: DataFrame, name: str) -> DataFrame:
    """A digest of each day's rows that does not depend on their order."""
    digest = F.struct(F.count("*"), F.sum(F.xxhash64(*STORED.names).cast("decimal(38,0)")))
    return rows.groupBy("day").agg(digest.alias(name))


def add_readings(spark: SparkSession, archive: str, live: DataFrame, recovered: DataFrame) -> None:
    """Add a delivery of live and recovered readings.

    All different rows delivered so far are kept beside the record, both by
    day.  Days with unseen rows are completed anew from all their rows, so
    neither order nor repetition of deliveries matters, and those that come out
    different are replaced.  Rows count as seen only once their days are
    written; a stopped run is made good by running it again.

    Rows move once, in the order of days, wells and hours; each file stored
    from then on holds few days, so writing by day needs no further shuffle.
    """
    named = lambda traces, source: finite_readings(traces).withColumns({"source": F.lit(source), "day": F.to_date("timepoint")})
    rows = named(live, "live").unionByName(named(recovered, "recovered")).select(*STORED.names)
    seen = _stored(spark, archive, "delivered").join(F.broadcast(rows.select("day").distinct()), "day", "left_semi")
    both = rows.withColumn("new", F.lit(True)).unionByName(seen.withColumn("new", F.lit(False)))
    marked = materialize(completed_marks(both), "delivered_rows")
    days = materialize(marked.where("new").select("day").distinct(), "days")
    touched = marked.join(F.broadcast(days), "day", "left_semi")
    # A row without a well stands for a day, so that one left without readings is replaced too.
    done = touched.where("kept").select(*STORED.names).unionByName(days, allowMissingColumns=True)
    before = _day_digests(_stored(spark, archive, "completed").join(F.broadcast(days), "day", "left_semi"), "before")
    changed = _day_digests(done, "after").join(before, "day", "left").where("NOT after <=> before").select("day")
    changed = materialize(changed, "changed_days")
    by_day = lambda df: df.select(*STORED.names).sortWithinPartitions("day", *KEY).write.partitionBy("day")
    (by_day(done.join(F.broadcast(changed), "day", "left_semi")).mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .parquet(f"{archive}/completed"))
    by_day(touched.where("new")).mode("append").parquet(f"{archive}/delivered")


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    """The whole completed record, with its ``day``.

    A filter on ``day`` opens only those days; within a day, rows are sorted by
    well and time, so one on the well skips most of each file.
    """
    return _stored(spark, archive, "completed").where("well_info_id IS NOT NULL")


def read_well(spark: SparkSession, archive: str, well_info_id: int, start, end) -> DataFrame:
    """One well's completed readings from ``start`` to ``end``, both included."""
    first, last = (F.lit(t).cast("timestamp_ntz") for t in (start, end))
    return (read_archive(spark, archive).where(F.col("day").between(F.to_date(first), F.to_date(last)))
            .where((F.col("well_info_id") == well_info_id) & F.col("timepoint").between(first, last)).drop("day"))


def read_windows(spark: SparkSession, archive: str, windows: DataFrame) -> DataFrame:
    """Completed readings strictly inside their well's drilling windows, with the window's section.

    Opens only days that a window touches: those are few (one value a calendar
    day, however many wells), so their list is made first and filters the folders.
    """
    spans = windows.where("start_time < end_time").select(F.explode(F.sequence(F.to_date("start_time"), F.to_date("end_time"))).alias("day"))
    days = [r.day for r in spans.distinct().collect()]
    return rows_in_windows(read_archive(spark, archive).where(F.col("day").isin(days)), windows).drop("day")


def archived_days(spark: SparkSession, archive: str) -> DataFrame:
    """What the archive holds for each well and day."""
    return read_archive(spark, archive).groupBy("well_info_id", "day").agg(
        F.count("*").alias("readings"), F.count(F.when(F.col("source") == "recovered", 1)).alias("recovered"),
        F.min("timepoint").alias("first_time"), F.max("timepoint").alias("last_time"))
