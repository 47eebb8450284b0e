"""Streaming ingest of trace files into clean, incrementally maintained tables.

Trace files are read as a stream with the declared schema.  Each micro-batch
(``foreachBatch``) does three things:

1. Stores its rows under ``raw/well_info_id=/day=/batch=``.  Only that
   batch's partitions are overwritten, so a batch replayed after a failure
   writes the same files again instead of adding copies.
2. Recomputes, for every (well, day) the batch touched, the distinct raw rows
   with their copy counts and status (clean, conflict, repeat, null depth)
   from all raw rows of that partition, and replaces those partitions of the
   ``rows`` table with dynamic partition overwrite.  A (well, second) lives
   in one (well, day), so a conflicting copy arriving much later still
   removes the row, and the result does not depend on arrival order.
3. Optionally refreshes derived tables for the touched partitions.

Progress is checkpointed by Structured Streaming; a restart resumes from the
last committed batch.  Partitions not touched by a batch are never rewritten.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boreline.functions.columns import on_bottom
from boreline.operators import telemetry
from boreline.operators.cleaning import finite_readings
from boreline.session import checkpoint_root, fresh_output_dir, materialize, path_exists
from boreline.sources.published import publish, published_runs, read_published
from boreline.sources.schemas import SCHEMAS, TRACE_COLUMNS
from boreline.sources.tables import table_path

PART = ["well_info_id", "day"]
DYNAMIC = {"partitionOverwriteMode": "dynamic"}


def _write_partitions(df: DataFrame, path: str, partition_by, gather: bool = True) -> None:
    """Replace the partitions that ``df`` has rows of.

    Rows are gathered by partition first, unless they already are: otherwise
    every task would write a small file into each partition.
    """
    rows = df.hint("rebalance", *map(F.col, partition_by)) if gather else df
    rows.write.mode("overwrite").options(**DYNAMIC).partitionBy(*partition_by).parquet(path)


def row_states(raw: DataFrame) -> DataFrame:
    """Distinct raw rows of whole partitions with copy counts and status.

    Rows move once, by well and day, of which a task holds a day's seconds at most, and stay there.
    """
    distinct = raw.repartition(*PART).groupBy(*PART, *[c for c in TRACE_COLUMNS if c != "well_info_id"]).agg(
        F.count(F.lit(1)).alias("copies"))
    variants = F.count("hole_depth").over(Window.partitionBy(*PART, "timepoint"))
    return distinct.withColumn("_variants", variants).withColumn(
        "status", F.when(F.col("hole_depth").isNull(), F.lit("null_depth"))
        .when(F.col("_variants") > 1, F.lit("conflict")).otherwise(F.lit("clean"))).drop("_variants")


def clean_from_states(states: DataFrame) -> DataFrame:
    return states.where(F.col("status") == "clean").select(*TRACE_COLUMNS)


def quarantine_from_states(states: DataFrame) -> DataFrame:
    """Quarantined rows with reasons, copies expanded as cleaning counts them."""
    reps = (F.when(F.col("status") == "clean", F.col("copies") - 1)
            .otherwise(F.col("copies"))).cast("int")
    reason = F.when(F.col("status") == "clean", F.lit("repeat")).otherwise(F.col("status"))
    return (states.withColumn("_n", reps).where(F.col("_n") > 0)
            .withColumn("_i", F.explode(F.sequence(F.lit(1), F.col("_n"))))
            .select(*TRACE_COLUMNS, reason.alias("reason")))


def replace_wells(result: DataFrame, wells: DataFrame, path: str) -> None:
    """Replace the partitions of ``wells`` in a table partitioned by well.

    Wells without result rows get one marker row of NULLs, since a dynamic
    overwrite with no rows would leave their old partition in place.
    """
    result = materialize(result, "well_results")
    markers = wells.join(result.select("well_info_id").distinct(), "well_info_id", "left_anti")
    filler = markers.select("well_info_id", *[F.lit(None).cast(f.dataType).alias(f.name)
                                              for f in result.schema.fields
                                              if f.name != "well_info_id"])
    _write_partitions(result.unionByName(filler), path, ["well_info_id"])


def _watch_target(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """The folder to watch and a file-name filter for a file or folder path."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.isDirectory(hpath):
        return path, None
    return str(hpath.getParent().toString()), hpath.getName()


def _long_ids(df: DataFrame) -> DataFrame:
    """Partition columns are read in the narrowest type that fits; well ids stay long."""
    return df.withColumn("well_info_id", F.col("well_info_id").cast("long"))


class TraceIngest:
    """State folder and batch logic of one trace ingest."""

    def __init__(self, spark: SparkSession, out_dir: str, hourly: bool = False,
                 stalls_min_seconds: int | None = None, per_well: dict | None = None, status: bool = False):
        """``status`` keeps a board of all wells.  ``per_well`` maps a table name to a function of the touched wells' clean
        readings; its result (keyed by ``well_info_id``) replaces those wells'
        partitions of that table after every batch."""
        checkpoint_root(spark)
        self.spark = spark
        self.out = out_dir.rstrip("/")
        self.hourly = hourly
        self.stalls_min_seconds = stalls_min_seconds
        self.per_well = per_well or {}
        self.status = status

    @property
    def rows_path(self) -> str:
        return f"{self.out}/rows"

    def states(self) -> DataFrame:
        """All distinct rows with their status; none before the first batch with rows."""
        if not path_exists(self.spark, self.rows_path):
            empty = finite_readings(self.spark.createDataFrame([], SCHEMAS["traces"]))
            return row_states(empty.withColumn("day", F.to_date("timepoint")))
        return _long_ids(self.spark.read.parquet(self.rows_path))

    def _derived(self, name: str, compute) -> DataFrame:
        """A table kept by batches, or what ``compute`` makes of no readings if no batch has had any."""
        path = f"{self.out}/{name}"
        return _long_ids(self.spark.read.parquet(path)) if path_exists(self.spark, path) else compute(self.clean())

    def clean(self) -> DataFrame:
        return clean_from_states(self.states())

    def quarantine(self) -> DataFrame:
        return quarantine_from_states(self.states())

    def _partitions(self, table: str, touched_pairs, by_day: bool = True) -> DataFrame | None:
        """Only the touched partitions of a partitioned table, read by path.

        Listing the whole table each batch would grow with its history; the
        touched (well, day) pairs are bounded by one batch.
        """
        root = f"{self.out}/{table}"
        if by_day:
            paths = [f"{root}/well_info_id={w}/day={d}" for w, d in touched_pairs]
        else:
            paths = sorted({f"{root}/well_info_id={w}" for w, _ in touched_pairs})
        fs_paths = [p for p in paths if path_exists(self.spark, p)]
        if not fs_paths:
            return None
        return _long_ids(self.spark.read.option("basePath", root).parquet(*fs_paths))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        rows = finite_readings(batch).withColumn("day", F.to_date("timepoint"))
        _write_partitions(rows.withColumn("batch", F.lit(batch_id)), f"{self.out}/raw",
                          ["well_info_id", "day", "batch"])
        pairs = [(r.well_info_id, r.day) for r in rows.select(*PART).distinct().collect()]
        if not pairs:
            return
        touched = self.spark.createDataFrame(pairs, "well_info_id long, day date")
        raw = self._partitions("raw", pairs)
        _write_partitions(row_states(raw.drop("batch")), self.rows_path, PART, gather=False)
        if self.hourly:
            self._refresh_hourly(touched, pairs)
        if self.stalls_min_seconds is not None:
            self._refresh_stalls(touched, pairs)
        if self.status:
            self._refresh_status(touched, pairs)
        if self.per_well:
            wells = touched.select("well_info_id").distinct()
            clean = clean_from_states(self._partitions("rows", pairs, by_day=False))
            for name, compute in self.per_well.items():
                replace_wells(compute(clean), wells, f"{self.out}/{name}")

    def _replace_days(self, table: str, result: DataFrame, touched: DataFrame) -> None:
        """Replace the touched days of a table kept by well and day; one without result rows gets a row of NULLs."""
        markers = touched.join(result.select(*PART).distinct(), PART, "left_anti")
        filler = markers.select(*PART, *[F.lit(None).cast(f.dataType).alias(f.name)
                                         for f in result.schema.fields if f.name not in PART])
        _write_partitions(result.unionByName(filler), f"{self.out}/{table}", PART)

    def _refresh_hourly(self, touched: DataFrame, pairs) -> None:
        stats = telemetry.hourly_channel_stats(clean_from_states(self._partitions("rows", pairs)))
        self._replace_days("hourly", stats.withColumn("day", F.to_date("hour")), touched)

    def hourly_stats(self) -> DataFrame:
        return (self._derived("hourly", telemetry.hourly_channel_stats).where(F.col("hour").isNotNull())
                .select("well_info_id", "hour", "readings", "on_bottom_readings", "max_depth",
                        "avg_rop", "avg_wt_on_bit", "avg_rotary", "avg_diff_press"))

    def _refresh_status(self, touched: DataFrame, pairs) -> None:
        """Bring the board up to date for the touched wells.

        The last reading of every (well, day) is kept, so one that a late
        conflicting copy takes back gives way to the one before it without
        reading the well's record.  Only the last two days of a touched well are read again.
        """
        self._replace_days("day_ends", telemetry.day_ends(clean_from_states(self._partitions("rows", pairs))), touched)
        days = self._partitions("day_ends", pairs, by_day=False).where(F.col("last_time").isNotNull())
        latest = materialize(telemetry.latest_ends(days), "latest")
        last = [(r.well_info_id, r.day) for r in latest.select("well_info_id", F.to_date("last_time").alias("day")).collect()]
        rows = self._partitions("rows", [(w, d - dt.timedelta(days=k)) for w, d in last for k in (0, 1)])
        recent = self.clean().limit(0) if rows is None else clean_from_states(rows)
        replace_wells(telemetry.well_status(latest, recent), touched.select("well_info_id").distinct(), f"{self.out}/status")

    def well_status(self) -> DataFrame:
        empty = lambda clean: telemetry.well_status(telemetry.latest_ends(telemetry.day_ends(clean)), clean)
        return (self._derived("status", empty).where(F.col("last_time").isNotNull())
                .select("well_info_id", "last_time", "hole_depth", "state", "last_on_bottom", "footage_24h"))

    def _days_of(self, well) -> list:
        """Days present in the state table for one well, from the folder listing."""
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(f"{self.rows_path}/well_info_id={well}")
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(path):
            return []
        names = [st.getPath().getName() for st in fs.listStatus(path)]
        return sorted(dt.date.fromisoformat(n[4:]) for n in names if n.startswith("day="))

    def _stall_continues(self, edges: list) -> set:
        """Of (well, earlier day, later day) edges, those a stall runs across.

        A stall crosses when the last reading of the earlier day and the first
        of the later day are both on bottom at the same depth.
        """
        if not edges:
            return set()
        pairs = sorted({(w, d) for w, a, b in edges for d in (a, b)})
        clean = clean_from_states(self._partitions("rows", pairs)).withColumn(
            "day", F.to_date("timepoint")).withColumn("_ob", on_bottom((1,)))
        ends = clean.groupBy("well_info_id", "day").agg(
            F.min_by("hole_depth", "timepoint").alias("first_depth"),
            F.min_by("_ob", "timepoint").alias("first_ob"),
            F.max_by("hole_depth", "timepoint").alias("last_depth"),
            F.max_by("_ob", "timepoint").alias("last_ob")).collect()
        info = {(r.well_info_id, r.day): r for r in ends}
        out = set()
        for w, a, b in edges:
            left, right = info.get((w, a)), info.get((w, b))
            if not left or not right:  # a day without clean rows ends no stall
                out.add((w, a, b))
            elif left.last_ob and right.first_ob and left.last_depth == right.first_depth:
                out.add((w, a, b))
        return out

    def _refresh_stalls(self, touched: DataFrame, pairs) -> None:
        """Recompute alerts only over the touched day range of each well.

        The range grows one stored day at a time while a stall runs across
        its edge, so every stall inside it is whole and alerts outside it are
        unaffected.  The well's alert partition is then rewritten from its
        kept old alerts and the new ones.
        """
        days = {}
        for w, d in pairs:
            days.setdefault(w, []).append(d)
        stored = {w: self._days_of(w) for w in days}
        lo = {w: min(ds) for w, ds in days.items()}
        hi = {w: max(ds) for w, ds in days.items()}
        old = self._partitions("alerts", [(w, None) for w in days], by_day=False)
        # Only stored alerts that run past midnight can reach into the range from outside.
        overnight = [] if old is None else old.select(
            "well_info_id", F.to_date("start_time").alias("a"), F.to_date("end_time").alias("b")).where("a < b").collect()
        while True:
            for r in sorted(overnight) * 2:
                w = r.well_info_id
                if r.a <= hi[w] and r.b >= lo[w]:
                    lo[w], hi[w] = min(lo[w], r.a), max(hi[w], r.b)
            edges = []
            for w in days:
                before = [d for d in stored[w] if d < lo[w]]
                after = [d for d in stored[w] if d > hi[w]]
                if before:
                    edges.append((w, before[-1], lo[w]))
                if after:
                    edges.append((w, hi[w], after[0]))
            crossing = self._stall_continues(edges)
            if not crossing:
                break
            for w, a, b in crossing:
                if b == lo[w]:
                    lo[w] = a
                if a == hi[w]:
                    hi[w] = b
        span = [(w, d) for w in days for d in stored[w] if lo[w] <= d <= hi[w]]
        clean = clean_from_states(self._partitions("rows", span))
        fresh = telemetry.stalled_drilling(clean, self.stalls_min_seconds)
        bounds = self.spark.createDataFrame([(w, lo[w], hi[w]) for w in days],
                                            "well_info_id long, _lo date, _hi date")
        if old is not None:
            kept = (old.where(F.col("start_time").isNotNull()).join(bounds, "well_info_id")
                    .where((F.to_date("start_time") < F.col("_lo")) | (F.to_date("start_time") > F.col("_hi")))
                    .select(*fresh.columns))
            fresh = fresh.unionByName(kept)
        replace_wells(fresh, bounds.select("well_info_id"), f"{self.out}/alerts")

    def per_well_table(self, name: str, marker_col: str) -> DataFrame:
        return self._derived(name, self.per_well[name]).where(F.col(marker_col).isNotNull())

    def alerts(self) -> DataFrame:
        none = lambda clean: telemetry.stalled_drilling(clean, self.stalls_min_seconds)
        return (self._derived("alerts", none).where(F.col("start_time").isNotNull())
                .select("well_info_id", "start_time", "end_time", "hole_depth", "readings"))

    def run(self, source_path: str, max_files_per_trigger: int | None = None) -> None:
        """Process all files available now, resuming from the checkpoint if one exists.

        ``source_path`` is a folder of trace files, or a single file, in which
        case its folder is watched for files of that name.
        """
        reader = self.spark.readStream.schema(SCHEMAS["traces"])
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        folder, pattern = _watch_target(self.spark, source_path)
        if pattern:
            reader = reader.option("pathGlobFilter", pattern)
        stream = reader.parquet(folder)
        query = (stream.writeStream.foreachBatch(self.process)
                 .option("checkpointLocation", f"{self.out}/checkpoint")
                 .trigger(availableNow=True).start())
        query.awaitTermination()


def traces_stream_ingest(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream trace files into the clean table and quarantine; return the clean table."""
    ingest = TraceIngest(spark, out_dir or fresh_output_dir(spark, "trace_ingest"))
    ingest.run(table_path(source_dir, "traces"))
    return ingest.clean()


def stream_hourly_channel_stats(spark: SparkSession, source_dir: str,
                                out_dir: str | None = None) -> DataFrame:
    """Hourly per-well statistics kept current while trace files stream in."""
    ingest = TraceIngest(spark, out_dir or fresh_output_dir(spark, "hourly_stream"), hourly=True)
    ingest.run(table_path(source_dir, "traces"))
    return ingest.hourly_stats()


def stream_well_status(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """A live board of all wells: how deep each is, what the rig is doing and what it drilled in a day."""
    ingest = TraceIngest(spark, out_dir or fresh_output_dir(spark, "status_stream"), status=True)
    ingest.run(table_path(source_dir, "traces"))
    return ingest.well_status()


def stream_stalled_drilling_alerts(spark: SparkSession, source_dir: str, min_seconds: int = 300,
                                   out_dir: str | None = None) -> DataFrame:
    """Alerts for on-bottom stretches without depth progress, kept current as files stream in."""
    ingest = TraceIngest(spark, out_dir or fresh_output_dir(spark, "stall_stream"),
                         stalls_min_seconds=min_seconds)
    ingest.run(table_path(source_dir, "traces"))
    return ingest.alerts()


def _curve_lateral_windows(spark: SparkSession, source_dir: str, as_of) -> DataFrame:
    from boreline.plans.inputs import Inputs
    return Inputs(spark, source_dir, as_of).windows("curve_lateral")


def stream_best_24h_footage(spark: SparkSession, source_dir: str, as_of=None,
                            lag_rows: int = 86_400, out_dir: str | None = None) -> DataFrame:
    """Best curve-lateral 24-hour footage per well, kept current as readings stream in.

    The well, job and phase tables are read as they stand.  After each batch
    the touched wells' best day is recomputed from all their clean readings
    inside the window, so late readings move positions and can change an
    earlier best; other wells' rows are not rewritten.
    """
    from boreline.operators import footage, phases
    from boreline.plans.inputs import REPORT_AS_OF
    windows = _curve_lateral_windows(spark, source_dir, as_of or REPORT_AS_OF)
    keys = ["well_info_id", "section"]

    def best(clean: DataFrame) -> DataFrame:
        rows = phases.rows_in_windows(clean, windows)
        return footage.best_footage(footage.numbered_depths(rows, keys), keys, lag_rows).drop("best_pos")

    ingest = TraceIngest(spark, out_dir or fresh_output_dir(spark, "best_day_stream"),
                         per_well={"best_24h": best})
    ingest.run(table_path(source_dir, "traces"))
    return ingest.per_well_table("best_24h", "section").select(
        "well_info_id", "section", "best_footage", "start_depth", "end_depth", "end_time")


def stream_curve_lateral_profile(spark: SparkSession, source_dir: str, as_of=None,
                                 out_dir: str | None = None, digits: int | None = None) -> DataFrame:
    """Curve-lateral depth profile of every well, kept current as readings stream in.

    Smoothing and bin edges depend on every reading of a well, so a batch
    replaces the whole profile of each well it touched, computed from all of
    that well's clean readings; untouched wells keep their stored rows.
    """
    from boreline.functions.columns import round_doubles
    from boreline.operators import phases, profiles
    from boreline.plans.inputs import REPORT_AS_OF, section_on_bottom
    windows = _curve_lateral_windows(spark, source_dir, as_of or REPORT_AS_OF)
    channels = profiles.PROFILE_CHANNELS

    def profile(clean: DataFrame) -> DataFrame:
        rows = phases.rows_in_windows(clean, windows).where(section_on_bottom("curve_lateral"))
        prof = profiles.cumulative_time(profiles.depth_profile(rows, ["well_info_id"], channels),
                                        ["well_info_id"]).drop("hours")
        prof = prof.join(windows.select("well_info_id", "well_name"), "well_info_id")
        return round_doubles(prof, [*channels, "time"], digits).select(
            "well_info_id", "depth", *channels, "time", "well_name")

    ingest = TraceIngest(spark, out_dir or fresh_output_dir(spark, "profile_stream"),
                         per_well={"profile": profile})
    ingest.run(table_path(source_dir, "traces"))
    return ingest.per_well_table("profile", "depth").select(
        "well_info_id", "depth", *channels, "time", "well_name")


def stream_phase_window_refresh(spark: SparkSession, source_dir: str, as_of=None,
                                out_dir: str | None = None) -> DataFrame:
    """Drilling windows kept current as phase versions stream in.

    After each batch the current phases (the newest version of each, by
    ``sysmoddate``) and the windows that follow from them are published as
    one set.  So readers see whole tables, late old versions change nothing, windows
    that a new version removes are gone, and a batch that is stopped and runs again changes nothing more.
    """
    from boreline.operators import cleaning, phases
    from boreline.plans.inputs import REPORT_AS_OF
    from boreline.sources.tables import read_table
    out = (out_dir or fresh_output_dir(spark, "window_stream")).rstrip("/")
    checkpoint_root(spark)
    well_info = read_table(spark, source_dir, "well_info")
    header = read_table(spark, source_dir, "well_header")
    job = read_table(spark, source_dir, "job")
    close_at = as_of or REPORT_AS_OF

    def process(batch: DataFrame, batch_id: int | None = None) -> None:
        if published_runs(spark, out):
            batch = batch.unionByName(read_published(spark, out)["phases"])
        current = materialize(cleaning.job_phase_current(batch), "phases")
        inter, lateral = (rule(phases.phase_catalog(well_info, phases.phase_job_rows(header, job, current, sections)), close_at)
                          for rule, sections in ((phases.intermediate_window, phases.INTERMEDIATE_SECTIONS),
                                                 (phases.curve_lateral_window, phases.CURVE_LATERAL_SECTIONS)))
        publish(spark, out, {"phases": current, "windows": phases.section_windows(inter, lateral)})

    folder, pattern = _watch_target(spark, table_path(source_dir, "job_phase"))
    reader = spark.readStream.schema(SCHEMAS["job_phase"])
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    query = (reader.parquet(folder).writeStream.foreachBatch(process)
             .option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    if not published_runs(spark, out):
        process(spark.createDataFrame([], SCHEMAS["job_phase"]))
    return read_published(spark, out)["windows"]
