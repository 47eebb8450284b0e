"""Ordered operations on keyed time series that stay balanced under skew.

A window partitioned by well alone sends all rows of a well to one task, and
one well can hold a large share of all readings.  The operators here never do
that.  Rows are cut into time chunks (an hour by default).  A small table
with one row per key and chunk carries per-chunk counts and last values, and
a window over that table (its size grows with the time span, not with the
number of readings) turns them into offsets.  Windows over the readings
themselves are partitioned by key and chunk, so a task holds at most one
chunk of one key: 3,600 rows for whole-second readings with unique times.

Every operator expects ``keys`` plus the order column to identify a row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boreline.functions.columns import EXACT, LARGE, exact, truncate_ntz

CHUNK = "_chunk"


def _chunked(df: DataFrame, order_col: str, chunk: str) -> DataFrame:
    return df.withColumn(CHUNK, truncate_ntz(chunk, order_col))


def sequence_rows(df: DataFrame, keys: Sequence[str], order_col: str = "timepoint",
                  pos_col: str | None = "pos", prev_cols: Sequence[str] = (),
                  chunk: str = "hour") -> DataFrame:
    """Number rows 1..m per key in ``order_col`` order and attach previous-row values.

    ``pos_col`` receives the 1-based position within the key (skipped when
    None).  For each column ``c`` in ``prev_cols`` a column ``prev_c`` holds
    the value of the previous row of the same key, NULL for the first row.
    """
    keys = list(keys)
    c = _chunked(df, order_col, chunk)
    aggs = [F.count(F.lit(1)).alias("_n")]
    aggs += [F.max_by(F.col(p), F.col(order_col)).alias(f"_last_{p}") for p in prev_cols]
    per_chunk = c.groupBy(*keys, CHUNK).agg(*aggs)
    w_chunks = Window.partitionBy(*keys).orderBy(CHUNK)
    cols = [*keys, CHUNK,
            F.coalesce(F.sum("_n").over(w_chunks.rowsBetween(Window.unboundedPreceding, -1)),
                       F.lit(0)).alias("_offset")]
    cols += [F.lag(f"_last_{p}", 1).over(w_chunks).alias(f"_prev_last_{p}") for p in prev_cols]
    offsets = per_chunk.select(*cols)

    w_rows = Window.partitionBy(*keys, CHUNK).orderBy(order_col)
    out = c.join(offsets, [*keys, CHUNK]).withColumn("_rn", F.row_number().over(w_rows))
    for p in prev_cols:
        out = out.withColumn(
            f"prev_{p}",
            F.when(F.col("_rn") == 1, F.col(f"_prev_last_{p}"))
             .otherwise(F.lag(p, 1).over(w_rows)))
    if pos_col:
        out = out.withColumn(pos_col, (F.col("_offset") + F.col("_rn")).cast("long"))
    return out.drop(CHUNK, "_offset", "_rn", *[f"_prev_last_{p}" for p in prev_cols])


def running_total(df: DataFrame, keys: Sequence[str], value_col: str, out_col: str,
                  order_col: str = "timepoint", chunk: str = "hour") -> DataFrame:
    """Running sum of ``value_col`` per key in ``order_col`` order, this row included."""
    keys = list(keys)
    c = _chunked(df, order_col, chunk)
    per_chunk = c.groupBy(*keys, CHUNK).agg(F.sum(value_col).alias("_s"))
    w_chunks = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_chunk.select(*keys, CHUNK,
                               F.coalesce(F.sum("_s").over(w_chunks), F.lit(0)).alias("_offset"))
    w_rows = (Window.partitionBy(*keys, CHUNK).orderBy(order_col)
              .rowsBetween(Window.unboundedPreceding, 0))
    return (c.join(offsets, [*keys, CHUNK])
             .withColumn(out_col, F.col("_offset") + F.coalesce(F.sum(value_col).over(w_rows), F.lit(0)))
             .drop(CHUNK, "_offset"))


def trailing_means(df: DataFrame, keys: Sequence[str], channels: Sequence[str],
                   window_rows: int, pos_col: str = "pos", block_rows: int = 100_000,
                   suffix: str = "", keep_sums: bool = False) -> DataFrame:
    """Mean of each channel over this row and the ``window_rows - 1`` rows before it.

    The mean is NULL unless all ``window_rows`` values are present, so the
    first ``window_rows - 1`` rows of a key are NULL.  Rows are split into
    blocks of ``block_rows`` positions; each block also receives the last
    ``window_rows - 1`` rows of the block before it, so every frame is
    complete inside one block and no task holds more than
    ``block_rows + window_rows - 1`` rows.

    Frame sums are differences of running sums taken in exact decimals, so
    each row costs a constant amount of work and the result does not depend
    on summation order; a frame of zeros sums to exactly zero.  With
    ``keep_sums`` the exact frame sum is kept as ``<channel>_frame_sum``, and
    the sum of values too large for it as ``<channel>_frame_large``.
    """
    if window_rows < 1 or block_rows < window_rows:
        raise ValueError("need 1 <= window_rows <= block_rows")
    keys = list(keys)
    pos = F.col(pos_col)
    own_block = F.floor((pos - 1) / block_rows)
    in_tail = ((pos - 1) % block_rows) >= (block_rows - (window_rows - 1))
    blocks = F.when(F.lit(window_rows > 1) & in_tail,
                    F.array(own_block, own_block + 1)).otherwise(F.array(own_block))
    spread = df.withColumn("_block", F.explode(blocks))
    ordered = Window.partitionBy(*keys, "_block").orderBy(pos_col)
    running = ordered.rowsBetween(Window.unboundedPreceding, 0)
    one_large = 1 << 32  # one running count holds missing values below this and large ones above
    out = spread.select("*", *[c for ch in channels for c in (
        F.sum(F.when(F.col(ch).isNull(), 1).when(F.abs(ch) >= LARGE, one_large).otherwise(0).cast("long"))
        .over(running).alias(f"_odd_{ch}"),
        F.coalesce(F.sum(F.when(F.abs(ch) < LARGE, exact(ch))).over(running), F.lit(0).cast(EXACT)).alias(f"_sum_{ch}"),
        F.coalesce(F.sum(F.when(F.abs(ch) >= LARGE, F.col(ch))).over(running), F.lit(0.0)).alias(f"_large_{ch}"))])

    def in_frame(c: str, ch: str):
        name = f"_{c}_{ch}"
        return (F.col(name) - F.lag(name, window_rows, 0).over(ordered)).alias(f"_in{name}")

    out = out.select("*", *[in_frame(c, ch) for ch in channels for c in ("odd", "sum", "large")])
    sums = []
    for ch in channels:
        odd = F.col(f"_in_odd_{ch}")
        full = (pos >= window_rows) & (odd % one_large == 0)
        sums += [F.when(full, F.col(f"_in_sum_{ch}")).alias(f"{ch}_frame_sum"),
                 F.when(full, F.when(odd > 0, F.col(f"_in_large_{ch}")).otherwise(0.0)).alias(f"{ch}_frame_large")]
    out = out.where(F.col("_block") == own_block).select(*df.columns, *sums)
    means = {f"{ch}{suffix}": (F.col(f"{ch}_frame_sum").cast("double") + F.col(f"{ch}_frame_large")) / window_rows
             for ch in channels}
    out = out.withColumns(means)
    return out if keep_sums else out.drop(*[f"{ch}_frame_{k}" for ch in channels for k in ("sum", "large")])


def lag_by_rows(df: DataFrame, keys: Sequence[str], value_cols: Sequence[str], lag_rows: int,
                pos_col: str = "pos", block_rows: int | None = None,
                prefix: str = "lag_", block_col: str | None = None) -> DataFrame:
    """Value of the row ``lag_rows`` positions earlier in the same key, NULL when none.

    Rows are grouped into blocks of ``block_rows`` positions (at least four
    times the lag), and each block also receives the ``lag_rows`` rows before
    it, so the earlier row is always in the same window partition.  One
    shuffle of about ``1 + lag_rows / block_rows`` times the rows, and no
    task holds more than ``block_rows + lag_rows`` rows.  With ``block_col``
    the block number is kept, and the result stays partitioned by it.
    """
    keys = list(keys)
    block = block_rows or max(4 * lag_rows, 100_000)
    pos = F.col(pos_col)
    own_block = F.floor((pos - 1) / block)
    last_block = F.floor((pos - 1 + lag_rows) / block)
    spread = df.withColumn("_block", F.explode(F.sequence(own_block, last_block)))
    w = Window.partitionBy(*keys, "_block").orderBy(pos_col)
    for c in value_cols:
        spread = spread.withColumn(f"{prefix}{c}", F.lag(c, lag_rows).over(w))
    out = spread.where(F.col("_block") == own_block)
    return out.withColumnRenamed("_block", block_col) if block_col else out.drop("_block")


def asof_previous(probes: DataFrame, bases: DataFrame, keys: Sequence[str], probe_time: str,
                  base_time: str, value_cols: Sequence[str], out_col: str = "base",
                  chunk: str = "hour", chunk_col: str | None = None) -> DataFrame:
    """Attach to each probe the latest base row of its key with base time <= probe time.

    ``out_col`` is a struct of ``value_cols`` plus ``base_time`` of that
    row, NULL when there is none.  Probes and bases are merged, and the last
    base seen is carried forward inside each key and chunk; a probe whose
    chunk holds no earlier base takes the last base of the nearest earlier
    chunk from the per-chunk table.  With ``chunk_col`` the probe's chunk is
    kept, and the result stays partitioned by key and chunk.
    """
    keys = list(keys)
    payload_cols = [c for c in probes.columns if c not in keys]
    base_struct = F.struct(*[F.col(c) for c in value_cols], F.col(base_time).alias(base_time))
    b = bases.select(*keys, F.col(base_time).alias("_t"), F.lit(0).alias("_kind"),
                     base_struct.alias("_v"),
                     F.lit(None).cast(probes.select(F.struct(*payload_cols)).schema[0].dataType).alias("_p"))
    p = probes.select(*keys, F.col(probe_time).alias("_t"), F.lit(1).alias("_kind"),
                      F.lit(None).cast(b.schema["_v"].dataType).alias("_v"),
                      F.struct(*payload_cols).alias("_p"))
    u = _chunked(b.unionByName(p), "_t", chunk)
    # Per-field max_by keeps the aggregation buffers fixed-width; the struct
    # is rebuilt on the small per-chunk table.
    fields = [*value_cols, base_time]
    base_order = F.when(F.col("_kind") == 0, F.col("_t"))
    per_chunk = (u.groupBy(*keys, CHUNK)
                 .agg(*[F.max_by(F.col("_v").getField(f), base_order).alias(f"_l_{i}")
                        for i, f in enumerate(fields)])
                 .select(*keys, CHUNK,
                         F.when(F.col(f"_l_{len(fields) - 1}").isNotNull(),
                                F.struct(*[F.col(f"_l_{i}").alias(f) for i, f in enumerate(fields)]))
                          .alias("_last")))
    w_chunks = (Window.partitionBy(*keys).orderBy(CHUNK)
                .rowsBetween(Window.unboundedPreceding, -1))
    carry_in = per_chunk.select(*keys, CHUNK,
                                F.last("_last", ignorenulls=True).over(w_chunks).alias("_carry_in"))
    w_rows = (Window.partitionBy(*keys, CHUNK).orderBy("_t", "_kind")
              .rowsBetween(Window.unboundedPreceding, 0))
    merged = (u.join(carry_in, [*keys, CHUNK])
               .withColumn("_seen", F.last("_v", ignorenulls=True).over(w_rows))
               .where(F.col("_kind") == 1))
    extra = [F.col(CHUNK).alias(chunk_col)] if chunk_col else []
    return merged.select(*keys, "_p.*", F.coalesce("_seen", "_carry_in").alias(out_col), *extra)
