"""Removing passages that occur anywhere else in a corpus, to the byte."""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boreline.llm.arrow_rows import with_columns
from boreline.llm.near_duplicates import scramble
from boreline.llm.suffix_order import repeated_strings
from boreline.session import materialize

LENGTH = 200
# Strings of LENGTH bytes are dealt out by the least hash of the shorter strings in them.
# If a bucket is too large for one task, its strings are dealt out again by longer ones, in the
# end by the whole string, where a bucket holds nothing but copies.
ANCHOR_BYTES = (50, 125, 170, 190, 197, 200)
BUCKET_PIECES = 2_000
SLICE_BYTES = 500_000
BATCH_BYTES = 1_000_000


@cache
def _hash_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A number per byte value, and the powers of an odd base and of its inverse modulo 2**64."""
    base, n = 0x9E3779B97F4A7C15, 2 * SLICE_BYTES + 2 * LENGTH
    powers = [np.multiply.accumulate(np.full(n, b, np.uint64)) for b in (base, pow(base, -1, 2**64))]
    return scramble(np.arange(1, 257, dtype=np.uint64) * np.uint64(base)), *powers


def anchored_runs(pieces: list[bytes], anchor: int, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """Cut the strings of ``length`` bytes in each piece into runs of neighbours with the same anchor.

    A string's anchor is the least hash of the ``anchor`` bytes long strings in
    it, so equal strings have equal anchors wherever they are.  Returns, per
    run, its piece, first and last start plus one, anchor, a hash of all its
    bytes, and whether the run may repeat a string itself: in periodic text the
    anchor comes again before the run is over.
    """
    values, powers, inverse = _hash_tables()
    data = np.frombuffer(b"".join(pieces), np.uint8)
    if len(data) < length:
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values[data] * powers[:len(data)])))
    hashes = scramble((sums[anchor:] - sums[:-anchor]) * inverse[:len(data) - anchor + 1])
    raw, wide, size = hashes, length - anchor + 1, 1
    while 2 * size <= wide:
        hashes, size = np.minimum(hashes[:-size], hashes[size:]), 2 * size
    if wide > size:
        hashes = np.minimum(hashes[:size - wide], hashes[wide - size:])

    sizes = np.array([len(p) for p in pieces])
    offsets = np.cumsum(sizes) - sizes
    counts = np.maximum(sizes - length + 1, 0)
    piece = np.repeat(np.arange(len(pieces)), counts)
    start = np.arange(len(piece)) - np.repeat(np.cumsum(counts) - counts, counts)
    least = hashes[offsets[piece] + start]
    new = np.append(True, (piece[1:] != piece[:-1]) | (least[1:] != least[:-1]))[:len(piece)]
    run_start = np.maximum.accumulate(np.where(new, np.arange(len(piece)), 0))
    first = np.flatnonzero((np.arange(len(piece)) - run_start) % wide == 0)  # periodic text makes long runs
    count = np.diff(np.append(first, len(piece)))
    piece, start = piece[first], start[first]
    at = offsets[piece] + start
    content = scramble((sums[at + count + length - 1] - sums[at]) * inverse[at] + count.astype(np.uint64))
    leftmost = [np.lib.stride_tricks.sliding_window_view(raw, wide)[w].argmin(axis=1) + w for w in (at, at + count - 1)]
    return (piece, start, start + count, least[first].view(np.int64), content.view(np.int64), leftmost[0] != leftmost[1])


def _slices(text: bytes, length: int):
    """Long texts in parts that together hold every string of ``length`` bytes once."""
    for at in range(0, max(len(text) - length + 1, 1), SLICE_BYTES):
        yield at, text[at:at + SLICE_BYTES + length - 1]


def _batched_runs(texts, anchor: int):
    """``anchored_runs`` over (key, offset, bytes), in batches of bounded size; yields keys and bytes with them."""
    held, size = [], 0
    for key, offset, text in texts:
        for at, part in _slices(text, LENGTH):
            if len(part) < LENGTH:
                continue
            if size + len(part) > 2 * SLICE_BYTES:
                yield held, anchored_runs([h[2] for h in held], anchor)
                held, size = [], 0
            held.append((key, offset + at, part))
            size += len(part)
    if held:
        yield held, anchored_runs([h[2] for h in held], anchor)


def _document_runs(docs: DataFrame) -> DataFrame:
    def cut(batches):
        for batch in batches:
            id_type = batch.column(0).type
            texts = ((k, 0, (t.as_py() or "").encode()) for k, t in enumerate(batch.column(1)))
            for held, (piece, start, stop, anchor, content, again) in _batched_runs(texts, ANCHOR_BYTES[0]):
                rows, offsets = (np.array([h[k] for h in held])[piece] for k in (0, 1))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows)).cast(id_type), pa.array(start + offsets), pa.array(stop + offsets),
                     pa.array(anchor), pa.array(content), pa.array(again)], ["doc_id", "start", "stop", "anchor", "content", "again"])

    return docs.select("doc_id", "text").mapInArrow(
        cut, with_columns(docs, "doc_id", "start bigint, stop bigint, anchor bigint, content bigint, again boolean"))


def _smaller_runs(pieces: DataFrame, anchor: int) -> DataFrame:
    """Pieces of too full buckets, cut and dealt out by longer anchors, with their bytes."""

    def cut(batches):
        for batch in batches:
            texts = zip(range(batch.num_rows), batch.column(1).to_pylist(), batch.column(2).to_pylist())
            for held, (piece, start, stop, key, content, _) in _batched_runs(texts, anchor):
                rows, offsets = (np.array([h[k] for h in held])[piece] for k in (0, 1))
                parts = [held[p][2][a:b + LENGTH - 1] for p, a, b in zip(piece, start, stop)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows)), pa.array(start + offsets), pa.array(parts, pa.binary()),
                     pa.array(key), pa.array(content), batch.column(3).take(pa.array(rows))],
                    ["doc_id", "start", "bytes", "anchor", "content", "n"])

    return pieces.select("doc_id", "start", "bytes", "n").mapInArrow(
        cut, with_columns(pieces, "doc_id", "start bigint, bytes binary, anchor bigint, content bigint, n bigint"))


def _sorted_out(pieces: DataFrame) -> DataFrame:
    """Compare the pieces of each bucket by sorting their suffixes; returns starts of repeated strings."""

    def compare(batches):
        rows, size = [], 0

        def found():
            kept = [(r[0], r[1] + part) for r, part in zip(rows, repeated_strings([r[2] for r in rows], LENGTH)) if r[3] == 1]
            runs = [(doc, run[0], run[-1] + 1) for doc, at in kept if len(at)
                    for run in np.split(at, np.flatnonzero(np.diff(at) > 1) + 1)]
            return pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in runs], id_type), *(pa.array([int(r[k]) for r in runs], pa.int64()) for k in (1, 2))],
                ["doc_id", "start", "stop"])

        for batch in batches:
            id_type = batch.column(0).type
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if size > BATCH_BYTES and row[4] != rows[-1][4]:  # only between buckets
                    yield found()
                    rows, size = [], 0
                rows.append(row)
                size += len(row[2])
        if rows:
            yield found()

    return (pieces.select("doc_id", "start", "bytes", "n", "anchor").repartition("anchor").sortWithinPartitions("anchor")
            .mapInArrow(compare, with_columns(pieces, "doc_id", "start bigint, stop bigint")))


def repeated_starts(docs: DataFrame) -> DataFrame:
    """Ranges (start, stop) in each text where strings of 200 bytes start that start elsewhere too.

    Runs of strings go to buckets by their anchor.  A run whose anchor comes
    once has no repeated string; runs of equal bytes are repeated as a whole.
    Of the rest, one run per content goes with its text to its bucket, where a
    suffix sort finds the strings that are shared in part: at the edges of
    repeated passages.
    """
    runs = _document_runs(docs)
    buckets = (runs.groupBy("anchor")
               .agg(F.count("*").alias("_n"), (F.max("again") | (F.min("content") != F.max("content"))).alias("mixed"))
               .where((F.col("_n") > 1) | F.col("mixed")).drop("_n"))
    runs = materialize(runs.drop("again").join(buckets, "anchor"), "repeated-runs")
    marks = [runs.where(~F.col("mixed")).select("doc_id", "start", "stop")]

    mixed = runs.where("mixed")
    contents = mixed.groupBy("anchor", "content").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "start", "stop")).alias("at"))
    contents = materialize(contents, "repeated-contents")
    copies = contents.where("n > 1").select("anchor", "content")
    marks.append(mixed.join(copies, ["anchor", "content"]).select("doc_id", "start", "stop"))
    places = (contents.groupBy("at.doc_id").agg(F.collect_list(F.struct("at.start", "at.stop", "anchor", "content", "n")).alias("at")))
    pieces = _with_bytes(docs, places)
    for longer in [*ANCHOR_BYTES[1:], None]:
        pieces = materialize(pieces, "repeated-pieces")
        full = pieces.groupBy("anchor").agg(F.count("*").alias("_n")).where(F.col("_n") > BUCKET_PIECES).select("anchor")
        full = materialize(full, "full-buckets")
        marks.append(_sorted_out(pieces.join(full, "anchor", "left_anti")))
        if longer is None or full.isEmpty():
            break
        again = _smaller_runs(pieces.join(full, "anchor", "left_semi"), longer)
        again = materialize(again, "repeated-again")
        counts = again.groupBy("anchor", "content").agg(F.sum("n").alias("_all"), F.min(F.struct("doc_id", "start")).alias("_first"))
        again = again.join(counts, ["anchor", "content"])
        marks.append(again.where("_all > 1 and n = 1")
                     .select("doc_id", "start", (F.col("start") + F.length("bytes") - LENGTH + 1).alias("stop")))
        pieces = (again.where(F.struct("doc_id", "start") == F.col("_first"))
                  .select("doc_id", "start", "bytes", "anchor", "content", F.col("_all").alias("n")))
    found = marks[0]
    for more in marks[1:]:
        found = found.unionByName(more)
    return found


def _with_bytes(docs: DataFrame, places: DataFrame) -> DataFrame:
    def cut(batches):
        for batch in batches:
            out = []
            for doc_id, text, at in zip(*(batch.column(k).to_pylist() for k in range(3))):
                data = text.encode()
                out += [(doc_id, p["start"], data[p["start"]:p["stop"] + LENGTH - 1], p["anchor"], p["content"], p["n"]) for p in at]
            kinds = (batch.column(0).type, pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in out], kind) for k, kind in enumerate(kinds)],
                                             ["doc_id", "start", "bytes", "anchor", "content", "n"])

    return docs.select("doc_id", "text").join(places, "doc_id").mapInArrow(
        cut, with_columns(docs, "doc_id", "start bigint, bytes binary, anchor bigint, content bigint, n bigint"))


def remove_repeated_text(docs: DataFrame) -> DataFrame:
    """Remove every byte covered by a 200-byte string that also starts anywhere else in the corpus.

    Texts are taken as UTF-8 bytes and strings never cross documents.  Returns
    doc_id, n_bytes, n_removed, ``spans`` (start and end of each removed run,
    in bytes) and ``kept``, the remaining bytes; a cut may part a character.
    Null texts count as empty, shorter ones stay whole.  doc_id is unique;
    a row that comes twice counts as two texts.
    """

    def remove(batches):
        for batch in batches:
            out = []
            for text, marks in zip(batch.column(1), batch.column(2)):
                data, spans = (text.as_py() or "").encode(), []
                for mark in sorted((m["start"], m["stop"] + LENGTH - 1) for m in marks.as_py() or []):
                    if spans and mark[0] <= spans[-1][1]:
                        spans[-1] = (spans[-1][0], max(spans[-1][1], mark[1]))
                    else:
                        spans.append(mark)
                edges = [0, *(e for s in spans for e in s), len(data)]
                kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
                out.append((len(data), len(data) - len(kept), [{"start": a, "end": b} for a, b in spans], kept))
            kinds = (pa.int64(), pa.int64(), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array([r[k] for r in out], kind) for k, kind in enumerate(kinds))],
                ["doc_id", "n_bytes", "n_removed", "spans", "kept"])

    marks = repeated_starts(docs).groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("marks"))
    return docs.select("doc_id", "text").join(marks, "doc_id", "left").mapInArrow(remove, with_columns(
        docs, "doc_id", "n_bytes bigint, n_removed bigint, spans array<struct<start: bigint, end: bigint>>, kept binary"))


def document_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document repeats text found elsewhere, and a digest of what is left."""
    done = remove_repeated_text(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return done.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"),
                       F.sha2("kept", 256).alias("kept_sha256"))
