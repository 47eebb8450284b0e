"""Texts rearranged so that a model learns to fill in a missing middle, and the way back."""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from boreline.llm.arrow_rows import with_columns

# What stands before the prefix, the suffix and the middle.
MARKERS = ("<P>", "<S>", "<M>")
# Bytes of text that are moved at once, unless a single text is longer; each takes about 40 bytes of memory.
SLICE_BYTES = 4_000_000


def random_numbers(id_column: str, seed: int) -> list[Column]:
    """Four numbers from 0 to 2**32 - 1, fixed by the seed and the document id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]


def _slices(batch: pa.RecordBatch, column: int, most: int):
    """Parts of a batch with at most that many bytes of text each, or one row."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    start, held = 0, 0
    for k, size in enumerate(sizes):
        if k > start and held + size > most:
            yield batch.slice(start, k - start)
            start, held = k, 0
        held += size
    if start < batch.num_rows:
        yield batch.slice(start)


def _bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' bytes in a row, and where each text starts, with the end of the last."""
    parts = pc.fill_null(texts.cast(pa.binary()), b"").to_pylist()
    return np.frombuffer(b"".join(parts), np.uint8), np.cumsum([0, *map(len, parts)])


def _texts_of(data: np.ndarray, starts: np.ndarray) -> pa.Array:
    return pa.StringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts.astype(np.int32)), pa.py_buffer(data))


def displacements(at: np.ndarray, to: np.ndarray, n: int) -> np.ndarray:
    """How far each of ``n`` bytes moves when the parts that begin at ``at``, in order, go to ``to``.

    Each part's change against the one before is noted at its first byte, and
    a running sum carries it on.  Empty parts cancel out.
    """
    steps = np.zeros(n + 1, np.int64)
    np.add.at(steps, at.ravel(), np.diff((to - at).ravel(), prepend=0))
    return np.cumsum(steps[:-1])


def _cut_texts(data: np.ndarray, starts: np.ndarray, draws: list[np.ndarray]):
    """Count each text's units, and cut it before two of them: the byte positions of both cuts."""
    letter = (data | 32) - np.uint8(97) < 26
    begins = (data & 0xC0) != 0x80
    begins[1:] &= ~(letter[1:] & letter[:-1])
    begins[starts[:-1][np.diff(starts) > 0]] = True
    units = np.append(np.flatnonzero(begins), len(data))
    before = np.searchsorted(units[:-1], starts)
    n = np.diff(before)
    first, second = (units[before[:-1] + d % (n + 1)] for d in draws)
    return n, np.minimum(first, second), np.maximum(first, second)


def fill_in_middle(docs: DataFrame, middle_percent: int = 90, suffix_first_percent: int = 20, seed: int = 1,
                   markers: tuple[str, str, str] = MARKERS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Cut each text in three and put the middle last, after the marked prefix and suffix.

    Cuts fall between units: runs of ASCII letters, and single other
    characters.  Both cuts, whether a text is rearranged at all
    (``middle_percent`` are) and whether its suffix comes first
    (``suffix_first_percent`` of these) depend on the seed and the document id
    alone, so reruns agree.

    Returns the id, ``n`` (units), ``form`` ('psm', 'spm' with the suffix
    first, or 'plain'), ``prefix_chars`` and ``middle_chars`` (null if plain)
    and ``output``.  Null and empty texts, and texts that contain a marker, stay plain
    (null as empty).  A null id counts as an empty one; repeated rows give equal results.
    """
    if any(a[0] in b[1:] or (a is not b and b.startswith(a)) for a, b in itertools.product(markers, markers)):
        raise ValueError("a marker's first character may not come again in a marker, nor may one begin another")
    prefix_mark, suffix_mark, middle_mark = (np.frombuffer(m.encode(), np.uint8) for m in markers)

    def arrange(batches):
        for batch in batches:
            for rows in _slices(batch, 1, SLICE_BYTES):
                texts = pc.fill_null(rows.column(1), "")
                data, starts = _bytes_of(texts)
                a, b, chance, turn = (c.to_numpy() for c in rows.columns[2:])
                n, cut, end = _cut_texts(data, starts, [a, b])
                marked = np.any([pc.match_substring(texts, m).to_numpy(zero_copy_only=False) for m in markers], axis=0)
                plain = (n == 0) | marked | (chance % 100 >= middle_percent)
                turned = turn % 100 < suffix_first_percent
                at = np.column_stack([starts[:-1], cut, end])
                prefix, middle, suffix = np.diff(np.column_stack([at, starts[1:]]), axis=1).T

                added = np.where(plain, 0, sum(map(len, (prefix_mark, suffix_mark, middle_mark))))
                out_starts = starts + np.concatenate(([0], np.cumsum(added)))
                first = out_starts[:-1]
                p, s = len(prefix_mark), len(suffix_mark)
                to_prefix = first + p + np.where(turned, s + suffix, 0)
                to_suffix = first + s + np.where(turned, 0, p + prefix)
                to_middle = out_starts[1:] - middle
                to = np.where(plain[:, None], first[:, None] + at - at[:, :1], np.column_stack([to_prefix, to_middle, to_suffix]))
                out = np.empty(out_starts[-1], np.uint8)
                out[np.arange(len(data)) + displacements(at, to, len(data))] = data
                for mark, place in ((prefix_mark, to_prefix), (suffix_mark, to_suffix), (middle_mark, to_middle)):
                    out[(place[~plain] - len(mark))[:, None] + np.arange(len(mark))] = mark

                characters = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
                form = np.where(plain, "plain", np.where(turned, "spm", "psm"))
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array(n, pa.int64()), pa.array(form.tolist(), pa.string()),
                     pa.array(characters[cut] - characters[starts[:-1]], pa.int64(), mask=plain),
                     pa.array(characters[end] - characters[cut], pa.int64(), mask=plain), _texts_of(out, out_starts)],
                    [id_column, "n", "form", "prefix_chars", "middle_chars", "output"])

    draws = [c.alias(f"draw_{k}") for k, c in enumerate(random_numbers(id_column, seed))]
    schema = with_columns(docs, id_column, "n bigint, form string, prefix_chars bigint, middle_chars bigint, output string")
    return docs.select(id_column, text_column, *draws).mapInArrow(arrange, schema)


def restore_texts(filled: DataFrame, markers: tuple[str, str, str] = MARKERS) -> DataFrame:
    """Add ``restored``, the original texts, rebuilt from ``output`` and ``form`` alone.

    All other columns stay; one named ``restored`` is replaced.  A null output gives an empty text.
    """
    rest = [c for c in filled.columns if c not in ("output", "form", "restored")]
    sizes = [len(m.encode()) for m in markers]

    def restore(batches):
        for batch in batches:
            for rows in _slices(batch, 0, SLICE_BYTES):
                output = pc.fill_null(rows.column(0), "")
                data, starts = _bytes_of(output)
                form = rows.column(1).to_numpy(zero_copy_only=False)
                plain, turned = ~np.isin(form, ["psm", "spm"]), form == "spm"
                p, s, m = (pc.find_substring(output, mark).to_numpy() + size for mark, size in zip(markers, sizes))
                size = np.diff(starts)
                # Parts in their old order: where each begins in the output, and how long it is.
                begin = np.column_stack([p, m, s])
                length = np.column_stack([np.where(turned, m - sizes[2], s - sizes[1]) - p, size - m,
                                          np.where(turned, p - sizes[0], m - sizes[2]) - s])
                begin[plain], length[plain] = 0, 0
                length[plain, 2] = size[plain]
                old = np.concatenate(([0], np.cumsum(length.ravel())))
                shift = displacements(old[:-1], (begin + starts[:-1, None]).ravel(), int(old[-1]))
                restored = data[np.arange(old[-1]) + shift]
                yield pa.RecordBatch.from_arrays([*rows.columns, _texts_of(restored, old[::3])], ["output", "form", *rest, "restored"])

    rows = filled.select("output", "form", *rest)
    return rows.mapInArrow(restore, T.StructType([*rows.schema.fields, T.StructField("restored", T.StringType())]))


def document_fill_in_middle(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of every document's rearranged text and of the text restored from it."""
    done = restore_texts(fill_in_middle(spark.read.parquet(f"{source_dir}/documents.parquet")))
    return done.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2("restored", 256).alias("restored_sha256"))
