"""Finding benchmark questions and answers inside documents."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from itertools import repeat

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boreline.llm.arrow_rows import with_columns
from boreline.llm.token_pieces import worker_cache
from boreline.llm.words import WORD_BYTES, words_of

WINDOW_WORDS = 13
# An automaton takes about 100 bytes a word, in every Python worker.
MAX_ITEM_WORDS = 2_000_000


class ItemMatcher:
    """One Aho-Corasick automaton, over words, that finds every window of every item.

    A window of 2c - 1 words always holds one of the pieces of c words that an
    item cuts into.  The automaton looks for these pieces only; a find is then
    extended word by word.  So it needs a node per item word, not one per
    word of each of the overlapping windows.
    """

    def __init__(self, items: list[tuple[str, str]], window: int):
        self.window = window
        self.numbers: dict[bytes, int] = {}
        by_words = defaultdict(set)
        for item_id, text in items:
            words = tuple(self.numbers.setdefault(w, len(self.numbers) + 1) for w in words_of(text))
            if words:
                by_words[words].add(item_id)
        self.items = list(by_words.items())
        pieces = defaultdict(list)
        for k, (words, _) in enumerate(self.items):
            size = (window + 1) // 2 if len(words) >= window else len(words)
            for at in range(0, len(words) - size + 1, size):
                pieces[words[at:at + size]].append((k, at))
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for piece, places in pieces.items():
            self.automaton.add_word(piece, (len(piece), places))
        if pieces:
            self.automaton.make_automaton()

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Word ranges inside any window's occurrence, merged, and the ids of those items."""
        if not self.items or not words:
            return [], set()
        text = tuple(map(self.numbers.get, words, repeat(0)))
        reached: dict[tuple[int, int], int] = {}  # by item and shift: how far it has been compared
        ranges, found = [], set()
        for last, (size, places) in self.automaton.iter(text):
            for k, at in places:
                start = last - size + 1
                if reached.get((k, start - at), -1) >= last:
                    continue
                item, ids = self.items[k]
                left, right, end = at, at + size, last + 1
                while left and start and item[left - 1] == text[start - 1]:
                    left, start = left - 1, start - 1
                while right < len(item) and end < len(text) and item[right] == text[end]:
                    right, end = right + 1, end + 1
                reached[k, start - left] = end - 1
                if right - left >= min(self.window, len(item)):
                    ranges.append((start, end))
                    found |= ids
        merged: list[tuple[int, int]] = []
        for start, end in sorted(ranges):
            if merged and start <= merged[-1][1]:
                merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
            else:
                merged.append((start, end))
        return merged, found


def original_spans(text: str, ranges: list[tuple[int, int]]) -> list[dict]:
    """Character offsets in the unchanged text of ranges of its words."""
    raw = text.encode()
    places = [m.span() for m in re.finditer(rb"[^ ]+", raw.translate(WORD_BYTES))]
    spans, seen, chars = [], 0, 0
    for start, end in ranges:
        span = {}
        for name, at in (("start", places[start][0]), ("end", places[end - 1][1])):
            chars += len(raw[seen:at].decode())
            seen = at
            span[name] = chars
        spans.append(span)
    return spans


def find_benchmark_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS,
                            id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Words of each document that lie inside a window of ``window`` consecutive words of an item.

    An item of fewer words is one window.  Returns per document: its id,
    ``n_words``, ``n_hit``, the ``item_ids`` found as sorted strings, and
    ``spans``, the character ranges hit in the original text.  ``window`` is odd.

    ``items`` (item_id, text) is collected after a check that it has at most
    ``MAX_ITEM_WORDS`` words' worth of text; a larger one raises ValueError, to be run in
    parts.  Null or wordless texts match nothing; an item without an id still
    marks its words.  No items give no hits; repeated documents each get a row.
    """
    if window % 2 == 0:
        raise ValueError("window must be odd")
    spark = docs.sparkSession
    items = items.select(F.col("item_id").cast("string"), F.col("text").cast("string"))
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    if size > 6 * MAX_ITEM_WORDS:
        raise ValueError(f"the items have {size} characters; split them and run each part")
    rows = sorted({(r[0], r[1]) for r in items.collect()}, key=str)
    digest = hashlib.sha256(repr((window, rows)).encode()).hexdigest()
    shared = spark.sparkContext.broadcast(rows)

    def scan(batches):
        matcher = worker_cache(ItemMatcher, digest, shared.value, window)
        for batch in batches:
            out = []
            for text in batch.column(1):
                text = text.as_py() or ""
                words = words_of(text)
                ranges, found = matcher.find(words)
                out.append((len(words), sum(b - a for a, b in ranges), sorted(found - {None}),
                            original_spans(text, ranges) if ranges else []))
            kinds = (pa.int64(), pa.int64(), pa.list_(pa.string()),
                     pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array([r[k] for r in out], kind) for k, kind in enumerate(kinds))],
                [id_column, "n_words", "n_hit", "item_ids", "spans"])

    schema = with_columns(docs, id_column, "n_words bigint, n_hit bigint, item_ids array<string>,"
                          " spans array<struct<start: bigint, end: bigint>>")
    return docs.select(id_column, text_column).mapInArrow(scan, schema)


def is_contaminated(per_hit: int = 20) -> Column:
    """Whether at least one in ``per_hit`` of a document's words was hit."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") * per_hit >= F.col("n_words"))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that no benchmark passage makes up 5% or more of."""
    hits = find_benchmark_passages(docs, items).where(is_contaminated()).select("doc_id").distinct()
    return docs.join(hits, "doc_id", "left_anti")


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document repeats benchmark texts, and which."""
    found = find_benchmark_passages(spark.read.parquet(f"{source_dir}/documents.parquet"),
                                    spark.read.parquet(f"{source_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                        is_contaminated().alias("contaminated"), "spans")
