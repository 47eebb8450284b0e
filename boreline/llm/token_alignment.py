"""Two tokenizers' tokens of the same text, aligned where both end at the same byte."""

from __future__ import annotations

from array import array
from collections.abc import Callable
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from boreline.llm.arrow_rows import short_batches, with_columns
from boreline.llm.token_files import BYTE_TOKENIZER
from boreline.llm.token_pieces import PieceCodes, byte_characters, read_tokenizer, tokenizer_path, worker_cache
from boreline.session import fresh_output_dir, materialize

PIECE_TOKENIZER = "piece_bpe_32k.model"
# Alignments that one Python worker remembers, about 100 MB; others are worked out each time they occur.
KNOWN_WINDOWS = 300_000
KNOWN_WORDS = 600_000  # whose ids it remembers
KNOWN_PIECES = 50_000  # from which it puts together the ids of new words
NEW_WINDOWS = 100_000  # aligned at once
LINE_WORDS = 50  # new words tokenized as one text
BATCH_ROWS = 500  # texts that a task holds at once
SLICE_CHARACTERS = 1_000_000  # text aligned at once, unless one text is longer
HELD_PAIRS = 1_000_000  # pair counts a task holds before it hands them on
# Every worker gets the counts of at most this many linked pairs, the most common ones (50 MB); a join counts the others.
SHARED_PAIRS = 2_000_000
ID_BITS = 20  # two ids and a document's number in a slice share 64 bits


def byte_token_bytes(tokenizer_json: str) -> list[bytes]:
    """What each id of a byte-level vocabulary stands for."""
    value = {c: b for b, c in enumerate(byte_characters())}
    tokenizer = Tokenizer.from_str(tokenizer_json)
    return [bytes(value[c] for c in tokenizer.id_to_token(i)) if set(tokenizer.id_to_token(i)) <= value.keys() else
            tokenizer.id_to_token(i).encode() for i in range(tokenizer.get_vocab_size())]


def piece_token_bytes(processor: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """What each id of a piece vocabulary stands for; a piece for a single byte is that byte."""
    return [bytes([int(processor.id_to_piece(i)[3:5], 16)]) if processor.is_byte(i)
            else processor.id_to_piece(i).replace("▁", " ").encode() for i in range(processor.get_piece_size())]


def looked_up(known: dict, keys: list, learn: Callable[[list], None]) -> list:
    """What is known of each key; ``learn`` first adds those that are new."""
    found = [*map(known.get, keys)]
    unknown = [k for k, value in enumerate(found) if value is None]
    if unknown:
        learn([*{keys[k] for k in unknown}])
    for k in unknown:
        found[k] = known[keys[k]]
    return found


def window_key(a: bytes, b: bytes) -> bytes:
    """A window's key from its ids on both sides."""
    return a + b"\xff\xff\xff\xff" + b


class WindowAlignments(dict):
    """Numbers of windows, each the ids that both tokenizers have between two places where they certainly agree.

    Both end a token where both go on with one that begins with a space.  Most
    windows are words, so few are new.  A window's key is its ids of both
    sides; its groups and linked pairs are found once and kept by number.
    """

    SEPARATOR = 2**32 - 1
    BETWEEN = (2**32 - 2).to_bytes(4, "little")  # between the keys of a stored text; ids are too small to look like it

    def __init__(self, first: list[bytes], second: list[bytes]):
        super().__init__()
        if max(len(first), len(second)) > 2**ID_BITS:
            raise ValueError(f"vocabularies of over {2**ID_BITS} tokens are not supported")
        self.sizes = [np.array([len(t) for t in side]) for side in (first, second)]
        self.spaced = [np.array([t[:1] == b" " for t in side]) for side in (first, second)]
        # Every id in digits with what can follow it: a token, the second side, a group, or the window's end.
        self.words = [f"{i}{mark}" for i in range(max(len(first), len(second))) for mark in (",", "|", ";", "")]
        self.texts: list[str] = []
        self.n_first, self.n_second, self.n_groups, self.n_links, self.pairs, self.times = (array("q") for _ in range(6))
        self.ends = array("q", [0])  # of each window's pairs, after a first 0
        self.keys_held: list[bytes] = []

    def _learn(self, keys: list[bytes]) -> None:
        """Align new windows, many at once."""
        for k in range(0, len(keys), NEW_WINDOWS):
            self._align(keys[k:k + NEW_WINDOWS])

    def _align(self, keys: list[bytes]) -> None:
        ids = np.frombuffer(b"".join(keys), "<u4")
        cuts = np.flatnonzero(ids == self.SEPARATOR)
        stops = np.cumsum([len(k) // 4 for k in keys])
        first = np.zeros(len(ids) + 1, np.int64)  # +1 where a window's first side begins, -1 where it ends
        first[np.append(0, stops[:-1])] += 1
        first[cuts] -= 1
        on_first = np.cumsum(first[:-1]) > 0
        a, b = ids[on_first].astype(np.int64), ids[~on_first & (ids != self.SEPARATOR)].astype(np.int64)
        # Windows have equal bytes on both sides, so positions agree over all of them in a row.
        ends = [np.cumsum(size[side]) for size, side in zip(self.sizes, (a, b))]
        seen = np.zeros(int(ends[0][-1]) + 1, np.uint8)
        for end in ends:
            seen[end] += 1
        last_a, last_b = (seen[end] == 2 for end in ends)  # of a group
        group_a, group_b = (np.cumsum(last) - last for last in (last_a, last_b))
        n_a, n_b = np.bincount(group_a), np.bincount(group_b)
        before_a, before_b = np.cumsum(n_a) - n_a, np.cumsum(n_b) - n_b
        window_ends = np.cumsum(stops - cuts - 1)  # in tokens of the second side
        group_ends = group_b[window_ends - 1] + 1
        window = np.repeat(np.arange(len(keys)), np.diff(group_ends, prepend=0))  # by group

        # Text: each id with what follows it, in the order of groups.
        what = np.empty(len(a) + len(b), np.int64)
        what[np.arange(len(a)) + before_b[group_a]] = 4 * a + last_a
        last_b = 2 * last_b
        last_b[window_ends - 1] = 3
        what[np.arange(len(b)) + (before_a + n_a)[group_b]] = 4 * b + last_b
        parts, at = list(map(self.words.__getitem__, what.tolist())), 0
        for end in ((before_a + n_a)[group_ends - 1] + window_ends).tolist():
            self.texts.append("".join(parts[at:end]))
            at = end

        # Links: every token of the first side with all of its group's second side.
        times = n_b[group_a]
        other = np.repeat(before_b[group_a] - np.cumsum(times) + times, times) + np.arange(times.sum())
        linked = (np.repeat(window[group_a], times) << 2 * ID_BITS) + (np.repeat(a, times) << ID_BITS) + b[other]
        linked, times = np.unique(linked, return_counts=True)
        base, links = self.ends[-1], np.bincount(window, n_a * n_b, len(keys)).astype(np.int64)
        new = (cuts - np.append(0, stops[:-1]), stops - cuts - 1, np.diff(group_ends, prepend=0), links, linked & (2**(2 * ID_BITS) - 1), times,
               base + np.searchsorted(linked >> 2 * ID_BITS, np.arange(len(keys)), "right"))
        for held, values in zip((self.n_first, self.n_second, self.n_groups, self.n_links, self.pairs, self.times, self.ends), new):
            held.frombytes(values.astype(np.int64).tobytes())
        self.update(zip(keys, range(len(self.keys_held), len(self.keys_held) + len(keys))))
        self.keys_held += keys

    def forget_beyond(self, most: int) -> None:
        """Keep only the first so many windows."""
        if len(self.texts) > most:
            for key in self.keys_held[most:]:
                del self[key]
            for held in (self.texts, self.n_first, self.n_second, self.n_groups, self.n_links, self.keys_held):
                del held[most:]
            del self.ends[most + 1:]
            del self.pairs[self.ends[-1]:], self.times[self.ends[-1]:]

    def keys_between(self, a: np.ndarray, b: np.ndarray) -> list[bytes]:
        """The keys of a text's windows; it must begin with a space and have the same bytes on both sides."""
        starts = [np.cumsum(size[ids]) - size[ids] for size, ids in zip(self.sizes, (a, b))]
        spaced = [flags[ids] for flags, ids in zip(self.spaced, (a, b))]
        seen = np.zeros(max(int(starts[0][-1]), int(starts[1][-1])) + 1, np.uint8)
        for start, flags in zip(starts, spaced):
            seen[start[flags]] += 1
        from_a, from_b = (np.flatnonzero(flags & (seen[start] == 2)) for start, flags in zip(starts, spaced))
        to_a, to_b = np.append(from_a[1:], len(a)), np.append(from_b[1:], len(b))
        return [window_key(a[i:j].tobytes(), b[k:m].tobytes()) for i, j, k, m in zip(from_a, to_a, from_b, to_b)]

    def numbers(self, keys: list[bytes]) -> np.ndarray:
        """The numbers of some windows; new ones are aligned first."""
        return np.array(looked_up(self, keys, self._learn), np.int64)

    def linked(self, windows: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All linked pairs of some windows, how often each is linked there, and its window's owner."""
        ends, pairs, times = (np.frombuffer(x, np.int64) for x in (self.ends, self.pairs, self.times))
        start, n = ends[windows], ends[windows + 1] - ends[windows]
        at = np.repeat(start - np.cumsum(n) + n, n) + np.arange(n.sum())
        return pairs[at], times[at], np.repeat(owners, n)


class PieceIds(dict):
    """Ids, as little-endian 32-bit integers, of words that follow a single space.

    No piece holds a space after another character, so words between single spaces are tokenized apart.
    """

    def __init__(self, piece_model: bytes):
        super().__init__()
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        self.bytes = piece_token_bytes(self.processor)
        self.changed = False  # whether a word came back changed since this was last reset

    def encoded(self, text: str) -> bytes:
        ids = self.processor.encode(text)
        self.changed |= b"".join(map(self.bytes.__getitem__, ids)) != b" " + text.encode()
        return np.array(ids, "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        before, self.changed = self.changed, False
        ids = self.encoded(word)
        if not self.changed and len(self) < KNOWN_PIECES:
            self[word] = ids
        self.changed |= before
        return ids

    def of_text(self, text: str) -> bytes | None:
        """The text's ids, or None if they don't give back a space and the text."""
        self.changed = False
        words = text.split(" ")
        ids = self.encoded(text) if "" in words else b"".join(map(self.__getitem__, words))
        return None if self.changed else ids


class Both(dict):
    """The two tokenizers, the window of every common word, and alignments seen so far.

    Where all spaces are single, both sides begin a token at each, so a word
    and the space before it are a window.  A word that the pieces change has an empty key.
    """

    def __init__(self, byte_json: str, piece_model: bytes):
        super().__init__()
        self.codes, self.pieces = PieceCodes(byte_json, plain=True), PieceIds(piece_model)
        self.windows = WindowAlignments(byte_token_bytes(byte_json), self.pieces.bytes)

    def learn(self, words: list[str]) -> None:
        """Tokenize new words, many in a row as if they were a text."""
        lines = [words[k:k + LINE_WORDS] for k in range(0, len(words), LINE_WORDS)]
        for line, ids in zip(lines, self.pieces.processor.encode([*map(" ".join, lines)], num_threads=1)):
            keys = self.keys_from(" " + " ".join(line), ids)
            if len(keys) != len(line):  # the pieces change one of these words
                keys = [b"".join(self.keys_from(" " + word, self.pieces.processor.encode(word))) for word in line]
            self.update(zip(line, keys))

    def keys_from(self, text: str, pieces: list[int]) -> list[bytes]:
        """Keys of a text's windows from its pieces; none if these change it."""
        if b"".join(map(self.pieces.bytes.__getitem__, pieces)) != text.encode():
            return []
        return self.windows.keys_between(np.array(self.codes.tokenizer.encode(text, add_special_tokens=False).ids, "<u4"), np.array(pieces, "<u4"))

    def keys_of(self, texts: list[str | None]) -> list[list[bytes]]:
        """Keys of each text's windows; none if it is empty or the pieces change it, which byte-level tokens never do."""
        single = [text.split(" ") if text and not self.codes.OTHER_SPACE.search(" " + text) else [] for text in texts]
        found = iter(looked_up(self, [*chain.from_iterable(single)], self.learn))
        keys = [[*islice(found, len(words))] if words else self.between_tokens(text) for text, words in zip(texts, single)]
        while len(self) > KNOWN_WORDS:
            self.popitem()
        return [[] if b"" in found else found for found in keys]

    def between_tokens(self, text: str | None) -> list[bytes]:
        """The same for one text with any spaces."""
        pieces = self.pieces.of_text(text) if text else None
        return self.windows.keys_between(*(np.frombuffer(x, "<u4") for x in (self.codes.of_text(" " + text), pieces))) if pieces else []


def _merged(pairs: list[np.ndarray], times: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    every, at = np.unique(np.concatenate(pairs), return_inverse=True)
    return every, np.bincount(at, np.concatenate(times), len(every)).astype(np.int64)


def stored_ids(docs: DataFrame, shared, digest: str, id_column: str, text_column: str) -> DataFrame:
    """Tokenize each text once on both sides, and count in how many documents of a task each pair is linked.

    Rows with ``pairs`` hold such counts, all others a document.
    """

    def encode(batches):
        both = worker_cache(Both, digest, *shared.value)
        kinds = [id_column, "row", "windows", "pairs", "times"]
        pairs, times, held = [], [], 0

        def counts():
            lists = [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), pa.array(x, pa.int64())) for x in _merged(pairs, times)]
            return pa.RecordBatch.from_arrays([pa.nulls(1, id_type), pa.nulls(1, pa.int64()), pa.nulls(1, pa.binary()), *lists], kinds)

        for batch in batches:
            id_type = batch.column(0).type
            texts, start = batch.column(1), 0
            while start < batch.num_rows:
                size, end = 0, start
                while end < batch.num_rows and size < SLICE_CHARACTERS:
                    size += len(texts[end].as_py() or "")
                    end += 1
                keys = both.keys_of(texts[start:end].to_pylist())
                windows = both.windows.numbers([*chain.from_iterable(keys)])
                owners = np.repeat(np.arange(len(keys)), [len(x) for x in keys])
                # A pair counts once per document: first leave out repeated windows, then repeated pairs.
                once = np.unique((owners << 32) + windows)
                linked, _, owner = both.windows.linked(once & (2**32 - 1), once >> 32)
                found, n = np.unique(np.unique((owner << 2 * ID_BITS) + linked) & (2**(2 * ID_BITS) - 1), return_counts=True)
                pairs.append(found)
                times.append(n)
                held += len(found)
                both.windows.forget_beyond(KNOWN_WINDOWS)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[start:end], batch.column(2)[start:end], pa.array(map(both.windows.BETWEEN.join, keys), pa.binary()),
                     *[pa.nulls(end - start, pa.list_(pa.int64()))] * 2], kinds)
                if held > HELD_PAIRS:
                    yield counts()
                    pairs, times, held = [], [], 0
                start = end
        if held:
            yield counts()

    schema = with_columns(docs, id_column, "row bigint, windows binary, pairs array<bigint>, times array<bigint>")
    path = fresh_output_dir(docs.sparkSession, "both-tokens")
    # Ids are small numbers in four bytes each, which this codec halves.
    with short_batches(docs.sparkSession, BATCH_ROWS):
        (docs.select(id_column, text_column, F.monotonically_increasing_id()).mapInArrow(encode, schema)
         .write.option("compression", "zstd").parquet(path))
    return docs.sparkSession.read.parquet(path)


def pair_counts(stored: DataFrame) -> DataFrame:
    """In how many documents each pair is linked, and whether that is the most among its first token's pairs."""
    counts = (stored.where("pairs IS NOT NULL").select(F.explode(F.arrays_zip("pairs", "times")).alias("e"))
              .groupBy(F.col("e.pairs").alias("pair")).agg(F.sum("e.times").alias("n")))
    counts = materialize(counts.withColumn("token", F.shiftright("pair", ID_BITS)), "pair-counts")
    # One row per token of the vocabulary.
    most = F.broadcast(counts.groupBy("token").agg(F.max("n").alias("most")))
    return counts.join(most, "token").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def common_pairs(counts: DataFrame, most: int) -> tuple[DataFrame, DataFrame]:
    """Split pair counts in two: at most ``most`` of the commonest, and the others."""
    level = F.floor(F.log2("n"))
    least, held = 64, 0
    for r in sorted(counts.groupBy(level.alias("level")).agg(F.count("*").alias("pairs")).collect(), reverse=True):
        held += r.pairs
        if held > most:
            break
        least = r.level
    return counts.where(level >= least), counts.where(level < least)


def align_tokenizers(docs: DataFrame, byte_tokenizer: str, piece_tokenizer: str, groups: Callable[[Column], Column] = lambda g: g,
                     shared_pairs: int = SHARED_PAIRS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Align the tokens of a byte-level and a piece tokenizer, each given the text after a space.

    Tokens fall into groups between the bytes where both sides end one, and
    every two tokens of a group are linked.  Returns per document ``n_a``,
    ``n_b``, ``n_groups``, ``n_links``; ``n_best``, the links whose pair is
    linked in no fewer documents than any other pair of its first token; ``count_sum``, those numbers
    of documents summed over the links; and ``groups``, written as ``a1,a2|b1;a3|b2,b3`` with ids, or what
    the function of that name makes of it.

    Null and empty texts, and texts that a tokenizer doesn't give back byte
    for byte, have no tokens.  Repeated rows count as documents of their own.
    """
    spark = docs.sparkSession
    byte_json, digest = read_tokenizer(byte_tokenizer)
    with open(piece_tokenizer, "rb") as f:
        shared = spark.sparkContext.broadcast((byte_json, f.read()))
    stored = stored_ids(docs, shared, digest, id_column, text_column)
    counts = materialize(pair_counts(stored), "counts")
    common, others = common_pairs(counts, shared_pairs)
    table = common.toArrow().sort_by("pair")
    known = spark.sparkContext.broadcast(tuple(c.to_numpy() for c in table.columns))

    def score(batches):
        both = worker_cache(Both, digest, *shared.value)
        for held in (both, both.codes, both.pieces):  # texts are all tokenized by now
            held.clear()
        pairs, n, best = known.value
        for batch in batches:
            sizes = np.array([len(x.as_buffer() or b"") // 4 for x in batch.column(2)], np.int64)
            cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // (SLICE_CHARACTERS // 4))) + 1
            for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
                rows = batch.slice(start, end - start)
                keys = [x.split(both.windows.BETWEEN) if x else [] for x in rows.column(2).to_pylist()]
                windows = both.windows.numbers([*chain.from_iterable(keys)])
                owners = np.repeat(np.arange(len(keys)), [len(x) for x in keys])
                per_document = lambda x, own=owners, n=len(keys): pa.array(np.bincount(own, x, n).astype(np.int64))
                known_sizes = (np.frombuffer(x, np.int64)[windows] for x in (
                    both.windows.n_first, both.windows.n_second, both.windows.n_groups, both.windows.n_links))
                # Each of the slice's windows is scored once, and the scores are then added up by document.
                own, place = np.unique(windows, return_inverse=True)
                linked, times, window = both.windows.linked(own, np.arange(len(own)))
                spot = np.minimum(np.searchsorted(pairs, linked), max(len(pairs) - 1, 0))
                hit = pairs[spot] == linked if len(pairs) else np.zeros(len(linked), bool)
                total, tops = (np.bincount(window[hit], times[hit] * x[spot[hit]], len(own)) for x in (n, best))
                # Links of less common pairs go on with the document, to be counted by a join.
                missed = np.bincount(window[~hit], minlength=len(own))[place] > 0
                rare, rare_times, owner = both.windows.linked(windows[missed], owners[missed])
                if len(pairs):
                    out = pairs[np.minimum(np.searchsorted(pairs, rare), len(pairs) - 1)] != rare
                    rare, rare_times, owner = rare[out], rare_times[out], owner[out]
                lists = pa.array(np.searchsorted(owner, np.arange(len(keys) + 1)), pa.int32())
                texts, bounds = both.windows.texts, np.searchsorted(owners, np.arange(len(keys) + 1))
                numbers = windows.tolist()
                groups = [";".join([texts[w] for w in numbers[i:j]]) for i, j in zip(bounds[:-1], bounds[1:])]
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), rows.column(1), *map(per_document, known_sizes),
                     per_document(tops[place]), per_document(total[place]), pa.array(groups, pa.string()),
                     pa.ListArray.from_arrays(lists, pa.array(rare, pa.int64())), pa.ListArray.from_arrays(lists, pa.array(rare_times, pa.int64()))],
                    [id_column, "row", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups", "rare", "rare_times"])
                both.windows.forget_beyond(KNOWN_WINDOWS)

    schema = with_columns(docs, id_column, "row bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, "
                                           "count_sum bigint, groups string, rare array<bigint>, rare_times array<bigint>")
    scored = stored.where("pairs IS NULL").select(id_column, "row", "windows").mapInArrow(score, schema)
    with short_batches(spark, BATCH_ROWS):
        scored = materialize(scored.withColumn("groups", groups(F.col("groups"))), "aligned")
    rest = (scored.select("row", F.explode(F.arrays_zip("rare", "rare_times")).alias("e"))
            .select("row", F.col("e.rare").alias("pair"), F.col("e.rare_times").alias("times"))
            .join(others, "pair").groupBy("row")
            .agg(F.sum(F.col("times") * F.col("n")).alias("_sum"), F.sum(F.col("times") * F.col("best").cast("int")).alias("_best")))
    more = lambda c, other: (F.col(c) + F.coalesce(other, F.lit(0))).alias(c)
    return (scored.join(rest, "row", "left")
            .select(id_column, "n_a", "n_b", "n_groups", "n_links", more("n_best", "_best"), more("count_sum", "_sum"), "groups"))


def document_token_alignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document, to carry token-level data from one to the other."""
    digest = lambda g: F.when(g == "", "").otherwise(F.sha2(g, 256))
    return (align_tokenizers(spark.read.parquet(f"{source_dir}/documents.parquet"), tokenizer_path(BYTE_TOKENIZER),
                             tokenizer_path(PIECE_TOKENIZER), digest)
            .withColumnRenamed("groups", "groups_sha256"))
