"""Near-duplicate documents by BagMinHash over word shingles."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boreline.llm.arrow_rows import with_columns
from boreline.llm.words import words_of
from boreline.operators.components import connected_components
from boreline.session import materialize

SHINGLE_WORDS = 5
LEAST_SIMILARITY = 0.8
# A pair at 0.8 shares none of 25 bands of 4 values once in 500,000 times.
BANDS, BAND_VALUES = 25, 4
VALUES = BANDS * BAND_VALUES
# Pairs whose signatures agree on under 60 of 100 values are not compared: at 0.8, one in a million.
LEAST_AGREEMENT = 0.6
BATCH_SHINGLES = 200_000
# Documents and characters of text of a group that are compared with as many others in one task.
BLOCK_DOCUMENTS, BLOCK_CHARACTERS = 4_000, 8_000_000

_A, _B, _C = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB))


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * _B
    x = (x ^ (x >> np.uint64(27))) * _C
    return x ^ (x >> np.uint64(31))


def shingles_of(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the text's runs of five words, and how often each occurs; a shorter text is one run."""
    words = words_of(text)
    hashes = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
    size = min(len(words), SHINGLE_WORDS)
    runs = np.zeros(max(len(words) - size + 1, 0) if words else 0, np.uint64)
    for k in range(size):
        runs = scramble(runs * _A + hashes[k:k + len(runs)] + np.uint64(size))
    return np.unique(runs, return_counts=True)


def overlap(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Jaccard similarity of two multisets of shingles."""
    _, x, y = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    common = np.minimum(a[1][x], b[1][y]).sum()
    return float(common / max(a[1].sum() + b[1].sum() - common, 1))


def signatures(bags: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """One row of values per multiset; two rows agree in a value with the probability of their similarity.

    A shingle's weight is cut into the intervals [0, 1), [1, 2), [2, 4), [4, 8)
    and so on.  Each interval has its own random points in time, at a rate
    of its width, each with a place in the interval and a value of the signature.
    A point counts if its place is below the shingle's weight, so equal
    parts of two weights see the same points.  A value is the earliest point
    that fell on it.  Points come in order of time, so a shingle stops as soon
    as it is later than all values: most need one or two points.
    """
    doc = np.repeat(np.arange(len(bags)), [len(b[0]) for b in bags])
    element = np.concatenate([b[0] for b in bags])
    weight = np.concatenate([b[1] for b in bags])
    parts, low, width, level = [], 0, 1, 0
    while (own := np.flatnonzero(weight > low)).size:
        parts.append((own, np.full(own.size, low), np.full(own.size, width),
                      scramble(element[own] + np.uint64(level * int(_A) % 2**64))))
        low, width, level = low + width, max(low + width, 1), level + 1
    if not parts:
        return np.full((len(bags), VALUES), np.inf)
    own, low, width, key = map(np.concatenate, zip(*parts))
    doc, weight = doc[own], weight[own]
    values = np.full(len(bags) * VALUES, np.inf)
    time = np.zeros(len(own))
    while len(doc):
        key = scramble(key + _A)
        wait, spot = key, scramble(key ^ _C)
        time = time - np.log(((wait >> np.uint64(11)).astype(float) + 1) * 2.0**-53) / (width * VALUES)
        place = low + ((spot >> np.uint64(32)).astype(float) * 2.0**-32 * width).astype(np.int64)
        counts = place < weight
        np.minimum.at(values, (doc * VALUES + (spot & np.uint64(0xFFFFFFFF)).astype(np.int64) % VALUES)[counts],
                      time[counts])
        alive = time < values.reshape(-1, VALUES).max(axis=1)[doc]
        doc, weight, low, width, key, time = (x[alive] for x in (doc, weight, low, width, key, time))
    return values.reshape(-1, VALUES)


def signed_documents(docs: DataFrame) -> DataFrame:
    """Per document a short form of its signature, a byte per value, and a key per band; null for wordless texts."""

    def sign(batches):
        for batch in batches:
            short, bands, bags, first = [], [], [], 0

            def flush():
                values = scramble(signatures([b for b in bags if len(b[0])]).view(np.uint64))
                keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(values), BANDS))
                for k in range(BAND_VALUES):
                    keys = scramble(keys * _A + values[:, k::BAND_VALUES])
                rows = zip((values & np.uint64(255)).astype(np.uint8), keys.view(np.int64))
                for bag in bags:
                    value, key = next(rows) if len(bag[0]) else (None, None)
                    short.append(None if value is None else value.tobytes())
                    bands.append(key)
                bags.clear()

            held = 0
            for text in batch.column(1):
                bags.append(shingles_of(text.as_py()))
                held += len(bags[-1][0])
                if held > BATCH_SHINGLES:
                    flush()
                    held = 0
            if bags:
                flush()
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(short, pa.binary()),
                                              pa.array(bands, pa.list_(pa.int64()))],
                                             ["doc_id", "copy_of", "signature", "bands"])

    return docs.select("doc_id", "text", F.md5("text").alias("copy_of")).mapInArrow(
        sign, with_columns(docs, "doc_id", "copy_of string, signature binary, bands array<bigint>"))


def similar_pairs(pairs: DataFrame, docs: DataFrame, least: float) -> DataFrame:
    """Of pairs (a, b) of documents, those whose whole texts are at least that similar."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = materialize(docs.select("doc_id", "text").join(ids, "doc_id", "left_semi"), "similar-texts")
    side = lambda c: texts.select(F.col("doc_id").alias(c), F.col("text").alias(f"text_{c}"))

    def compare(batches):
        text, bag = None, None
        for batch in batches:
            keep = []
            for a, b in zip(batch.column(2), batch.column(3)):
                if (b := b.as_py()) != text:  # documents of a group are compared with the same one
                    text, bag = b, shingles_of(b)
                keep.append(overlap(shingles_of(a.as_py()), bag) >= least)
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    both = pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "text_a", "text_b")
    return both.mapInArrow(compare, both.select("a", "b").schema)


def _any_two_meet(rows: DataFrame, group: str, blocks: Column) -> DataFrame:
    """Cut each group into that many blocks, and deal every two of them, and each by itself, to a ``task``."""
    block, other = F.pmod(F.xxhash64("doc_id"), blocks).alias("block"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("_other")
    met = rows.select("*", block, other)
    met = met.withColumn("task", F.xxhash64(group, F.least("block", "_other"), F.greatest("block", "_other")))
    return met.drop("_other", group).repartition("task").sortWithinPartitions("task")


def _tasks(batches):
    """The rows of each task, those of its largest class first, with numbers for their classes and their signatures."""

    def whole(parts):
        table = pa.Table.from_batches(parts)
        own = table["class_id"].combine_chunks().dictionary_encode().indices.to_numpy()
        order = np.argsort(own != np.bincount(own).argmax(), kind="stable")
        table = table.take(order)
        signs = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint8).reshape(-1, VALUES)
        return table, own[order].copy(), np.ascontiguousarray(signs.T)

    held, current = [], None
    for batch in batches:
        task = batch.column("task").to_numpy()
        cuts = [0, *(np.flatnonzero(task[1:] != task[:-1]) + 1), len(task)]
        for start, end in zip(cuts, cuts[1:]):
            if start < end:
                if held and task[start] != current:
                    yield whole(held)
                    held = []
                held.append(batch.slice(start, end - start))
                current = task[start]
    if held:
        yield whole(held)


def _close_across(table: pa.Table, own: np.ndarray, signs: np.ndarray):
    """Every pair of close signatures between classes: a row, and the earlier rows it is close to.

    Two blocks are compared with each other only.  Classes that the caller
    joins in ``own`` meanwhile are not compared any more.
    """
    block = table["block"].to_numpy()
    two = block.min() != block.max()
    for i in range(int((own == own[0]).sum()), len(own)):
        close = own[:i] != own[i]
        if two:
            close &= block[:i] != block[i]
        if close.any():
            agree = (signs[:, :i] == signs[:, i:i + 1]).view(np.uint8).sum(axis=0, dtype=np.uint8)
            close &= agree >= LEAST_AGREEMENT * VALUES
            if close.any():
                yield i, np.flatnonzero(close)


def _join(own: np.ndarray, i: int, others: np.ndarray) -> np.ndarray:
    """Give the classes of ``others`` the number of row i's; returns one row of each."""
    numbers, first = np.unique(own[others], return_index=True)
    own[np.isin(own, numbers)] = own[i]
    return others[first]


def _open_documents(members: DataFrame) -> DataFrame:
    """Documents of a bucket with a close signature in another class, and a class tied to theirs by such pairs."""

    def find(batches):
        for table, own, signs in _tasks(batches):
            tied, is_open = own.copy(), np.zeros(len(own), bool)
            for i, close in _close_across(table, own, signs):
                is_open[i] = is_open[close] = True
                if (apart := close[tied[close] != tied[i]]).size:
                    _join(tied, i, apart)
            if is_open.any():
                _, first, at = np.unique(tied, return_index=True, return_inverse=True)
                out = table.select(["doc_id", "class_id"]).append_column("tied_to", table["class_id"].take(first[at]))
                yield from out.filter(pa.array(is_open)).combine_chunks().to_batches()

    kind = members.schema["doc_id"].dataType.simpleString()
    return members.mapInArrow(find, f"doc_id {kind}, class_id {kind}, tied_to {kind}")


def _links_across(members: DataFrame, least: float) -> DataFrame:
    """Links (a, b) that join all classes of a task with texts at least that similar."""

    def find(batches):
        for table, own, signs in _tasks(batches):
            bags = [shingles_of(t.as_py()) for t in table["text"]]
            known, codes = np.unique(np.concatenate([b[0] for b in bags]), return_inverse=True)
            sizes = np.array([len(b[0]) for b in bags])
            codes = np.split(codes, np.cumsum(sizes)[:-1])
            totals = np.array([b[1].sum() for b in bags])
            counts, links = np.zeros(len(known), np.int64), []
            for i, close in _close_across(table, own, signs):
                counts[codes[i]] = bags[i][1]
                both = np.minimum(counts[np.concatenate([codes[j] for j in close])], np.concatenate([bags[j][1] for j in close]))
                common = np.add.reduceat(both, np.cumsum(sizes[close]) - sizes[close])
                counts[codes[i]] = 0
                alike = close[common / (totals[i] + totals[close] - common) >= least]
                if alike.size:
                    links += [(i, j) for j in _join(own, i, alike)]
            if links:
                a, b = (table["doc_id"].take(pa.array(side)).combine_chunks() for side in zip(*links))
                yield pa.RecordBatch.from_arrays([a, b], ["a", "b"])

    kind = members.schema["doc_id"].dataType.simpleString()
    return members.mapInArrow(find, f"a {kind}, b {kind}")


def _remaining_links(docs: DataFrame, buckets: DataFrame, short: DataFrame, classes: DataFrame, least: float) -> DataFrame | None:
    """Compare all pairs that share a bucket, have close signatures and are in different classes.

    Signatures alone first tell which documents have such a partner.  These
    are grouped by the pairs, so that each text is sent to one group and not to all its buckets.
    """
    labelled = (buckets.join(classes, buckets["doc_id"] == classes["node"], "left")
                .select("band", "doc_id", F.coalesce("component", "doc_id").alias("class_id")))
    # Of two documents alone in a bucket, one was the pivot.
    mixed = (labelled.groupBy("band").agg(F.count("*").alias("n"), F.min("class_id").alias("_low"), F.max("class_id").alias("_high"))
             .where((F.col("n") > 2) & (F.col("_low") != F.col("_high"))).select("band", "n"))
    members = labelled.join(mixed, "band").join(short, "doc_id")
    blocks = F.ceil(F.col("n") / BLOCK_DOCUMENTS).cast("int")
    found = materialize(_open_documents(_any_two_meet(members, "band", blocks)), "open-documents")
    if found.isEmpty():
        return None
    groups = connected_components(found.select(F.col("class_id").alias("a"), F.col("tied_to").alias("b")))
    members = found.select("doc_id", "class_id").distinct()
    members = (members.join(groups, members["class_id"] == groups["node"], "left")
               .select("doc_id", "class_id", F.coalesce("component", "class_id").alias("group")))
    texts = docs.select("doc_id", "text").join(members, "doc_id").distinct().join(short, "doc_id")
    texts = materialize(texts, "open-texts")
    sizes = texts.groupBy("group").agg(F.count("*").alias("n"), F.sum(F.length("text")).alias("characters"))
    blocks = F.ceil(F.greatest(F.col("n") / BLOCK_DOCUMENTS, F.col("characters") / BLOCK_CHARACTERS)).cast("int")
    return materialize(_links_across(_any_two_meet(texts.join(sizes, "group"), "group", blocks), least), "links")


def near_duplicate_classes(docs: DataFrame, least: float = LEAST_SIMILARITY) -> DataFrame:
    """Group documents whose multisets of five-word shingles are at least ``least`` similar, in chains too.

    Returns doc_id and ``class_id``, the smallest doc_id of its class.  Exact
    copies are joined first and go on as one document.  In each bucket of
    equal bands all documents are compared with one of them, which joins most
    of a large group at little cost.  Then every pair that shares a bucket
    and is still in different classes is compared.

    Documents with a null or wordless text are each their own class.  A text
    of under five words is a single shingle.  Repeated rows share a class.
    """
    signed = materialize(signed_documents(docs), "signatures")
    whole = signed.where(F.col("signature").isNotNull())
    firsts = whole.groupBy("copy_of").agg(F.min("doc_id").alias("first"))
    copies = materialize(whole.select("doc_id", "copy_of").join(firsts, "copy_of").select("doc_id", "first"), "copies")
    own = whole.join(copies.where(F.col("doc_id") == F.col("first")).select("doc_id").distinct(), "doc_id", "left_semi")
    buckets = own.select("doc_id", F.explode("bands").alias("band"))
    shared = buckets.groupBy("band").agg(F.count("*").alias("n"), F.min("doc_id").alias("pivot")).where(F.col("n") > 1)
    buckets = materialize(buckets.join(shared.drop("n"), "band"), "buckets")
    short = own.select("doc_id", "signature").distinct()
    agree = F.size(F.filter(F.sequence(F.lit(1), F.lit(VALUES)),
                            lambda k: F.substring("sa", k, F.lit(1)) == F.substring("sb", k, F.lit(1))))

    pairs = buckets.where(F.col("doc_id") != F.col("pivot")).select(F.col("doc_id").alias("a"), F.col("pivot").alias("b")).distinct()
    pairs = (pairs.join(short.select(F.col("doc_id").alias("a"), F.col("signature").alias("sa")), "a")
             .join(short.select(F.col("doc_id").alias("b"), F.col("signature").alias("sb")), "b")
             .where(agree >= LEAST_AGREEMENT * VALUES).select("a", "b"))
    links = materialize(similar_pairs(materialize(pairs, "candidates"), docs, least), "links")
    classes = connected_components(links)
    more = _remaining_links(docs, buckets.drop("pivot"), short, classes, least)
    if more is not None and not more.isEmpty():
        classes = connected_components(links.unionByName(more))
    result = signed.select("doc_id").distinct().join(copies.distinct(), "doc_id", "left")
    result = result.join(classes, result["first"] == classes["node"], "left")
    return result.select("doc_id", F.coalesce("component", "first", "doc_id").alias("class_id"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one document of each class, the one of the smallest id."""
    others = near_duplicate_classes(docs).where(F.col("doc_id") != F.col("class_id")).select("doc_id")
    return docs.join(others, "doc_id", "left_anti")


def document_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(spark.read.parquet(f"{source_dir}/documents.parquet"))
