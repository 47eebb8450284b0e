"""Documents packed into training sequences of equal length, with hardly any padding and few cuts."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boreline.llm.arrow_rows import with_columns
from boreline.llm.cutting_stock import plan_patterns
from boreline.llm.token_files import BYTE_TOKENIZER
from boreline.llm.token_pieces import PieceCodes, read_tokenizer, tokenizer_path, worker_cache
from boreline.session import fresh_output_dir

CAPACITY = 1024
# A cut is worth this many tokens of padding, so patterns leave under a hundredth of a sequence empty.
CUT_PRICE = 8.0


def ranked_tokens(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int, id_column: str, text_column: str) -> DataFrame:
    """Store every text's ids once, and rank documents within their task.

    A document gives ``blocks`` full sequences from its start and a ``tail``
    of under ``capacity`` tokens.  ``rank`` counts the documents before it in
    its task with an equal tail, ``block_rank`` the blocks before it.  As the
    table is written, a later loss of executors can't change the ranks.
    """
    tokenizer_json, digest = read_tokenizer(tokenizer_file)
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches):
        codes = worker_cache(PieceCodes, digest, shared.value)
        task, tails, blocks = TaskContext.get().partitionId(), Counter(), 0
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                rows = batch.slice(start, 500)
                ids = [codes.of_text(t.as_py() or "") + end for t in rows.column(1)]
                places = []
                for n in (len(i) // 4 for i in ids):
                    tail = n % capacity
                    places.append((task, n, tail, tails[tail], blocks))
                    tails[tail] += 1
                    blocks += n // capacity
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array(ids, pa.binary()), *(pa.array(c, pa.int64()) for c in zip(*places))],
                    [id_column, "ids", "task", "doc_tokens", "tail", "rank", "block_rank"])

    schema = with_columns(docs, id_column, "ids binary, task bigint, doc_tokens bigint, tail bigint, rank bigint, block_rank bigint")
    path = fresh_output_dir(docs.sparkSession, "packing-tokens")
    # Ids are small numbers in four bytes each, which this codec halves.
    docs.select(id_column, text_column).mapInArrow(encode, schema).write.option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.parquet(path)


def seats(demand: dict[int, int], capacity: int, cut_price: float) -> tuple[list[tuple], int]:
    """Where the documents of each tail length go, by rank; and the number of sequences.

    A row is (tail, first rank, end rank, first sequence, documents per
    sequence, offset), or for documents laid end to end (tail, first rank, end rank, first
    sequence, 0, position of the first).
    """
    rows, used, sequences = [], Counter(), 0
    for times, pattern in plan_patterns(demand, capacity, cut_price):
        offset = 0
        for tail, n in sorted(pattern.items()):
            rows.append((tail, used[tail], used[tail] + times * n, sequences, n, offset))
            used[tail] += times * n
            offset += n * tail
        sequences += times
    position = 0
    for tail, n in sorted(demand.items()):
        if used[tail] < n:
            rows.append((tail, used[tail], n, sequences, 0, position))
            position += (n - used[tail]) * tail
    return rows, sequences + -(-position // capacity)


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int = 0, capacity: int = CAPACITY, cut_price: float = CUT_PRICE,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Tokenize texts, each followed by ``end_id``, and deal them to sequences of ``capacity`` tokens.

    Long documents first give full sequences of their own.  The histogram of
    what is left of each goes to the driver, at most ``capacity`` numbers, and
    a cutting-stock program decides which lengths share a sequence.  Documents
    then find their places by their rank among those of equal length.  The few in
    no pattern are laid end to end and cut at sequence ends, so only the last sequence can
    be left short by more than the patterns' padding.

    Returns a row per piece: the id, ``start`` (in its document), ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` (in the sequence, without gaps)
    and ``ids`` (little-endian, 32 bits each).  A null or empty text is its end id alone.
    Repeated rows are packed each.  The tokenizer must be byte-level.
    """
    tokens = ranked_tokens(docs, tokenizer_file, end_id, capacity, id_column, text_column)
    spark = docs.sparkSession
    counts = tokens.groupBy("task", "tail").agg(F.count("*").alias("n"), F.sum(F.expr(f"doc_tokens div {capacity}")).alias("blocks"))
    path = fresh_output_dir(spark, "packing-counts")
    before = F.sum("n").over(Window.partitionBy("tail").orderBy("task")) - F.col("n")
    counts.select("task", "tail", "n", "blocks", before.alias("before")).write.parquet(path)
    counts = spark.read.parquet(path)
    blocks = counts.groupBy("task").agg(F.sum("blocks").alias("blocks"))
    path = fresh_output_dir(spark, "packing-blocks")
    blocks.select("task", (F.sum("blocks").over(Window.orderBy("task")) - F.col("blocks")).alias("blocks_before")).write.parquet(path)
    demand = {r.tail: r.n for r in counts.where("tail > 0").groupBy("tail").agg(F.sum("n").alias("n")).collect()}
    plan, sequences = seats(demand, capacity, cut_price)

    # A plan has at most one pattern per length, and a pattern few lengths, however many documents there are.
    plan = F.broadcast(spark.createDataFrame(plan, "_tail long, _from long, _to long, _sequence long, _each long, _offset long"))
    placed = (tokens.join(counts.select("task", "tail", "before"), ["task", "tail"]).join(spark.read.parquet(path), "task")
              .withColumn("_rank", F.col("rank") + F.col("before"))
              .join(plan, (F.col("tail") == F.col("_tail")) & (F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to")), "left"))

    def piece(start, length, sequence, offset):
        return F.struct(start.cast("long").alias("start"), length.cast("long").alias("length"),
                        sequence.cast("long").alias("sequence_id"), offset.cast("long").alias("offset"))

    full, tail, turn = F.expr(f"doc_tokens div {capacity}"), F.col("tail"), F.col("_rank") - F.col("_from")
    tail_start = full * capacity
    in_pattern = piece(tail_start, tail, F.col("_sequence") + F.expr("(_rank - _from) div _each"),
                       F.col("_offset") + turn % F.col("_each") * tail)
    position = F.col("_offset") + turn * tail
    sequence, offset = F.col("_sequence") + F.floor(position / capacity), position % capacity
    room = capacity - offset
    end_to_end = F.when(tail <= room, F.array(piece(tail_start, tail, sequence, offset))).otherwise(
        F.array(piece(tail_start, room, sequence, offset), piece(tail_start + room, tail - room, sequence + 1, F.lit(0))))
    blocks = F.transform(F.sequence(F.lit(1), full), lambda k: piece(
        (k - 1) * capacity, F.lit(capacity), F.col("blocks_before") + F.col("block_rank") + k - 1 + sequences, F.lit(0)))
    pieces = F.concat(F.when(full > 0, blocks).otherwise(F.array().cast(f"array<{BLOCK}>")),
                      F.when(tail == 0, F.array().cast(f"array<{BLOCK}>")).when(F.col("_each") > 0, F.array(in_pattern)).otherwise(end_to_end))
    ids = F.substring("ids", (F.col("start") * 4 + 1).cast("int"), (F.col("length") * 4).cast("int"))
    return (placed.select(id_column, "doc_tokens", "ids", F.inline(pieces))
            .select(id_column, "start", "length", "doc_tokens", "sequence_id", "offset", ids.alias("ids")))


BLOCK = "struct<start: bigint, length: bigint, sequence_id: bigint, offset: bigint>"


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's pieces in sequences of 1,024 tokens, with a checksum of their ids."""
    pieces = pack_documents(spark.read.parquet(f"{source_dir}/documents.parquet"), tokenizer_path(BYTE_TOKENIZER))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
