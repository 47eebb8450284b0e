"""Documents as files of token ids in document order, and back."""

from __future__ import annotations

import uuid
import zlib

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from boreline.llm.arrow_rows import one_task_each
from boreline.llm.direct_codes import IdFile, encode_ids
from boreline.llm.token_pieces import PieceCodes, read_tokenizer, tokenizer_path, worker_cache
from boreline.session import fresh_output_dir

BYTE_TOKENIZER = "byte_bpe_50k.json"


def write_token_files(docs: DataFrame, tokenizer_file: str, out_dir: str, end_id: int = 0,
                      file_tokens: int = 8_000_000, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """Write every text's ids, then ``end_id``, in ascending document order; return the file list.

    Files of at least ``file_tokens`` ids (the last of a task may be smaller)
    go to ``out_dir/ids``, a folder shared by all executors.  The list, kept
    in ``out_dir/files``, names each file with its place in the whole order
    (``base``) and its documents' ids and lengths.  A task that is lost and
    runs again writes under new names, and only files of finished tasks are
    listed.  The tokenizer must be byte-level.

    A null text counts as empty and a null document id sorts first; repeated
    rows are written each.  No documents give an empty list.
    """
    spark = docs.sparkSession
    tokenizer_json, digest = read_tokenizer(tokenizer_file)
    shared = spark.sparkContext.broadcast(tokenizer_json)
    end = np.array([end_id], "<u4").tobytes()

    def write(batches):
        codes = worker_cache(PieceCodes, digest, shared.value)
        task = TaskContext.get().partitionId()
        files, folder = fs.FileSystem.from_uri(f"{out_dir}/ids")
        files.create_dir(folder)
        names: list[str] = []
        parts: list[bytes] = []
        ids: list[pa.Array] = []
        held = 0

        def flush():
            path = f"{folder}/{task:06d}-{len(names):06d}-{uuid.uuid4().hex}.ids"
            with files.open_output_stream(path) as f:
                f.write(encode_ids(np.frombuffer(b"".join(parts), "<u4")))
            names.append(path.rpartition("/")[2])
            doc_ids = pa.concat_arrays(ids)
            return pa.RecordBatch.from_arrays(
                [pa.array([task], pa.int32()), pa.array([len(names)], pa.int32()), pa.array([names[-1]]),
                 pa.array([sum(map(len, parts)) // 4], pa.int64()),
                 pa.ListArray.from_arrays(pa.array([0, len(doc_ids)], pa.int32()), doc_ids),
                 pa.array([[len(p) // 4 for p in parts]], pa.list_(pa.int64()))],
                ["task", "number", "file", "n_tokens", "ids", "lengths"])

        for batch in batches:
            done = 0
            for k, text in enumerate(batch.column(1)):
                parts.append(codes.of_text(text.as_py() or "") + end)
                held += len(parts[-1]) // 4
                if held >= file_tokens:
                    ids.append(batch.column(0)[done:k + 1])
                    yield flush()
                    done, held = k + 1, 0
                    parts.clear()
                    ids.clear()
            if done < batch.num_rows:
                ids.append(batch.column(0)[done:])
        if parts:
            yield flush()

    schema = T.StructType([T.StructField("task", T.IntegerType()), T.StructField("number", T.IntegerType()),
                           T.StructField("file", T.StringType()), T.StructField("n_tokens", T.LongType()),
                           T.StructField("ids", T.ArrayType(docs.schema[id_column].dataType)),
                           T.StructField("lengths", T.ArrayType(T.LongType()))])
    (docs.select(id_column, text_column).repartitionByRange(id_column)
     .sortWithinPartitions(id_column, text_column)
     .mapInArrow(write, schema).write.parquet(f"{out_dir}/files"))
    listed = spark.read.parquet(f"{out_dir}/files")
    tasks = (listed.groupBy("task").agg(F.sum("n_tokens").alias("_all"))
             .select("task", (F.sum("_all").over(Window.orderBy("task")) - F.col("_all")).alias("_before")))
    within = F.sum("n_tokens").over(Window.partitionBy("task").orderBy("number")) - F.col("n_tokens")
    return listed.join(tasks, "task").withColumn("base", F.col("_before") + within).drop("_before")


def read_token_files(listed: DataFrame, out_dir: str, id_type: T.DataType, id_column: str = "doc_id") -> DataFrame:
    """One row per document, read from the files: where its ids start, how many, and their CRC-32."""

    def read(batches):
        files, folder = fs.FileSystem.from_uri(f"{out_dir}/ids")
        for batch in batches:
            for k in range(batch.num_rows):
                name, base, doc_ids, lengths = (batch.column(c)[k] for c in range(4))
                lengths = lengths.values.to_numpy(zero_copy_only=False)
                stops = np.cumsum(lengths)
                with files.open_input_file(f"{folder}/{name.as_py()}") as f:
                    stored = IdFile(f)
                    tokens = stored.read(0, len(stored))
                crcs = [zlib.crc32(tokens[a:b].astype("<u4").tobytes()) for a, b in zip(stops - lengths, stops)]
                yield pa.RecordBatch.from_arrays(
                    [doc_ids.values, pa.array(stops - lengths + base.as_py()), pa.array(lengths),
                     pa.array(crcs, pa.int64())], [id_column, "start", "n_tokens", "ids_crc32"])

    schema = T.StructType([T.StructField(id_column, id_type),
                           *T.StructType.fromDDL("start bigint, n_tokens bigint, ids_crc32 bigint").fields])
    return one_task_each(listed.select("file", "base", "ids", "lengths"), "file").mapInArrow(read, schema)


def tokenize_documents(docs: DataFrame, out_dir: str | None = None, tokenizer_file: str | None = None) -> DataFrame:
    """Write documents as token files, below the checkpoint folder by default, and describe what they hold."""
    out_dir = out_dir or fresh_output_dir(docs.sparkSession, "token-files")
    listed = write_token_files(docs, tokenizer_file or tokenizer_path(BYTE_TOKENIZER), out_dir)
    return read_token_files(listed, out_dir, docs.schema["doc_id"].dataType)


def document_token_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents as token files for training, with each document's place in them."""
    return tokenize_documents(spark.read.parquet(f"{source_dir}/documents.parquet"))
