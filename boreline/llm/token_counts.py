"""Token counts of documents without shuffling their words."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from boreline.llm.arrow_rows import with_columns
from boreline.llm.token_pieces import PieceLengths, read_tokenizer, tokenizer_path, worker_cache

WORD_TOKENIZER = "word_bpe_49k.json"


def frequent_lengths(tokenizer_json: str) -> dict[str, int]:
    """Token counts of the words a vocabulary holds whole: a table no larger than the vocabulary.

    A vocabulary lists the words that were frequent where it was learned, so
    no count over the documents is needed to fill the first tier.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)
    words = [w for w in (v.removesuffix("</w>") for v in tokenizer.get_vocab() if v.endswith("</w>"))
             if w.isascii() and w.isalpha()]
    return dict(zip(words, map(len, tokenizer.encode_batch(words, add_special_tokens=False))))


def token_counts(docs: DataFrame, tokenizer_file: str, limit: int = 2048, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Count each text's bytes and tokens, and flag texts of more than ``limit`` tokens.

    Works within each task: a broadcast table answers for frequent words, a
    cache on every Python worker for the rest.  The tokenizer must drop white
    space.  A null text counts as empty, with no tokens; repeated rows are
    counted each; columns other than the two named are left out.
    """
    spark = docs.sparkSession
    tokenizer_json, digest = read_tokenizer(tokenizer_file)
    shared = spark.sparkContext.broadcast((tokenizer_json, frequent_lengths(tokenizer_json)))

    def count(batches):
        lengths = worker_cache(PieceLengths, digest, *shared.value)
        for batch in batches:
            texts = pc.fill_null(batch.column(1), "")
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pc.cast(pc.binary_length(texts), pa.int64()),
                 pa.array([lengths.of_text(t.as_py()) for t in texts], pa.int64())],
                [id_column, "n_bytes", "n_tokens"])

    schema = with_columns(docs, id_column, "n_bytes bigint, n_tokens bigint")
    return (docs.select(id_column, text_column).mapInArrow(count, schema)
            .withColumn("over_limit", F.col("n_tokens") > limit))


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tokens of every document, to size training runs and find texts beyond a context window."""
    return token_counts(spark.read.parquet(f"{source_dir}/documents.parquet"), tokenizer_path(WORD_TOKENIZER))
