"""Preparing a training corpus: toxic text out, near-duplicates out, benchmarks out, sources mixed, token files written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from boreline.llm.decontamination import drop_contaminated
from boreline.llm.mixing import mix_documents
from boreline.llm.near_duplicates import drop_near_duplicates
from boreline.llm.token_files import tokenize_documents
from boreline.llm.toxicity import drop_toxic
from boreline.session import fresh_output_dir


def toxicity(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    return drop_toxic(docs, spark.read.parquet(f"{source_dir}/labels.parquet"))


def near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    return drop_contaminated(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))


def mixing(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    return mix_documents(docs)


def token_files(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    return tokenize_documents(docs)


STAGES = [("toxicity", toxicity), ("near_duplicates", near_duplicates), ("decontamination", decontamination),
          ("mixing", mixing), ("token_files", token_files)]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply the stages to the documents, each to what the one before kept; returns the token files' contents."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_output_dir(spark, f"corpus-{name}")
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
