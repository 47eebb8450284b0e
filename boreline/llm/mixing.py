"""Mixing sources to target weights by words, with built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boreline.session import materialize

WORDS = r"[^\x20\x09-\x0D]+"
# Key ranges per source.  Only the range with the cut is sorted by document, so a
# source of a billion documents sorts a quarter of a million.
RANGE_BITS = 12


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORDS)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: tuple[int, ...], max_epochs: int) -> DataFrame:
    """Share the words of all sources out by weight, none above ``max_epochs`` times its own.

    ``sources`` has a row per source with its ``source_size``; sources weigh
    ``weights`` in turn, by name, null last.  Sources at their ceiling leave
    their excess to the others by weight until none is above.  In the end all
    others get the same number of words per unit of weight: the largest level
    found when sources are closed in the order in which they fill up.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    filling = Window.orderBy(F.col("_ceiling") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    left = (F.sum("source_size").over(everything) + F.col("_ceiling")
            - F.sum("_ceiling").over(filling.rowsBetween(Window.unboundedPreceding, 0)))
    open_weight = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    return (sources
            .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))
            .withColumn("_ceiling", F.col("source_size") * max_epochs)
            .withColumn("_level", left / open_weight)
            .withColumn("target", F.least(F.col("_ceiling").cast("double"),
                                          F.col("weight") * F.max("_level").over(everything)))
            .drop("_ceiling", "_level"))


def with_mix_keys(docs: DataFrame, seed: int) -> DataFrame:
    key = F.xxhash64("doc_id", F.lit(seed))
    return (docs.withColumn("_range", F.shiftrightunsigned(key, 64 - RANGE_BITS))
            .withColumn("_place", F.struct(key.alias("key"), "doc_id", "size")))


def mix_plan(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_epochs: int = 3, seed: int = 0) -> DataFrame:
    """How to mix: per source its target, whole epochs, and the place where a further, partial one ends.

    ``docs`` has doc_id, source and size (words).  Documents are in random
    order by a key hashed from their ids.  Sums of words by key range, added
    up within each source, tell in which range the last word falls; sums by
    document, added up within that range, tell the document and the word.
    """
    docs = with_mix_keys(docs.select("doc_id", "source", "size"), seed)
    ranges = materialize(docs.groupBy("source", "_range").agg(F.sum("size").alias("_words")), "mix-ranges")
    targets = source_targets(ranges.groupBy("source").agg(F.sum("_words").alias("source_size")), weights, max_epochs)
    budget = F.round("target").cast("long")
    targets = materialize(
        targets.withColumn("_epochs", F.coalesce(F.expr("cast(round(target) as bigint) div nullif(source_size, 0)"), F.lit(0)))
        .withColumn("_rest", budget - F.col("_epochs") * F.col("source_size")), "mix-targets")

    def holding_cut(rows: DataFrame, words: Column, start: Column) -> DataFrame:
        return (rows.withColumn("_start", start).withColumn("_end", F.col("_start") + words)
                .where((F.col("_start") < F.col("_rest")) & (F.col("_end") >= F.col("_rest"))))

    in_ranges = F.sum("_words").over(Window.partitionBy("source").orderBy("_range")) - F.col("_words")
    cut_ranges = (holding_cut(ranges.withColumn("_before", in_ranges).alias("r")
                              .join(targets.alias("t"), F.expr("r.source <=> t.source"))
                              .select("r.*", "_rest"), F.col("_words"), F.col("_before"))
                  .select("source", F.col("_range").alias("_cut_range"), "_rest", "_before"))
    near_cut = (docs.alias("d").join(cut_ranges.alias("c"), F.expr("d.source <=> c.source and d._range = c._cut_range"))
                .groupBy("d.source", "_cut_range", "_place", "_rest", "_before").agg(F.count("*").alias("_copies"))
                .withColumn("_words", F.col("_place.size") * F.col("_copies")))
    in_range = F.sum("_words").over(Window.partitionBy("source").orderBy("_place")) - F.col("_words")
    cuts = (holding_cut(near_cut, F.col("_words"), F.col("_before") + in_range)
            .select("source", "_cut_range", F.col("_place").alias("_cut_place"),
                    F.floor((F.col("_rest") - F.col("_start")) / F.col("_copies")).alias("_cut_words")))
    return materialize(targets.alias("t").join(cuts.alias("c"), F.expr("t.source <=> c.source"), "left")
                       .select("t.*", "_cut_range", "_cut_place", "_cut_words"), "mix-plan")


def with_taken(docs: DataFrame, plan: DataFrame, seed: int = 0) -> DataFrame:
    """Add to each document its source's size and target, and ``taken``, the words the mix takes of it.

    Equal rows share what is taken of them.  A document of no words gives 0.
    """
    place = F.col("_place")
    further = (F.when((F.col("_range") < F.col("_cut_range"))
                      | ((F.col("_range") == F.col("_cut_range")) & (place < F.col("_cut_place"))), F.col("size"))
               .when((F.col("_range") == F.col("_cut_range")) & place.eqNullSafe(F.col("_cut_place")), F.col("_cut_words"))
               .otherwise(0))
    return (with_mix_keys(docs, seed).alias("d").join(plan.alias("p"), F.expr("d.source <=> p.source"))
            .select(*(F.col(f"d.`{c}`") for c in docs.columns), "source_size", "target",
                    (F.col("_epochs") * F.col("size") + further).alias("taken")))


def mix_documents(docs: DataFrame) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, the last copy cut at the exact word.

    Columns stay as they are.  Documents of no words do not appear.
    """
    sized = docs.withColumn("size", word_count("text"))
    mixed = with_taken(sized, mix_plan(materialize(sized.select("doc_id", "source", "size"), "mix-sizes")))
    copies = F.when(F.col("taken") > 0, F.sequence(F.lit(1), F.expr("(taken + size - 1) div size")))
    words = F.least(F.col("size"), F.col("taken") - (F.col("_copy") - 1) * F.col("size"))
    start = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(rf"[\x20\x09-\x0D]*{WORDS}"), F.lit(0)),
                                 F.lit(1), words.cast("int")), "")
    text = F.when(words == F.col("size"), F.col("text")).otherwise(start)
    return (mixed.withColumn("_copy", F.explode(copies)).withColumn("text", text)
            .select(*(F.col(f"`{c}`") for c in docs.columns)))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of every document a mix of sources weighing 1, 2 and 3 in turn takes."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    sized = materialize(docs.select("doc_id", "source", word_count("text").alias("size")), "mix-sizes")
    return with_taken(sized, mix_plan(sized)).drop("source")
