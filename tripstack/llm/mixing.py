"""Mixing sources of documents to target weights by weighted sampling without replacement.

Every document draws an exponential key, divided by its quality weight, from a
hash of its id. Within a source the documents with the smallest keys fill the
budget (Efraimidis-Spirakis sampling); whole passes over the source come first.
All steps are DataFrame operations. Keys are cut into buckets, so that sums over
buckets, not a sort of the whole source, find where the budget ends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripstack.llm.storage import new_run, read_table, stored

BUCKET_ROWS = 2000
"""Documents that a bucket of keys holds on average."""


def word_count(text: str) -> Column:
    """Runs of characters other than space and 0x09 to 0x0D; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[float], share: float, most_epochs: int) -> DataFrame:
    """Columns source, source_size and target for one row (source, source_size) per source.

    Sources in code-point order, null last, take ``weights`` in turn. Targets
    are proportional to them, add up to ``share`` times all sizes, and stop at
    ``most_epochs`` times their source's size; what is cut off goes to the
    others by weight. The windows run over one row per source.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cap = F.col("source_size") * most_epochs
    sizes = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int")))
    # In ascending order of cap per weight, the sources up to some point are full and the rest share alike.
    order = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    full = F.coalesce(F.sum(cap).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) * F.lit(float(share)) - full) / open_weight
    sizes = sizes.withColumn("cap", cap.cast("double")).withColumn("level", level)
    fits = F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))
    sizes = sizes.withColumn("common", F.max(fits).over(everything))
    target = F.least("cap", F.coalesce(F.col("common") * F.col("weight"), F.col("cap")))
    return sizes.select("source", "source_size", target.alias("target"))


def mix_sources(
    docs: DataFrame,
    folder: str,
    weights: list[float],
    share: float,
    most_epochs: int = 2,
    quality: DataFrame | None = None,
    seed: int = 0,
) -> DataFrame:
    """One row per document: doc_id, source, size, source_size, target, copies and taken.

    size is the number of words, target the words that the mix should take from
    the document's source, copies how often it takes the document, and taken =
    copies * size. ``quality`` (doc_id, weight) makes documents with a higher
    weight likelier in a partial pass; documents without a positive weight there
    count as 1. The same rows and ``seed`` always give the same mix.

    Null, empty and blank texts have size 0 and take no budget. A null source is
    a source of its own, after all others. Repeated rows are mixed one by one, in
    a fixed order, with null ids first among equal keys. An empty table gives an
    empty result; columns other than doc_id, text and source are ignored.
    """
    sized = docs.select("doc_id", "source", word_count("text").alias("size"))
    if quality is None:
        sized = sized.withColumn("weight", F.lit(1.0))
    else:
        best = quality.where("doc_id is not null").groupBy("doc_id").agg(F.max("weight").cast("double").alias("weight"))
        sized = sized.join(best, "doc_id", "left")
        sized = sized.withColumn("weight", F.when(F.col("weight") > 0, F.col("weight")).otherwise(1.0))
    chance = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) + 0.5) / float(1 << 53)
    sized = stored(sized.withColumn("key", -F.log(chance) / F.col("weight")).drop("weight"), folder, "sized")

    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    sources = stored(sources, folder, "sources")
    targets = source_targets(sources.select("source", "source_size"), weights, share, most_epochs)
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = targets.withColumn("passes", passes.cast("long"))
    targets = targets.withColumn("budget", F.col("target") - F.col("passes") * F.col("source_size"))
    targets = targets.join(sources.select(F.col("source").alias("s"), "rows"), F.col("source").eqNullSafe(F.col("s")))
    # exp(-key) spreads keys over 0 to 1, evenly for equal weights.
    targets = stored(targets.withColumn("buckets", F.ceil(F.col("rows") / BUCKET_ROWS)).drop("s", "rows"), folder, "targets")

    placed = sized.join(targets.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).drop("s")
    placed = placed.withColumn("bucket", F.floor((1 - F.exp(-F.col("key"))) * F.col("buckets")))
    sums = placed.groupBy("source", "bucket").agg(F.sum("size").alias("held"))
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(
        F.col("source").alias("s"), F.col("bucket").alias("b"), F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("before")
    )
    placed = placed.join(sums, F.col("source").eqNullSafe(F.col("s")) & (F.col("bucket") == F.col("b")))
    within = Window.partitionBy("source", "bucket").orderBy("key", "doc_id", "size")
    upto = F.col("before") + F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0))
    # A document belongs to the partial pass if at least half of it fits: the last one brings the sum nearest.
    partial = (upto - F.col("size") / 2 <= F.col("budget")) & (F.col("passes") < most_epochs) & (F.col("budget") > 0)
    copies = F.col("passes") + partial.cast("long")
    placed = placed.withColumn("copies", copies)
    return placed.select(
        "doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")
    )


MIX = {"weights": [3.0, 1.0, 2.0], "share": 1.5, "most_epochs": 2}
"""The corpus mix: source weights in turn, the share of all words, and the most passes over a source."""


def quality_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampling weight by quality label: good documents are likelier than unlabelled ones, poor ones less likely."""
    labels = read_table(spark, data_dir, "labels").where("quality is not null")
    return labels.select("doc_id", F.when(F.col("quality") > 0, 2.0).otherwise(0.5).alias("weight"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix of sources takes."""
    docs = read_table(spark, data_dir, "documents")
    return mix_sources(docs, new_run(spark, "mixing"), quality=quality_weights(spark, data_dir), **MIX).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )
