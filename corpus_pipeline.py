"""From raw documents to training tokens: five stages, each applied to all that the one before kept.

``run(spark, data_dir)`` applies them to the table documents. A stage takes
``(spark, docs, data_dir)`` and returns the documents it keeps, with the columns
of documents; the last returns token ids. Every stage's result is written as
Parquet in the run's shared folder and read back for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstack.llm.bpe import default_tokenizer, encode_and_decode
from tripstack.llm.mixing import MIX, mix_sources, quality_weights
from tripstack.llm.near_dedup import near_duplicates
from tripstack.llm.storage import new_run, read_table, stored
from tripstack.llm.substring_dedup import remove_repeated_passages
from tripstack.llm.toxicity import held_out, score_toxicity, train_on_labels

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the classifier finds likelier clean than toxic."""
    labels = read_table(spark, data_dir, "labels").where(~held_out())
    model = train_on_labels(docs, labels, new_run(spark, "pipeline-toxicity"))
    return score_toxicity(docs.select(COLUMNS), model).where("toxicity < 0.5").select(COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates: that with the smallest id. Rows without an id stay."""
    groups = near_duplicates(docs, new_run(spark, "pipeline-near_dedup"))
    copies = groups.where("doc_id != component_id").select("doc_id")
    return docs.select(COLUMNS).join(copies, "doc_id", "left_anti")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of earlier ones; texts that lose nothing stay as they are, emptied ones go."""
    kept = remove_repeated_passages(
        docs, new_run(spark, "pipeline-substring_dedup"), carry=("text", "lang", "source", "n_chars")
    )
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    size = F.when(F.col("n_removed") > 0, F.length("kept_text")).otherwise(F.col("n_chars"))
    kept = kept.where("n_removed = 0 or n_removed < n_words")
    return kept.select("doc_id", text.alias("text"), "lang", "source", size.cast("long").alias("n_chars"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it."""
    quality = quality_weights(spark, data_dir)
    taken = mix_sources(docs, new_run(spark, "pipeline-mixing"), quality=quality, **MIX)
    # Rows that share an id are alike to the mix, so their copies are dealt out evenly.
    copies = taken.groupBy("doc_id").agg(F.max("copies").cast("int").alias("copies")).withColumnRenamed("doc_id", "id")
    mixed = docs.select(COLUMNS).join(copies, F.col("doc_id").eqNullSafe(F.col("id"))).where("copies > 0")
    return mixed.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, with a digest of the text that they decode to."""
    decoded = encode_and_decode(docs.select("doc_id", "source", "text"), default_tokenizer())
    return decoded.select("doc_id", "source", "token_ids", F.sha2("decoded_text", 256).alias("decoded_sha256"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("source mix", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table documents."""
    docs, folder = read_table(spark, data_dir, "documents"), new_run(spark, "pipeline")
    for i, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, data_dir), folder, f"stage-{i + 1}")
    return docs
