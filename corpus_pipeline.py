"""From raw documents to packed training sequences, in five stages.

Each stage reads what the stage before it wrote. All but the last return the
columns of ``documents``; the last returns the pieces of every sequence.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.llm import line_dedup, mixing, near_duplicates, packing, toxicity
from fleetlake.llm.tokenization import tokenizer_file
from fleetlake.session import new_work_dir
from fleetlake.sources.tables import read_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity is below one half; the score is learnt from ``labels``."""
    model = toxicity.fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(toxicity.toxicity_score(F.col("text"), model) < 0.5)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each repeated passage left only where it comes first; documents that consist of nothing else go."""
    return line_dedup.remove_repeated_passages(docs, drop_emptied=True)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id.

    Rows without an id stay; of rows that share an id one stays.
    """
    groups = near_duplicates.near_duplicate_groups(docs.where("doc_id IS NOT NULL"))
    dropped = groups.where("NOT kept").select("doc_id").distinct()
    rest = docs.join(dropped, "doc_id", "left_anti").select(F.struct(*docs.columns).alias("row"), F.col("doc_id").alias("key"))
    copy = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    return rest.withColumn("copy", copy).where("copy = 1 OR key IS NULL").select("row.*").select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents in the order of the mix: written files follow one another and keep it inside."""
    placed = mixing.mix_sources(docs)
    return placed.repartitionByRange("mix_order").sortWithinPartitions("mix_order").select("row.*")


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents in sequences of 4096, filled in the order of the mix.

    Spark reads the largest files first, so the documents are put in order again.
    """
    ordered = mixed_sources(spark, docs.select("doc_id", "source", "text"), sf_dir)
    return packing.pack_documents(ordered, tokenizer_file("word_bpe_49k.json"))


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", without_toxic),
    ("line_dedup", without_repeated_passages),
    ("near_duplicates", without_near_duplicates),
    ("mixing", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; every stage's result is written to the shared work folder."""
    docs = read_table(spark, sf_dir, "documents")
    work = new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{work}/{name}")
        docs = spark.read.parquet(f"{work}/{name}")
    return docs
