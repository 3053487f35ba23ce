"""Corpus jobs over a data folder with ``documents``, ``labels`` and ``embeddings`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm import line_dedup, mixing, near_duplicates, neighbours, packing, pii, suffix_levels, token_counts, toxicity
from fleetlake.llm.tokenization import tokenizer_file
from fleetlake.sources.tables import read_table


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the later occurrences of repeated three-line passages."""
    return line_dedup.remove_repeated_passages(read_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every stretch of every document's token ids lies in sequences of 4096."""
    pieces = packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 1024 tokens."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    counted = token_counts.with_token_counts(docs, tokenizer_file("byte_bpe_50k.json"))
    n_bytes = F.coalesce(F.octet_length("text").cast("long"), F.lit(0).cast("long"))
    return counted.select("doc_id", n_bytes.alias("n_bytes"), "n_tokens", (F.col("n_tokens") > 1024).alias("over_limit"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labels; the rest are held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    model = toxicity.fit_toxicity(docs, labels)
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in a mix of its sources, small sources weighted up."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source")
    return mixing.mix_sources(docs).select("row.doc_id", "row.source", "block", "slot", "mix_order")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates of every document, by two-word shingles."""
    return near_duplicates.near_duplicate_groups(read_table(spark, data_dir, "documents"), words=2)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other embeddings of every twentieth one."""
    table = read_table(spark, data_dir, "embeddings")
    queries = table.where("vec_id % 20 = 0").select(F.col("vec_id").alias("query_id"))
    return neighbours.nearest_neighbours(table, queries)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the exact patterns, and all spans."""
    docs = read_table(spark, data_dir, "documents")
    found = pii.find_personal_data(docs, pii.fit_span_tagger(docs))

    def joined(spans: str) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size("base") - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in pii.KINDS]
    return found.select("doc_id", *counts, F.sha2(joined("base").cast("binary"), 256).alias("base_sha256"), joined("spans").alias("spans"))


def unrepeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the long strings that earlier documents hold."""
    docs = read_table(spark, data_dir, "documents")
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, r: total + r["end"] - r["start"])
    return suffix_levels.remove_repeated_strings(docs).select(
        F.col("id").alias("doc_id"),
        (F.octet_length("kept") + removed).alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
