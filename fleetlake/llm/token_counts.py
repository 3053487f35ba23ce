"""Token counts of whole documents without shuffling a single word.

Two tiers answer each pre-token: a broadcast table with the token counts of
the corpus's most frequent pre-tokens, and behind it a cache in every worker
that encodes what the table lacks. The table comes from a mergeable sketch
over all documents, so its size is fixed whatever the corpus holds.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.tokenization import CACHE_ENTRIES, chunk_encoder

MERGE_GROUPS = (4096, 64, 1)  # sketches left after each step, so that no task merges them all


def frequent_words(docs: DataFrame, text_col: str, entries: int) -> list[str]:
    """At most ``entries`` of the most frequent space-separated words of all texts."""
    words = docs.select(F.explode(F.split(F.col(text_col), " ")).alias("word")).where("length(word) between 1 and 40")
    parts = words.withColumn("part", F.pmod(F.spark_partition_id(), F.lit(MERGE_GROUPS[0])))
    sketches = parts.groupBy("part").agg(F.expr(f"approx_top_k_accumulate(word, {5 * entries})").alias("sketch"))
    for groups in MERGE_GROUPS[1:]:
        merged = F.expr(f"approx_top_k_combine(sketch, {5 * entries})").alias("sketch")
        sketches = sketches.groupBy(F.pmod("part", F.lit(groups)).alias("part")).agg(merged)
    row = sketches.select(F.expr(f"approx_top_k_estimate(sketch, {entries})").alias("top")).first()
    return [r["item"] for r in row["top"] if r["item"] is not None] if row else []


def with_token_counts(
    docs: DataFrame,
    tokenizer_path: str,
    text_col: str = "text",
    out_col: str = "n_tokens",
    frequent: int = 20_000,
) -> DataFrame:
    """``docs`` with the number of tokens of each whole text in ``out_col``.

    ``tokenizer_path`` is a byte-level BPE file of the tokenizers library.
    Null and empty texts count 0. An existing ``out_col`` is replaced; other
    columns, repeated rows and row count stay as they are. ``frequent`` (at
    most 200,000) bounds the broadcast table.
    """
    encoder = chunk_encoder(tokenizer_path)
    table = {}
    for word in frequent_words(docs, text_col, frequent):
        for chunk in (word, f" {word}"):
            if encoder.chunks.findall(chunk) == [chunk] and not any(s in chunk for s in encoder.special):
                table[chunk] = len(encoder.encode(chunk)) // 4
    shared = docs.sparkSession.sparkContext.broadcast(table)

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        return pd.Series([_count(t, shared.value, tokenizer_path) for t in texts], dtype="int64")

    return docs.withColumn(out_col, count(F.col(text_col)))


_MISSES: dict[str, dict[str, int]] = {}


def _count(text: str | None, frequent: dict[str, int], path: str) -> int:
    encoder = chunk_encoder(path)
    if not text:
        return 0
    if any(s in text for s in encoder.special):
        return len(encoder.encode(text)) // 4
    misses = _MISSES.setdefault(path, {})
    total = 0
    unknown = []
    for chunk in encoder.chunks.findall(text):
        n = frequent.get(chunk) or misses.get(chunk)
        if n is None:
            unknown.append(chunk)
        else:
            total += n
    if unknown:
        if len(misses) > CACHE_ENTRIES:
            misses.clear()
        for chunk in unknown:
            n = misses.get(chunk)
            if n is None:
                n = misses[chunk] = len(encoder.ranked.encode_ordinary(chunk))
            total += n
    return total
