"""Stages of the corpus pipeline on small, made-up documents."""

from __future__ import annotations

import corpus_pipeline
from fleetlake.llm import mixing


def test_packing_keeps_the_mix_of_several_files(spark, tmp_path):
    rows = [(i, "word " * (i * 37 % 101), "aab"[i % 3]) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    place = {r.doc_id: r.mix_order for r in mixing.mix_sources(docs).select("row.doc_id", "mix_order").collect()}
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        corpus_pipeline.mixed_sources(spark, docs, "").write.parquet(f"{tmp_path}/mixed")
        pieces = corpus_pipeline.packed(spark, spark.read.parquet(f"{tmp_path}/mixed"), "").select("doc_id", "sequence_id").collect()
    finally:
        spark.conf.set(setting, before)
    tasks: dict[int, list[int]] = {}
    for r in pieces:
        tasks.setdefault(r.sequence_id >> 33, []).append(place[r.doc_id])
    assert len(tasks) > 2 and len({r.doc_id for r in pieces}) == len(rows)
    spans = [(min(p), max(p)) for _, p in sorted(tasks.items())]
    assert all(a[1] < b[0] for a, b in zip(spans, spans[1:]))


def test_copies_leave_one_document_and_no_blank_ones(spark):
    """Made-up texts of 12 lines, each three times: twice the same, once with another last line."""
    texts = ["\n".join(f"line {k} of text {i} says {k * i % 17}" for k in range(12)) for i in range(20)]
    rows = [(i + 20 * c, t + ("\nan own end" if c == 2 else ""), "s") for c in range(3) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, (90, "", "s"), (91, None, "s")], "doc_id long, text string, source string")
    rest = corpus_pipeline.without_repeated_passages(spark, docs, "")
    kept = {r.doc_id: r.text for r in corpus_pipeline.without_near_duplicates(spark, rest, "").collect()}
    assert {i: kept[i] for i in range(20)} == dict(enumerate(texts))
    assert {t for i, t in kept.items() if i >= 20} == {"an own end", "", None}
