"""Corpus operators against brute-force versions on random, made-up rows, and on empty tables."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from fleetlake.llm import chat_windows, line_dedup, mixing, near_duplicates, neighbours, packing, pii, suffix_levels, token_counts, toxicity, winnowing
from fleetlake.llm.tokenization import tokenizer_file


def signed(x: int) -> int:
    return x - 2**64 if x >= 2**63 else x


def joined_hash(a: int, b: int) -> int:
    """Spark's hash of two numbers: each is hashed with the result so far as its seed."""
    first = xxhash.xxh64_intdigest((a % 2**64).to_bytes(8, "little"), 42)
    return signed(xxhash.xxh64_intdigest((b % 2**64).to_bytes(8, "little"), first))


def marks_by_brute_force(text: str, gram: int = 4, window: int = 8) -> list[tuple[int, int]]:
    """(top 40 bits of the hash, position) of the smallest hash of every window, the rightmost one on ties."""
    hashes = [signed(xxhash.xxh64_intdigest(w.encode(), 42)) for w in text.split()]
    step = 1
    while step < gram:
        hashes = [joined_hash(a, b) for a, b in zip(hashes, hashes[step:])]
        step *= 2
    tops = [(h >> winnowing.POSITION_BITS, i) for i, h in enumerate(hashes)]
    windows = [tops[i : i + window] for i in range(max(1, len(tops) - window + 1))]
    return list(dict.fromkeys(min(w, key=lambda m: (m[0], -m[1])) for w in windows))


def test_marks_are_rightmost_window_minima(spark):
    rng = random.Random(11)
    texts = [" ".join(rng.choice("abcdefgh"[:letters]) for _ in range(n)) for letters in (1, 2, 8) for n in (4, 7, 11, 12, 30, 200)]
    table = spark.createDataFrame([(t,) for t in texts], "text string")
    for r in table.select("text", winnowing.marks(F.col("text")).alias("m")).collect():
        got = [(m >> winnowing.POSITION_BITS, winnowing.LAST_POSITION - (m & winnowing.LAST_POSITION)) for m in r.m]
        assert got == marks_by_brute_force(r.text), r.text


def spans_by_plain_patterns(text: str) -> list[tuple[str, int, int]]:
    def digits(s: str) -> list[int]:
        return [int(c) for c in s if c in "0123456789"]

    def luhn(d: list[int]) -> bool:
        return sum(d[-1::-2]) % 10 == -sum(sum(divmod(2 * x, 10)) for x in d[-2::-2]) % 10

    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 14 <= len(digits(s)) <= 19 and luhn(digits(s))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 10 <= len(digits(s)) <= 15),
    }
    found = [(kind, *m.span()) for kind, (pattern, holds) in kinds.items() for m in re.finditer(pattern, text) if holds(m[0])]
    return sorted(found, key=lambda s: (s[1], list(kinds).index(s[0])))


def test_personal_patterns_equal_their_plain_expressions():
    rng = random.Random(12)
    seen = set()
    for alphabet in ("0123456789 -", "0123456789 -+().", "012.", "ab.@-0", "0129 -+().@a٣\n"):
        for _ in range(4000):
            text = "".join(rng.choice(alphabet) for _ in range(rng.randint(0, 40)))
            want = spans_by_plain_patterns(text)
            assert pii.pattern_spans(text) == want, text
            seen |= {kind for kind, _, _ in want}
    assert seen == set(pii.KINDS)


def test_neighbours_over_many_groups(spark):
    """A table of many times the rows that are compared at once, so graph and search have to do the work."""
    rng = np.random.default_rng(13)
    x = (rng.normal(size=(40, 24))[rng.integers(0, 40, 3000)] + 0.7 * rng.normal(size=(3000, 24))).astype(np.float32)
    assert len(x) > 10 * neighbours.GROUP_ROWS
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<float>")
    asked = list(range(0, 3000, 60))
    found = neighbours.nearest_neighbours(table, spark.createDataFrame([(q,) for q in asked], "query_id long"), nearest=10).collect()
    hits = 0
    for q in asked:
        score = x.astype(float) @ x[q].astype(float)
        score[q] = -np.inf
        mine = sorted((r for r in found if r.query_id == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in mine] == list(range(1, 11))
        assert np.allclose([r.score for r in mine], [score[r.vec_id] for r in mine])
        hits += len({r.vec_id for r in mine} & set(np.argsort(-score)[:10].tolist()))
    assert hits >= 0.9 * 10 * len(asked)


DOCS = "doc_id long, text string, source string, key string, h string"
VECTORS = "vec_id long, label int, embedding array<float>"
EMPTY = {
    "marks": lambda docs, vectors, turns: docs.select(winnowing.marks(F.col("text"))),
    "neighbours": lambda docs, vectors, turns: neighbours.nearest_neighbours(vectors, vectors.select(F.col("vec_id").alias("query_id"))),
    "chat": lambda docs, vectors, turns: chat_windows.read_back(chat_windows.format_conversations(turns, tokenizer_file("byte_bpe_50k.json"))),
    "line_dedup": lambda docs, vectors, turns: line_dedup.remove_repeated_passages(docs),
    "near_duplicates": lambda docs, vectors, turns: near_duplicates.near_duplicate_groups(docs),
    "packing": lambda docs, vectors, turns: packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json")),
    "personal_data": lambda docs, vectors, turns: pii.find_personal_data(docs, pii.fit_span_tagger(docs)),
    "token_counts": lambda docs, vectors, turns: token_counts.with_token_counts(docs, tokenizer_file("byte_bpe_50k.json")),
    "toxicity": lambda docs, vectors, turns: docs.select(toxicity.toxicity_score(F.col("text"), toxicity.fit_toxicity(docs, docs.selectExpr("doc_id", "1 AS toxic")))),
    "mixing": lambda docs, vectors, turns: mixing.mix_sources(docs),
    "suffix_levels": lambda docs, vectors, turns: suffix_levels.remove_repeated_strings(docs),
}


@pytest.mark.parametrize("operator", EMPTY)
def test_empty_tables_give_empty_results(spark, operator):
    docs, vectors = spark.createDataFrame([], DOCS), spark.createDataFrame([], VECTORS)
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert EMPTY[operator](docs, vectors, turns).collect() == []
