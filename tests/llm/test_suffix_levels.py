"""Repeated strings against a version that looks up every string of every document."""

from __future__ import annotations

import random

import numpy as np
import pytest

from fleetlake.llm.suffix_levels import LENGTH, remove_repeated_strings, scan_levels


def by_brute_force(rows):
    """(kept, number of removed stretches) of every text, from all its strings."""
    first = {}
    for key, text in rows:
        for p in range(len(text) - LENGTH + 1):
            s = text[p : p + LENGTH]
            first[s] = min(first.get(s, key), key)
    out = []
    for key, text in rows:
        gone = np.zeros(len(text) + 1, int)
        for p in range(len(text) - LENGTH + 1):
            if first[text[p : p + LENGTH]] < key:
                gone[p : p + LENGTH] = 1
        kept = bytes(b for b, g in zip(text, gone) if not g)
        out.append((key, kept, int((np.diff(gone, prepend=0) == 1).sum())))
    return sorted(out)


def made_up_texts(seed: int, count: int = 60):
    """Random texts that share passages of 30 to 200 characters, some of them whole copies."""
    rng = random.Random(seed)
    passages = ["".join(rng.choices("abé \n", k=rng.randint(30, 200))) for _ in range(12)]
    texts = []
    for _ in range(count):
        parts = [rng.choice(passages)[rng.randint(0, 20) :] if rng.random() < 0.5 else "".join(rng.choices("xyzü ", k=rng.randint(0, 90))) for _ in range(6)]
        texts.append(rng.choice(texts) if texts and rng.random() < 0.15 else "".join(parts))
    return texts


@pytest.mark.parametrize("batch_bytes", [2_000, 1 << 24])
def test_equals_brute_force(spark, batch_bytes):
    texts = made_up_texts(5) + ["", "short", "a" * 49, "a" * 50, "a" * 400, "b" + "a" * 50]
    ids = random.Random(1).sample(range(-50, 1000), len(texts))
    docs = spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string").repartition(5)
    got = remove_repeated_strings(docs, batch_bytes=batch_bytes).collect()
    want = by_brute_force([(i, t.encode()) for i, t in zip(ids, texts)])
    assert sorted((r["id"], bytes(r["kept"]), len(r["removed"])) for r in got) == want
    assert sum(len(k) for _, k, _ in want) < 0.8 * sum(len(t.encode()) for t in texts)


def test_odd_rows(spark):
    passage = "one passage that is long enough to be found again, always"
    rows = [(1, passage), (1, passage), (2, None), (None, passage + "!"), (None, "alone"), (3, "")]
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in rows], "doc_id long, text string, id string, batch int")
    got = sorted((r["id"] is None, r["id"] or 0, bytes(r["kept"])) for r in remove_repeated_strings(docs, batch_bytes=80).collect())
    assert got == [(False, 1, passage.encode()), (False, 1, passage.encode()), (False, 2, b""), (False, 3, b""), (True, 0, b"!"), (True, 0, b"alone")]
    assert remove_repeated_strings(docs.where("doc_id > 5")).count() == 0


def test_levels_find_what_earlier_arrays_hold():
    rng = np.random.default_rng(3)
    arrays = [np.unique(rng.integers(0, 500, rng.integers(0, 60))).astype(np.uint64) for _ in range(40)]
    seen: set[int] = set()
    for array, found in zip(arrays, scan_levels(arrays)):
        assert [v in seen for v in array.tolist()] == found.tolist()
        seen.update(array.tolist())
