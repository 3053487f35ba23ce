"""Passage removal against a plain version that goes through all documents in order."""

from __future__ import annotations

import random

import pytest

from fleetlake.llm.line_dedup import PASSAGE_WORDS, pieces, remove_repeated_passages


def by_brute_force(rows):
    """Texts by row number; ``rows`` are (id, text)."""
    order = sorted(range(len(rows)), key=lambda i: (rows[i][0] is None, rows[i][0] or 0, rows[i][1] or "", i))
    first, out = {}, {}
    for i in order:
        parts = pieces(rows[i][1] or "")
        filled = [k for k, (_, _, t) in enumerate(parts) if t.strip(" ")]
        words = {}
        for p in range(len(filled) - 2):
            window = [parts[k] for k in filled[p : p + 3]]
            where = first.setdefault(tuple(t.strip(" ") for _, _, t in window), (i, p))
            if where == (i, p):
                continue
            for q in range(p, p + 3):
                if where[0] != i or q > where[1] + 2:
                    n = 40 if all(w for _, w, _ in window) else len(parts[filled[q]][2].strip(" ").split(" "))
                    words[q] = max(n, words.get(q, 0))
        gone = set()
        for q in words:
            low, high = q, q
            while low - 1 in words:
                low -= 1
            while high + 1 in words:
                high += 1
            if sum(words[k] for k in range(low, high + 1)) >= PASSAGE_WORDS:
                gone.add(filled[q])
        lines = {}
        for k, (line, _, t) in enumerate(parts):
            if k not in gone:
                lines[line] = lines.get(line, "") + t
        out[i] = None if rows[i][1] is None else "\n".join(lines.values())
    return [out[i] for i in range(len(rows))]


def made_up_documents(seed: int):
    rng = random.Random(seed)
    phrases = [" ".join(rng.choices(["ka", "lo", "mi", "ne", "su"], k=rng.randint(3, 14))) + rng.choice([".", ",", ""]) for _ in range(14)]
    texts = []
    for _ in range(150):
        text = "".join(rng.choice(phrases) + rng.choice([" ", " ", "\n", "\n\n", " \n"]) for _ in range(rng.randint(0, 25)))
        texts.append(rng.choice(texts) if texts and rng.random() < 0.1 else text)
    return texts


@pytest.mark.parametrize("batch_bytes", [3_000, 1 << 24])
def test_equals_brute_force(spark, batch_bytes):
    rows = list(zip(random.Random(3).sample(range(-100, 900), 150), made_up_documents(11)))
    docs = spark.createDataFrame([(i, k, t, "x") for i, (k, t) in enumerate(rows)], "id int, doc_id long, text string, row string")
    got = remove_repeated_passages(docs.repartition(4), batch_bytes=batch_bytes)
    assert got.columns == docs.columns
    want = by_brute_force(rows)
    assert [r["text"] for r in got.orderBy("id").collect()] == want
    assert sum(a != b for a, (_, b) in zip(want, rows)) > 20


def test_repeated_rows_and_missing_ids(spark):
    text = "one\ntwo\nthree\nfour"
    rows = [(7, text), (7, text), (None, text + "\nfive"), (None, None), (8, ""), (9, text)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(((r["doc_id"], r["text"]) for r in remove_repeated_passages(docs).collect()), key=repr)
    assert got == sorted([(7, text), (7, ""), (None, "five"), (None, None), (8, ""), (9, "")], key=repr)
    left = remove_repeated_passages(docs, drop_emptied=True).collect()
    assert sorted(((r["doc_id"], r["text"]) for r in left), key=repr) == sorted([(7, text), (None, "five"), (None, None), (8, "")], key=repr)
    assert remove_repeated_passages(docs.limit(0)).isEmpty()
