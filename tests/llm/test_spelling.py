"""Spelling groups against a version that compares all words."""

from __future__ import annotations

import random
from collections import Counter

from fleetlake.llm.spelling import group_spellings, words_in


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i:] == b[i + 1 :] or (len(a) == len(b) and a[i + 1 :] == b[i + 1 :])


def by_brute_force(words):
    counts = {w: n for w, n in Counter(w for w in words if w and len(w) >= 7).items() if n >= 2}
    near = {w: [x for x in counts if one_edit(w, x)] for w in counts}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda x: (-counts[x], x), default=None)
        form[w] = best if best and counts[best] >= 10 * counts[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def made_up_words(seed: int):
    """Random words with edited copies of copies, each much rarer than the one before."""
    rng = random.Random(seed)
    words = []
    for _ in range(60):
        word, n = "".join(rng.choices("abéz", k=rng.randint(7, 12))), rng.choice([2, 30, 2500])
        while n >= 2:
            words += [word] * n
            i = rng.randrange(len(word) + 1)
            word, n = word[:i] + rng.choice(["", "a", "b", "ü"]) + word[i + rng.randint(0, 1) :], n // rng.choice([9, 11])
    return words


def test_equals_brute_force(spark):
    words = made_up_words(7) + ["aaaaaaa"] * 3 + ["aaaaaaaa"] * 2 + ["aaaaaaaaa"] * 90 + ["once only"[:8], None, "", "short", "short"]
    words += ["x" * 300] * 2 + ["x" * 299 + "y"] * 20
    got = {tuple(r) for r in group_spellings(spark.createDataFrame([(w, 1) for w in words], "word string, n int")).collect()}
    want = by_brute_force(words)
    assert got == want
    assert any(f and r != f for _, f, r, *_ in want)


def test_words_in_texts(spark):
    docs = spark.createDataFrame([(1, "Ünder Éclairs, ECLAIRS! eclairs2x thirteen"), (2, None), (3, "")], "doc_id long, text string")
    assert [r["word"] for r in words_in(docs).collect()] == ["Éclairs", "eclairs", "eclairs", "thirteen"]


def test_empty_table(spark):
    assert group_spellings(spark.createDataFrame([], "word string")).count() == 0
