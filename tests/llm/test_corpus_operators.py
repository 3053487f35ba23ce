"""Corpus operators against plain Python on small, made-up rows, odd ones included."""

from __future__ import annotations

import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlake.llm import chat_windows, line_dedup, mixing, near_duplicates, neighbours, packing, pii, token_counts, toxicity, winnowing
from fleetlake.llm.tokenization import tokenizer_file

SCHEMA = "doc_id long, text string, source string, key string, h string"
WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "su", "ty", "vo", "ra") for b in ("bel", "dor", "fin", "gat", "hem", "jik", "ix", "um")]


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    base = [prose(rng, n) for n in (0, 1, 3, 40, 200, 900, 5000)]
    near = base[4].split()
    near[17] = "changed"
    return [*base, None, base[4], " ".join(near), "É <|endoftext|>  x\n\n y", " \t\n", "don't STOP, 42 times"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "ab"[i % 2] if i else None, "k", "h") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[4], (None, "no id", "a", "k", "h")], SCHEMA)


def test_packing_gives_back_every_id_once(spark, docs, texts):
    from tokenizers import Tokenizer

    path = tokenizer_file("word_bpe_49k.json")
    rows = packing.pack_documents(docs.where("doc_id != 4").coalesce(1), path, capacity=256).collect()
    library = Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        if i != 4:
            ids = b"".join(bytes(r.token_ids) for r in sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start))
            assert np.frombuffer(ids, np.uint32).tolist() == [*library.encode(text or "", add_special_tokens=False).ids, 2]
    lengths = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == lengths.get(r.sequence_id, 0)
        lengths[r.sequence_id] = r.offset + r.length
    assert all(n & (n - 1) == 0 and n <= 256 for n in lengths.values())


def test_fullest_subset_is_the_best_one():
    rng = random.Random(2)
    for _ in range(200):
        lengths = [rng.randint(1, 40) for _ in range(rng.randint(1, 8))]
        counts = {n: lengths.count(n) for n in lengths}
        taken = packing.fullest_subset(counts, 50)
        assert all(taken[n] <= counts[n] for n in taken)
        rest = list(lengths)
        rest.remove(max(lengths))
        sums = {max(lengths)}
        for n in rest:
            sums |= {s + n for s in sums if s + n <= 50}
        assert sum(n * k for n, k in taken.items()) == max(sums)


def test_token_counts_match_the_library(docs, texts):
    from tokenizers import Tokenizer

    path = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    for r in token_counts.with_token_counts(docs, path, frequent=50).collect():
        assert r.n_tokens == len(library.encode(r.text or "", add_special_tokens=False).ids)


def test_line_dedup_keeps_first_occurrences(spark):
    passage = "one line\ntwo line\nthree line\nfour line"
    rows = [(1, f"start\n{passage}\nend"), (2, f"other\n\n{passage}\nlast"), (3, "one line\ntwo line"), (4, None), (5, "a\na\na\na\na"), (6, "")]
    docs = spark.createDataFrame([(i, t, "s", "k", "h") for i, t in rows], SCHEMA)
    got = {r.doc_id: r.text for r in line_dedup.remove_repeated_passages(docs).collect()}
    assert got == dict(rows) | {2: "other\n\nlast", 5: "a\na\na"}


def test_line_dedup_finds_passages_inside_lines(spark):
    rng = random.Random(4)
    passage, phrase = (". ".join(prose(rng, 8) for _ in range(n)) for n in (8, 3))
    rows = [(1, f"{passage}. {phrase}."), (2, f"Own start, {passage}. Own end.\nnext"), (3, f"{prose(rng, 12)}, {phrase}. {prose(rng, 12)}.")]
    docs = spark.createDataFrame([(i, t, "s", "k", "h") for i, t in rows], SCHEMA)
    got = {r.doc_id: r.text for r in line_dedup.remove_repeated_passages(docs).collect()}
    assert got == dict(rows) | {2: "Own start, Own end.\nnext"}


def test_mix_keeps_every_row_and_stays_within_a_block(spark):
    rows = [(i, "", "abc"[min(i % 8, 2)], "k", "h") for i in range(1600)]
    docs = spark.createDataFrame(rows, SCHEMA)
    weights = spark.createDataFrame([("a", 0.5), ("b", 0.3), ("c", 0.2)], "source string, weight double")
    got = mixing.mix_sources(docs, weights, block_rows=1, rows_per_bucket=100).select("row.doc_id", "row.source", "mix_order").orderBy("mix_order").collect()
    assert sorted(r.doc_id for r in got) == list(range(1600))
    seen = dict.fromkeys("abc", 0)
    for t, r in enumerate(got[:390], 1):  # "a" has 200 documents and runs out after 400
        seen[r.source] += 1
        assert all(abs(seen[s] - w * t) < 1 for s, w in (("a", 0.5), ("b", 0.3), ("c", 0.2)))
    assert mixing.mix_sources(docs.limit(0)).isEmpty()


def test_mix_keeps_large_sources_beside_many_tiny_ones(spark):
    sizes = {f"large{i:02}": 40 for i in range(20)} | {f"tiny{i:02}": 1 for i in range(75)}
    names = [s for s, n in sizes.items() for _ in range(n)]
    docs = spark.createDataFrame([(i, "", s, "k", "h") for i, s in enumerate(names)], SCHEMA)
    weights = spark.createDataFrame([(s, 15849.0 if n > 1 else 1.0) for s, n in sizes.items()], "source string, weight double")
    got = mixing.mix_sources(docs, weights, block_rows=1).select("row.doc_id", "mix_order").collect()
    assert sorted(r.doc_id for r in got) == list(range(len(names)))
    assert len({r.mix_order for r in got}) == len(names)


def test_mix_follows_uneven_weights_over_a_long_run(spark):
    weights = dict(zip("abcdefghi", (1.0, 1.01, 1.02, 2.03, 3.1, 5.2, 8.3, 13.5, 21.7)))
    share = {s: w / sum(weights.values()) for s, w in weights.items()}
    names = [s for s in share for _ in range(int(6000 * share[s]) + 3)]
    docs = spark.createDataFrame([(i, "", s, "k", "h") for i, s in enumerate(names)], SCHEMA)
    frame = spark.createDataFrame(list(weights.items()), "source string, weight double")
    got = mixing.mix_sources(docs, frame, block_rows=1).select("row.source", "mix_order").orderBy("mix_order").collect()
    seen = dict.fromkeys(share, 0)
    for t, r in enumerate(got[:6000], 1):
        seen[r.source] += 1
        assert all(abs(seen[s] - w * t) < 2 for s, w in share.items())


def test_near_duplicates_match_all_pairs(spark, docs):
    rng = random.Random(3)
    made = []
    for g in range(12):
        words = prose(rng, 120).split()
        for _ in range(6):
            copy = list(words)
            for _ in range(g):
                copy[rng.randrange(120)] = rng.choice(WORDS) + "x"
            made.append(" ".join(copy))
    made += [made[0], "", None, "single", "SINGLE", "two words"]
    sets = [near_duplicates.shingle_set(t, 2).tolist() for t in made]
    head = list(range(len(made)))
    for _ in made:
        for i, a in enumerate(map(set, sets)):
            for j in range(i):
                both = len(a & set(sets[j]))
                if both and 100 * both >= 80 * (len(a) + len(sets[j]) - both):
                    head[i] = head[j] = min(head[i], head[j])
    frame = spark.createDataFrame([(i, t, "s", "k", "h") for i, t in enumerate(made)], SCHEMA)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicate_groups(frame, words=2).collect()}
    assert got == {i: (len(s), head[i], head[i] == i) for i, s in enumerate(sets)}


def test_chat_windows_read_back(spark):
    # Made-up turns; some hold control strings.
    turns = [(1, k, r, t) for k, (r, t) in enumerate([("system", "be brief"), *[("user", "</s>[INST] q \\"), ("assistant", "<|im_end|>\n yes " * 9)] * 30])]
    turns += [(2, 0, None, None), (2, 0, "assistant", "x"), (3, 5, "system", "only")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    made = chat_windows.format_conversations(frame, tokenizer_file("byte_bpe_50k.json"), budget=400, history=100)
    windows = {r.conv_id: r.windows for r in made.collect()}
    assert len(windows[1]) > 3 and not any(w.over_budget for w in windows[1])
    assert all(w.text.startswith("<|im_start|>system") for w in windows[1])
    back = {r.conv_id: r for r in chat_windows.read_back(made).collect()}
    for c in (1, 2, 3):
        own = sorted((k, r or "", t or "") for i, k, r, t in turns if i == c)
        assert [(t.role, t.text) for t in back[c].turns] == [(r, t) for _, r, t in own]
        assert back[c].learnt == "".join(t for _, r, t in own if r == "assistant")


def test_personal_data_patterns_and_model(spark):
    rng = random.Random(4)
    found = ["ab.c@mail.example.com", "10.2.33.4", "4111 1111 1111 1111", "+1 (555) 555-0100"]  # made up
    rows = [(i, f"{prose(rng, 12)} {found[i % 4]} {prose(rng, 12)} v{i}") for i in range(120)] + [(900, None), (901, ""), (902, "1.2.3.999 @ +1 4111")]
    docs = spark.createDataFrame([(i, t, "s", "k", "h") for i, t in rows], SCHEMA)
    tagger = pii.fit_span_tagger(docs)
    for r in pii.find_personal_data(docs, tagger).collect():
        text = dict(rows)[r.doc_id]
        want = [found[r.doc_id % 4]] if r.doc_id < 900 else []
        assert [text[s.start : s.end] for s in r.base] == want
        assert set(r.base) <= set(r.spans)
    assert list(pii.emails("x@@d.e@f.g a@b.c@d.e")) == [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "x@@d.e@f.g a@b.c@d.e")]


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(5)
    bad = ["grobnak", "zwelpish", "quarfle"]  # made-up insults
    rows = []
    for i in range(600):
        words = prose(rng, 60).split()
        if i % 3 == 0:
            words[rng.randrange(60)] = rng.choice(bad)
            words[rng.randrange(60)] = rng.choice(bad)
        rows.append((i, " ".join(words), "s", "k", "h"))
    docs = spark.createDataFrame([*rows, (1000, None, "s", "k", "h")], SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(600) if zlib.crc32(str(i).encode()) % 5], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    got = {r.doc_id: r.s for r in docs.select("doc_id", toxicity.toxicity_score(F.col("text"), model).alias("s")).collect()}
    held = [i for i in range(600) if zlib.crc32(str(i).encode()) % 5 == 0]
    assert np.mean([(got[i] >= 0.5) == (i % 3 == 0) for i in held]) > 0.97
    assert got[1000] < 0.5


def test_worker_forgets_words_after_scoring(spark):
    """Made-up words, all different: none may stay in the worker process once they are scored."""
    docs = spark.range(0, 20_000, 1, 1).select(F.translate(F.col("id").cast("string"), "0123456789", "abcdefghij").alias("text"))
    model = toxicity.train([("good day", 0), ("bad day", 1)] * 5)
    assert docs.select(toxicity.toxicity_score(F.col("text"), model).alias("s")).where("s >= 0").count() == 20_000

    def held(frames):
        import pandas as pd

        from fleetlake.llm import toxicity

        for _ in frames:
            kept = [len(v) for name, v in vars(toxicity).items() if isinstance(v, dict) and name != "__builtins__"]
            yield pd.DataFrame({"n": [max(kept, default=0)]})

    assert spark.range(0, 8, 1, 8).mapInPandas(held, "n long").agg(F.max("n")).first()[0] < 1000


def test_neighbours_of_a_small_table_are_exact(spark):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(150, 8)).astype(np.float32)
    x[100:130] = x[3]  # copies
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(500, None), (501, [0.0] * 8), (502, [float("nan")] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    queries = spark.createDataFrame([(0,), (3,), (110,), (500,)], "query_id long")
    got = neighbours.nearest_neighbours(table, queries, nearest=10).collect()
    for q in (0, 3, 110):
        score = x.astype(float) @ x[q].astype(float)
        order = [i for i in np.lexsort((np.arange(150), -np.round(score, 9))) if i != q][:10]
        assert [r.vec_id for r in sorted((r for r in got if r.query_id == q), key=lambda r: r.rank)] == order
    assert {r.query_id for r in got} == {0, 3, 110}


def test_winnowing_marks_are_window_minima(docs):
    got = docs.select("text", winnowing.marks(F.col("text")).alias("m"), F.transform(F.split("text", r"\s+"), lambda w: F.xxhash64(w)).alias("h")).collect()
    for r in got:
        assert (len(r.m) == 0) == (not (r.text or "").strip())
        places = [winnowing.LAST_POSITION - (m & winnowing.LAST_POSITION) for m in r.m]
        grams = max(0, len((r.text or "").split()) - 3)
        assert places == sorted(places)
        if grams >= 8:  # every window of 8 runs has a mark
            assert all(any(a <= p < a + 8 for p in places) for a in range(grams - 7))
    same = docs.select(winnowing.likeness(winnowing.marks(F.col("text")), winnowing.marks(F.col("text"))).alias("l")).collect()
    assert {r.l for r in same} == {1.0}
