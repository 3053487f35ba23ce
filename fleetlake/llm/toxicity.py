"""Toxicity scores from compression distance.

Texts are written as a stream of word-stem codes (the first 4, 5, 7 and 9
letters of each word, each hashed to eight bytes), so a stem costs eight bytes unless a
dictionary holds it and compounds count by how they begin. Two zstandard dictionaries are trained on labelled documents: one
with the stems of ordinary text, one that also has the stems typical of toxic
text. Every window of a document is compressed with both; the bytes that the
toxic dictionary saves are the document's distance, turned into a probability
by thresholds calibrated on the same labelled documents.
"""

from __future__ import annotations

import functools
import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW_WORDS = 128
STEP_WORDS = 127
STEMS = (4, 5, 7, 9)
#: A stem is typical of toxic text if ordinary documents have it at most this much as often.
RARITY = 0.1
#: Words whose codes a task remembers before it starts afresh.
REMEMBERED_WORDS = 100_000
_WORD = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class DistanceModel:
    """Two dictionaries and the calibration (bias, weight of the summed saving and of the saving per window)."""

    ordinary: bytes
    toxic: bytes
    weights: tuple[float, float, float]


def words(text: str | None) -> list[str]:
    """Lower-case words, cut where no stem is longer."""
    return [w[: STEMS[-1]] for w in _WORD.findall((text or "").lower())]


def stems(word: str) -> list[str]:
    return list(dict.fromkeys(word[:n] for n in STEMS))


def _code(stem: str) -> bytes:
    return xxhash.xxh3_64_digest(stem.encode("utf-8", "replace"))


def _codes(word: str, known: dict[str, bytes]) -> bytes:
    codes = known.get(word)
    if codes is None:
        if len(known) >= REMEMBERED_WORDS:
            known.clear()
        codes = known[word] = b"".join(map(_code, stems(word)))
    return codes


@functools.lru_cache(maxsize=8)
def _compressor(dictionary: bytes):
    import zstandard

    data = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    settings = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        window_log=17,
        hash_log=16,
        chain_log=16,
        search_log=2,
        min_match=6,
        write_content_size=False,
        write_checksum=False,
        write_dict_id=False,
    )
    data.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=data, compression_params=settings)


def savings(text: str | None, model: DistanceModel, known: dict[str, bytes] | None = None) -> tuple[int, int]:
    """Bytes that the toxic dictionary saves over all windows, and the number of windows.

    ``known`` keeps the codes of words from one text to the next, for as long as the caller holds it.
    """
    known = {} if known is None else known
    ordinary, toxic = _compressor(model.ordinary), _compressor(model.toxic)
    codes = [_codes(w, known) for w in words(text)]
    total = windows = 0
    for i in range(0, len(codes), STEP_WORDS):
        window = b"".join(codes[i : i + WINDOW_WORDS])
        saved = len(ordinary.compress(window)) - len(toxic.compress(window))
        total += max(0, saved)
        windows += 1
    return total, windows


def typical_stems(toxic: list[set[str]], ordinary: list[set[str]]) -> list[str]:
    """Stems that toxic documents have and ordinary ones lack, most useful first.

    Each pick halves the weight of the documents that contain it, so the stems
    of one much-copied document cannot fill the dictionary.
    """
    common = Counter(s for doc in ordinary for s in doc)
    where = defaultdict(list)
    for i, doc in enumerate(toxic):
        for s in doc:
            where[s].append(i)
    rare = {
        s: np.array(found)
        for s, found in where.items()
        if len(found) >= 3 and (common[s] + 0.5) / (len(ordinary) + 1) < RARITY * len(found) / len(toxic)
    }
    weight, chosen = np.ones(len(toxic)), []
    while rare:
        s = max(rare, key=lambda k: (weight[rare[k]].sum(), k))
        if weight[rare[s]].sum() < 2 + 0.005 * len(toxic):
            break
        chosen.append(s)
        weight[rare.pop(s)] *= 0.5
    return chosen


def train(samples: list[tuple[str, int]]) -> DistanceModel:
    """Fit the dictionaries and the calibration on (text, label) pairs."""
    toxic = [{s for w in set(words(t)) for s in stems(w)} for t, y in samples if y == 1]
    ordinary = [{s for w in set(words(t)) for s in stems(w)} for t, y in samples if y != 1]
    usual = [s for s, _ in Counter(s for doc in ordinary for s in doc).most_common(1000)]
    typical = typical_stems(toxic, ordinary)
    base = b"".join(map(_code, reversed(usual)))
    # zstandard does not index a dictionary's last bytes; filler keeps both equally long.
    tail = xxhash.xxh3_128_digest(b"tail") * 2
    filler = b"".join(xxhash.xxh3_64_digest(b"%d" % i) for i in range(len(typical)))
    model = DistanceModel(filler + base + tail, b"".join(map(_code, reversed(typical))) + base + tail, (0, 0, 0))
    if not toxic or not ordinary:
        return DistanceModel(model.ordinary, model.toxic, (4.0 if toxic else -4.0, 0.0, 0.0))
    known: dict[str, bytes] = {}
    found = np.array([savings(t, model, known) for t, _ in samples], float)
    x = np.array([_features(*row) for row in found])
    return DistanceModel(model.ordinary, model.toxic, _calibrate(x, np.array([y == 1 for _, y in samples], float)))


def _features(total: float, windows: float) -> tuple[float, float, float]:
    return 1.0, math.log1p(total), math.log1p(8 * total / max(1, windows))


def _calibrate(x: np.ndarray, y: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression by Newton steps with a small ridge."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        ridge = 0.05 * np.eye(len(w))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (p - y) + ridge @ w)
    return tuple(float(v) for v in w)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    rows_per_class: int = 1500,
) -> DistanceModel:
    """Train on a bounded sample: ``rows_per_class`` toxic and twice as many ordinary documents.

    The sample is chosen by a hash of the id, so it is the same in every run; one task fits the model.
    Labels other than 0 and 1, null ids and null labels are left out. With one
    class only, every document gets the same score.
    """
    ids = labels.select(F.col(id_col).alias("key"), F.col(label_col).cast("int").alias("label"))
    ids = ids.where("key is not null and label in (0, 1)")
    picked = None
    for label, rows in ((1, rows_per_class), (0, 2 * rows_per_class)):
        part = ids.where(F.col("label") == label).orderBy(F.xxhash64("key"), "key").limit(rows)
        picked = part if picked is None else picked.union(part)
    texts = docs.select(F.col(id_col).alias("key"), F.col(text_col).alias("text"))
    sample = texts.join(F.broadcast(picked), "key").select("key", "text", "label")

    def to_words(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            yield pd.DataFrame({"key": f["key"].astype(str), "words": [" ".join(words(t)) for t in f["text"]], "label": f["label"]})

    def fit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = sorted(row for f in frames for row in zip(f["key"], f["words"], f["label"]))
        model = train([(text, label) for _, text, label in rows])
        yield pd.DataFrame({"ordinary": [model.ordinary], "toxic": [model.toxic], "weights": [list(model.weights)]})

    rows = sample.mapInPandas(to_words, "key string, words string, label int").repartition(1)
    model = rows.mapInPandas(fit, "ordinary binary, toxic binary, weights array<double>").first()
    return DistanceModel(bytes(model.ordinary), bytes(model.toxic), tuple(model.weights)) if model else train([])


def toxicity_score(text: F.Column, model: DistanceModel) -> F.Column:
    """Probability that a whole text is toxic; null and empty texts score as text without any saving.

    What a task remembers of its words ends with it, as worker processes live on for other jobs.
    """

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known: dict[str, bytes] = {}
        for texts in batches:
            out = []
            for t in texts:
                z = sum(w * f for w, f in zip(model.weights, _features(*savings(t, model, known))))
                out.append(1 / (1 + math.exp(-max(-30.0, min(30.0, z)))))
            yield pd.Series(out, dtype="float64")

    return score(text)
