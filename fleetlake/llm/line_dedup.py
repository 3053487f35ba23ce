"""Removing passages that repeat across documents, by windows of three lines.

Long lines are first cut behind punctuation, so that a passage inside one line
is seen as well. Every three consecutive pieces of a document are hashed
together. A window that occurs more than once anywhere stays where it comes
first (smallest document id, then first piece); everywhere else its pieces go,
and overlapping windows merge, so a repeated passage disappears as a whole. Parts
of lines go only in passages of 40 words or more, as short phrases repeat by
chance.

Texts are shuffled once, into batches. What the batches have in common is found on
sorted arrays of window hashes (:mod:`fleetlake.llm.levels`), where a window that
every document holds costs one entry per batch.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlake.llm.levels import BATCH_BYTES, PACKED, contains, distinct, flags, in_batches, in_ranges, judge, scan_levels

WINDOW = 3
LONG_LINE = 80
PASSAGE_WORDS = 40
_CUT = re.compile("(?<=[.!?,;:] )(?=[^ ])")
_ODD = np.uint64(0x9E3779B97F4A7C15)


def pieces(text: str) -> list[tuple[int, bool, str]]:
    """The pieces of a text in order: the number of their line, whether they are all of it, and their text."""
    out = []
    for number, line in enumerate(text.split("\n")):
        parts = _CUT.split(line) if len(line) > LONG_LINE else (line,)
        whole = len(parts) == 1
        out += [(number, whole, part) for part in parts]
    return out


def window_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of non-blank pieces, text after text, and the number of windows of each text."""
    hashes, counts = [], []
    digest = xxhash.xxh3_64_intdigest
    for text in texts:
        own = [digest(p) for _, _, part in pieces(text or "") if (p := part.strip(" "))]
        hashes += own
        counts.append(len(own))
    h, n = np.array(hashes, np.uint64), np.array(counts, np.int64)
    if len(h) < WINDOW:
        return np.zeros(0, np.uint64), np.zeros(len(n), np.int64)
    windows = h[: len(h) - WINDOW + 1].copy()
    for k in range(1, WINDOW):
        windows = (windows ^ (windows >> np.uint64(32))) * _ODD + h[k : len(h) - WINDOW + 1 + k]
    left = np.repeat(np.cumsum(n), n) - np.arange(len(h))  # pieces from here to the end of the text
    return windows[left[: len(windows)] >= WINDOW], np.maximum(n - WINDOW + 1, 0)


def without(text: str, later: np.ndarray, first: np.ndarray) -> str:
    """``text`` without the passages that its repeated windows form.

    ``later`` lists the windows that are not the first of their kind; ``first`` tells for each where
    the first one stands in this text, or -1. What the first one covers stays.
    """
    parts = pieces(text)
    filled = [i for i, (_, _, part) in enumerate(parts) if part.strip(" ")]
    words: dict[int, int] = {}
    for start, kept in zip(later.tolist(), first.tolist()):
        window = [filled[p] for p in range(start, start + WINDOW)]
        # Three whole lines are a passage, however short.
        whole = all(parts[i][1] for i in window)
        for p in range(max(start, kept + WINDOW if kept >= 0 else 0), start + WINDOW):
            n = PASSAGE_WORDS if whole else parts[filled[p]][2].strip(" ").count(" ") + 1
            words[p] = max(n, words.get(p, 0))
    gone: set[int] = set()
    passage: list[int] = []
    for p in [*sorted(words), None]:
        if passage and p != passage[-1] + 1:
            if sum(words[q] for q in passage) >= PASSAGE_WORDS:
                gone.update(filled[q] for q in passage)
            passage = []
        passage.append(p)
    out, line = [], None
    for i, (number, _, part) in enumerate(parts):
        if i not in gone:
            out.append(part if line in (None, number) else "\n" + part)
            line = number
    return "".join(out)


def cleaned_texts(ids: list[int | None], texts: list[str | None], earlier: np.ndarray, windows: np.ndarray, counts: np.ndarray) -> list[str | None]:
    """The texts of one batch without later occurrences; ``earlier`` tells which windows another batch has first."""
    ends = np.cumsum(counts)
    order = sorted(range(len(texts)), key=lambda i: (ids[i] or 0, texts[i] or "", i))
    rank = np.empty(len(texts), np.int64)
    rank[order] = np.arange(len(texts))
    doc = np.repeat(np.arange(len(texts)), counts)
    place = np.arange(len(windows)) - np.repeat(ends - counts, counts)
    by_kind = np.lexsort((place, rank[doc], windows))
    opens = np.r_[True, windows[by_kind][1:] != windows[by_kind][:-1]][: len(windows)]
    first = np.empty(len(windows), np.int64)
    first[by_kind] = by_kind[np.flatnonzero(opens)][np.cumsum(opens) - 1] if len(windows) else []
    later = earlier | (first != np.arange(len(windows)))
    kept = np.where(~earlier & (doc[first] == doc), place[first], -1)
    out = list(texts)
    for i in np.unique(doc[later]):
        own = slice(ends[i] - counts[i], ends[i])
        out[i] = without(texts[i], place[own][later[own]], kept[own][later[own]])
    return out


def remove_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", drop_emptied: bool = False, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """``docs`` with every later occurrence of a repeated passage cut from the text.

    Same rows and columns, whatever else they are called. Lines and parts of
    long lines compare without the spaces around them; blank lines are never
    counted and stay. What is left of a line stays on a line of its own. Null
    texts, empty texts and texts of fewer than three pieces are unchanged.
    Rows without an id come after all others. Rows that share an id come in the order of
    their texts, so of identical rows one keeps its text and the others, if they have
    three pieces or more, are left with what is blank. ``drop_emptied`` leaves out rows
    that had words and lost them all.
    """
    row = F.struct(*(F.lit(None).cast("string").alias(c) if c == text_col else F.col(c) for c in docs.columns)).alias("row")
    texts, ranges = in_batches(docs, id_col, text_col, batch_bytes, row)

    def send(table: pa.Table) -> pa.Table:
        windows, _ = window_hashes(table["text"].to_pylist())
        return in_ranges(table["batch"][0].as_py(), distinct(windows), 64, ranges)

    def clean(table: pa.Table, back: pa.Table) -> pa.Table:
        before = table["text"].to_pylist()
        windows, counts = window_hashes(before)
        sent = distinct(windows)
        earlier = contains(sent[flags(back, 1)], windows) if len(sent) else np.zeros(0, bool)
        after = cleaned_texts(table["id"].to_pylist(), before, earlier, windows, counts)
        result = pa.table({"text": pa.array(after, pa.string()), "row": table["row"]})
        if drop_emptied:
            result = result.filter(pa.array([a == b or bool(a.strip()) for a, b in zip(after, before)], pa.bool_()))
        return result

    found = judge(texts.groupBy("batch").applyInArrow(send, PACKED), 1, scan_levels)
    schema = T.StructType([T.StructField("text", T.StringType()), texts.schema["row"]])
    cleaned = texts.groupBy("batch").cogroup(found.groupBy("batch")).applyInArrow(clean, schema)
    return cleaned.select(*(F.col("text").alias(c) if c == text_col else F.col("row").getField(c).alias(c) for c in docs.columns))
