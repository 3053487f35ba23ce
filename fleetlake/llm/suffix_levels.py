"""Removing long repeated byte strings with a family of sorted suffix arrays.

Documents are dealt into batches in the order of their ids. Each batch gets a
suffix array: its suffixes, cut after ``LENGTH`` bytes and sorted. The array is
merge-scanned against the levels that hold all earlier batches, then becomes a
level itself, and levels of about equal size merge, so there are never more than
a logarithm of them. A suffix that an earlier level holds begins a repeated string.

Suffixes travel as 64-bit fingerprints, sorted by value: equality is all that a
match needs. Spark splits every array into the same ranges of values, one family
of levels per range, so a string that all documents share still costs one entry
per batch. Before that, samples thin the arrays out: in every string of ``LENGTH``
bytes the smallest of its ``GRAM``-byte fingerprints stands for it, and only strings
whose sample occurs elsewhere can repeat. Texts are shuffled once; what comes back
to a batch is one bit per entry of its array.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from fleetlake.llm.levels import BATCH_BYTES, PACKED, contains, distinct, flags, in_batches, in_ranges, judge, scan_levels

LENGTH = 50
GRAM = 32
SEGMENT = 1 << 17
_ODD = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93))


def _mix(a: np.ndarray, b: np.ndarray | np.uint64) -> np.ndarray:
    """Fingerprints of pairs of fingerprints, in order."""
    x = a * _ODD[0]
    x += b
    x ^= x >> np.uint64(32)
    x *= _ODD[1]
    x ^= x >> np.uint64(29)
    return x


class Batch:
    """The texts of one batch, end to end, with the windows of ``LENGTH`` bytes inside them."""

    def __init__(self, table: pa.Table, sample_bits: int):
        self.sample_bits = sample_bits
        text = pa.concat_arrays([c.cast(pa.large_binary()) for c in pc.fill_null(table["text"], "").chunks])
        offsets = np.frombuffer(text.buffers()[1], np.int64)[text.offset : text.offset + len(text) + 1]
        data = text.buffers()[2]
        self.bytes = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
        self.ends = offsets[1:] - offsets[0]
        self.starts = offsets[:-1] - offsets[0]
        ids = table["id"].to_pylist()
        keys = ids if not ids or ids[0] is not None else text.to_pylist()
        rank = {k: i for i, k in enumerate(sorted(set(keys)))}
        self.rank = np.array([rank[k] for k in keys], np.int64)
        self.ids = ids

        self.sampled: tuple[np.ndarray, np.ndarray, np.ndarray] | None = None

    def runs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Runs of windows with the same sample: their samples, first windows and lengths. No window crosses texts."""
        if self.sampled is None:
            found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)), *self._runs()]
            self.sampled = tuple(np.concatenate(column) for column in zip(*found))
        return self.sampled

    def _runs(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        total, step = len(self.bytes) - LENGTH + 1, LENGTH - GRAM
        for low in range(0, total, SEGMENT):
            n = min(SEGMENT, total - low)
            eight = np.ndarray((n + LENGTH - 8,), "<u8", self.bytes[low : low + n + LENGTH - 1], strides=(1,))
            least = _mix(eight, _ODD[1])
            for size in (8, 16):
                least = _mix(least[:-size], least[size:])
            for size in (1, 2, 4, 8):
                least = np.minimum(least[:-size], least[size:])
            least = np.minimum(least[:n], least[step - 15 : step - 15 + n])
            inside = np.ones(n, bool)
            first, last = np.searchsorted(self.ends, (low, low + n + LENGTH), "left")
            for end in self.ends[first:last]:
                inside[max(0, end - LENGTH + 1 - low) : max(0, end - low)] = False
            opens = np.flatnonzero(np.r_[True, (least[1:] != least[:-1]) | (inside[1:] != inside[:-1])])
            lengths = np.diff(np.r_[opens, n])
            kept = inside[opens]
            # Least values crowd at the low end; mixed once more they fill all ranges evenly.
            yield _mix(least[opens[kept]], _ODD[0]) >> np.uint64(64 - self.sample_bits), opens[kept] + low, lengths[kept]

    def samples(self) -> tuple[np.ndarray, np.ndarray]:
        """Sorted distinct samples, and which of them occur at several places."""
        every = np.sort(self.runs()[0])
        values = distinct(every)
        return values, contains(every[1:][every[1:] == every[:-1]], values)

    def windows(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and fingerprints of the windows whose sample is in ``chosen`` (sorted)."""
        samples, firsts, lengths = self.runs()
        wanted = contains(chosen, samples)
        firsts, lengths = firsts[wanted], lengths[wanted]
        starts = np.repeat(firsts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        prints = np.empty(len(starts), np.uint64)
        eight = np.ndarray((max(0, len(self.bytes) - 7),), "<u8", self.bytes, strides=(1,)) if len(starts) else prints
        for low in range(0, len(starts), SEGMENT):
            at = starts[low : low + SEGMENT]
            value = eight[at]
            for offset in (*range(8, LENGTH - 8, 8), LENGTH - 8):
                value = _mix(value, eight[at + offset])
            prints[low : low + SEGMENT] = value
        return starts, prints


def found_elsewhere(arrays: list[np.ndarray]) -> list[np.ndarray]:
    """For each sorted array, which entries any other one holds."""
    values = np.sort(np.concatenate(arrays))
    repeated = values[1:][values[1:] == values[:-1]]
    return [contains(repeated, a) for a in arrays]


def remove_repeated_strings(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", batch_bytes: int = BATCH_BYTES // 2
) -> DataFrame:
    """Every text without the bytes of strings that a document with a smaller id holds too.

    A byte goes if any string of ``LENGTH`` bytes around it also starts in such a
    document; texts count as they came in. One row per input row: ``id`` (long), ``kept``
    (the bytes left, which may end inside a character) and ``removed`` (the maximal removed
    stretches, ``start`` and ``end`` in bytes). Null texts count as empty, and texts shorter than
    ``LENGTH`` bytes stay. Rows that share an id don't count as repeats of one another; rows
    without an id come after all others, in an order given by their texts.
    """
    texts, ranges = in_batches(docs, id_col, text_col, batch_bytes)

    # Long enough that few samples equal another one by chance; that only costs windows sent in vain.
    sample_bits = min(64, max(32, (ranges * batch_bytes).bit_length() + 7))

    def send_samples(table: pa.Table) -> pa.Table:
        return in_ranges(table["batch"][0].as_py(), Batch(table, sample_bits).samples()[0], sample_bits, ranges)

    def send_suffixes(table: pa.Table, back: pa.Table) -> pa.Table:
        if not len(table) or not len(back):
            return in_ranges(0, np.zeros(0, np.uint64), 64, ranges)
        batch = Batch(table, sample_bits)
        _, prints = batch.windows(batch.samples()[0][flags(back, 1)])
        return in_ranges(table["batch"][0].as_py(), distinct(prints), 64, ranges)

    def cut(table: pa.Table, back: pa.Table) -> pa.Table:
        batch = Batch(table, sample_bits)
        samples, local = batch.samples()
        shared = flags(back, 1) if len(samples) else np.zeros(0, bool)
        sent = distinct(batch.windows(samples[shared])[1])
        starts, prints = batch.windows(samples[shared | local])
        earlier = contains(sent[flags(back, 2)], prints) if len(sent) else np.zeros(len(prints), bool)
        return cut_out(batch, starts[earlier | _after_first(batch, starts, prints)])

    samples = texts.groupBy("batch").applyInArrow(send_samples, PACKED)
    shared = judge(samples, 1, found_elsewhere)
    suffixes = texts.groupBy("batch").cogroup(shared.groupBy("batch")).applyInArrow(send_suffixes, PACKED)
    bits = shared.unionAll(judge(suffixes, 2, scan_levels))
    schema = "id long, kept binary, removed array<struct<start: long, end: long>>"
    return texts.groupBy("batch").cogroup(bits.groupBy("batch")).applyInArrow(cut, schema)


def _after_first(batch: Batch, starts: np.ndarray, prints: np.ndarray) -> np.ndarray:
    """Which windows also start in a document of the same batch with a smaller id."""
    if not len(starts):
        return np.zeros(0, bool)
    rank = batch.rank[np.searchsorted(batch.ends, starts, "right")]
    order = np.argsort(prints, kind="stable")
    groups = np.flatnonzero(np.r_[True, prints[order][1:] != prints[order][:-1]])
    first = np.minimum.reduceat(rank[order], groups)
    later = np.zeros(len(starts), bool)
    later[order] = rank[order] > np.repeat(first, np.diff(np.r_[groups, len(starts)]))
    return later


def cut_out(batch: Batch, starts: np.ndarray) -> pa.Table:
    """The texts of a batch without the windows at ``starts`` (ascending)."""
    doc = np.searchsorted(batch.ends, starts, "right")
    opens = np.ones(len(starts), bool)
    opens[1:] = (np.diff(starts) > LENGTH) | (np.diff(doc) > 0)
    closes = np.r_[opens[1:], True][: len(starts)]
    spans = np.stack([starts[opens], starts[closes] + LENGTH], 1)
    first = np.searchsorted(doc[opens], np.arange(len(batch.ends) + 1))
    kept, removed = [], []
    for i, (low, high) in enumerate(zip(batch.starts, batch.ends)):
        own = spans[first[i] : first[i + 1]]
        edges = [low, *own.ravel(), high]
        kept.append(b"".join(batch.bytes[a:b].tobytes() for a, b in zip(edges[::2], edges[1::2])))
        removed.append([{"start": a, "end": b} for a, b in (own - low).tolist()])
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    return pa.table(
        {"id": pa.array(batch.ids, pa.int64()), "kept": pa.array(kept, pa.binary()), "removed": pa.array(removed, pa.list_(span))}
    )
