"""Packing token ids into fixed-length training sequences.

Each task keeps a pool of document remainders and fills one sequence after
another by minimum bin slack: a subset-sum dynamic programme over the multiset
of remaining lengths, held as the bits of one integer, finds the fullest
reachable sum, and stepping back through it gives how many pieces of each
length to take. Gaps that no subset fills are closed with a cut from the
longest remaining piece, so only the end of a task has sequences that are not
full, and those are cut to powers of two. No row is shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from fleetlake.llm.tokenization import chunk_encoder

Piece = tuple[int, int, int]  # document's number in the task, start, length


def fullest_subset(lengths: dict[int, int], capacity: int) -> dict[int, int]:
    """How many of each length to take so that the sum comes closest to ``capacity``.

    ``lengths`` maps a length to how many pieces have it. The longest length
    that fits is always used, so large pieces are not left for the end.
    """
    order = sorted((n for n in lengths if n <= capacity), reverse=True)
    if not order:
        return {}
    mask = (1 << (capacity + 1)) - 1
    reach, steps = 1 << order[0], []
    for n in order:
        left = min(lengths[n] - (n == order[0]), capacity // n)
        part = 1
        while left > 0:
            part = min(part, left)
            steps.append((n, part, reach))
            reach |= (reach << (n * part)) & mask
            left -= part
            part *= 2
        if reach >> capacity:
            break
    total = reach.bit_length() - 1
    taken: dict[int, int] = defaultdict(int)
    taken[order[0]] = 1
    for n, part, before in reversed(steps):
        if not before >> total & 1:
            taken[n] += part
            total -= n * part
    return dict(taken)


class Packer:
    """Pieces waiting in one task, by length."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.pool: dict[int, list[Piece]] = defaultdict(list)
        self.tokens = 0

    def put(self, piece: Piece) -> None:
        if piece[2]:
            self.pool[piece[2]].append(piece)
            self.tokens += piece[2]

    def take(self, length: int) -> Piece:
        piece = self.pool[length].pop()
        if not self.pool[length]:
            del self.pool[length]
        self.tokens -= length
        return piece

    def add(self, number: int, length: int) -> Iterator[list[Piece]]:
        """Queue a document; stretches as long as a sequence leave at once."""
        start = 0
        while length - start >= self.capacity:
            yield [(number, start, self.capacity)]
            start += self.capacity
        self.put((number, start, length - start))

    def fill(self, capacity: int) -> list[Piece]:
        """One sequence of exactly ``capacity`` ids; the pool holds at least as many."""
        counts = {n: len(p) for n, p in self.pool.items()}
        pieces = [self.take(n) for n, k in fullest_subset(counts, capacity).items() for _ in range(k)]
        slack = capacity - sum(p[2] for p in pieces)
        while slack:
            number, start, length = self.take(max(self.pool))
            cut = min(slack, length)
            pieces.append((number, start, cut))
            self.put((number, start + cut, length - cut))
            slack -= cut
        return pieces

    def drain(self, keep: int) -> Iterator[list[Piece]]:
        while self.tokens >= max(keep, self.capacity):
            yield self.fill(self.capacity)

    def finish(self) -> Iterator[list[Piece]]:
        yield from self.drain(0)
        while self.tokens:
            yield self.fill(1 << (self.tokens.bit_length() - 1))


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 4096,
    end_id: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
    pool_tokens: int = 1_000_000,
) -> DataFrame:
    """Pack every document into sequences of at most ``capacity`` ids.

    A document is its token ids and then ``end_id`` (null or empty text: only
    that). Returns one row per piece: the id column, ``start`` in its
    document, ``length``, ``token_ids`` (little-endian unsigned 32-bit),
    ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence. Every id
    lies in exactly one piece; rows with equal ids are packed one by one. A
    sequence shorter than ``capacity`` has a power of two as its length; each
    task leaves fewer than ``log2(capacity)`` of them. ``pool_tokens`` bounds
    what a task holds back.
    """
    id_type = docs.schema[id_col].dataType
    schema = T.StructType(
        [T.StructField(id_col, id_type)]
        + [T.StructField(c, T.LongType()) for c in ("start", "length")]
        + [T.StructField("token_ids", T.BinaryType())]
        + [T.StructField(c, T.LongType()) for c in ("doc_tokens", "sequence_id", "offset")]
    )

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = chunk_encoder(tokenizer_path)
        packer = Packer(capacity)
        held: dict[int, list] = {}  # number: id, token ids, ids not yet packed
        end = end_id.to_bytes(4, "little")
        sequence = TaskContext.get().partitionId() << 33
        number = 0
        rows: list[tuple] = []
        size, id_arrow = 0, None

        def emit(pieces: list[Piece]) -> None:
            nonlocal sequence, size
            offset = 0
            for n, start, length in pieces:
                doc = held[n]
                ids = doc[1][4 * start : 4 * (start + length)]
                rows.append((doc[0], start, length, ids, len(doc[1]) // 4, sequence, offset))
                offset += length
                size += length
                doc[2] -= length
                if not doc[2]:
                    del held[n]
            sequence += 1

        def batch() -> pa.RecordBatch:
            nonlocal size
            columns = list(zip(*rows))
            types = [id_arrow, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            out = pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)], names=[f.name for f in schema.fields]
            )
            rows.clear()
            size = 0
            return out

        for table in batches:
            id_arrow = table.column(0).type
            for key, text in zip(table.column(0), table.column(1)):
                ids = encoder.encode(text.as_py()) + end
                held[number] = [key.as_py(), ids, len(ids) // 4]
                for pieces in packer.add(number, len(ids) // 4):
                    emit(pieces)
                number += 1
                if packer.tokens > pool_tokens:
                    for pieces in packer.drain(pool_tokens // 2):
                        emit(pieces)
                if size > pool_tokens:
                    yield batch()
        for pieces in packer.finish():
            emit(pieces)
        if rows:
            yield batch()

    return docs.select(id_col, text_col).mapInArrow(task, schema)
