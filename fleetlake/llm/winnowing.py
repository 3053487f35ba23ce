"""Document fingerprints by winnowing, in built-in column functions only.

Every run of ``gram`` consecutive words is hashed; of each ``window``
consecutive hashes the smallest is kept, the rightmost one on ties, with its
position. Two texts that share ``gram + window - 1`` consecutive words
therefore always share a mark. A mark is one 64-bit number: 40 bits of hash
above 24 bits that count the position from the end, so the smallest number of
a window is the rightmost smallest hash.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

POSITION_BITS = 24
LAST_POSITION = (1 << POSITION_BITS) - 1


def _bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _pairs(values: Column, shift: int, combine: Callable[[Column, Column], Column]) -> Column:
    """Combine each element with the one ``shift`` places on; the last ones have no partner and go."""
    left = F.greatest(F.size(values) - shift, F.lit(0))
    return F.zip_with(F.slice(values, 1, left), F.slice(values, shift + 1, left), combine)


def _doublings(length: int) -> list[int]:
    return [1 << k for k in range(length.bit_length() - 1)]


def _joined(shift: int) -> Callable[[Column], Column]:
    return lambda grams: _pairs(grams, shift, lambda x, y: F.xxhash64(x, y))


def _least(shift: int) -> Callable[[Column], Column]:
    def narrowed(v: Column) -> Column:
        return (
            F.when(F.size(v) > shift, _pairs(v, shift, lambda x, y: F.least(x, y)))
            .when(F.size(v) > 0, F.array(F.array_min(v)))
            .otherwise(v)
        )

    return narrowed


def marks(text: Column, gram: int = 4, window: int = 8) -> Column:
    """The marks of a whole text, in order of position; ``gram`` and ``window`` are powers of two.

    Words are separated by white space. A text with fewer than ``gram`` words
    has one mark for the whole text, one with fewer than ``window`` hashes has
    their minimum, and null, empty or blank texts have none. Positions beyond
    2**24 words count as the last one.
    """

    def hashed(words: Column) -> Column:
        grams = F.transform(words, lambda w: F.xxhash64(w))
        for shift in _doublings(gram):
            grams = _bind(grams, _joined(shift))
        return F.when(F.size(words) >= gram, grams).when(
            F.size(words) > 0, F.array(F.xxhash64(F.array_join(words, " ")))
        ).otherwise(F.array().cast("array<bigint>"))

    def placed(h: Column, i: Column) -> Column:
        above = F.shiftleft(F.shiftright(h, POSITION_BITS), POSITION_BITS)
        return above.bitwiseOR((F.lit(LAST_POSITION) - F.least(i, F.lit(LAST_POSITION))).cast("long"))

    # Only the first and last word can be empty strings, from white space at the ends.
    words = F.split(F.coalesce(text, F.lit("")), r"\s+")
    words = F.filter(words, lambda w: w != "")
    result = F.transform(_bind(words, hashed), placed)
    for shift in _doublings(window):
        result = _bind(result, _least(shift))
    return F.array_distinct(result)


def fingerprint_text(mark_list: Column) -> Column:
    """Marks as text: sixteen hexadecimal digits each, ten of the hash and six of the position, comma-joined."""
    return F.array_join(F.transform(mark_list, lambda m: F.lower(F.lpad(F.hex(m), 16, "0"))), ",")


def mark_positions(mark_list: Column) -> Column:
    """Number of the first word of each mark's run, from 0."""
    return F.transform(mark_list, lambda m: F.lit(LAST_POSITION) - m.bitwiseAND(F.lit(LAST_POSITION).cast("long")))


def likeness(a: Column, b: Column) -> Column:
    """Shared part of two mark lists' hashes (Jaccard), wherever they stand; 1 for two empty lists, 0 if one is null."""

    def hashes(m: Column) -> Column:
        return F.array_distinct(F.transform(m, lambda x: F.shiftright(x, POSITION_BITS)))

    def share(x: Column, y: Column) -> Column:
        both = F.size(F.array_intersect(x, y))
        return _bind(both, lambda n: n / F.greatest(F.size(x) + F.size(y) - n, F.lit(1)).cast("double"))

    empty = (F.size(a) == 0) & (F.size(b) == 0)
    value = _bind(hashes(a), lambda x: _bind(hashes(b), lambda y: share(x, y)))
    return F.coalesce(F.when(empty, F.lit(1.0)).otherwise(value), F.lit(0.0))
