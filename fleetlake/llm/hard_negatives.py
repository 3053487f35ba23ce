"""Hard negatives for contrastive training, by the threshold algorithm.

Every block of vectors keeps one sorted list per dimension. An anchor reads all
lists in step, each from the end that suits the sign of its own component, and
scores every row it meets in full. No unread row can score more than the anchor's
product with the components last read; once that threshold is strictly below the
k-th find of every window of scores asked for, the search in the block ends.

Anchors are a stated part of the table. They meet all rows block by block: both
sides are dealt over a grid, so that a task holds one pair of blocks at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.session import materialize

BLOCK_ROWS = 16_384
ANCHOR_ROWS = 2_048
FIRST_DEPTH = 32
FOUND = ["anchor_id", "window", "id", "score"]
_LEAST, _MOST = -(1 << 62), 1 << 62


@dataclass
class Block:
    """Integer vectors with ids and labels, in the order of their ids."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray

    def __post_init__(self):
        # Floats multiply faster; they are exact while no product can pass 2^53.
        largest = int(np.abs(self.vectors).max(initial=0))
        self.exact_floats = largest * largest * self.vectors.shape[1] < 1 << 53
        self.scored = self.vectors.astype(np.float64) if self.exact_floats else self.vectors
        self.lists = np.argsort(self.vectors, axis=0, kind="stable")

    def scores(self, rows: np.ndarray, anchor: np.ndarray) -> np.ndarray:
        anchor = anchor.astype(self.scored.dtype)
        # Many rows are read faster in place than gathered.
        found = (self.scored @ anchor)[rows] if 16 * len(rows) > len(self.ids) else self.scored[rows] @ anchor
        return found.astype(np.int64)


def best_in_windows(
    block: Block, anchor: np.ndarray, allowed: np.ndarray, windows: list[tuple[int, int]], k: int
) -> list[list[tuple[int, int]]]:
    """For each window (least, most) of scores, the ``k`` best allowed rows of the block as (score, row).

    Higher scores come first, ties by the earlier row.
    """
    n = len(block.ids)
    used = np.flatnonzero(anchor)
    rising, falling = used[anchor[used] < 0], used[anchor[used] > 0]
    unseen = allowed.copy()
    best: list[list[tuple[int, int]]] = [[] for _ in windows]
    depth, width = 0, FIRST_DEPTH
    while depth < n:
        end = min(n, depth + width)
        if len(used):
            met = np.zeros(n, bool)
            met[block.lists[depth:end, rising]] = True
            met[block.lists[n - end : n - depth, falling]] = True
            last = np.concatenate([block.lists[end - 1, rising], block.lists[n - end, falling]])
            along = np.concatenate([rising, falling])
            threshold = int((block.vectors[last, along] * anchor[along]).sum())
        else:
            met, end, threshold = np.ones(n, bool), n, 0
        rows = np.flatnonzero(met & unseen)
        unseen[rows] = False
        scores = block.scores(rows, anchor)
        open_windows = False
        for i, (least, most) in enumerate(windows):
            floor = best[i][-1][0] if len(best[i]) == k else least
            fits = np.flatnonzero((scores >= floor) & (scores <= most))
            if len(fits) > 4 * k:
                kth = np.partition(scores[fits], len(fits) - k)[len(fits) - k]
                fits = fits[scores[fits] >= kth]
            found = best[i] + list(zip(scores[fits].tolist(), rows[fits].tolist()))
            best[i] = sorted(found, key=lambda f: (-f[0], f[1]))[:k]
            open_windows |= threshold >= (best[i][-1][0] if len(best[i]) == k else least)
        depth, width = end, 4 * width
        if not open_windows:
            break
    return best


def integer_vectors(table: DataFrame, id_col: str, vector_col: str, label_col: str, scale: int) -> DataFrame:
    """Rows ``id``, ``label``, ``v`` that can take part, every component as floor(scale * x)."""
    x = F.transform(F.col(vector_col), lambda c: c.cast("double"))
    rows = table.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), x.alias("x"))
    finite = F.forall("x", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("x").isNotNull() & finite)
    return rows.select("id", "label", F.transform("x", lambda c: F.floor(c * scale)).alias("v"))


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    lists = pa.concat_arrays(column.chunks)
    lengths = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def _width(column: pa.ChunkedArray) -> int:
    return pc.max(pc.list_value_length(column)).as_py() or 0


def search_blocks(rows: DataFrame, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
    """The ``k`` best rows of every block for each anchor and each of its windows.

    ``anchors`` has ``id``, ``label``, ``v`` and ``windows``, a list of (``window``, ``least``,
    ``most``). Result: ``anchor_id``, ``window``, ``id``, ``score``.
    """
    across, down = (-(-side.count() // size) or 1 for side, size in ((rows, BLOCK_ROWS), (anchors, ANCHOR_ROWS)))

    def dealt(side: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        """Every row in its own block, once for each block of the other side."""
        block = F.pmod(F.xxhash64("id"), F.lit(blocks)).alias(own)
        columns = [F.col(c).alias(c) for c in side.columns]
        return side.select(*columns, block, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))).alias(other))

    def search(block: pa.Table, asked: pa.Table) -> pa.Table:
        return _search(block, asked, k, same_label)

    left = dealt(rows, "a", across, "b", down).groupBy("a", "b")
    right = dealt(anchors, "b", down, "a", across).groupBy("a", "b")
    return left.cogroup(right).applyInArrow(search, "anchor_id long, window long, id long, score long")


def _search(rows: pa.Table, anchors: pa.Table, k: int, same_label: bool) -> pa.Table:
    if not len(rows) or not len(anchors):
        return pa.table({c: pa.array([], pa.int64()) for c in FOUND})
    rows = rows.sort_by("id")
    width = max(_width(rows["v"]), _width(anchors["v"]))
    block = Block(rows["id"].to_numpy(), rows["label"].to_numpy(), _matrix(rows["v"], width))
    found: list[tuple[int, int, int, int]] = []
    vectors = _matrix(anchors["v"], width)
    for i, (key, label, windows) in enumerate(zip(*(anchors[c].to_pylist() for c in ("id", "label", "windows")))):
        allowed = (block.labels == label) == same_label
        allowed &= block.ids != key
        best = best_in_windows(block, vectors[i], allowed, [(w["least"], w["most"]) for w in windows], k)
        found += [(key, w["window"], int(block.ids[row]), score) for w, b in zip(windows, best) for score, row in b]
    columns = list(zip(*found)) or [[], [], [], []]
    return pa.table([pa.array(c, pa.int64()) for c in columns], names=FOUND)


def ranked(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best finds per anchor and window over all blocks, with their ``rank`` from 1."""
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(
    table: DataFrame,
    anchors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    positives: int = 5,
    negatives: int = 3,
    percent: tuple[int, int] = (50, 95),
    scale: int = 256,
) -> DataFrame:
    """For each anchor and each of its best positives, the best rows of other labels just below the positive.

    ``anchors`` lists ids of ``table`` in its column ``anchor_id``. Scores are inner products of
    the vectors in whole steps of 1 / ``scale``; higher ones come first, ties by the smaller id. An
    anchor's positives are its ``positives`` best other rows of the same label. A negative
    scores from ``percent[0]`` to ``percent[1]`` per cent of the positive, so a positive below zero has
    none. Result: ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score``, ``negative_score``.

    Rows with a null id, label or vector, or with a null or non-finite component take no part; vectors of
    several lengths compare as if the shorter ended in zeros. Ids are distinct.
    """
    rows = integer_vectors(table, id_col, vector_col, label_col, scale)
    asked = rows.join(anchors.select(F.col("anchor_id").cast("long").alias("id")).distinct(), "id", "left_semi")
    everything = F.expr(f"array(named_struct('window', 0L, 'least', {_LEAST}L, 'most', {_MOST}L))")
    best = ranked(search_blocks(rows, asked.withColumn("windows", everything), positives, same_label=True), positives)
    best = materialize(best.select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")))

    low, high = percent
    # Whole scores s with low * positive <= 100 * s <= high * positive.
    window = F.expr(
        f"""named_struct('window', positive_id,
            'least', -((-{low} * positive_score - pmod(-{low} * positive_score, 100)) div 100),
            'most', ({high} * positive_score - pmod({high} * positive_score, 100)) div 100)"""
    )
    windows = best.where("positive_score >= 0").groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(window).alias("windows"))
    found = ranked(search_blocks(rows, asked.join(windows, "id"), negatives, same_label=False), negatives)
    return found.withColumnsRenamed({"window": "positive_id", "id": "negative_id", "score": "negative_score"}).join(
        best, ["anchor_id", "positive_id"]
    ).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
