"""Interleaving sources to target weights by proportionate-fair scheduling.

Documents of a source are dealt into blocks, and sources are paired into a
tree, the two lightest first. Between the two sides of a pair slots are dealt
proportionately fair: side ``w`` of a pair of weight ``v`` has its block ``j``
where ``(j + 1/2) * v / w`` falls, so each side is at most half a block from its
share of the pair's slots. From the rank of a row alone, a few such steps up
the tree give its slot in the whole run, with no table of slots and no error
that grows with the run. As weights at least double every two steps up, the
half blocks add up to less than two blocks: so far at most is a source from its
exact share at any point.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

UNITS = 1 << 40
LEAST = 1 << 10

Step = tuple[int, int, bool]  # weight of the side, weight of the pair, whether the side goes first on a tie

STEPS = T.ArrayType(
    T.StructType([T.StructField("side", T.LongType()), T.StructField("pair", T.LongType()), T.StructField("first", T.BooleanType())])
)


def source_weights(docs: DataFrame, source_col: str = "source", power: float = 0.7) -> DataFrame:
    """``source`` and ``weight``: each source's number of documents to ``power``, so small ones gain."""
    return docs.groupBy(F.col(source_col).alias("source")).agg(F.pow(F.count(F.lit(1)), F.lit(power)).alias("weight"))


def fair_steps(weights: Sequence[float]) -> list[list[Step]]:
    """For each weight the steps from its source up to the whole run.

    Weights become whole numbers, so that no two blocks can meet in a slot;
    shares below a billionth count as a billionth.
    """
    top = max(weights, default=1)
    total = sum(w / top for w in weights)
    units = [max(LEAST, round(w / top / total * UNITS)) for w in weights]
    above: dict[int, tuple[int, Step]] = {}  # node: the pair it is in, its step
    heap = [(u, i) for i, u in enumerate(units)]
    heapq.heapify(heap)
    for pair in range(len(units), 2 * len(units) - 1):
        (light, a), (heavy, b) = heapq.heappop(heap), heapq.heappop(heap)
        above[a] = pair, (light, light + heavy, False)
        above[b] = pair, (heavy, light + heavy, True)
        heapq.heappush(heap, (light + heavy, pair))
    paths = []
    for node in range(len(units)):
        path = []
        while node in above:
            node, step = above[node]
            path.append(step)
        paths.append(path)
    return paths


def slot_of(block: str, steps: str) -> str:
    """SQL for the slot of a source's block; products of slots and weights need more than 64 bits."""
    reach = "cast(2 * m + 1 AS decimal(20, 0)) * cast(x.pair AS decimal(14, 0))"
    return f"aggregate({steps}, {block}, (m, x) -> ({reach} - int(x.first)) div (2 * x.side))"


def mix_sources(
    docs: DataFrame,
    weights: DataFrame | None = None,
    id_col: str = "doc_id",
    source_col: str = "source",
    block_rows: int = 16,
    rows_per_bucket: int = 4000,
) -> DataFrame:
    """Place every document in the mix: ``row`` (the input row), ``block``, ``slot`` and ``mix_order``.

    Sorting by ``mix_order`` gives the mix. ``weights`` has ``source`` and
    ``weight`` (default: :func:`source_weights`); sources it lacks or gives no
    positive weight come with weight 0.001 of the smallest. Nothing is dropped
    or repeated: when a source runs out, its slots fall away and the others go
    on in their proportions. Inside a source, documents come in the order of
    a hash of their id, so repeated runs agree. Null sources are one source.
    The list of sources must fit in the driver's memory.
    """
    present = docs.groupBy(F.col(source_col).alias("source")).agg(F.count(F.lit(1)).alias("rows"))
    if weights is None:
        weights = present.withColumn("weight", F.pow("rows", F.lit(0.7)))
    else:
        given = weights.where("weight > 0 AND weight < double('inf')").groupBy(F.col("source").alias("given")).agg(F.max("weight").alias("weight"))
        joined = present.join(given, F.col("source").eqNullSafe(F.col("given")), "left")
        least = given.agg(F.min("weight").alias("least"))
        weights = joined.join(F.broadcast(least)).selectExpr("source", "rows", "double(coalesce(weight, least / 1000, 1D)) AS weight")
    listed = weights.select("source", "rows", "weight").orderBy("weight", "source").collect()
    steps = docs.sparkSession.createDataFrame(
        [(r.source, path) for r, path in zip(listed, fair_steps([r.weight for r in listed]))],
        T.StructType([T.StructField("t_source", docs.schema[source_col].dataType), T.StructField("steps", STEPS)]),
    )

    total = max(1, sum(r.rows for r in listed))
    bits = max(1, min(30, (total // rows_per_bucket).bit_length()))
    rows = docs.select(
        F.struct("*").alias("row"), F.col(source_col).alias("source"), F.xxhash64(F.col(id_col), F.lit(7)).alias("h")
    ).withColumn("bucket", F.shiftright("h", 64 - bits))
    # A rank inside a source of any size: place within a small hash range plus the rows of the ranges before.
    sizes = (
        docs.select(F.col(source_col).alias("source"), F.shiftright(F.xxhash64(F.col(id_col), F.lit(7)), 64 - bits).alias("bucket"))
        .groupBy("source", "bucket")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        F.col("source").alias("o_source"), F.col("bucket").alias("o_bucket"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")
    )
    ranked = rows.withColumn("place", F.row_number().over(Window.partitionBy("source", "bucket").orderBy("h")))
    ranked = ranked.join(
        offsets, F.col("source").eqNullSafe(F.col("o_source")) & (F.col("bucket") == F.col("o_bucket")), "left"
    ).withColumn("rank", F.col("offset") + F.col("place") - 1)
    blocks = ranked.select("row", "source", "rank", F.expr(f"rank div {block_rows}").alias("block"))
    placed = blocks.join(F.broadcast(steps), F.col("source").eqNullSafe(F.col("t_source")))
    return placed.selectExpr("row", "block", f"{slot_of('block', 'steps')} AS slot", "rank").selectExpr(
        "row", "block", "slot", f"slot * {block_rows} + rank % {block_rows} AS mix_order"
    )
