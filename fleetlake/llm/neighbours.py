"""Approximate nearest neighbours by inner product, with a neighbour graph built in Spark.

NN-descent: starting from neighbours found inside random-hyperplane blocks,
every round brings together the nodes that point to the same node and lets
them become each other's neighbours, since a neighbour's neighbours are likely
neighbours. Queries then walk the graph greedily from a starting node, always
expanding their best finds, and the finds are ranked by exact scores.

Rounds move vectors as 8-bit codes; equal vectors are one node, so a much
repeated vector costs as little as any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.session import materialize

GROUP_ROWS = 256  # nodes compared with each other at once; larger groups are split
BUCKET_NODES = 4000  # nodes whose codes a search task holds at once
SCORED = 3  # finds scored exactly, for each neighbour wanted
FOUND = "node long, ids array<long>, sims array<float>"


def usable_vectors(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``vec_id`` and ``vector`` (floats stay floats) of rows with an id and a finite, non-zero vector without nulls."""
    kind = "array<float>" if table.schema[vector_col].dataType.simpleString() == "array<float>" else "array<double>"
    v = F.col("vector")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = table.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast(kind).alias("vector"))
    return rows.where(F.col("vec_id").isNotNull() & v.isNotNull() & finite & F.exists(v, lambda x: x != 0))


def distinct_nodes(vectors: DataFrame, copies: int) -> DataFrame:
    """``node`` (smallest id), ``vector`` and the ``copies`` smallest ids of each different vector."""
    order = Window.partitionBy("vector").orderBy("vec_id")
    few = vectors.distinct().withColumn("n", F.row_number().over(order)).where(F.col("n") <= copies)
    return few.groupBy("vector").agg(F.min("vec_id").alias("node"), F.sort_array(F.collect_list("vec_id")).alias("ids"))


def _matrix(column: pa.Array) -> np.ndarray:
    """A list column whose lists are equally long, as a matrix."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1) if len(column) else np.empty((0, 0))


def _encoded(vectors: np.ndarray) -> list[bytes]:
    scale = (np.abs(vectors).max(axis=1, keepdims=True) / 127).astype(np.float32)
    codes = np.rint(vectors / scale).astype(np.int8)
    return [s.tobytes() + c.tobytes() for s, c in zip(scale, codes)]


def _decoded(column: pa.Array) -> np.ndarray:
    raw = np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), -1)
    return raw[:, 4:].copy().view(np.int8).astype(np.float32) * raw[:, :4].copy().view(np.float32)


def _lists(counts: np.ndarray, values: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32), pa.array(values, kind))


def encoded_nodes(nodes: DataFrame, blocks: int, bits: int, seed: int) -> DataFrame:
    """``node``, ``code`` and ``block``: one number per random partition of the space into 2**bits cells."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch.column(1))
            planes = np.random.default_rng(seed).normal(size=(x.shape[1], blocks * max(bits, 1)))
            side = (x @ planes > 0).reshape(len(x), blocks, -1)[:, :, :bits]
            cell = (side @ (1 << np.arange(bits))).astype(np.int64) + (np.arange(blocks) << 40)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(_encoded(x), pa.binary()), _lists(np.full(len(x), blocks), cell.ravel(), pa.int64())],
                names=["node", "code", "block"],
            )

    return nodes.select("node", "vector").mapInArrow(task, "node long, code binary, block array<long>")


def _introduce(most: int):
    """Compare the nodes of each meeting place; every node hears of the best new ones, the place of its visitors."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            place, node, sim, least = (batch.column(c).to_numpy(zero_copy_only=False) for c in (0, 1, 3, 4))
            x = _decoded(batch.column(2))
            cuts = np.flatnonzero(np.diff(place)) + 1
            to, counts, ids, sims = [], [], [], []
            for a, b in zip([0, *cuts], [*cuts, len(place)]):
                if sim[a] > -np.inf:  # a node's own visitors; blocks have none
                    to.append(place[a : a + 1])
                    counts.append([b - a])
                    ids.append(node[a:b])
                    sims.append(sim[a:b])
                for i in range(a, b, GROUP_ROWS):
                    j = min(b, i + GROUP_ROWS)
                    if j - i < 2:
                        continue
                    s = x[i:j] @ x[i:j].T
                    np.fill_diagonal(s, -np.inf)
                    s[s <= least[i:j, None]] = -np.inf
                    m = min(most, j - i - 1)
                    best = np.argpartition(-s, m - 1, axis=1)[:, :m]
                    value = np.take_along_axis(s, best, 1)
                    good = value > -np.inf
                    some = good.any(axis=1)
                    to.append(node[i:j][some])
                    counts.append(good.sum(axis=1)[some])
                    ids.append(node[i:j][best][good])
                    sims.append(value[good])
            if to:
                n = np.concatenate(counts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(to), pa.int64()), _lists(n, np.concatenate(ids), pa.int64()), _lists(n, np.concatenate(sims).astype(np.float32), pa.float32())],
                    names=["node", "ids", "sims"],
                )

    return task


def _best(keep: int):
    """The ``keep`` most similar different ids of each row's lists of lists."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sims = batch.column(1), batch.column(2)
            size = np.diff(ids.offsets.to_numpy())
            row = np.repeat(np.arange(len(ids)), size)
            i, s = ids.flatten().to_numpy(), sims.flatten().to_numpy()
            order = np.lexsort((-s, i, row))
            row, i, s = row[order], i[order], s[order]
            new = np.ones(len(row), bool)
            new[1:] = (row[1:] != row[:-1]) | (i[1:] != i[:-1])
            row, i, s = row[new], i[new], s[new]
            order = np.lexsort((i, -s, row))
            row, i, s = row[order], i[order], s[order]
            place = np.arange(len(row)) - np.searchsorted(row, row)
            row, i, s = row[place < keep], i[place < keep], s[place < keep]
            n = np.bincount(row, minlength=len(ids))
            yield pa.RecordBatch.from_arrays([batch.column(0), _lists(n, i, pa.int64()), _lists(n, s, pa.float32())], names=["node", "ids", "sims"])

    return task


def merged(found: DataFrame, keep: int) -> DataFrame:
    together = found.groupBy("node").agg(F.flatten(F.collect_list("ids")).alias("ids"), F.flatten(F.collect_list("sims")).alias("sims"))
    return together.mapInArrow(_best(keep), FOUND)


def neighbour_graph(nodes: DataFrame, degree: int = 40, rounds: int = 4, blocks: int = 4, most: int = 10, seed: int = 5) -> DataFrame:
    """``node``, ``code`` and the ``ids`` and ``sims`` of its ``degree`` nearest nodes found."""
    bits = max(0, (nodes.count() // GROUP_ROWS).bit_length())
    coded = materialize(encoded_nodes(nodes, blocks, bits, seed))
    nothing = F.lit(float("-inf")).cast("float")
    meetings = coded.select(F.explode("block").alias("place"), "node", "code", nothing.alias("sim"), nothing.alias("least"))
    codes = coded.select("node", "code")
    graph = None
    for step in range(rounds + 1):
        gathered = meetings.repartition("place").sortWithinPartitions("place", F.xxhash64("node"))
        found = gathered.mapInArrow(_introduce(degree if step == 0 else most), FOUND)
        if graph is not None:
            found = found.union(graph.select("node", "ids", "sims"))
        graph = materialize(codes.join(merged(found, degree), "node"))
        least = F.when(F.size("ids") >= degree, F.element_at("sims", -1)).otherwise(nothing)
        meetings = graph.select("node", "code", least.alias("least"), F.explode(F.arrays_zip("ids", "sims")).alias("e")).select(
            F.col("e.ids").alias("place"), "node", "code", F.col("e.sims").alias("sim"), "least"
        )
    return graph


def _scorer(keep: int):
    """Inner products of queries with the candidates they ask for in one bucket of nodes; the ``keep`` best of each."""

    def task(asked: pa.Table, there: pa.Table) -> pa.Table:
        out = [], [], []
        if asked.num_rows and there.num_rows:
            there = there.sort_by("node")
            known = there["node"].to_numpy()
            x = _decoded(there["code"].combine_chunks())
            for node, code, ids in zip(asked["node"], _decoded(asked["code"].combine_chunks()), asked["ids"]):
                at = np.searchsorted(known, ids.values.to_numpy())
                sims = x[at] @ code
                if len(at) > keep:
                    best = np.argpartition(-sims, keep)[:keep]
                    at, sims = at[best], sims[best]
                for column, value in zip(out, (node.as_py(), known[at], sims)):
                    column.append(value)
        kinds = pa.int64(), pa.list_(pa.int64()), pa.list_(pa.float32())
        return pa.table([pa.array(c, k) for c, k in zip(out, kinds)], names=["node", "ids", "sims"])

    return task


def greedy_search(graph: DataFrame, starts: DataFrame, width: int = 192, expand: int = 64, hops: int = 3) -> DataFrame:
    """Walk the graph from the nodes ``starts`` (``node``): the ``width`` best ``ids`` and ``sims`` found for each.

    Every hop looks at all neighbours of the ``expand`` best finds that were
    not expanded before.
    """
    own = starts.join(graph, "node")
    beam = materialize(own.select("node", "ids", "sims"))
    done = starts.select("node", F.col("node").alias("id"))
    codes = graph.select("node", "code")
    buckets = graph.count() // BUCKET_NODES + 1

    def bucket(node: str) -> F.Column:
        return F.pmod(F.xxhash64(node), F.lit(buckets))

    edges = graph.select(F.col("node").alias("id"), F.col("ids").alias("near"))
    for _ in range(hops):
        open_finds = beam.select("node", F.posexplode("ids").alias("at", "id")).join(done, ["node", "id"], "left_anti")
        rank = F.row_number().over(Window.partitionBy("node").orderBy("at"))
        frontier = materialize(open_finds.withColumn("r", rank).where(F.col("r") <= expand).select("node", "id"))
        done = done.union(frontier)
        seen = frontier.join(edges, "id").select("node", F.explode("near").alias("id")).where("id != node")
        asked = seen.groupBy("node", bucket("id").alias("bucket")).agg(F.collect_set("id").alias("ids")).join(codes, "node")
        found = (
            asked.select("bucket", "node", "code", "ids")
            .groupBy("bucket")
            .cogroup(codes.select(bucket("node").alias("bucket"), "node", "code").groupBy("bucket"))
            .applyInArrow(_scorer(width), FOUND)
        )
        beam = materialize(merged(found.union(beam), width))
    return beam


def _exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            x, y = (_matrix(batch.column(c)).astype(np.float64) for c in (2, 3))
            score = pa.array(np.einsum("ij,ij->i", x, y), pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), score], names=["node", "ids", "score"])


def nearest_neighbours(
    table: DataFrame, queries: DataFrame, nearest: int = 20, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The ``nearest`` other rows with the largest inner product for each row of ``queries`` (``query_id``, ids of ``table``).

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (double
    precision on the original vectors); ties go to the smaller id. Vectors
    must have one length. Rows whose vector is null, zero or holds null or
    non-finite components take no part, neither do repeated rows twice. The
    search is approximate; scores and order of what it finds are exact.
    """
    vectors = usable_vectors(table, id_col, vector_col)
    nodes = materialize(distinct_nodes(vectors, nearest + 1))
    graph = neighbour_graph(nodes.select("node", "vector"), degree=2 * nearest)
    wanted = vectors.join(queries.select(F.col("query_id").alias("vec_id")).distinct(), "vec_id").distinct()
    asked = materialize(wanted.join(nodes.select("node", "vector"), "vector").select("vec_id", "node"))
    starts = asked.select("node").distinct()
    beam = greedy_search(graph, starts)
    finds = beam.select("node", F.explode(F.slice("ids", 1, SCORED * nearest)).alias("id")).union(starts.select("node", F.col("node").alias("id")))
    there = nodes.select(F.col("node").alias("id"), "ids", F.col("vector").alias("there"))
    scored = finds.join(there, "id").join(nodes.select("node", "vector"), "node").select("node", "ids", "vector", "there")
    scored = scored.mapInArrow(_exact, "node long, ids array<long>, score double").select("node", "score", F.explode("ids").alias("vec_id"))
    # Equal queries share their finds: one more than wanted, as each leaves out itself.
    best = F.row_number().over(Window.partitionBy("node").orderBy(F.desc("score"), "vec_id"))
    shared = scored.withColumn("place", best).where(F.col("place") <= nearest + 1).drop("place")
    rows = asked.select(F.col("vec_id").alias("query_id"), "node").join(shared, "node").where("vec_id != query_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    ranked = rows.withColumn("rank", rank).where(F.col("rank") <= nearest)
    return ranked.select("query_id", "rank", "vec_id", "score")
