"""Near duplicates by MinHash signatures and an exact multi-index Hamming join.

1. Every text becomes a set of word shingles and a signature of 60 minima of
   16 bits each. Equal sets are one node from here on.
2. Signatures are split into 12 chunks of 5 minima, and every chunk is indexed
   5 times, each time without one of its minima. By the pigeonhole principle
   two signatures with at most 23 differing minima agree on some chunk up to
   one minimum, so they meet under some key. At a similarity of 0.8 the
   expected difference is 12, and more than 23 has a chance of about 1 in 5000.
3. Nodes that meet are linked after a comparison of their full sets. First each
   node is compared with the pivot it shares most keys with; groups of copies
   become components at linear cost. Nodes that are not similar to their pivot
   are then compared with all others of the same pivot, block against block, so
   a large family of loose copies never becomes a table of pairs. Last come the
   pairs that meet but lie in different components and have different pivots.
   All of them are compared, so no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.session import materialize

CHUNKS, CHUNK = 12, 5
MINIMA = CHUNKS * CHUNK
MAX_DIFFERENT = 2 * CHUNKS - 1
SET_BYTES = 5  # of each shingle's hash in comparisons: 40 bits
BLOCK_NODES = 256  # nodes of one pivot on either side of a block comparison
BROADCAST_ROWS = 4_000_000  # of a few numbers, at most about 64 bytes each; more are joined by a shuffle
_RNG = np.random.default_rng(20)
_FACTORS = _RNG.integers(1, 2**63, MINIMA, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_OFFSETS = _RNG.integers(0, 2**63, MINIMA, dtype=np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``words`` words; A-Z count as a-z.

    Words are separated by ASCII white space. A shorter text is one shingle;
    null, empty and blank texts have none.
    """
    import xxhash

    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    size = min(words, len(h))
    runs = h[: len(h) - size + 1].copy()
    for k in range(1, size):
        runs = _mixed(runs * _STEP + h[k : len(h) - size + 1 + k])
    return np.unique(_mixed(runs + np.uint64(size)))


def signature(shingles: np.ndarray) -> np.ndarray:
    """For each of the hash functions, the top 16 bits of the smallest value."""
    least = np.full(MINIMA, np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(shingles), 4096):
        least = np.minimum(least, (shingles[i : i + 4096, None] * _FACTORS + _OFFSETS).min(axis=0))
    return (least >> np.uint64(48)).astype(np.uint16)


def sketch(minima: np.ndarray) -> list[int]:
    """Four bits of every minimum, one bit of each in every number."""
    places = np.uint64(1) << np.arange(MINIMA, dtype=np.uint64)
    return [int((((minima >> np.uint16(k)) & np.uint16(1)).astype(np.uint64) * places).sum()) for k in range(4)]


def _signed(x: int) -> int:
    return x - 2**64 if x >= 2**63 else x


def signatures(docs: DataFrame, id_col: str, text_col: str, words: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``node`` (a hash of the whole set), ``signature`` and ``sketch`` per row."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash

        for batch in batches:
            sizes, nodes, signs, sketches = [], [], [], []
            for text in batch.column(1):
                s = shingle_set(text.as_py(), words)
                sizes.append(len(s))
                nodes.append(_signed(xxhash.xxh3_64_intdigest(s.tobytes())))
                minima = signature(s)
                signs.append(minima.tobytes())
                sketches.append(sketch(minima))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).cast(pa.int64()),
                    pa.array(sizes, pa.int64()),
                    pa.array(nodes, pa.int64()),
                    pa.array(signs, pa.binary()),
                    pa.array(sketches, pa.list_(pa.int64())),
                ],
                names=["doc_id", "n_shingles", "node", "signature", "sketch"],
            )

    return docs.select(id_col, text_col).mapInArrow(task, "doc_id long, n_shingles long, node long, signature binary, sketch array<long>")


def index_keys(nodes: DataFrame) -> DataFrame:
    """``key`` and ``node``: every chunk without each one of its minima."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            signs = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint16).reshape(-1, CHUNKS, CHUNK)
            keys = []
            for gap in range(CHUNK):
                rest = np.delete(signs, gap, axis=2).astype(np.uint64)
                packed = sum(rest[:, :, k] << np.uint64(16 * k) for k in range(CHUNK - 1))
                keys.append(_mixed(packed + (np.arange(CHUNKS, dtype=np.uint64) * np.uint64(CHUNK) + np.uint64(gap + 1)) * _STEP))
            flat = np.concatenate(keys, axis=1).ravel().view(np.int64)
            nodes_of = np.repeat(batch.column(0).to_numpy(), MINIMA)
            for i in range(0, len(flat), 200_000):
                yield pa.RecordBatch.from_arrays([pa.array(flat[i : i + 200_000]), pa.array(nodes_of[i : i + 200_000])], names=["key", "node"])

    return nodes.select("node", "signature").mapInArrow(task, "key long, node long")


def small(rows: DataFrame) -> DataFrame:
    """``rows`` of a few numbers, marked for broadcast if they are few enough: spares a shuffle of texts or sets."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def compact_sets(docs: DataFrame, id_col: str, text_col: str, words: int, wanted: DataFrame) -> DataFrame:
    """``node`` and ``members`` (the set, 5 bytes a shingle) of the documents that stand for ``wanted`` nodes.

    ``wanted`` has ``node``, ``doc_id`` and ``repeats``: how many rows have both.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash

        for batch in batches:
            kept, members = [], []
            for node, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                s = shingle_set(text.as_py(), words)
                if _signed(xxhash.xxh3_64_intdigest(s.tobytes())) == node:  # ids may repeat with other texts
                    kept.append(node)
                    members.append(np.unique(s >> np.uint64(64 - 8 * SET_BYTES)).view(np.uint8).reshape(-1, 8)[:, :SET_BYTES].tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(kept, pa.int64()), pa.array(members, pa.binary())], names=["node", "members"])

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))

    def found(part: DataFrame) -> DataFrame:
        return texts.join(small(part), "doc_id").select("node", "text").mapInArrow(task, "node long, members binary")

    return found(wanted.where("repeats = 1")).union(found(wanted.where("repeats > 1")).dropDuplicates(["node"]))


def _members(packed: bytes) -> np.ndarray:
    raw = np.frombuffer(packed, np.uint8).reshape(-1, SET_BYTES)
    full = np.zeros((len(raw), 8), np.uint8)
    full[:, :SET_BYTES] = raw
    return full.view(np.uint64).ravel()


def _agreeing(percent: int):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = _members(x.as_py()), _members(y.as_py())
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return task


def links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) whose full sets have at least ``percent`` per cent in common."""
    pairs = pairs.select("a", "b")
    a = sets.select(F.col("node").alias("a"), F.col("members").alias("in_a")).join(small(pairs), "a")
    b = sets.select(F.col("node").alias("b"), F.col("members").alias("in_b")).join(small(pairs.select("b").distinct()), "b")
    both = a.join(b, "b").select("a", "b", "in_a", "in_b")
    return both.mapInArrow(_agreeing(percent), "a long, b long")


def _joined_in_block(percent: int):
    """Links between the two blocks of a place, as few as keep together what they connect."""

    def task(place: pa.Table) -> pa.Table:
        node, block, settled = (place[c].to_numpy() for c in ("node", "block", "settled"))
        low, high = place["low"][0].as_py(), place["high"][0].as_py()
        sets = [_members(m.as_py()) for m in place["members"]]
        size = np.array([len(m) for m in sets])
        number = np.unique(np.concatenate(sets), return_inverse=True)[1]
        ends = np.cumsum(size)
        others = np.flatnonzero(block == high)
        theirs = np.concatenate([number[ends[i] - size[i] : ends[i]] for i in others]) if len(others) else number[:0]
        starts = np.cumsum(size[others]) - size[others]
        marked = np.zeros(number.max() + 1, np.int64)
        group = np.arange(len(node))
        a, b = [], []
        for i in np.flatnonzero((block == low) & ~settled) if len(others) else ():
            own = number[ends[i] - size[i] : ends[i]]
            marked[own] = 1
            both = np.add.reduceat(marked[theirs], starts)
            marked[own] = 0
            for j in others[100 * both >= percent * (size[i] + size[others] - both)]:
                if group[i] != group[j]:
                    group[group == group[j]] = group[i]
                    a.append(node[i])
                    b.append(node[j])
        return pa.table([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return task


def links_of_one_pivot(placed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) among the nodes that share a pivot, without pairs that are both ``settled`` in its component.

    ``placed`` has ``node``, ``pivot`` and ``settled``. Blocks of open nodes
    come first in a pivot's numbering and meet every block; settled ones meet
    only open ones.
    """
    opened = F.count_if(~F.col("settled"))
    sizes = placed.groupBy("pivot").agg(
        F.ceil(opened / BLOCK_NODES).cast("int").alias("opens"),
        F.ceil(F.count_if("settled") / BLOCK_NODES).cast("int").alias("rest"),
        F.count(F.lit(1)).alias("nodes"),
    )
    sizes = sizes.where("opens > 0 AND nodes > 1").drop("nodes")
    own = F.expr("if(settled, opens + pmod(xxhash64(node), rest), pmod(xxhash64(node), opens))").cast("int")
    meets = F.expr("sequence(0, if(settled, opens, opens + rest) - 1)")
    seated = placed.join(sizes, "pivot").withColumn("block", own).withColumn("other", F.explode(meets))
    seated = seated.select("pivot", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "node", "block", "settled")
    return sets.join(small(seated), "node").groupBy("pivot", "low", "high").applyInArrow(_joined_in_block(percent), "a long, b long")


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (smallest node reachable) of every node with an edge.

    Labels spread to neighbours and then jump to their own label's label, so
    the number of rounds grows with the logarithm of the longest chain.
    """
    both = materialize(edges.select("a", "b").union(edges.select("b", "a")).distinct())
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("component"))
    labels = materialize(labels)
    while True:
        of = labels.select(F.col("node").alias("b"), F.col("component").alias("there"))
        near = both.join(of, "b").groupBy(F.col("a").alias("node")).agg(F.min("there").alias("near"))
        spread = labels.join(near, "node").select("node", F.least("component", "near").alias("step"), F.col("component").alias("old"))
        jump = labels.select(F.col("node").alias("step"), F.col("component").alias("beyond"))
        new = materialize(
            spread.join(jump, "step").select("node", F.least("step", "beyond").alias("component"), (F.least("step", "beyond") != F.col("old")).alias("moved"))
        )
        labels = new.select("node", "component")
        if new.where("moved").isEmpty():
            return labels


def may_agree(percent: int) -> F.Column:
    """Whether sets ``x`` and ``y`` (``n`` and ``sketch``) can be similar: by their sizes, and by the minima that differ for certain."""
    differ = " | ".join(f"(x.sketch[{k}] ^ y.sketch[{k}])" for k in range(4))
    return F.expr(f"100 * least(x.n, y.n) >= {percent} * greatest(x.n, y.n) AND bit_count({differ}) <= {MAX_DIFFERENT}")


def near_duplicate_groups(
    docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group documents whose shingle sets overlap by ``percent`` per cent or more.

    Returns one row per input row: ``doc_id`` (long), ``n_shingles``,
    ``component_id`` (smallest id reachable over links) and ``kept`` (whether
    it is that document). Null, empty and blank texts are linked with nothing;
    rows with null ids take part, but never give a group its id.
    """
    signed = materialize(signatures(docs, id_col, text_col, words))
    nodes = signed.where("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("signature").alias("signature"), F.first("n_shingles").alias("n"), F.first("sketch").alias("sketch"))
    nodes = materialize(nodes)
    repeats = signed.where("doc_id IS NOT NULL").groupBy("node", "doc_id").agg(F.count(F.lit(1)).alias("repeats"))
    by_key = Window.partitionBy("key")
    met = index_keys(nodes).withColumn("size", F.count(F.lit(1)).over(by_key))
    met = materialize(met.where("size > 1"))
    # The pivot of a key is its node that meets most others anywhere: among edited copies, the text they come from.
    central = met.groupBy("node").agg(F.sum("size").alias("meets"))
    met = met.join(central, "node").withColumn("pivot", F.first("node").over(by_key.orderBy(F.desc("meets"), "node")))
    met = materialize(met.select("key", "node", "pivot"))

    shared = met.where("node != pivot").groupBy(F.col("node").alias("a"), F.col("pivot").alias("b")).count()
    best = shared.groupBy("a").agg(F.max_by("b", F.struct("count", "b")).alias("b"))
    involved = met.select("node").distinct().join(nodes.select("node", "doc_id").where("doc_id IS NOT NULL"), "node")
    involved = materialize(involved.join(repeats, ["node", "doc_id"]))
    sets = materialize(compact_sets(docs, id_col, text_col, words, involved))
    first_pairs = materialize(best)
    first_links = materialize(links(first_pairs, sets, percent))
    groups = components(first_links)

    component = F.coalesce("component", "node").alias("component")
    families = first_pairs.select(F.col("a").alias("node"), F.col("b").alias("pivot"))
    of_pivot = groups.select(F.col("node").alias("pivot"), F.col("component").alias("pivots"))
    placed = families.join(groups, "node", "left").join(of_pivot, "pivot", "left")
    placed = materialize(placed.select("node", "pivot", component, F.expr("component <=> pivots AND component IS NOT NULL").alias("settled")))
    family_links = materialize(links_of_one_pivot(placed.drop("component"), sets, percent))

    # What else meets: nodes of different pivots. A key's most frequent pivot is never compared with itself.
    by_node = placed.select("node", "pivot", F.col("component").alias("group"))
    known = met.select("key", "node").join(by_node, "node", "left").join(groups, "node", "left")
    known = known.select("key", "node", F.coalesce("group", "component", "node").alias("component"), F.coalesce("pivot", "node").alias("family"))
    per_key = known.groupBy("key", "family").agg(F.count(F.lit(1)).alias("n"), F.min("component").alias("least"), F.max("component").alias("most"))
    per_key = per_key.groupBy("key").agg(
        F.max_by("family", F.struct("n", "family")).alias("main"), F.count(F.lit(1)).alias("families"), F.min("least").alias("least"), F.max("most").alias("most")
    )
    facts = nodes.select("node", F.struct("n", "sketch").alias("facts"))
    several = per_key.where("families > 1 AND least != most").select("key", "main")
    open_keys = materialize(known.join(several, "key").join(facts, "node"))
    left = open_keys.where("family != main").selectExpr("key", "node AS a", "component AS ca", "family AS fa", "facts AS x")
    right = open_keys.selectExpr("key", "node AS b", "component AS cb", "family AS fb", "main", "facts AS y")
    crossing = left.join(right, (left["key"] == right["key"]) & F.expr("ca != cb AND fa != fb AND (fb = main OR a < b)") & may_agree(percent))
    crossing = crossing.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    tried = first_pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    more_links = links(materialize(crossing.join(tried, ["a", "b"], "left_anti")), sets, percent)
    groups = components(first_links.union(family_links).union(more_links))

    member = signed.select("doc_id", "n_shingles", "node").join(groups, "node", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("component", "node")).alias("group")
    )
    heads = member.where("group IS NOT NULL").groupBy("group").agg(F.min("doc_id").alias("head"))
    named = member.join(heads, "group", "left")
    component = F.coalesce("head", "doc_id")
    return named.select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))
