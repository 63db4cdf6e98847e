"""Near-duplicate embeddings: the links of all vectors of a label whose cosine reaches a threshold.

Vectors within the threshold of a leader fold into its *ball* first, so that
thousands of copies are one node and never meet pair by pair. NN-descent (Dong,
Moses and Li, WWW 2011) then finds the leaders that are near enough for their
balls to share links: every node keeps a list of neighbours and learns of new
ones from its neighbours' lists. Lists grow beyond their length while all they
hold is near, and rounds go on until the near pairs of a sample, searched
against all nodes, are in the lists. The members of balls that are near each other
are compared exactly, in blocks; in a ball narrower than half the threshold's
angle, all members are linked and only counted.

Searching uses vectors rounded to a byte a component; links are decided by the
original numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from checkin_analytics.llm.labelled_vectors import labelled_vectors, matrix
from checkin_analytics.operators.components import connected_components
from checkin_analytics.runtime import cut_lineage

COSINE = 0.93
ORDERS = 12  # random sorted orders in which near vectors stand close together
WINDOW = 3  # places looked ahead in an order
NEIGHBOURS = 8  # list length; nearer neighbours than needed are kept beyond it
PROPOSED = 3  # pairs that a node proposes for each of its neighbours
ROUNDING = 1.5  # degrees by which rounded vectors may be off
SAMPLE = 2048
RECALL = 0.99
CHUNK = 512  # vectors of a ball compared at once


def _angle(cosine: np.ndarray) -> np.ndarray:
    return np.degrees(np.arccos(np.clip(cosine, -1, 1)))


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows.astype(np.float32)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _rounded(vector: np.ndarray) -> np.ndarray | None:
    """The vector's direction in signed bytes, then its numbers."""
    length = np.linalg.norm(vector)
    if not np.isfinite(length) or length == 0:
        return None
    code = np.rint(vector * (127 / np.abs(vector).max())).astype(np.int8)
    short = vector.astype("<f4")
    exact = short if (short == vector).all() else vector.astype("<f8")
    return np.concatenate([code.view(np.uint8), exact.view(np.uint8)])


def _exact(values: pa.Array, size: int) -> np.ndarray:
    """The original numbers of vectors of one size, some of which may be kept in 4 bytes and some in 8."""
    return np.stack([np.frombuffer(v, "<f4" if len(v) == 4 * size else "<f8").astype(np.float64) for v in values.to_pylist()])


def _runs(size: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """The rows of a batch for each vector size."""
    sizes = size.to_numpy()
    for one in np.unique(sizes):
        yield int(one), np.flatnonzero(sizes == one)


def _in_orders(nodes: DataFrame, first: int, orders: int, with_code: bool) -> DataFrame:
    """Every node once for each order, with a key of 64 signs of random projections."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, at in _runs(batch.column("size")):
                part = batch.take(pa.array(at))
                codes = matrix(part.column("code"), np.int8).astype(np.float32)
                for order in range(first, first + orders):
                    planes = np.random.default_rng([size, order]).standard_normal((size, 64), np.float32)
                    keys = np.packbits(codes @ planes > 0, axis=1)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(at), order, np.int32)), pa.array([k.tobytes() for k in keys], pa.binary()), *(part.column(c) for c in kept)],
                        ["order", "key", *kept],
                    )

    kept = ["id", "label", "size", *(["code", "radius"] if with_code else [])]
    more = ", code binary, radius double" if with_code else ""
    read = nodes.select("id", "label", "size", "code", *(["radius"] if with_code else []))
    return read.mapInArrow(run, f"order int, key binary, id long, label string, size int{more}")


def balls(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Members of balls: id, leader and their angle. Leaders follow nobody, and every member is linked with its leader.

    Vectors that share signs with others look at the foremost of them, in a fixed
    random precedence. Keys get longer with the table, so that strangers seldom meet.
    """
    bits = max(8, vectors.count().bit_length())
    keyed = _in_orders(vectors, 0, ORDERS, with_code=False)
    prefix = F.conv(F.hex("key"), 16, 2)
    keyed = cut_lineage(keyed.select("order", "label", "size", F.substring(F.lpad(prefix, 64, "0"), 1, bits).alias("key"), "id", F.xxhash64("id").alias("turn")))
    place = ["order", "label", "size", "key"]
    foremost = cut_lineage(keyed.groupBy(place).agg(F.min(F.struct("turn", "id")).alias("best"), F.count("*").alias("n")).where("n > 1").drop("n"))
    pairs = keyed.join(foremost, place).where("id != best.id").select("id", F.col("best.id").alias("leader"), F.col("best.turn").alias("turn")).distinct()
    own = vectors.select("id", "size", "data")
    both = pairs.join(own, "id").join(own.select(F.col("id").alias("leader"), F.col("data").alias("other")), "leader")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, at in _runs(batch.column("size")):
                part = batch.take(pa.array(at))
                x, y = _exact(part.column("data"), size), _exact(part.column("other"), size)
                cosines = np.einsum("nd,nd->n", x, y) / (np.linalg.norm(x, axis=1) * np.linalg.norm(y, axis=1))
                made = pa.RecordBatch.from_arrays([*(part.column(c) for c in ("id", "turn", "leader")), pa.array(_angle(cosines))], ["id", "turn", "leader", "angle"])
                yield made.filter(pa.array(cosines >= cosine))

    near = both.select("id", "turn", "leader", "size", "data", "other").mapInArrow(run, "id long, turn long, leader long, angle double")
    follows = cut_lineage(near.groupBy("id").agg(F.min(F.struct("turn", "leader", "angle")).alias("one")).select("id", "one.leader", "one.angle"))
    return follows.join(follows.select(F.col("id").alias("leader")), "leader", "left_anti").select("id", "leader", "angle")


def _pairs_in_orders(nodes: DataFrame, first: int, orders: int, reach: float) -> DataFrame:
    """Neighbours in sorted orders: a, b, cosine and whether they are near."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks()
            held = table.slice(max(0, len(table) - WINDOW)).to_batches()[0] if len(table) else None
            for size, at in _runs(table.column("size")):
                part = table.take(pa.array(at))
                unit = _unit(matrix(part.column("code"), np.int8))
                place = np.array([hash(x) for x in zip(part.column("order").to_pylist(), part.column("label").to_pylist())])
                ids, radius = part.column("id").to_numpy(), part.column("radius").to_numpy()
                for step in range(1, min(WINDOW, len(at) - 1) + 1):
                    cosine = np.einsum("nd,nd->n", unit[:-step], unit[step:])
                    near = _angle(cosine) <= reach + radius[:-step] + radius[step:]
                    made = pa.RecordBatch.from_arrays([pa.array(x) for x in (ids[:-step], ids[step:], cosine.astype(np.float64), near)], ["a", "b", "cosine", "near"])
                    yield made.filter(pa.array((place[:-step] == place[step:]) & (ids[:-step] != ids[step:])))

    keyed = _in_orders(nodes, first, orders, with_code=True)
    ordered = keyed.repartitionByRange("order", "label", "size", "key", "id").sortWithinPartitions("order", "label", "size", "key", "id")
    return ordered.mapInArrow(run, "a long, b long, cosine double, near boolean")


def _lists(pairs: DataFrame) -> DataFrame:
    """The nearest neighbours b of every node a, pairs taken both ways; near ones are kept however many there are."""
    turned = pairs.select(F.col("b").alias("a"), F.col("a").alias("b"), "cosine", "near")
    each = pairs.unionByName(turned).groupBy("a", "b").agg(F.max("cosine").alias("cosine"), F.max("near").alias("near"))
    nearest = Window.partitionBy("a").orderBy(F.desc("cosine"), "b")
    return each.withColumn("place", F.row_number().over(nearest)).where((F.col("place") <= NEIGHBOURS) | F.col("near")).drop("place")


def _neighbours_of_neighbours(lists: DataFrame, nodes: DataFrame, reach: float) -> DataFrame:
    """Pairs of nodes that share a neighbour: near ones, and each node's nearest few."""
    codes = nodes.select(F.col("id").alias("b"), "size", F.struct("id", "radius", "code").alias("node"))
    around = lists.select("a", "b").join(codes, "b").groupBy("a", "size").agg(F.collect_list("node").alias("nodes"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)], [np.zeros(0, bool)]]
            members = batch.column("nodes")
            lengths = members.value_lengths().to_numpy()
            starts = np.cumsum(lengths) - lengths
            flat = members.flatten()
            ids, radius, code = (flat.field(i) for i in range(3))
            ids, radius = ids.to_numpy(), radius.to_numpy()
            sizes = batch.column("size").to_numpy()
            for size, length in {(int(s), int(n)) for s, n in zip(sizes, lengths) if n > 1}:
                rows = np.flatnonzero((sizes == size) & (lengths == length))
                for some in np.array_split(rows, -(-len(rows) * length * max(length, size) // (1 << 22))):
                    at = starts[some][:, None] + np.arange(length)
                    unit = _unit(matrix(code.take(pa.array(at.ravel())), np.int8)).reshape(len(some), length, size)
                    cosine = unit @ unit.transpose(0, 2, 1)
                    cosine[:, np.arange(length), np.arange(length)] = -2
                    near = _angle(cosine) <= reach + radius[at][:, :, None] + radius[at][:, None, :]
                    best = np.partition(cosine, max(0, length - PROPOSED), axis=2)[:, :, max(0, length - PROPOSED)]
                    g, i, j = np.nonzero((near | (cosine >= best[:, :, None])) & (cosine > -2))
                    for x, values in zip(found, (ids[at[g, i]], ids[at[g, j]], cosine[g, i, j].astype(np.float64), near[g, i, j])):
                        x.append(values)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in found], ["a", "b", "cosine", "near"])

    return around.select("size", "nodes").mapInArrow(run, "a long, b long, cosine double, near boolean")


def _recall(lists: DataFrame, nodes: DataFrame, reach: float) -> float:
    """The share of a sample's near pairs that the lists hold, from comparing the sample with all nodes."""
    sample = nodes.orderBy(F.xxhash64("id", F.lit(1)), "id").limit(SAMPLE).select("id", "label", "size", "code", "radius").toArrow()
    labels, sizes = np.array(sample.column("label").to_pylist(), object), sample.column("size").to_numpy()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = np.array(batch.column("label").to_pylist(), object)
            for size, at in _runs(batch.column("size")):
                for label in set(own[at]):
                    rows, asked = at[own[at] == label], np.flatnonzero((labels == label) & (sizes == size))
                    if len(asked) == 0:
                        continue
                    part, some = batch.take(pa.array(rows)), sample.take(pa.array(asked))
                    cosine = _unit(matrix(some.column("code"), np.int8)) @ _unit(matrix(part.column("code"), np.int8)).T
                    near = _angle(cosine) <= reach + some.column("radius").to_numpy()[:, None] + part.column("radius").to_numpy()
                    i, j = np.nonzero(near & (some.column("id").to_numpy()[:, None] != part.column("id").to_numpy()))
                    yield pa.RecordBatch.from_arrays([some.column("id").combine_chunks().take(pa.array(i)), part.column("id").take(pa.array(j))], ["a", "b"])

    near = nodes.select("id", "label", "size", "code", "radius").mapInArrow(run, "a long, b long")
    held = near.join(lists.where("near").select("a", "b", F.lit(1).alias("held")), ["a", "b"], "left")
    counted = held.agg(F.count("*").alias("all"), F.count("held").alias("held")).first()
    return counted["held"] / counted["all"] if counted["all"] else 1.0


def near_leaders(nodes: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Pairs (a, b), a < b, of nodes near enough for links between their balls."""
    reach = float(_angle(np.array(cosine))) + ROUNDING
    lists = cut_lineage(_lists(_pairs_in_orders(nodes, ORDERS, ORDERS, reach)))
    turn = 2
    while True:
        lists = cut_lineage(_lists(lists.unionByName(_neighbours_of_neighbours(lists, nodes, reach))))
        if _recall(lists, nodes, reach) >= RECALL:
            return lists.where("near AND a < b").select("a", "b")
        # Fresh orders bring neighbours that no list leads to yet.
        lists = cut_lineage(_lists(lists.unionByName(_pairs_in_orders(nodes, turn * ORDERS, ORDERS, reach))))
        turn += 1


def _linked(x: np.ndarray, y: np.ndarray, ids: np.ndarray, others: np.ndarray, cosine: float) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Each vector's number of links to the other side, and the smallest id that these links lead to."""
    length = np.linalg.norm(x, axis=1)[:, None] * np.linalg.norm(y, axis=1)
    links = (x @ y.T / length >= cosine) & (ids[:, None] != others)
    none = np.iinfo(np.int64).max
    left, right = ids.copy(), others.copy()
    while True:
        new_left = np.minimum(left, np.where(links, right, none).min(axis=1))
        new_right = np.minimum(right, np.where(links, new_left[:, None], none).min(axis=0))
        if (new_left == left).all() and (new_right == right).all():
            break
        left, right = new_left, new_right
    return [(ids, left, links.sum(axis=1)), (others, right, links.sum(axis=0))]


def _links_between(pairs: DataFrame, members: DataFrame, cosine: float) -> DataFrame:
    """id, to and n: links that the members of ball pairs have, and a vector that they lead to."""
    chunks = F.greatest(F.lit(1), F.ceil(F.count("*").over(Window.partitionBy("leader")) / CHUNK)).cast("int")
    dealt = members.withColumn("chunk", F.pmod(F.xxhash64("id"), chunks))
    packed = cut_lineage(dealt.groupBy("leader", "size", "chunk").agg(F.collect_list(F.struct("id", "data")).alias("rows")))
    side = lambda s: packed.select(F.col("leader").alias(s), "size", F.col("chunk").alias(f"chunk_{s}"), F.col("rows").alias(f"rows_{s}"))
    met = pairs.join(side("a"), "a").join(side("b"), ["b", "size"]).where("a != b OR chunk_a <= chunk_b")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[np.zeros(0, np.int64)] for _ in range(3)]
            for i, size in enumerate(batch.column("size").to_pylist()):
                a, b = batch.column("rows_a")[i].values, batch.column("rows_b")[i].values
                sides = _linked(_exact(a.field(1), size), _exact(b.field(1), size), a.field(0).to_numpy(), b.field(0).to_numpy(), cosine)
                same = batch.column("same")[i].as_py()
                for part in sides[: 1 if same else 2]:
                    for x, values in zip(found, part):
                        x.append(values)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in found], ["id", "to", "n"]).filter(pa.array(np.concatenate(found[2]) > 0))

    same = (F.col("a") == F.col("b")) & (F.col("chunk_a") == F.col("chunk_b"))
    return met.select("size", "rows_a", "rows_b", same.alias("same")).mapInArrow(run, "id long, to long, n long")


def embedding_groups(
    table: DataFrame, cosine: float = COSINE, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label"
) -> DataFrame:
    """The group of every vector: vec_id, n_links, component_id and kept.

    Vectors of one label are linked if their cosine is at least ``cosine``. n_links
    counts a vector's direct links, component_id is the smallest id that links lead
    to, and ``kept`` marks that vector. Vectors without a label, and those that are
    null, empty, zero or hold null or non-finite numbers, are linked with nothing;
    vectors of different lengths are not compared. Repeated rows each get their row,
    rows that share an id count as one vector, and rows without an id are left out.
    An empty table gives no rows; other columns do not matter.
    """
    made = labelled_vectors(table, _rounded, id_column, vector_column, label_column)
    vectors = cut_lineage(made.select("id", "label", "size", F.expr("substring(data, 1, size)").alias("code"), F.expr("substring(data, size + 1)").alias("data")))
    inside = cut_lineage(balls(vectors, cosine))
    sizes = cut_lineage(inside.groupBy("leader").agg(F.max("angle").alias("radius"), (F.count("*") + 1).alias("n")))
    nodes = vectors.join(inside, "id", "left_anti").join(sizes.withColumnRenamed("leader", "id"), "id", "left")
    nodes = cut_lineage(nodes.select("id", "label", "size", "code", F.coalesce("radius", F.lit(0.0)).alias("radius")))
    between = cut_lineage(near_leaders(nodes, cosine))

    # Any two members of a narrow ball are linked; other balls are compared with themselves.
    narrow = F.col("radius") * 2 < float(_angle(np.array(cosine))) - 1e-6
    wide = sizes.where(~narrow).select(F.col("leader").alias("a"), F.col("leader").alias("b"))
    everyone = inside.select("id", "leader").unionByName(sizes.select(F.col("leader").alias("id"), "leader"))
    counted = everyone.join(sizes.where(narrow), "leader").select("id", F.col("leader").alias("to"), (F.col("n") - 1).alias("n"))
    pairs = cut_lineage(between.unionByName(wide))
    involved = pairs.select(F.explode(F.array("a", "b")).alias("leader")).distinct()
    members = vectors.join(inside.select("id", "leader"), "id", "left").select("id", "size", "data", F.coalesce("leader", "id").alias("leader"))
    links = cut_lineage(counted.unionByName(_links_between(pairs, members.join(involved, "leader", "left_semi"), cosine)))

    groups = connected_components(links, src="id", dst="to").withColumnRenamed("node", "id")
    totals = links.groupBy("id").agg(F.sum("n").alias("n"))
    rows = table.select(F.col(id_column).cast("long").alias("id")).where("id IS NOT NULL")
    return (
        rows.join(totals, "id", "left")
        .join(groups, "id", "left")
        .select(F.col("id").alias("vec_id"), F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "id").alias("component_id"))
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )
