"""Near-duplicate documents by a MinHash LSH forest.

A document is the set of its word shingles. Documents with equal sets form one
class, and only one document of each class goes on. Its MinHash signature is
put into several sorted orders, each beginning with other hashes. Documents
that stand next to each other in an order, as long as they share a prefix, are
candidates; where many documents share a prefix, neighbours share a longer one,
so the depth adapts to each region and no region is ever compared pair by pair.

Candidates are confirmed on their full shingle sets, and the links' connected
components are the groups. Candidates from a few orders go first. They connect
most of each group, so among the others only those between groups are left.

Where more documents share a prefix than are taken as neighbours, links can be
missing. If such a crowd still holds several groups, an exact search finds all
links between them: similar sets share one of their rarest shingles, and the
smaller of two sets needs only its rarest ninth for that. Documents that are
similar to one hub stand together in it, as a ball: most balls are too far apart for
links, so the members of a large group never meet every other document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from checkin_analytics.llm.batches import ascii_lower, distinct_words, return_freed_memory, text_bytes, text_slices
from checkin_analytics.operators.components import connected_components
from checkin_analytics.runtime import cut_lineage

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80

HASHES = 72
DEPTH = 3  # hashes that neighbours share at least
ORDERS = HASHES // DEPTH  # each order begins with hashes of its own
KEY_HASHES = 8  # hashes that decide an order, before the document id
NEIGHBOURS = 8  # candidates taken after each document in an order
LOOK = 32  # places searched for them, as documents of other sizes are passed over
FIRST_ORDERS = 4
BLOCK_BYTES = 1 << 19  # shingles of a ball's members compared at once
TURNS = 3  # hubs for the members of a component in a crowd

_MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _word_hashes(words: pa.Array) -> np.ndarray:
    data, bounds = text_bytes(ascii_lower(words))
    if len(words) == 0:
        return np.zeros(0, np.uint64)
    place = np.arange(len(data)) - np.repeat(bounds[:-1], np.diff(bounds))
    powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(int(place.max(initial=0)), _MIX)]), dtype=np.uint64)
    return _mixed(np.add.reduceat((data.astype(np.uint64) + np.uint64(1)) * powers[place], bounds[:-1]))


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """Each text's distinct shingle hashes in ascending order.

    A-Z count as lower case and ASCII white space parts words. A text of fewer
    words is one shingle; one without words, or null, has none.
    """
    bounds, codes, vocabulary = distinct_words(texts)
    hashes = _word_hashes(vocabulary)[codes]
    rolled = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
    for j in range(words):
        rolled = rolled * _MIX + hashes[j : j + len(rolled)]
    rolled = _mixed(rolled)
    sets = []
    for first, last in zip(bounds[:-1], bounds[1:]):
        if last - first >= words:
            sets.append(np.unique(rolled[first : last - words + 1]))
        elif last > first:
            whole = np.uint64(last - first)
            for h in hashes[first:last]:
                whole = _mixed(np.array([whole ^ h]))[0]
            sets.append(np.array([whole]))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def _multipliers() -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(20)
    return rng.integers(0, 2**32, HASHES, np.uint32) | np.uint32(1), rng.integers(0, 2**32, HASHES, np.uint32)


def signatures(documents: DataFrame, words: int) -> DataFrame:
    """doc_id, n_shingles, a 128-bit digest of the shingle set, and the MinHash signature of every document."""
    schema = "doc_id long, n_shingles long, digest binary, signature binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        times, plus = _multipliers()
        for batch in batches:
            for part in text_slices(batch):
                sets = shingle_sets(part.column("text"), words)
                sizes = np.array([len(s) for s in sets], np.int64)
                digest = np.zeros((len(sets), 2), np.uint64)
                signature = np.zeros((len(sets), HASHES), ">u4")
                full = np.flatnonzero(sizes)
                if len(full):
                    every = np.concatenate([sets[i] for i in full])
                    first = np.cumsum(sizes[full]) - sizes[full]
                    digest[full, 0] = np.add.reduceat(every, first)
                    digest[full, 1] = np.add.reduceat(_mixed(every + _MIX), first)
                    short = (every >> np.uint64(32)).astype(np.uint32)
                    for k in range(HASHES):
                        signature[full, k] = np.minimum.reduceat(short * times[k] + plus[k], first)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(sizes), _binary(digest), _binary(signature)],
                    ["doc_id", "n_shingles", "digest", "signature"],
                )
        return_freed_memory()

    source = documents.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return source.mapInArrow(run, schema)


def _binary(rows: np.ndarray) -> pa.Array:
    """One binary value for each row of a matrix."""
    data = np.ascontiguousarray(rows).view(np.uint8).reshape(len(rows), -1)
    offsets = (np.arange(len(rows) + 1) * data.shape[1]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(data.copy())])


def _matrix(column: pa.Array, kind: str) -> np.ndarray:
    data, _ = text_bytes(column.cast(pa.large_binary()).view(pa.large_string()))
    return np.ascontiguousarray(data).view(kind).reshape(len(column), -1)


def candidates(classes: DataFrame) -> DataFrame:
    """Pairs (a, b), a < b, of classes that are neighbours in an order, with the first such order.

    Rows with a ``run`` instead of b list the members of each crowd: classes
    that share a prefix but were not all compared with each other.
    """

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows == 0:
                continue
            signature = _matrix(batch.column("signature"), ">u4")
            for order in range(ORDERS):
                columns = (order * DEPTH + np.arange(KEY_HASHES)) % HASHES
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(batch.num_rows, order, np.int32)), _binary(signature[:, columns]), batch.column("node"), batch.column("n_shingles")],
                    ["order", "key", "node", "n_shingles"],
                )

    def members(order: np.ndarray, key: np.ndarray, node: np.ndarray, crowded: np.ndarray) -> pa.RecordBatch:
        run = order[crowded].astype(np.uint64)
        for j in range(DEPTH):
            run = _mixed(run * _MIX + key[crowded, j])
        none = pa.nulls(len(run), pa.int64())
        return pa.RecordBatch.from_arrays([pa.array(node[crowded]), none, pa.array(run.view(np.int64)), pa.array(order[crowded])], names)

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = first = None
        same = lambda order, key, one: (order == one[0]) & (key[:, :DEPTH] == one[1]).all(axis=1)
        for batch in batches:
            if batch.num_rows == 0:
                continue
            now = [batch.column("order").to_numpy(), _matrix(batch.column("key"), ">u4"), batch.column("node").to_numpy(), batch.column("n_shingles").to_numpy()]
            # The last rows are seen again with the next batch; pairs found twice are merged later.
            order, key, node, size = now if held is None else [np.concatenate(x) for x in zip(held, now)]
            held = [x[-LOOK:] for x in (order, key, node, size)]
            first = first or (order[0], key[0, :DEPTH].copy())
            # The first and the last prefix may go on in other tasks.
            crowded = same(order, key, first)
            beyond = NEIGHBOURS + 1
            far = (order[beyond:] == order[:-beyond]) & (key[beyond:, :DEPTH] == key[:-beyond, :DEPTH]).all(axis=1)
            for step in range(beyond + 1):
                crowded[step : step + len(far)] |= far
            yield members(order, key, node, crowded)
            taken = np.zeros(len(node), np.int64)
            found = []
            for step in range(1, min(LOOK, len(node) - 1) + 1):
                a, b = slice(None, -step), slice(step, None)
                near = (order[a] == order[b]) & (key[a, :DEPTH] == key[b, :DEPTH]).all(axis=1)
                near &= 100 * np.minimum(size[a], size[b]) >= SIMILARITY_PERCENT * np.maximum(size[a], size[b])
                near &= (taken[a] < NEIGHBOURS) & (node[a] != node[b])
                at = np.flatnonzero(near)
                taken[at] += 1
                found.append((order[at], node[at], node[at + step]))
            if found:
                order, left, right = (np.concatenate(x) for x in zip(*found))
                none = pa.nulls(len(left), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(np.minimum(left, right)), pa.array(np.maximum(left, right)), none, pa.array(order)], names)
        if held is not None:
            order, key, node, _ = held
            yield members(order, key, node, same(order, key, (order[-1], key[-1, :DEPTH])))

    names = ["a", "b", "run", "order"]
    entries = classes.select("node", "n_shingles", "signature").mapInArrow(keys, "order int, key binary, node long, n_shingles long")
    ordered = entries.repartitionByRange("order", "key", "node").sortWithinPartitions("order", "key", "node")
    found = ordered.mapInArrow(neighbours, "a long, b long, run long, order int")
    return found.groupBy("a", "b", "run").agg(F.min("order").alias("order"))


def open_crowds(found: DataFrame, groups: DataFrame) -> DataFrame:
    """node and component of the classes in crowds that hold several groups."""
    members = found.where("run IS NOT NULL").select("run", F.col("a").alias("node")).join(groups, "node", "left")
    members = members.select("run", "node", F.coalesce("component", "node").alias("component"))
    several = members.groupBy("run").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    return members.join(several, "run", "left_semi").select("node", "component").distinct()


def balls(crowd: DataFrame, links: DataFrame, sets: DataFrame) -> DataFrame:
    """node, component, ball and away: each node of a crowd in the ball of a similar hub, and its distance from the hub.

    Hubs are the nodes with most links. What ``TURNS`` hubs of a component leave is
    a ball by itself. ``away`` is one less the similarity, which keeps the triangle inequality.
    """
    each = [links.groupBy(F.col(side).alias("node")).agg(F.count("*").alias("links")) for side in ("a", "b")]
    ends = each[0].unionByName(each[1]).groupBy("node").agg(F.sum("links").alias("links"))
    left = cut_lineage(crowd.join(ends, "node", "left").select("node", "component", F.coalesce("links", F.lit(0)).alias("links")))
    alone = lambda rows: rows.select("node", "component", F.col("node").alias("ball"), F.lit(0.0).alias("away"))
    found = None
    for _ in range(TURNS):
        hub = F.max(F.struct("links", (-F.col("node")).alias("node")))
        hubs = cut_lineage(left.groupBy("component").agg(hub.alias("hub"), F.count("*").alias("n")).where("n > 1").select("component", (-F.col("hub.node")).alias("hub")))
        near = _overlaps(left.join(hubs, "component").where("node != hub").select(F.col("node").alias("a"), F.col("hub").alias("b")), sets)
        near = near.where(_SIMILAR).select(F.col("a").alias("node"), F.col("b").alias("ball"), F.expr(_AWAY).alias("away"))
        inside = left.join(near, "node").select("node", "component", "ball", "away")
        inside = cut_lineage(inside.unionByName(alone(hubs.select(F.col("hub").alias("node"), "component"))))
        found = inside if found is None else found.unionByName(inside)
        left = cut_lineage(left.join(inside, "node", "left_anti"))
    return cut_lineage(found.unionByName(alone(left)))


def rare_shingles(members: DataFrame, sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rarest shingles of every set, as many as the smaller and as the larger of two similar sets needs.

    Each set is put in one order, rarest shingles first. Similar sets share one of
    these. ``reach`` counts the shingles from one to the end of its set, so it
    bounds what two sets share from their first common shingle on.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                values = [np.frombuffer(v.as_buffer(), np.int64) for v in part.column("shingles")]
                n = np.array([len(v) for v in values])
                row = pa.array(np.repeat(np.arange(len(n)), n))
                same = [part.column(c).take(row) for c in ("node", "component", "ball", "away")]
                yield pa.RecordBatch.from_arrays([*same, pa.array(np.repeat(n, n)), pa.array(np.concatenate(values))], ["node", "component", "ball", "away", "n", "shingle"])

    schema = "node long, component long, ball long, away double, n long, shingle long"
    each = cut_lineage(sets.join(members, "node").mapInArrow(run, schema))
    # A shingle found in one component only is never shared by two.
    common = cut_lineage(
        each.groupBy("shingle")
        .agg(F.count("*").alias("sets"), F.min("component").alias("low"), F.max("component").alias("high"))
        .where("low < high")
        .select("shingle", "sets")
    )
    rarest_last = Window.partitionBy("node").orderBy(F.desc("sets"), "shingle")
    larger = cut_lineage(
        each.join(common, "shingle")
        .withColumn("reach", F.row_number().over(rarest_last))
        .where(F.col("reach") * 100 >= F.col("n") * SIMILARITY_PERCENT)
        .drop("sets")
    )
    return larger.where(F.col("reach") * (100 + SIMILARITY_PERCENT) >= F.col("n") * (2 * SIMILARITY_PERCENT)), larger


def crowd_links(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (a, b) between components, so many that no two that are linked stay apart.

    Balls meet first, by their rare shingles, and hubs that are similar link their
    components. The distance of other hubs rules out most pairs of balls. What is
    left is compared in blocks, and only the members on the sides that face each other.
    """
    met = cut_lineage(_meeting_balls(*rare_shingles(members, sets)))
    hubs = cut_lineage(met.join(_overlaps(met, sets), ["a", "b"]))
    linked = hubs.where(_SIMILAR)
    merged = cut_lineage(connected_components(linked, src="component_a", dst="component_b"))
    of = lambda side: merged.select(F.col("node").alias(f"component_{side}"), F.col("component").alias(f"in_{side}"))
    facing = (
        hubs.withColumn("apart", F.expr(_AWAY))
        .where(f"apart <= away_a + away_b + {_FURTHEST}")
        .join(of("a"), "component_a", "left")
        .join(of("b"), "component_b", "left")
        .where("coalesce(in_a, component_a) != coalesce(in_b, component_b)")
        .groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .agg(F.min("apart").alias("apart"))
    )
    return linked.select("a", "b").unionByName(_links_of_balls(cut_lineage(facing), members, sets))


def _links_of_balls(facing: DataFrame, members: DataFrame, sets: DataFrame) -> DataFrame:
    """One link for each two blocks of facing balls that have any; more would join nothing new, as a ball is linked in itself."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for i, apart in enumerate(batch.column("apart").to_pylist()):
                left, right = (batch.column(side)[i].values for side in ("rows_a", "rows_b"))
                link = _first_link(left, right, apart)
                found += [link] if link else []
            yield pa.RecordBatch.from_arrays([pa.array([pair[side] for pair in found], pa.int64()) for side in (0, 1)], ["a", "b"])

    balls_met = facing.select(F.col("a").alias("ball")).unionByName(facing.select(F.col("b").alias("ball"))).distinct()
    own = cut_lineage(members.join(balls_met, "ball", "left_semi").select("ball", "node", "away").join(sets, "node"))
    blocks = cut_lineage(own.groupBy("ball").agg(F.ceil(F.sum(F.length("shingles")) / BLOCK_BYTES).cast("int").alias("blocks")))
    dealt = own.join(blocks, "ball").withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    packed = cut_lineage(dealt.groupBy("ball", "block").agg(F.collect_list(F.struct("node", "away", "shingles")).alias("rows")))
    side = lambda s: packed.select(F.col("ball").alias(s), F.col("rows").alias(f"rows_{s}"))
    return facing.join(side("a"), "a").join(side("b"), "b").select("apart", "rows_a", "rows_b").mapInArrow(run, "a long, b long")


def _first_link(left: pa.StructArray, right: pa.StructArray, apart: float) -> tuple[int, int] | None:
    """A similar pair of two blocks of (node, away, shingles), if there is one; ``apart`` is their hubs' distance."""
    away = [block.field(1).to_numpy() for block in (left, right)]
    # By the triangle inequality, others are too far from the other ball.
    sides = [block.take(pa.array(np.flatnonzero(own + other.max() + _FURTHEST >= apart))) for block, own, other in ((left, *away), (right, *away[::-1]))]
    if not len(sides[0]) or not len(sides[1]):
        return None
    values = [[np.frombuffer(v.as_buffer(), np.uint64) for v in side.field(2)] for side in sides]
    sizes = [np.array([len(v) for v in side]) for side in values]
    common = np.intersect1d(*(np.unique(np.concatenate(side)) for side in values))
    shared = np.zeros((len(sides[0]), len(sides[1])), np.float32)
    for at in range(0, len(common), 4096):
        part = common[at : at + 4096]
        shared += np.matmul(*(_holds(side, part).T if i else _holds(side, part) for i, side in enumerate(values)))
    together = sizes[0][:, None] + sizes[1] - shared.astype(np.int64)
    x, y = np.nonzero(100 * shared.astype(np.int64) >= SIMILARITY_PERCENT * together)
    return (sides[0].field(0)[int(x[0])].as_py(), sides[1].field(0)[int(y[0])].as_py()) if len(x) else None


def _holds(sets: list[np.ndarray], shingles: np.ndarray) -> np.ndarray:
    """Which of some ascending shingles each set holds, as a matrix of 0 and 1."""
    found = np.zeros((len(sets), len(shingles)), np.float32)
    for row, values in zip(found, sets):
        at = np.minimum(np.searchsorted(shingles, values), len(shingles) - 1)
        row[at[shingles[at] == values]] = 1
    return found


# What sizes and reaches of two sets, or the extremes of two balls, must fulfil.
_LARGE_ENOUGH = f"{SIMILARITY_PERCENT} * {{}} <= 100 * {{}}"
_SHARED_ENOUGH = " AND ".join(f"{100 + SIMILARITY_PERCENT} * reach_{side} >= {SIMILARITY_PERCENT} * ({{0}} + {{1}})" for side in "ab")


def _named(rows: DataFrame, side: str) -> DataFrame:
    return rows.select("shingle", *(F.col(c).alias(f"{c}_{side}") for c in rows.columns if c != "shingle"))


def _meeting_balls(smaller: DataFrame, larger: DataFrame) -> DataFrame:
    """Balls a and b of different components with a rare shingle in common, and how far their members are from the hubs."""

    def bounds(rows: DataFrame, side: str) -> DataFrame:
        ranges = F.min("n").alias("low"), F.max("n").alias("high"), F.max("reach").alias("reach"), F.max("away").alias("away")
        return cut_lineage(_named(rows.groupBy("shingle", "component", "ball").agg(*ranges), side))

    meeting = bounds(smaller, "a").join(bounds(larger, "b"), "shingle").where(
        f"component_a != component_b AND low_a <= high_b AND {_LARGE_ENOUGH.format('low_b', 'high_a')} AND {_SHARED_ENOUGH.format('low_a', 'low_b')}"
    )
    found = meeting.groupBy(F.col("ball_a").alias("a"), F.col("ball_b").alias("b"), "component_a", "component_b")
    return found.agg(F.max("away_a").alias("away_a"), F.max("away_b").alias("away_b"))


_FURTHEST = 1 - SIMILARITY_PERCENT / 100 + 1e-9  # distance of two similar sets at most
# Conditions on the columns of _overlaps.
_SIMILAR = f"100 * shared >= {SIMILARITY_PERCENT} * together"
_AWAY = "1 - shared / together"


def _overlaps(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """a, b, and the numbers of shingles that the two full sets share and have together."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shared, together = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, np.int64)
            for i, (x, y) in enumerate(zip(batch.column("set_a"), batch.column("set_b"))):
                left, right = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                both = np.concatenate([left, right])
                both.sort(kind="stable")  # merges the two ascending runs
                shared[i] = np.count_nonzero(both[1:] == both[:-1])
                together[i] = len(both) - shared[i]
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(shared), pa.array(together)], ["a", "b", "shared", "together"])

    of = lambda side: sets.select(F.col("node").alias(side), F.col("shingles").alias(f"set_{side}"))
    return pairs.select("a", "b").join(of("b"), "b").join(of("a"), "a").mapInArrow(run, "a long, b long, shared long, together long")


def confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    return _overlaps(pairs, sets).where(_SIMILAR).select("a", "b")


def _shingles(documents: DataFrame, nodes: DataFrame, words: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                sets = [s.tobytes() for s in shingle_sets(part.column("text"), words)]
                yield pa.RecordBatch.from_arrays([part.column("node"), pa.array(sets, pa.binary())], ["node", "shingles"])

    source = documents.select(F.col("doc_id").cast("long").alias("node"), "text")
    return source.join(nodes, "node", "left_semi").mapInArrow(run, "node long, shingles binary")


def near_duplicates(documents: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """The group of every document: doc_id, n_shingles, component_id and kept.

    Two documents are linked if their sets of ``words``-word shingles have a
    Jaccard similarity of at least 0.8; component_id is the smallest doc_id
    that links lead to, and ``kept`` marks that document. Documents without
    words, null texts among them, are linked with nothing. Repeated rows each
    get their row, rows that share a doc_id count as one document, and rows
    without a doc_id are left out. An empty table gives no rows; other columns
    do not matter.
    """
    signed = cut_lineage(signatures(documents, words))
    classes = cut_lineage(
        signed.where("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min(F.struct("doc_id", "n_shingles", "signature")).alias("one"))
        .select("digest", F.col("one.doc_id").alias("node"), "one.n_shingles", "one.signature")
    )
    found = cut_lineage(candidates(classes))
    pairs = found.where("run IS NULL")
    involved = found.select(F.explode(F.array("a", "b")).alias("node")).where("node IS NOT NULL").distinct()
    sets = cut_lineage(_shingles(documents, cut_lineage(involved), words))
    links = cut_lineage(confirmed(pairs.where(F.col("order") < FIRST_ORDERS), sets))
    groups = cut_lineage(connected_components(links, src="a", dst="b"))
    of = lambda side: groups.select(F.col("node").alias(side), F.col("component").alias(f"in_{side}"))
    between = (
        pairs.where(F.col("order") >= FIRST_ORDERS)
        .join(of("a"), "a", "left")
        .join(of("b"), "b", "left")
        .where(F.coalesce("in_a", "a") != F.coalesce("in_b", "b"))
    )
    more = cut_lineage(confirmed(between, sets))
    if not more.isEmpty():
        links = links.unionByName(more)
        groups = cut_lineage(connected_components(links, src="a", dst="b"))
    crowd = cut_lineage(open_crowds(found, groups))
    if not crowd.isEmpty():
        missing = cut_lineage(crowd_links(balls(crowd, links, sets), sets))
        if not missing.isEmpty():
            groups = connected_components(links.unionByName(missing), src="a", dst="b")
    named = classes.select("digest", "node").join(groups, "node", "left")
    named = cut_lineage(named.select("digest", F.coalesce("component", "node").alias("component")))
    return (
        signed.join(named, "digest", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )


def drop_near_duplicates(documents: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """The documents, with all their columns, less all but one of each group of near-duplicates.

    Of rows that are equal in all columns, one stays.
    """
    found = near_duplicates(documents, words).groupBy("doc_id").agg(F.bool_and("kept").alias("kept"), F.count("*").alias("rows"))
    found = cut_lineage(found.where("NOT kept OR rows > 1"))
    left = documents.join(found.where("NOT kept"), "doc_id", "left_anti").select(*documents.columns)
    repeated = found.where("kept AND rows > 1").select("doc_id")
    if repeated.isEmpty():
        return left
    once = left.join(repeated, "doc_id", "left_semi").distinct()
    return left.join(repeated, "doc_id", "left_anti").unionByName(once)
