"""Nearest vectors by cosine, found by walking a graph of neighbours.

The graph grows by the rule that a neighbour of a neighbour is likely to be one too
(NN-descent). It starts from neighbours in a few random orders in which similar vectors
stand close together. In each turn every vector introduces the vectors it is linked with
to each other; pairs that are closer than what they have replace it. Turns end when few
links change.

A query starts at the nearest of some entry points and looks at the neighbours of the
nearest vectors it has seen, until all of these have been looked at. All queries take a
step together, as one join.

Vectors travel as 16-bit directions. The vectors that a query ends with are compared
anew, in double precision. Equal vectors are one node of the graph, so that a large group
of copies can't fill the neighbour lists.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.common import cut

LINKS = 30  # of a vector to its nearest ones
MEETING = 40  # vectors that one vector introduces to each other in a turn
ORDERS = 8  # random orders to start from
NEARBY = 1000  # vectors compared with each other in an order
STARTING_LINKS = 12  # taken from each order
SETTLED = 0.1  # share of changed links at which the graph is done
PATHS = 60  # links of a vector that a query may follow
ENTRIES = 1000  # vectors that a query may start from
BEAM = 128  # nearest vectors that a query keeps
STRIDE = 64  # of these, looked at in one step
SCALE = 32767


def _rows(column: pa.Array) -> np.ndarray:
    """A column of number lists of one length, a row each."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _normal(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length 1. Each is first brought near 1 by a power of two, which
    changes no digit but keeps squares of very large or small numbers in range."""
    _, exponent = np.frexp(np.abs(vectors).max(axis=1))
    vectors = np.ldexp(vectors, -exponent[:, None])
    return vectors / np.linalg.norm(vectors, axis=1)[:, None]


def _directions(column: pa.Array) -> np.ndarray:
    """A column of 16-bit directions as numbers, a row each."""
    codes = np.frombuffer(b"".join(column.to_pylist()), np.int16)
    return (codes.astype(np.float32) / SCALE).reshape(len(column), -1) if len(column) else np.zeros((0, 1), np.float32)


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``embedding`` (doubles) of the rows that have a direction: not null nor
    empty, all components finite, not all zero. Of several lengths the most frequent one
    counts, the larger of two."""
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = rows.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    sizes = rows.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return rows.where(F.size("embedding") == (sizes["size"] if sizes else 0))


def nodes_of(vectors: DataFrame, copies: int) -> DataFrame:
    """One row per different vector: ``node`` (its smallest id), ``members`` (its
    ``copies`` smallest ids), ``embedding`` and ``code``, its direction."""
    first = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    distinct = (
        vectors.distinct().withColumn("copy", first).where(F.col("copy") <= copies)
        .groupBy("embedding").agg(F.array_sort(F.collect_list("vec_id")).alias("members"))
    )

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.rint(_normal(_rows(batch.column("embedding"))) * SCALE).astype(np.int16) if len(batch) else []
            yield batch.append_column("code", pa.array([c.tobytes() for c in codes], pa.binary()))

    return distinct.select(F.col("members")[0].alias("node"), "members", "embedding").mapInArrow(
        coded, "node bigint, members array<bigint>, embedding array<double>, code binary")


LINK = "node bigint, other bigint, near float"


def _pairs(node: np.ndarray, other: np.ndarray, near: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"node": pa.array(node, pa.int64()), "other": pa.array(other, pa.int64()), "near": pa.array(near, pa.float32())})


def _first_links(nodes: DataFrame, order: int) -> DataFrame:
    """Links between vectors that are close in a random order."""

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _directions(batch.column("code"))
            signs = vectors @ np.random.default_rng(order).standard_normal((vectors.shape[1], 40)).astype(np.float32) > 0
            yield batch.append_column("place", pa.array(signs @ (1 << np.arange(40)[::-1]), pa.int64()))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), NEARBY):
                part = batch.slice(start, NEARBY)
                ids, vectors = part.column("node").to_numpy(), _directions(part.column("code"))
                near = vectors @ vectors.T
                np.fill_diagonal(near, -2)
                best = np.argsort(-near, axis=1)[:, :min(STARTING_LINKS, len(ids) - 1)]
                yield _pairs(np.repeat(ids, best.shape[1]), ids[best].ravel(), np.take_along_axis(near, best, 1).ravel())

    ordered = nodes.select("node", "code").mapInArrow(placed, "node bigint, code binary, place bigint")
    return ordered.repartitionByRange("place", "node").sortWithinPartitions("place", "node").mapInArrow(compared, LINK)


def _nearest(links: DataFrame) -> DataFrame:
    """Each vector's ``LINKS`` best links, without repeats. A link is ``fresh`` if it
    wasn't there before."""
    once = links.repartition("node").groupBy("node", "other").agg(F.max("near").alias("near"), F.min("fresh").alias("fresh"))
    best = F.row_number().over(Window.partitionBy("node").orderBy(F.desc("near"), "other"))
    return once.withColumn("place", best).where(F.col("place") <= LINKS)


def _both_ways(links: DataFrame, limit: int, first: list[Column], *columns: str) -> DataFrame:
    """Links and their reverse, at most ``limit`` of a vector, in the order ``first``."""
    back = links.select(F.col("other").alias("node"), F.col("node").alias("other"), *columns)
    every = links.select("node", "other", *columns).unionByName(back).repartition("node").groupBy("node", "other").agg(
        *[F.max(c).alias(c) for c in columns])
    return every.withColumn("turn", F.row_number().over(Window.partitionBy("node").orderBy(*first))).where(F.col("turn") <= limit)


def _introduced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of vectors that meet and are closer than the farthest link of the first."""
    for batch in batches:
        for start in range(0, len(batch), 500):
            guests = batch.column("guests").slice(start, 500)
            sizes, every = np.diff(guests.offsets.to_numpy()), guests.flatten()
            at = np.repeat(np.arange(len(sizes)), sizes), np.concatenate([np.arange(s) for s in sizes])
            vectors = _directions(every.field("code"))
            shape = len(sizes), int(sizes.max())
            table = np.zeros((*shape, vectors.shape[1]), np.float32)
            ids, bar, fresh = np.zeros(shape, np.int64), np.full(shape, 9, np.float32), np.zeros(shape, bool)
            table[at], ids[at] = vectors, every.field("other").to_numpy()
            bar[at], fresh[at] = every.field("bar").to_numpy(), every.field("fresh").to_numpy(zero_copy_only=False)
            near = table @ table.transpose(0, 2, 1)
            good = (near > bar[:, :, None]) & (fresh[:, :, None] | fresh[:, None, :]) & (bar < 9)[:, None, :]
            good &= ids[:, :, None] != ids[:, None, :]
            host, one, two = np.nonzero(good)
            yield _pairs(ids[host, one], ids[host, two], near[host, one, two])


def neighbour_graph(nodes: DataFrame) -> DataFrame:
    """``node``, ``other``, ``near``: links of every node to its nearest ones. ``nodes``
    has ``node`` and ``code``."""
    links = _first_links(nodes, 0)
    for order in range(1, ORDERS):
        links = links.unionByName(_first_links(nodes, order))
    links = cut(_nearest(links.withColumn("fresh", F.lit(True))))
    turn = 0
    while True:
        counted = links.agg(F.count(F.lit(1)).alias("n"), F.count_if("fresh").alias("fresh")).first()
        if counted["fresh"] <= SETTLED * counted["n"]:
            return links
        turn += 1
        # A full list's last link is the one to beat.
        bars = links.where(F.col("place") == LINKS).select("node", F.col("near").alias("bar"))
        guests = nodes.select("node", "code").join(bars, "node", "left").select(
            F.col("node").alias("other"), "code", F.coalesce("bar", F.lit(-2.0)).cast("float").alias("bar"))
        chance = F.xxhash64("node", "other", F.lit(turn))
        meeting = _both_ways(links, MEETING, [F.desc("fresh"), chance], "fresh").join(guests, "other")
        met = meeting.groupBy("node").agg(F.collect_list(F.struct("other", "code", "bar", "fresh")).alias("guests"), F.max("fresh").alias("any"))
        found = met.where("any").select("guests").mapInArrow(_introduced, LINK)
        old = links.select("node", "other", "near", F.lit(False).alias("fresh"))
        links = cut(_nearest(old.unionByName(found.withColumn("fresh", F.lit(True)))))


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        near = np.einsum("ij,ij->i", _directions(batch.column("wanted")), _directions(batch.column("code")))
        yield pa.record_batch({"query": batch.column("query"), "node": batch.column("node"), "near": pa.array(near, pa.float32())})


def greedy_search(queries: DataFrame, nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``queries`` (``query``, ``wanted``: a direction) to the ``BEAM`` nearest nodes that a
    walk along the links finds: ``query``, ``node``, ``near``."""
    paths = cut(_both_ways(links, PATHS, [F.desc("near"), F.col("other")], "near").select("node", "other"))
    entries = nodes.select("node", "code").orderBy(F.xxhash64("node"), "node").limit(ENTRIES).toArrow()
    entry_ids, entry_vectors = entries.column("node").to_numpy(), _directions(entries.column("code").combine_chunks())

    def started(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            near = _directions(batch.column("wanted")) @ entry_vectors.T
            best = np.argsort(-near, axis=1)[:, :16]
            ids = np.repeat(batch.column("query").to_numpy(), best.shape[1])
            yield pa.record_batch({"query": ids, "node": entry_ids[best].ravel(), "near": np.take_along_axis(near, best, 1).ravel()})

    found = "query bigint, node bigint, near float"
    by_near = Window.partitionBy("query").orderBy(F.desc("near"), "node")
    seen = cut(queries.mapInArrow(started, found).withColumn("looked_at", F.lit(False)))
    while True:
        # Among those not looked at yet, the nearest go first.
        turn = F.row_number().over(Window.partitionBy("query", "looked_at").orderBy(F.desc("near"), "node"))
        seen = seen.withColumn("next", ~F.col("looked_at") & (turn <= STRIDE))
        ahead = seen.where("next").select("query", "node")
        if ahead.isEmpty():
            return seen.select("query", "node", "near")
        new = ahead.join(paths, "node").select("query", F.col("other").alias("node")).distinct()
        new = new.join(seen.select("query", "node"), ["query", "node"], "left_anti")
        new = new.join(nodes.select("node", "code"), "node").join(queries, "query").select("query", "node", "wanted", "code")
        kept = seen.select("query", "node", "near", (F.col("looked_at") | F.col("next")).alias("looked_at"))
        both = kept.unionByName(new.mapInArrow(_compared, found).withColumn("looked_at", F.lit(False)))
        seen = cut(both.withColumn("place", F.row_number().over(by_near)).where(F.col("place") <= BEAM).drop("place"))


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """``vectors`` (``vec_id``, ``embedding``) to the ``k`` nearest others of each row where
    ``is_query`` holds: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, their
    cosine. Equal ones are ranked by id.

    Rows without a direction (see ``usable``) or an id are neither asked nor found, and
    repeated rows count once. The result is approximate: a true neighbour may be missing,
    but every score is exact."""
    rows = cut(usable(vectors))
    nodes = cut(nodes_of(rows, k + 1))
    asked = rows.where(is_query).select("vec_id", "embedding").distinct()
    # A query is known by its own id; its direction is that of the node it belongs to.
    queries = cut(asked.join(nodes.select("embedding", "code"), "embedding").select(
        F.col("vec_id").alias("query"), F.col("code").alias("wanted"), F.col("embedding").alias("its_embedding")))
    found = greedy_search(queries.select("query", "wanted"), nodes, neighbour_graph(nodes))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                score = np.einsum("ij,ij->i", _normal(_rows(batch.column("its_embedding"))), _normal(_rows(batch.column("embedding"))))
                yield pa.record_batch({"query_id": batch.column("query"), "members": batch.column("members"), "score": score})

    pairs = found.join(nodes.select("node", "members", "embedding"), "node").join(queries.drop("wanted"), "query")
    exact = pairs.select("query", "members", "its_embedding", "embedding").mapInArrow(scored, "query_id bigint, members array<bigint>, score double")
    each = exact.select("query_id", F.explode("members").alias("vec_id"), "score").where("vec_id <> query_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return each.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
