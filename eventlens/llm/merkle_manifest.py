"""A hash tree over a corpus, with a proof for every row.

The leaves of a source stand in the order of their ids. Their places are found without
sorting the rows: each source keeps its ids as a bitmap of 64-bit words, of which only
those with a bit are stored. A running count of bits over the words (the directory) and
the bits below an id in its own word give the id's rank. Tasks build their parts of a
bitmap alone, and ``bit_or`` merges them.

From then on every node has a number. ``FAN_OUT`` neighbours meet by number, go into the
slots of an array by what is left of theirs, and become one node of the next level. The
trees of the sources grow together, level by level; their roots are the leaves of the
last tree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.common import broadcast_up_to, cut
from eventlens.operators.scans import plan_chunks, running_sum_per_key

FAN_OUT = 16
RECORD = ("doc_id", "source", "lang", "n_chars", "text")
MAX_BROADCAST_WORDS = 1_000_000  # of a few numbers and a source's name each


def record_digest(values: Sequence[Column]) -> Column:
    """SHA-256 of a row in lower-case hex. Every value is written with its length in
    bytes, and null as ``-``, so that no two different rows are written alike."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[
        F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts
    ]), 256)


def _joined_digest(digests: Column) -> Column:
    return F.sha2(F.array_join(digests, ""), 256)


def _numbered(names: DataFrame, name: str, number: str) -> DataFrame:
    """Distinct names with their place in ascending order from 0, null first. Names are
    dealt out by range, so that no task holds them all."""
    placed = cut(names.repartitionByRange(name).withColumn("part", F.spark_partition_id()))
    before = placed.groupBy("part").count().select(
        "part", F.coalesce(F.sum("count").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    inside = F.row_number().over(Window.partitionBy("part").orderBy(name)) - 1
    return placed.withColumn("inside", inside).join(F.broadcast(before), "part").select(
        name, (F.col("before") + F.col("inside")).cast("bigint").alias(number))


def _id_words(ids: DataFrame) -> DataFrame:
    """``source``, ``doc_id`` to one row per source and word of its bitmap: ``bits``,
    ``held`` (rows with an id in the word), ``before`` (rows of the source with a
    smaller word), the source's number ``tree`` and its number of rows ``size``."""
    words = cut(ids.groupBy("source", F.shiftright("doc_id", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(doc_id & 63 as int))")).alias("bits"), F.count(F.lit(1)).alias("held")))
    directory = running_sum_per_key(words, ["source"], ["word"], F.col("held"), plan_chunks(words, "word"), "through")
    sizes = words.groupBy("source").agg(F.sum("held").alias("size"))
    trees = _numbered(sizes.select("source"), "source", "tree").join(
        sizes.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).drop("s")
    return directory.join(trees.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).select(
        "source", "word", "bits", "held", (F.col("through") - F.col("held")).alias("before"), "tree", "size")


def _leaves(rows: DataFrame) -> DataFrame:
    """``doc_id``, ``source``, ``leaf``, ``kept`` with each row's ``tree``, its place
    ``at`` and the tree's ``size``."""
    words = cut(_id_words(rows.select("source", "doc_id")))
    words = broadcast_up_to(words.withColumnsRenamed({"source": "s", "word": "w"}), MAX_BROADCAST_WORDS)
    found = cut(rows.join(
        words, F.col("source").eqNullSafe(F.col("s")) & F.shiftright("doc_id", 6).eqNullSafe(F.col("w"))).drop("s"))
    below = F.bit_count(F.expr("bits & ~shiftleft(-1L, cast(doc_id & 63 as int))"))
    alone = F.coalesce(F.bit_count("bits") == F.col("held"), F.lit(False))
    # A bit can't tell rows apart that share an id; those of such a word are counted.
    in_turn = F.row_number().over(Window.partitionBy("tree", "w").orderBy("doc_id", "leaf")) - 1
    place = lambda df, inside: df.select("doc_id", "leaf", "kept", "tree", "size", (F.col("before") + inside).alias("at"))
    return place(found.where(alone), below).unionByName(place(found.where(~alone), in_turn))


def _runs(nodes: DataFrame, node: Column) -> DataFrame:
    """Neighbours of a tree gathered in the slots of one array each. A tree's last node
    stays as it is."""
    runs = nodes.groupBy("tree", F.shiftright("at", 4).alias("run")).agg(
        F.max("size").alias("size"), F.map_from_entries(F.collect_list(F.struct((F.col("at") % FAN_OUT).cast("int"), node))).alias("slots"))
    return runs.select("tree", "run", "size", F.transform(
        F.sequence(F.lit(0), F.size("slots") - 1), lambda i: F.element_at("slots", i)).alias("nodes"))


def _next(runs: DataFrame, digests: Column) -> DataFrame:
    return runs.select(
        "tree", F.col("run").alias("at"), F.ceil(F.col("size") / FAN_OUT).alias("size"),
        F.when(F.col("size") > 1, _joined_digest(digests)).otherwise(digests[0]).alias("digest"))


def _grown(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The levels above ``nodes``, lowest first, and the last node of each tree."""
    levels = []
    while (nodes.agg(F.max("size")).first()[0] or 0) > 1:
        levels.append(cut(_runs(nodes, F.col("digest"))))
        nodes = _next(levels[-1], F.col("nodes"))
    return levels, nodes


STEP = "array<struct<slot:int,nodes:array<string>>>"


def _path_down(levels: list[DataFrame], paths: DataFrame) -> DataFrame:
    """``paths`` of the trees' last nodes (``tree``, ``at``, ``path``) to those of their
    lowest ones. A path has a step per level: the run's nodes and the own slot."""
    for runs in reversed(levels):
        above = runs.join(paths.withColumnRenamed("at", "run"), ["tree", "run"])
        step = F.when(F.col("size") > 1, F.array(F.struct(F.col("slot"), F.col("nodes")))).otherwise(F.array().cast(STEP))
        paths = above.select("tree", "run", "size", "nodes", "path", F.posexplode("nodes").alias("slot", "node")).select(
            "tree", (F.col("run") * FAN_OUT + F.col("slot")).alias("at"), F.concat(step, "path").alias("path"))
    return paths


def folded(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` leads to, given the other nodes on its path."""
    replaced = lambda digest, step: F.transform(step["nodes"], lambda node, i: F.when(i == step["slot"], digest).otherwise(node))
    return F.aggregate(path, leaf, lambda digest, step: _joined_digest(replaced(digest, step)))


def siblings(path: Column) -> Column:
    """The other nodes on a path, level by level, from left to right."""
    return F.flatten(F.transform(path, lambda step: F.filter(step["nodes"], lambda _, i: i != step["slot"])))


def merkle_manifest(docs: DataFrame, record: Sequence[str] = RECORD, keep: Sequence[str] = ()) -> DataFrame:
    """Every row of ``docs`` with its place in the hash tree: ``doc_id``, the columns in
    ``keep``, ``leaf`` (digest of the columns in ``record``), ``subroot`` (of its source),
    ``root`` and ``path``, from which ``folded`` finds the root again.

    Null counts as a source of its own, before all others. Rows that share an id, or have
    none, are ordered by their digests; those without an id come first. A source with one
    row has its leaf as subroot, and a corpus with one source that subroot as root. An
    empty table has no tree and gives no row."""
    rows = docs.select(
        "doc_id", "source", record_digest([docs[c] for c in record]).alias("leaf"), F.struct(F.lit(1).alias("_"), *keep).alias("kept"))
    lowest = cut(_runs(_leaves(rows), F.struct("doc_id", "leaf", "kept")))
    levels, subroots = _grown(_next(lowest, F.col("nodes.leaf")))
    subroots = cut(subroots)
    one_tree = subroots.select(F.lit(0).alias("tree"), F.col("tree").alias("at"), F.lit(subroots.count()).alias("size"), "digest")
    top_levels, root = _grown(one_tree)
    start = root.select("tree", "at", F.array().cast(STEP).alias("path"), F.col("digest").alias("root"))
    tops = _path_down(top_levels, start.drop("root")).select(F.col("at").alias("tree"), F.lit(0).cast("bigint").alias("at"), "path")
    paths = _path_down(levels, tops).withColumnRenamed("at", "run")
    own = F.when(F.col("size") > 1, F.array(F.struct(F.col("slot"), F.col("nodes.leaf").alias("nodes")))).otherwise(F.array().cast(STEP))
    return (
        lowest.join(paths, ["tree", "run"])
        .join(subroots.select("tree", F.col("digest").alias("subroot")), "tree")
        .crossJoin(F.broadcast(start.select("root")))
        .select("*", F.posexplode("nodes").alias("slot", "node"))
        .select("node.doc_id", *[F.col(f"node.kept.{c}") for c in keep], "node.leaf", "subroot", "root", F.concat(own, "path").alias("path"))
    )
