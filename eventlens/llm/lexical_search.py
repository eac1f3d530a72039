"""The best documents for each of a set of texts, by the words they share.

Documents are ordered so that similar ones stand together: by the signs of their term
vectors against a few random directions. A task reads a range of that order, slice by
slice. In a slice, the posting list of every term is cut into blocks of neighbours, and a
block's summary holds the largest weight that any of its documents gives each term. What a
query could score at best in a block follows from the summary. Blocks that can't reach the
query's ten best so far are skipped; documents of the others get their exact score. So the
result is that of scoring every document.

Some lists needn't be looked at for a query: those whose terms couldn't lift a document
to the ten best without the help of another list, where the document stands as well.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.common import cut

TOP = 10
BLOCK = 32  # documents of a posting list with one summary
SIGNS = 24  # random directions that order the documents
CELLS = 8_000_000  # weights held at once by a task
QUERY_CHARACTERS = 200_000  # of the texts searched for in one pass over the documents
LENGTH_PART = 75  # in percent, of the length's influence on a score

# Letters, digits and every byte of other scripts are kept; A to Z become small.
_FOLDED = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def terms_of(text: str | None) -> list[bytes]:
    return [] if text is None else text.encode("utf-8", "surrogatepass").translate(_FOLDED).split()


def term_counts(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id``, ``n`` (terms in the text) and the numbers and counts of those in
    ``vocabulary``."""
    schema = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("terms", pa.list_(pa.int32())), ("counts", pa.list_(pa.int32()))])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, terms, counts = [], [], []
            for text in batch.column(1):
                words = terms_of(text.as_py())
                found = Counter(filter(vocabulary.__contains__, words))
                lengths.append(len(words))
                terms.append([vocabulary[w] for w in found])
                counts.append(list(found.values()))
            yield pa.record_batch([batch.column(0), *(pa.array(v, f.type) for v, f in zip((lengths, terms, counts), list(schema)[1:]))], schema=schema)

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(count, "doc_id bigint, n bigint, terms array<int>, counts array<int>")


@dataclass(frozen=True)
class Queries:
    """Query texts as weighted terms, and what scores depend on beside a document."""

    terms: list[np.ndarray]  # per query, numbers of its terms
    weights: np.ndarray  # terms by queries
    documents: int
    words: int

    def impacts(self, n: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """What one occurrence in a query adds per unit of the term's weight."""
        m = 100 - LENGTH_PART + LENGTH_PART * n * self.documents // max(self.words, 1)
        return 1_000_000_000 * counts // (1000 * counts + 8 * m)


def _weighted(texts: list[Counter], vocabulary: dict[bytes, int], holders: dict[int, int], documents: int, words: int) -> Queries:
    rarity = [math.floor(1000 * math.log((2 * documents + 2) / (2 * holders.get(t, 0) + 1))) for t in range(len(vocabulary))]
    # Sums of doubles are exact up to 2^53; larger ones are added up as integers.
    largest = max((sum(rarity[vocabulary[t]] * c for t, c in text.items()) for text in texts), default=0)
    weights = np.zeros((len(vocabulary), len(texts)), np.float64 if largest * 1_000_000 < 2**53 else np.int64)
    for i, text in enumerate(texts):
        for term, count in text.items():
            weights[vocabulary[term], i] = rarity[vocabulary[term]] * count
    return Queries([np.flatnonzero(w) for w in weights.T], weights, documents, words)


class _Best:
    """The ``top`` best documents of each query so far."""

    def __init__(self, queries: int, top: int):
        self.top, self.found = top, [(np.empty(0, np.int64), np.empty(0, np.int64))] * queries

    def bar(self, query: int) -> int:
        """The score that a document must reach to be among them."""
        scores, _ = self.found[query]
        return max(int(scores[-1]), 1) if len(scores) == self.top else 1

    def add(self, query: int, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.bar(query)
        scores, ids = (np.concatenate(both) for both in zip(self.found[query], (scores[good].astype(np.int64), ids[good])))
        order = np.lexsort((ids, -scores))[:self.top]
        self.found[query] = scores[order], ids[order]


def search_slice(impact: np.ndarray, ids: np.ndarray, queries: Queries, best: _Best, block: int = BLOCK) -> int:
    """Add the best of some documents, similar ones next to each other. ``impact`` has a
    row for each and a column for each term. Returns how many scores were computed."""
    weights, highest = queries.weights, impact.max(axis=0)
    lists: dict[int, list[int]] = {}
    for query, terms in enumerate(queries.terms):
        at_best = highest[terms] * weights[terms, query]
        order = np.argsort(at_best)
        # Lists whose terms together stay below the bar are left to the others.
        for term in terms[order[np.cumsum(at_best[order]) >= best.bar(query)]]:
            lists.setdefault(int(term), []).append(query)
    wanted = np.zeros((len(ids), len(queries.terms)), bool)
    for term, asking in lists.items():
        rows = np.flatnonzero(impact[:, term])
        if not len(rows):
            continue
        starts = np.arange(0, len(rows), block)
        columns = np.unique(np.concatenate([queries.terms[q] for q in asking]))
        summary = np.maximum.reduceat(impact[np.ix_(rows, columns)], starts)
        bounds = summary.astype(weights.dtype) @ weights[np.ix_(columns, asking)]
        hopeful = bounds >= np.array([best.bar(q) for q in asking])
        wanted[np.ix_(rows, asking)] |= np.repeat(hopeful, np.diff(np.append(starts, len(rows))), axis=0)
    for query in np.flatnonzero(wanted.any(axis=0)):
        rows, terms = np.flatnonzero(wanted[:, query]), queries.terms[query]
        best.add(query, impact[np.ix_(rows, terms)].astype(weights.dtype) @ weights[terms, query], ids[rows])
    return int(wanted.sum())


def _flat(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Row, term and count of every entry of a batch of ``term_counts``."""
    terms, counts = batch.column("terms"), batch.column("counts")
    sizes = np.diff(terms.offsets.to_numpy())
    return np.repeat(np.arange(len(sizes)), sizes), terms.flatten().to_numpy(), counts.flatten().to_numpy().astype(np.int64)


def _by_similarity(vectors: DataFrame, rarity: np.ndarray) -> DataFrame:
    """``vectors`` with ``place``, near for similar documents, dealt out and sorted by it."""
    directions = np.random.default_rng(7).standard_normal((len(rarity), SIGNS)).astype(np.float32) * rarity[:, None]

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, term, _ = _flat(batch)
            sums = np.zeros((len(batch), SIGNS), np.float32)
            if len(row):
                starts = np.flatnonzero(np.diff(row, prepend=-1))
                sums[row[starts]] = np.add.reduceat(directions[term], starts)
            place = (sums > 0) @ (1 << np.arange(SIGNS)[::-1])
            yield batch.append_column("place", pa.array(place, pa.int64()))

    found = vectors.mapInArrow(placed, "doc_id bigint, n bigint, terms array<int>, counts array<int>, place bigint")
    # The id splits large groups of copies, which all have one place.
    return found.repartitionByRange("place", "doc_id").sortWithinPartitions("place", "doc_id")


def _searched(ordered: DataFrame, queries: Queries, top: int) -> DataFrame:
    """The ``top`` best documents of every partition for each query."""
    width = max(len(queries.weights), 1)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = _Best(len(queries.terms), top)
        for batch in batches:
            for start in range(0, len(batch), rows := max(CELLS // width, BLOCK)):
                part = batch.slice(start, rows)
                row, term, count = _flat(part)
                impact = np.zeros((len(part), width), np.float32)  # exact: all are below 2^20
                impact[row, term] = queries.impacts(part.column("n").to_numpy()[row], count)
                search_slice(impact, part.column("doc_id").to_numpy(), queries, best)
        for query, (scores, ids) in enumerate(best.found):
            yield pa.record_batch({"query": pa.array([query] * len(ids), pa.int32()), "doc_id": ids, "score": scores})

    return ordered.mapInArrow(search, "query int, doc_id bigint, score bigint")


def _ranked_block(docs: DataFrame, texts: list[str | None], top: int) -> DataFrame:
    counted = [Counter(terms_of(t)) for t in texts]
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*counted)))}
    vectors = cut(term_counts(docs, vocabulary))
    total = vectors.where("n > 0").agg(F.count(F.lit(1)).alias("documents"), F.coalesce(F.sum("n"), F.lit(0)).alias("words")).first()
    # One row per term of the queries.
    holders = {r["term"]: r["count"] for r in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect()}
    queries = _weighted(counted, vocabulary, holders, total["documents"], total["words"])
    rarity = np.array([math.log((total["documents"] + 1) / (holders.get(t, 0) + 1)) for t in range(len(vocabulary))], np.float32)
    found = _searched(_by_similarity(vectors.where("doc_id is not null"), rarity), queries, top)
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")))
    return ranked.where(F.col("rank") <= top)


def ranked_search(docs: DataFrame, items: DataFrame, top: int = TOP, characters: int = QUERY_CHARACTERS) -> DataFrame:
    """``docs`` (``doc_id``, an integer, and ``text``) and ``items`` (``item_id``, ``text``)
    to each item's ``top`` best documents: ``item_id``, ``rank`` from 1, ``doc_id``,
    ``score``. Equal scores are ranked by id, and only scores above 0 count.

    Items are searched for in blocks of about ``characters``, each in one pass over the
    documents; only a block and its terms are ever sent around. Items that repeat a row
    give one result, and those that share an id but not their text are ranked apart. Null
    and empty texts have no terms and find nothing. Documents without an id count in the
    statistics but can't be named in a result; a repeated row is ranked each time."""
    items = cut(items.select("item_id", "text").where("text is not null").distinct())
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / characters))
    results = []
    for number in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == number).collect()
        names = items.sparkSession.createDataFrame([(i, r["item_id"]) for i, r in enumerate(block)], f"query int, item_id {items.schema['item_id'].dataType.simpleString()}")
        results.append(_ranked_block(docs, [r["text"] for r in block], top).join(F.broadcast(names), "query"))
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    return found.select("item_id", "rank", "doc_id", "score")
