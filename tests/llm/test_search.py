"""The hash tree and both searches against brute-force versions on small tables."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventlens.llm import lexical_search, neighbour_graph
from eventlens.llm.lexical_search import ranked_search
from eventlens.llm.merkle_manifest import folded, merkle_manifest, siblings
from eventlens.llm.neighbour_graph import nearest_vectors

DOCUMENT = "doc_id bigint, source string, lang string, n_chars bigint, text string, path int"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def root_of(digests):
    while len(digests) > 1:
        digests = [sha("".join(digests[i : i + 16])) for i in range(0, len(digests), 16)]
    return digests[0]


def test_manifest_matches_a_plain_tree(spark):
    r = random.Random(2)
    rows = [(i, r.choice(["b"] * 9 + ["é", "a", None]), None, i, r.choice(["x", "ß", None, ""]), 1) for i in r.sample(range(-500, 5000), 600)]
    rows += [(9000, "alone", "en", 1, "y", 1), (9001, "twice", "en", 1, "b", 1), (9001, "twice", "en", 1, "a", 1), (None, "b", None, None, None, 1), (None, "b", None, None, "n", 1)]
    write = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaves = {}
    for row in rows:
        leaves.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, sha("".join(map(write, row[:5])))))
    subroots = {source: root_of([leaf for *_, leaf in sorted(of)]) for source, of in leaves.items()}
    root = root_of([subroots[s] for s in sorted(subroots, key=lambda s: (s is not None, (s or "").encode()))])
    found = merkle_manifest(spark.createDataFrame(rows, DOCUMENT), keep=["source"])
    checked = found.withColumn("again", folded(F.col("leaf"), F.col("path"))).withColumn("forged", folded(F.lit("0" * 64), F.col("path")))
    got = checked.withColumn("others", F.size(siblings(F.col("path")))).collect()
    assert len(got) == len(rows)
    for row in got:
        assert row["subroot"] == subroots[row["source"]] and row["root"] == root == row["again"] != row["forged"]
    assert {row["others"] for row in got if row["source"] == "alone"} == {len(subroots) - 1}


def test_manifest_of_one_row_and_of_none(spark):
    one = spark.createDataFrame([(1, None, None, None, None, 1)], DOCUMENT)
    row = merkle_manifest(one).first()
    assert row["leaf"] == row["subroot"] == row["root"] == sha("1:1----") and row["path"] == []
    assert merkle_manifest(one.limit(0)).count() == 0


def plain_ranking(docs, items, top=10):
    terms = lambda t: [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", t or "")]
    texts = [(i, Counter(terms(t))) for i, t in docs if terms(t)]
    holders = Counter(w for _, t in texts for w in t)
    n, words = len(texts), sum(sum(t.values()) for _, t in texts)
    found = set()
    for item, text in items:
        scores = []
        for doc, t in texts:
            m = 25 + 75 * sum(t.values()) * n // words
            score = sum(c * math.floor(1000 * math.log((2 * n + 2) / (2 * holders[w] + 1))) * (10**9 * t[w] // (1000 * t[w] + 8 * m)) for w, c in Counter(terms(text)).items() if t[w])
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        found |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:top], 1)}
    return found


@pytest.mark.parametrize("characters", [10**6, 300])
def test_ranking_is_that_of_scoring_every_document(spark, characters):
    r = random.Random(4)
    words = [f"w{i}" for i in range(80)] + ["Größe", "漢字", "ÀB"]
    text = lambda n: " ".join(r.choices(words, weights=[1 / (i + 1) for i in range(len(words))], k=n))
    docs = [(i, text(r.randint(1, 60))) for i in range(700)] + [(800 + i, "w5 W7, w9") for i in range(40)]
    docs += [(900, None), (901, ""), (902, "--"), (903, text(40_000)), (None, "w5 w7"), (904, "x\x00w3_w4")]
    items = [(i, text(12)) for i in range(25)] + [(30, "W5 w7 w7"), (31, None), (32, ""), (33, "unknown"), (34, text(3000)), (30, "W5 w7 w7")]
    found = ranked_search(spark.createDataFrame(docs, "doc_id bigint, text string"), spark.createDataFrame(items, "item_id bigint, text string"), characters=characters)
    assert Counter(map(tuple, found.collect())) == Counter(plain_ranking(docs, items))


def test_blocks_are_skipped_without_losing_a_document():
    r = np.random.default_rng(1)
    queries = lexical_search.Queries([np.array([0, 1]), np.array([2])], np.array([[3.0, 0], [1, 0], [0, 2]]), 1, 1)
    impact = (r.random((4000, 3)) * (r.random((4000, 3)) < 0.3) * 1000).astype(np.float32).round()
    ids, best, scored = np.arange(4000), lexical_search._Best(2, 10), 0
    for start in range(0, 4000, 500):
        scored += lexical_search.search_slice(impact[start : start + 500], ids[start : start + 500], queries, best)
    scores = impact.astype(float) @ queries.weights
    for query in (0, 1):
        assert best.found[query][1].tolist() == np.lexsort((ids, -scores[:, query]))[:10].tolist()
    assert scored < 0.8 * (scores > 0).sum()


def test_no_documents_or_items(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "a")], "item_id bigint, text string")
    assert ranked_search(docs.limit(0), items).count() == ranked_search(docs, items.limit(0)).count() == 0


def test_nearest_vectors_are_found(spark, monkeypatch):
    monkeypatch.setattr(neighbour_graph, "NEARBY", 60)  # so that the links must be found by introduction
    r = np.random.default_rng(3)
    vectors = r.standard_normal((900, 12))
    vectors[300:600] = vectors[300]  # a third of all rows are copies
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    odd = [(1000, None, 1), (1050, [0.0] * 12, 1), (1100, [float("nan")] * 12, 1), (1150, [1.0, None] * 6, 1), (1200, [1.0], 1), (None, [1.0] * 12, 1), (1250, [], 1)]
    table = spark.createDataFrame(rows + odd + rows[:3], "vec_id bigint, embedding array<double>, rank int")
    found = {}
    for row in nearest_vectors(table, F.col("vec_id") % 50 == 0).collect():
        found.setdefault(row["query_id"], {})[row["rank"]] = row["vec_id"], row["score"]
    assert set(found) == set(range(0, 900, 50))
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    hits = 0
    for query, ranked in found.items():
        near = unit @ unit[query]
        near[query] = -2
        copies = 300 <= query < 600
        expected = [i for i in range(300, 306) if i != query][:5] if copies else np.lexsort((np.arange(900), -near.round(12)))[:5].tolist()
        assert sorted(ranked) == [1, 2, 3, 4, 5] and all(score == pytest.approx(near[i]) for i, score in ranked.values())
        hits += len({i for i, _ in ranked.values()} & set(expected))
    assert hits >= 0.95 * 5 * len(found)


def test_few_vectors_or_none(spark):
    table = spark.createDataFrame([(0, [1e-200, 0.0]), (50, [1e200, 1e200]), (3, [0.0, 1.0])], "vec_id bigint, embedding array<double>")
    found = nearest_vectors(table, F.col("vec_id") % 50 == 0).collect()
    assert {(r["query_id"], r["rank"]): r["vec_id"] for r in found} == {(0, 1): 50, (0, 2): 3, (50, 1): 0, (50, 2): 3}
    assert nearest_vectors(table.limit(1), F.col("vec_id") == 0).count() == nearest_vectors(table.limit(0), F.lit(True)).count() == 0
