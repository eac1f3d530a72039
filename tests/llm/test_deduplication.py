"""Exact, near and line deduplication against brute-force versions on small tables."""

import hashlib
import random
import re

import numpy as np
import pandas as pd
import pytest
import xxhash
from pyspark.sql import functions as F

from eventlens.llm import simhash_dedup
from eventlens.llm.components import connected_components
from eventlens.llm.edit_distance import within_edits
from eventlens.llm.exact_dedup import exact_duplicates
from eventlens.llm.line_dedup import repeated_lines, without_repeated_lines
from eventlens.llm.simhash_dedup import close_links, fingerprint, near_duplicates

SCHEMA = "doc_id bigint, text string, digest int, removed string"
WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omikron pi rho".split()


def odd_rows():
    """Made-up rows: nulls, empty and long texts, copies, repeated rows."""
    r = random.Random(5)
    base = [" ".join(r.choices(WORDS, k=r.randint(1, 60))) for _ in range(30)]
    texts = [None, "", " ", "\n\n", "one", "One", "a\tb  c", "a b c", "ß ü 🎈 漢字", " ".join(r.choices(WORDS, k=30_000))]
    texts += base + base[:10] + [t.replace(" ", "\t ") for t in base[:5]] + [t + " omega" for t in base[5:15]]
    rows = [(i, t, 1, "x") for i, t in enumerate(texts)]
    return rows + rows[12:14]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(odd_rows(), SCHEMA)


@pytest.mark.parametrize("digest", [lambda t: F.sha2(t, 256), lambda t: F.substring(F.sha2(t, 256), 1, 1)])
def test_exact_duplicates_match_brute_force_even_if_digests_collide(docs, digest):
    rows = docs.collect()
    normal = lambda t: re.sub("[\x20\x09-\x0d]+", " ", t or "")
    groups = {}
    for row in rows:
        groups.setdefault(normal(row["text"]), []).append(row["doc_id"])
    expected = sorted((r["doc_id"], min(groups[normal(r["text"])]), len(groups[normal(r["text"])])) for r in rows)
    found = exact_duplicates(docs, digest).collect()
    assert sorted((r["doc_id"], r["keep_id"], r["group_size"]) for r in found) == expected
    assert all(r["kept"] == (r["doc_id"] == r["keep_id"]) for r in found)


def test_exact_digest_is_of_the_normal_text(docs):
    found = {r["doc_id"]: r["digest"] for r in exact_duplicates(docs).collect()}
    assert found[6] == hashlib.sha256(b"a b c").hexdigest()
    assert found[0] == hashlib.sha256(b"").hexdigest()


def test_fingerprint_is_the_majority_of_shingle_hashes():
    def plain(text, n=4):
        words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    for _, text, _, _ in odd_rows()[:40]:
        assert fingerprint(text, 4) % (1 << 64) == plain(text)


def test_fingerprint_of_a_text_read_in_blocks(monkeypatch):
    text = " ".join(random.Random(1).choices(WORDS, k=5000))
    whole = fingerprint(text, 4)
    monkeypatch.setattr(simhash_dedup, "TEXT_BLOCK", 100)
    assert fingerprint(text, 4) == whole


def _brute_components(values, reach):
    parent = {v: v for v in values}

    def root(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for a in values:
        for b in values:
            if a < b and reach(a, b):
                parent[max(root(a), root(b))] = min(root(a), root(b))
    return {v: root(v) for v in values}


def test_links_reach_everything_within_four_bits(spark):
    r = random.Random(3)
    prints = {r.getrandbits(64) for _ in range(60)}
    for p in list(prints):
        for _ in range(4):
            for bit in r.sample(range(64), r.randint(1, 5)):
                p ^= 1 << bit
            prints.add(p)
    signed = [int(np.uint64(p).view(np.int64)) for p in prints]
    near = lambda a, b: ((a ^ b) % (1 << 64)).bit_count() <= 4
    expected = {v: r for v, r in _brute_components(signed, near).items() if v != r}
    links = close_links(spark.createDataFrame([(p,) for p in signed], "print bigint"))
    assert all(near(a, b) for a, b in links.collect())
    assert {r["node"]: r["root"] for r in connected_components(links).collect()} == expected


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(simhash_dedup, "GROUP", 8)
    tables = [pd.DataFrame({"key": [1] * 5 + [2] * 15, "print": range(20)}), pd.DataFrame({"key": [2] * 3 + [3], "print": range(20, 24)})]
    out = pd.concat(simhash_dedup._compared(iter(tables), 4))
    passed = out[out["key"].notna()]
    assert sorted(passed["a"]) == list(range(5, 23)) and set(passed["key"]) == {2}
    assert len(out[out["key"].isna()]) == 4


def test_near_duplicates_of_odd_rows(docs):
    found = near_duplicates(docs).collect()
    assert len(found) == docs.count()
    component = {r["doc_id"]: r["component_id"] for r in found}
    assert [component[i] for i in range(4)] == [0, 0, 0, 0]
    assert component[4] == component[5] == 4 and component[40] == component[10]


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 40)] + [(5, 5), (8, 7)]
    found = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {**{i: 100 for i in range(101, 161)}, **{i: 7 for i in range(8, 40)}}
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


@pytest.mark.parametrize("limit", [1, 2, 3])
def test_edit_distance_matches_the_full_distance(spark, limit):
    r = random.Random(limit)
    pairs = []
    for _ in range(600):
        a = "".join(r.choices("abcé", k=r.randint(0, 12)))
        b = list(a)
        for _ in range(r.randint(0, 4)):
            at = r.randint(0, len(b))
            b[at : at + r.randint(0, 1)] = r.choice(["", "a", "b"])
        pairs.append(sorted([a, "".join(b)], key=len, reverse=True))
    items = lambda c: F.filter(F.split(c, ""), lambda x: x != "")
    rows = spark.createDataFrame(pairs, "a string, b string").select(
        "a", "b", within_edits(items("a"), items("b"), limit).alias("close"), F.levenshtein("a", "b").alias("edits")
    )
    for row in rows.collect():
        assert row["close"] == (row["edits"] <= limit), row


def differ_in_one(a, b):
    """Whether one item must be replaced, added or taken out to turn a list into the other."""
    a, b = sorted((a, b), key=len)
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) <= 1 and a[same + (len(a) == len(b)) :] == b[same + 1 :]


def removed_by_a_plain_loop(rows, short_line_documents=10):
    words = lambda l: list(l) if len(l) > 15 * len(l.split(" ")) else l.split(" ")
    order = lambda i: -1 if i is None else i
    seen = sorted((order(i), n, l.strip(" \t\r\f\x0b").lower()) for i, t in rows for n, l in enumerate((t or "").split("\n")))
    first, holders, gone = {}, {}, {}
    for i, n, line in seen:
        first.setdefault(line, (i, n))
        holders.setdefault(line, set()).add(i)
    long_ones = [(line, words(line)) for line in first if len(line) >= 20 and len(words(line)) >= 8]
    near = {a for a, x in long_ones for b, y in long_ones if first[b] < first[a] and differ_in_one(x, y)}
    for i, n, line in seen:
        repeats = (i, n) != first[line] and line and (len(line) >= 20 or len(holders[line]) >= short_line_documents)
        if repeats or line in near:
            gone.setdefault(i, []).append(n)
    return gone


def test_repeated_lines_match_a_plain_loop(spark):
    r = random.Random(11)
    known = [" ".join(r.choices("ab cd ef gh ij of".split(), k=r.randint(5, 14))) for _ in range(60)]
    known += ["".join(r.choices("漢字仮名交文章", k=24)) for _ in range(3)] + ["ok", "So.", "b c", "of it", ""]

    def changed(line):
        items, glue = (line.split(" "), " ") if " " in line else (list(line), "")
        at = r.randint(0, len(items))
        for _ in range(r.choice([0, 0, 1, 1, 2])):
            items[at : at + r.randint(0, 1)] = r.choice([[], ["x"], ["of"]])
        return r.choice(["", " "]) + r.choice([str, str.upper])(glue.join(items)) + r.choice(["", "\r"])

    rows = [(i, "\n".join(changed(r.choice(known)) for _ in range(r.randint(1, 9)))) for i in range(120)]
    rows += [(200, None), (201, ""), (None, known[0]), (202, " ".join(r.choices(WORDS, k=20_000)))]
    rows.append((203, rows[-1][1] + " omega"))
    found = {-1 if r["doc_id"] is None else r["doc_id"]: r["removed"] for r in repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert found == removed_by_a_plain_loop(rows)


def test_lines_with_a_common_half_are_not_compared_with_each_other(spark):
    """40,000 different lines begin alike, as those of a template do; a tenth has a copy
    with another word."""
    half = " ".join(WORDS[:10])
    tail = F.concat_ws(" ", *[F.substring(F.sha1((F.col("id") * 10 + i).cast("string")), 1, 7) for i in range(10)])
    lines = spark.range(40_000).select(F.col("id").alias("doc_id"), F.concat_ws(" ", F.lit(half), tail).alias("text"))
    changed = lines.where("doc_id % 10 = 0").select(F.col("doc_id") + 100_000, F.regexp_replace("text", " theta ", " other "))
    found = repeated_lines(lines.union(changed))
    assert found.agg(F.count("*"), F.min("doc_id")).first()[:] == (4000, 100_000)


def test_cleaned_rows_keep_their_columns(docs):
    cleaned = without_repeated_lines(docs)
    assert cleaned.columns == ["doc_id", "text", "digest", "removed", "removed_"]
    rows = cleaned.collect()
    assert len(rows) == docs.count()
    by_id = {r["doc_id"]: r["text"] for r in rows}
    assert by_id[0] is None and by_id[3] == "\n\n" and by_id[4] == "one"


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert exact_duplicates(none).count() == near_duplicates(none).count() == without_repeated_lines(none).count() == 0
