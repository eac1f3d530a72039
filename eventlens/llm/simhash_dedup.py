"""Near-duplicate documents by SimHash fingerprints and Golay-code keys.

A fingerprint is the bitwise majority over the hashes of a text's word shingles.
Two texts are linked if their fingerprints differ in at most four bits.

To find the links without comparing everything, a fingerprint is cut into two
segments of 23 bits and a rest of 18. The Golay code puts a codeword within three
bits of every 23-bit word, so a segment is decoded to the codewords near it: one, or
six where the nearest is three bits away. Segments that differ in at most two bits
always share one. Four errors fall on the three parts in few ways, and each way
leaves two parts good enough for a common key:

- a part without error: it goes into the key as it is, with the codeword of another
  part (at most two errors) or half of the rest (at most one);
- an error in every part: at most two in each, so the codewords of both segments and
  a third of the rest.

Fingerprints with a common key meet and are compared in full. A key's group hands
on only links that join its components, fewer than it has members. Groups above
``GROUP`` members are compared in blocks by many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.common import cut, free_names
from eventlens.llm.components import connected_components

SEED = 42
MAX_BITS = 4
GOLAY = 0b110001110101  # generator polynomial of the perfect (23, 12) code
GROUP = 20_000
TEXT_BLOCK = 1 << 22


def _word_blocks(data: bytes) -> Iterator[list[bytes]]:
    """Words of a text, in blocks cut at white space."""
    at = 0
    while at < len(data):
        end = at + TEXT_BLOCK
        while end < len(data) and not data[end : end + 1].isspace():
            end += 1
        yield data[at:end].split()
        at = end


def fingerprint(text: str | None, shingle: int) -> int:
    """64 bits as a signed number; 0 without words. Repeated shingles count each time,
    a text of fewer words is one shingle. A-Z are lower-cased; words end at ASCII
    white space."""
    ones, total, words = np.zeros(64, dtype=np.int64), 0, []
    for block in _word_blocks((text or "").encode("utf-8", "surrogatepass").lower()):
        words += block
        if len(words) >= shingle:
            ones, total = _add(ones, words, shingle), total + len(words) - shingle + 1
            words = words[len(words) - shingle + 1 :]
    if not total:
        if not words:
            return 0
        ones, total = _add(ones, words, len(words)), 1
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.int64)[0])


def _add(ones: np.ndarray, words: list[bytes], shingle: int) -> np.ndarray:
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    spans = zip(starts[: len(words) - shingle + 1].tolist(), ends[shingle - 1 :].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], dtype="<u8")
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones = ones + np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return ones


def _remainder(words: np.ndarray) -> np.ndarray:
    """Of 23-bit polynomials divided by the generator."""
    words = words.copy()
    for bit in range(22, 10, -1):
        words ^= np.where(words >> bit & 1, GOLAY << (bit - 11), 0)
    return words


@lru_cache(maxsize=1)
def _nearby() -> np.ndarray:
    """Remainder x 6: what to flip to get from a word to each codeword that a word
    at most one bit away decodes to; -1 where there are fewer."""
    flips = [sum(1 << b for b in bits) for n in range(4) for bits in combinations(range(23), n)]
    nearest = dict(zip(_remainder(np.array(flips)).tolist(), flips))
    single = _remainder(1 << np.arange(23)).tolist()
    table = np.full((2048, 6), -1, dtype=np.int64)
    for remainder, flip in nearest.items():
        near = {flip} | {nearest[remainder ^ r] ^ (1 << b) for b, r in enumerate(single)}
        table[remainder, : len(near)] = sorted(near)
    return table


def codeword_indexes(segments: np.ndarray) -> np.ndarray:
    """Segments x 6: the 12 information bits of the nearby codewords, or -1."""
    flips = _nearby()[_remainder(segments)]
    return np.where(flips >= 0, (segments[:, None] ^ flips) >> 11, -1)


def keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join keys of fingerprints, and the place in ``prints`` of each."""
    bits = prints.view(np.uint64)
    a, b, c = ((bits >> np.uint64(s) & np.uint64((1 << n) - 1)).astype(np.int64) for s, n in ((0, 23), (23, 23), (46, 18)))
    near_a, near_b = codeword_indexes(a), codeword_indexes(b)
    found, owners = [], []

    def add(kind: int, content: np.ndarray, good: np.ndarray | None = None):
        content = content.reshape(len(prints), -1)
        good = np.ones_like(content, dtype=bool) if good is None else good.reshape(len(prints), -1)
        found.append((content | kind << 40)[good])
        owners.append(np.broadcast_to(np.arange(len(prints))[:, None], content.shape)[good])

    add(0, a[:, None] << 12 | near_b, near_b >= 0)
    add(1, b[:, None] << 12 | near_a, near_a >= 0)
    add(2, c[:, None] << 12 | near_a, near_a >= 0)
    add(3, c[:, None] << 12 | near_b, near_b >= 0)
    for half in (0, 1):
        rest = c >> 9 * half & 511
        add(4 + half, a << 9 | rest)
        add(6 + half, b << 9 | rest)
    both = near_a[:, :, None] << 12 | near_b[:, None, :]
    good = (near_a >= 0)[:, :, None] & (near_b >= 0)[:, None, :]
    for third in (0, 1, 2):
        add(8 + third, (c >> 6 * third & 63)[:, None, None] << 24 | both, good)
    return np.concatenate(found), np.concatenate(owners)


def _close(x: np.ndarray, y: np.ndarray, max_bits: int) -> np.ndarray:
    return np.bitwise_count((x ^ y).view(np.uint64)) <= max_bits


def joining_links(members: np.ndarray, max_bits: int) -> tuple[list[int], list[int]]:
    """Links that join the components of one group: each member that is reached is
    linked to one that reaches it."""
    ones, others = [], []
    rest = members
    while len(rest):
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            one = reached.pop()
            near = _close(rest, one, max_bits)
            if near.any():
                found = rest[near]
                ones += [int(one)] * len(found)
                others += found.tolist()
                reached += list(found)
                rest = rest[~near]
    return ones, others


def _compared(tables: Iterator[pd.DataFrame], max_bits: int) -> Iterator[pd.DataFrame]:
    """Rows sorted by key to links (``a``, ``b``). Members of a group above ``GROUP``
    are passed on with their ``key`` instead, and compared later."""
    left_key, left = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    passed = None

    def links(key: np.ndarray, value: np.ndarray):
        edges = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1], [True]]))
        length = np.diff(edges)
        pairs = edges[:-1][length == 2]
        near = _close(value[pairs], value[pairs + 1], max_bits)
        a, b = [value[pairs][near]], [value[pairs + 1][near]]
        for start, n in zip(edges[:-1][length > 2].tolist(), length[length > 2].tolist()):
            ones, others = joining_links(value[start : start + n], max_bits)
            a.append(np.array(ones, dtype=np.int64)), b.append(np.array(others, dtype=np.int64))
        out = pd.DataFrame({"a": np.concatenate(a), "b": np.concatenate(b)}).drop_duplicates()
        return out.assign(key=pd.array([None] * len(out), dtype="Int64"))

    for table in tables:
        key = np.concatenate([left_key, table["key"].to_numpy()])
        value = np.concatenate([left, table["print"].to_numpy()])
        if not len(key):
            continue
        last = int(np.searchsorted(key, key[-1]))
        if last:
            if key[0] == passed:
                skip = int(np.searchsorted(key, passed, side="right"))
                yield pd.DataFrame({"a": value[:skip], "b": value[:skip], "key": pd.array(key[:skip], dtype="Int64")})
            else:
                skip = 0
            if last > skip:
                yield links(key[skip:last], value[skip:last])
            passed = None
        left_key, left = key[last:], value[last:]
        if len(left) > GROUP or left_key[0] == passed:
            passed = left_key[0]
            yield pd.DataFrame({"a": left, "b": left, "key": pd.array(left_key, dtype="Int64")})
            left_key, left = left_key[:0], left[:0]
    if len(left):
        yield links(left_key, left)


def close_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``prints`` (``print``, each once) to links (``a``, ``b``) that connect exactly
    the fingerprints which steps of at most ``max_bits`` (4 at most) bits connect."""
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"keys are complete up to {MAX_BITS} bits, not {max_bits}")

    def keyed(tables: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for table in tables:
            values = table["print"].to_numpy(dtype=np.int64)
            for at in range(0, len(values), 5000):
                key, owner = keys(values[at : at + 5000])
                yield pd.DataFrame({"key": key, "print": values[at : at + 5000][owner]})

    met = prints.mapInPandas(keyed, "key bigint, print bigint").repartition("key").sortWithinPartitions("key")
    found = cut(met.mapInPandas(lambda t: _compared(t, max_bits), "a bigint, b bigint, key bigint"))
    links = found.where("key is null").select("a", "b")
    large = found.where("key is not null").select("key", F.col("a").alias("print"))
    blocks = large.groupBy("key").agg(F.ceil(F.count(F.lit(1)) * 2 / GROUP).cast("int").alias("blocks"))
    if not blocks.limit(1).count():
        return links
    mine = F.pmod(F.xxhash64("print"), F.col("blocks")).cast("int")
    spread = (
        large.join(blocks, "key")
        .withColumn("mine", mine)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("key", "print", F.least("mine", "other").alias("i"), F.greatest("mine", "other").alias("j"))
    )

    def block_links(pair: pd.DataFrame) -> pd.DataFrame:
        ones, others = joining_links(pair["print"].to_numpy(), max_bits)
        return pd.DataFrame({"a": ones, "b": others}, dtype="int64")

    return links.unionAll(spread.groupBy("key", "i", "j").applyInPandas(block_links, "a bigint, b bigint"))


def _printed(docs: DataFrame, shingle: int, *others: Column) -> DataFrame:
    """``doc_id``, the fingerprint ``print`` and ``others`` of every row."""

    @F.pandas_udf("bigint")
    def printed(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t if isinstance(t, str) else None, shingle) for t in texts], dtype="int64")

    return cut(docs.select("doc_id", printed("text").alias("print"), *others))


def _rooted(own: DataFrame, max_bits: int) -> DataFrame:
    """``own`` (one row per ``print``) with ``root``, which names the component."""
    roots = connected_components(close_links(own.select("print"), max_bits))
    return own.join(roots, own["print"] == roots["node"], "left").select(*[own[c] for c in own.columns], F.coalesce("root", "print").alias("root"))


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``fingerprint``
    (16 hexadecimal digits) and ``component_id``, the smallest id that links reach,
    its own included. Null and empty texts have fingerprint 0 and are linked like any
    other. Repeated rows give repeated rows; null ids never name a component that has
    an id. Whole texts are read; other columns are ignored."""
    rows = _printed(docs, shingle)
    rooted = _rooted(cut(rows.groupBy("print").agg(F.min("doc_id").alias("first_id"))), max_bits)
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    components = rooted.join(named, "root").select("print", "component_id")
    return rows.join(components, "print").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id"
    )


def one_of_each_component(docs: DataFrame, shingle: int = 4, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` (``doc_id``, ``text`` and others) with one row left of each component of
    ``near_duplicates``: the one with the smallest id, or one without an id if none has
    any. The ids needn't be unique: different texts that share one, or have none, are
    told apart by their text."""
    its_id, its_key = free_names(docs, "its_id", "its_key")
    rows = _printed(docs, shingle, F.xxhash64("text").alias("text_key"))
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")
    rooted = _rooted(cut(rows.groupBy("print").agg(F.min(row).alias("first"))), max_bits)
    firsts = rooted.groupBy("root").agg(F.min("first").alias("first")).select(
        F.col("first.doc_id").alias(its_id), F.col("first.text_key").alias(its_key)
    )
    same = docs["doc_id"].eqNullSafe(F.col(its_id)) & (F.xxhash64(docs["text"]) == F.col(its_key))
    return docs.join(firsts, same, "left_semi").dropDuplicates(["doc_id", "text"])
