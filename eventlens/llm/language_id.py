"""Language identification by cross-parsing.

For each language a suffix automaton is built over labelled text. A document is
cut greedily into phrases, each the longest piece that occurs in that text; a
foreign text breaks into more and shorter phrases. ``phrases * log2(size of the
labelled text)`` estimates the bits that the language needs for the document, and
the language needing the fewest wins.

Documents are parsed in pieces of ``PIECE`` symbols, all pieces of a batch side by
side, so the work per symbol is one table lookup per language. Whole texts are
read; memory depends on neither the length of a text nor the size of the corpus.
"""

from __future__ import annotations

from collections import Counter
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.common import excerpt

UNKNOWN = "und"
PIECE = 256
SYMBOLS = 64  # no letter, other letters, padding, and the most frequent letters
BREAK, OTHER, PADDING = 0, 1, SYMBOLS - 1
BLOCK = 4_000_000  # characters parsed at once
Sample = tuple[tuple[str, str], ...]


def labelled_sample(docs: DataFrame, passages: int = 32, length: int = 500) -> Sample:
    """``(language, text)`` pairs from ``docs`` (``doc_id``, ``text``, ``lang``): for
    each language, ``passages`` passages of at most ``length`` characters, from the
    documents that come first by hash. Null languages and texts are left out."""
    order = F.xxhash64("doc_id")
    first = Window.partitionBy("lang").orderBy("order", "doc_id")
    rows = (
        docs.where("lang is not null and text is not null")
        .select("lang", "doc_id", order.alias("order"), excerpt(F.col("text"), F.col("doc_id"), length).alias("passage"))
        .withColumn("place", F.row_number().over(first))
        .where(F.col("place") <= passages)
        .orderBy("lang", "place")
        .collect()
    )
    texts: dict[str, list[str]] = {}
    for r in rows:
        texts.setdefault(r["lang"], []).append(r["passage"])
    return tuple((lang, "\n".join(t)) for lang, t in texts.items())


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Per code point: its lower-case letter, or 0."""
    points = range(0x110000)
    return np.array([ord(c.lower()[0]) if (c := chr(p)).isalpha() else 0 for p in points], dtype=np.uint32)


def _codes(text: str) -> np.ndarray:
    return _letters()[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")]


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts the pieces of ``symbols``."""
    step, link, length = [{}], [-1], [0]
    last = 0
    for s in symbols:
        new = len(step)
        step.append({}), link.append(0), length.append(length[last] + 1)
        p = last
        while p != -1 and s not in step[p]:
            step[p][s] = new
            p = link[p]
        if p != -1:
            q = step[p][s]
            if length[q] > length[p] + 1:
                copy = len(step)
                step.append(dict(step[q])), link.append(link[q]), length.append(length[p] + 1)
                while p != -1 and step[p].get(s) == q:
                    step[p][s] = copy
                    p = link[p]
                link[q] = copy
                q = copy
            link[new] = q
        last = new
    return step


class CrossParser:
    """Counts the phrases that each language of ``sample`` needs for a text."""

    def __init__(self, sample: Sample):
        self.languages = [lang for lang, _ in sample]
        texts = [_codes(text) for _, text in sample]
        common = Counter(int(c) for t in texts for c in t if c).most_common(SYMBOLS - 3)
        self.symbol = np.where(_letters() > 0, OTHER, BREAK).astype(np.uint8)
        letter_symbol = {letter: i + 2 for i, (letter, _) in enumerate(sorted(common))}
        for letter, s in letter_symbol.items():
            self.symbol[_letters() == letter] = s
        self.tables, self.bits = [], []
        for _, text in sample:
            symbols = self._joined([text])[0]
            step = suffix_automaton(symbols.tolist())
            # Where no transition leads on, a phrase ends (the sign) and the next begins.
            restart = [-step[0].get(s, 0) - 1 for s in range(SYMBOLS)]
            table = np.tile(np.array(restart, dtype=np.int32), (len(step), 1))
            for state, nexts in enumerate(step):
                for s, to in nexts.items():
                    table[state, s] = to
            table[:, PADDING] = 0
            self.tables.append(table.ravel())
            self.bits.append(np.log2(len(symbols) + 2))

    def _joined(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Symbols of all texts, runs without letters as one, and how many are whose."""
        points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), dtype="<u4")
        symbols = self.symbol[points]
        whose = np.repeat(np.arange(len(texts), dtype=np.int32), [len(t) for t in texts])
        keep = symbols != BREAK
        keep[1:] |= symbols[:-1] != BREAK
        return symbols[keep], np.bincount(whose[keep], minlength=len(texts))

    def phrases(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Bits per text and language, and the symbols per text. Texts of one block."""
        symbols, sizes = self._joined(texts)
        pieces = -(-sizes // PIECE)
        first = np.concatenate([[0], np.cumsum(pieces)[:-1]]) * PIECE
        begin = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        laid = np.full(int(pieces.sum()) * PIECE, PADDING, dtype=np.uint8)
        laid[np.arange(len(symbols)) + np.repeat(first - begin, sizes)] = symbols
        columns = np.ascontiguousarray(laid.reshape(-1, PIECE).T)
        owner = np.repeat(np.arange(len(texts)), pieces)
        bits = np.zeros((len(texts), len(self.tables)))
        for k, table in enumerate(self.tables):
            state = np.zeros(columns.shape[1], dtype=np.int32)
            count = np.zeros(columns.shape[1], dtype=np.int32)
            for column in columns:
                state = table.take(state * SYMBOLS + column)
                ended = state < 0
                count += ended
                state = np.where(ended, -1 - state, state)
            bits[:, k] = np.bincount(owner, weights=count + 1, minlength=len(texts)) * self.bits[k]
        return bits, sizes

    def predict(self, texts: list[str | None]) -> pd.DataFrame:
        bits = np.zeros((len(texts), len(self.tables)))
        has_letter = np.zeros(len(texts), dtype=bool)
        block, owners, room = [], [], BLOCK

        def flush():
            nonlocal block, owners, room
            if block:
                found, _ = self.phrases(block)
                np.add.at(bits, owners, found)
            block, owners, room = [], [], BLOCK

        for i, text in enumerate(texts):
            for at in range(0, len(text or ""), BLOCK):
                part = text[at : at + BLOCK]
                if not has_letter[i]:
                    has_letter[i] = _has_letter(part)
                if len(part) > room:
                    flush()
                block.append(part), owners.append(i)
                room -= len(part)
        flush()
        if not self.languages:
            return pd.DataFrame({"lang_pred": [UNKNOWN] * len(texts), "score": 0.0})
        order = np.argsort(bits, axis=1, kind="stable")
        best = np.take_along_axis(bits, order[:, :1], 1)[:, 0]
        second = np.take_along_axis(bits, order[:, 1:2], 1)[:, 0] if len(self.languages) > 1 else np.full(len(texts), np.inf)
        score = np.where(has_letter, 1 - best / np.maximum(second, 1e-9), 0.0)
        named = np.array(self.languages, dtype=object)[order[:, 0]] if len(texts) else []
        return pd.DataFrame({"lang_pred": np.where(has_letter, named, UNKNOWN), "score": np.clip(score, 0.0, 1.0)})


def _has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


@lru_cache(maxsize=2)
def cross_parser(sample: Sample) -> CrossParser:
    """Built once in each Python worker."""
    return CrossParser(sample)


def predict_languages(docs: DataFrame, sample: Sample) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) to ``doc_id``, ``lang_pred``, ``score``: how many
    fewer bits the best language needs than the next, as a share (0 to 1; 1 with one
    language). Null texts and texts without a letter are ``und`` with score 0, and so
    is everything if ``sample`` is empty. One row per row; other columns are ignored.
    """

    @F.pandas_udf("lang_pred string, score double")
    def parsed(texts: pd.Series) -> pd.DataFrame:
        return cross_parser(sample).predict([t if isinstance(t, str) else None for t in texts])

    return docs.select("doc_id", parsed("text").alias("found")).select("doc_id", "found.*")
