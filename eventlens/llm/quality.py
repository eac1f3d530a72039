"""Document quality from a convolutional network over bytes.

The network looks at chunks of ``WIDTH`` bytes that start every ``STRIDE`` bytes,
so neighbours overlap and every byte of a text is covered. A filter has a learned
weight for each byte value at each place of the chunk. The largest response of
each filter over the whole document, squashed, goes into one logistic unit.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.common import excerpt, free_names

WIDTH, STRIDE, FILTERS = 8, 4, 16
BLOCK = 1 << 20  # bytes convolved at once, a multiple of STRIDE
SPARE = WIDTH - STRIDE


def _padded(data: bytes) -> bytes:
    return data + b"\0" * (WIDTH + -len(data) % STRIDE)


@dataclass
class ByteNetwork:
    filters: np.ndarray  # WIDTH x 256 x FILTERS
    out: np.ndarray  # FILTERS
    bias: float

    def responses(self, data: np.ndarray) -> np.ndarray:
        """Chunks x filters. The last chunk starts WIDTH bytes before the end."""
        n = (len(data) - WIDTH) // STRIDE + 1
        total = self.filters[0].take(data[: n * STRIDE : STRIDE], axis=0)
        for j in range(1, WIDTH):
            total += self.filters[j].take(data[j : j + n * STRIDE : STRIDE][:n], axis=0)
        return total

    def pooled(self, texts: list[bytes]) -> np.ndarray:
        """Texts x filters: the largest responses, in blocks of bounded size."""
        best = np.full((len(texts), FILTERS), -np.inf, dtype=np.float32)
        parts: list[bytes] = []
        owners: list[int] = []
        size = 0

        def flush():
            nonlocal parts, owners, size
            if parts:
                ends = np.cumsum([len(p) for p in parts]) // STRIDE
                starts = np.concatenate([[0], ends[:-1]])
                found = self.responses(np.frombuffer(b"".join(parts) + b"\0" * WIDTH, dtype=np.uint8))
                # The chunk that would reach into the next part is left out.
                edges = np.stack([starts, ends - 1], axis=1).ravel()
                np.maximum.at(best, owners, np.maximum.reduceat(found, edges, axis=0)[::2])
            parts, owners, size = [], [], 0

        for i, text in enumerate(texts):
            for at in range(0, max(len(text), 1), BLOCK):
                part = _padded(text[at : at + BLOCK + SPARE])
                if size + len(part) > 2 * BLOCK:
                    flush()
                parts.append(part), owners.append(i)
                size += len(part)
        flush()
        return best

    def predict(self, texts: list[bytes]) -> np.ndarray:
        if not texts:
            return np.zeros(0)
        z = np.tanh(self.pooled(texts).astype(np.float64)) @ self.out + self.bias
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def train(texts: list[bytes], labels: list[int], epochs: int = 12, batch: int = 32, rate: float = 0.02, seed: int = 7) -> ByteNetwork:
    """Fit by Adagrad on the log loss, both labels weighing the same. The gradient of
    a maximum reaches the chunk that gave it. With fewer than two labels the network
    is constant: the share of label 1, or one half without any example."""
    rng = np.random.default_rng(seed)
    y = np.asarray(labels, dtype=np.float64)
    net = ByteNetwork(
        rng.normal(0, 0.05, (WIDTH, 256, FILTERS)).astype(np.float32), rng.normal(0, 0.3, FILTERS), 0.0
    )
    if len(set(labels)) < 2:
        share = float(np.clip(y.mean(), 1e-6, 1 - 1e-6)) if len(y) else 0.5
        return ByteNetwork(net.filters, np.zeros(FILTERS), float(np.log(share / (1 - share))))
    weight = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean()))
    seen_filters, seen_out, seen_bias = np.full_like(net.filters, 1e-4), np.full(FILTERS, 1e-4), 1e-4
    data = [np.frombuffer(_padded(t), dtype=np.uint8) for t in texts]
    places = np.arange(WIDTH)
    for _ in range(epochs):
        order = rng.permutation(len(data))
        for at in range(0, len(order), batch):
            chosen = order[at : at + batch]
            top = np.empty((len(chosen), FILTERS))
            where = np.empty((len(chosen), FILTERS), dtype=np.int64)
            for k, i in enumerate(chosen):
                r = net.responses(data[i])
                where[k] = r.argmax(axis=0)
                top[k] = r[where[k], np.arange(FILTERS)]
            hidden = np.tanh(top)
            p = 1 / (1 + np.exp(-np.clip(hidden @ net.out + net.bias, -30, 30)))
            slip = (p - y[chosen]) * weight[chosen] / len(chosen)
            to_top = slip[:, None] * net.out * (1 - hidden**2)
            g_out, g_bias = hidden.T @ slip + 1e-4 * net.out, slip.sum()
            g = np.zeros_like(net.filters)
            for k, i in enumerate(chosen):
                chunk = data[i][where[k][:, None] * STRIDE + places]  # FILTERS x WIDTH
                np.add.at(g, (places[None, :], chunk, np.arange(FILTERS)[:, None]), to_top[k][:, None])
            touched = g != 0
            seen_filters += g**2
            net.filters[touched] -= (rate * 5 * g / np.sqrt(seen_filters))[touched]
            seen_out += g_out**2
            seen_bias += g_bias**2
            net.out -= rate * 5 * g_out / np.sqrt(seen_out)
            net.bias -= rate * 5 * g_bias / np.sqrt(seen_bias)
    return net


def train_on(docs: DataFrame, labels: DataFrame, per_label: int = 600, length: int = 6000) -> ByteNetwork:
    """Train on ``labels`` (``doc_id``, ``quality`` 0 or 1) of ``docs`` (``doc_id``,
    ``text``): of each label the ``per_label`` documents that come first by hash, of
    each document a passage of at most ``length`` characters. Only those are
    gathered, whatever the size of the tables. Null and unknown labels are ignored."""
    order = F.xxhash64("doc_id")
    known = labels.where("doc_id is not null").select("doc_id", F.col("quality").cast("int").alias("quality"))
    chosen = known.where("quality = 0").orderBy(order, "doc_id").limit(per_label).unionAll(
        known.where("quality = 1").orderBy(order, "doc_id").limit(per_label)
    )
    # At most 2 * per_label rows by construction.
    found = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    passage = F.coalesce(excerpt(F.col("text"), F.col("doc_id"), length), F.lit(""))
    rows = sorted(found.select("doc_id", "quality", passage.alias("text")).limit(4 * per_label).collect())
    return train([r["text"].encode("utf-8", "replace") for r in rows], [r["quality"] for r in rows])


def quality_scores(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """``docs`` (``text``) with one more column ``score`` (a free name if taken): the
    probability of label 1, from the whole text. Null counts as empty, and the empty
    text has a score like any other. One row per row."""
    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series(network.predict([t.encode("utf-8", "replace") if isinstance(t, str) else b"" for t in texts]))

    return docs.withColumn(free_names(docs, "score")[0], scored("text"))
