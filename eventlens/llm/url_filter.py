"""URL filtering by rules and, where no rule fits, by a character-model ratio.

URLs that an allow or a block rule decides are the examples. Their characters
give two Markov models of variable order: the chance of a character after the
three before it, smoothed by the chance after two, after one and alone. A URL's
score is the mean over its characters of the log-likelihood difference, accepted
minus rejected. The threshold is calibrated on a fifth of the examples, which the
models do not see: at most ``max_false_blocks`` of the accepted ones lie below it.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.common import broadcast_up_to, cut

ORDER = 4
# Symbols that the models tell apart: letters, 0 for any digit, punctuation, ~ for
# anything else, and the marks of start and end. ORDER of them in a row are at
# most 41 ** 4 = 2.8 million, which bounds the model at any corpus size.
KEPT = string.ascii_lowercase + "0./-_?=&:%+"
OTHER, START, END = "~", "^", "$"
MAX_BROADCAST_GRAMS = 41**4


@dataclass(frozen=True)
class Rule:
    """``host/path``: fits the host and its subdomains where the path starts so."""

    pattern: str
    allow: bool

    def fits(self, host: Column, path: Column) -> Column:
        name, _, rest = self.pattern.partition("/")
        return ((host == name) | host.endswith("." + name)) & path.startswith("/" + rest)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for null or without ``://``."""
    pattern = F.lit(r"(?s)^.*?://([^/?#]*)([^?#]*)")
    part = lambda n: F.coalesce(F.get(F.regexp_extract_all(url, pattern, F.lit(n)), F.lit(0)), F.lit(""))
    return F.translate(part(1), string.ascii_uppercase, string.ascii_lowercase), part(2)


def _symbols(host: Column, path: Column) -> Column:
    plain = F.translate(F.lower(F.concat(host, path)), "123456789", "0" * 9)
    plain = F.regexp_replace(plain, f"[^{KEPT.replace('-', '')}-]", OTHER)
    return F.concat(F.lit(START * (ORDER - 1)), plain, F.lit(END))


def _grams(symbols: Column) -> Column:
    starts = F.sequence(F.lit(1), F.length(symbols) - (ORDER - 1))
    return F.transform(starts, lambda i: F.substring(symbols, i, F.lit(ORDER)))


def _gram_scores(grams: DataFrame, smoothing: float) -> DataFrame:
    """``gram``, ``gain``: log-likelihood difference of its last symbol after the
    ones before. ``grams`` has each gram once, with its count in accepted and
    rejected examples. Shorter contexts are sums over the same bounded table."""
    g, kinds = F.col("gram"), ("accepted", "rejected")
    totals = grams.agg(*[F.coalesce(F.sum(k), F.lit(0)).alias(k) for k in kinds]).first()
    table = grams
    for k in kinds:
        table = table.withColumn(f"p_{k}", F.lit(0.0))
    for order in range(1, ORDER + 1):
        tail = F.substring(g, ORDER - order + 1, order)
        counts = grams.groupBy(tail.alias("tail")).agg(*[F.sum(k).alias(f"n_{k}") for k in kinds])
        before = F.substring(g, ORDER - order + 1, order - 1) if order > 1 else None
        table = table.join(counts, tail == F.col("tail")).drop("tail")
        if before is not None:
            contexts = grams.groupBy(before.alias("before")).agg(*[F.sum(k).alias(f"c_{k}") for k in kinds])
            table = table.join(contexts, before == F.col("before")).drop("before")
        for k in kinds:
            if before is None:
                p = (F.col(f"n_{k}") + 1.0) / (totals[k] + len(KEPT) + 2)
            else:
                p = (F.col(f"n_{k}") + smoothing * F.col(f"p_{k}")) / (F.col(f"c_{k}") + smoothing)
            table = table.withColumn(f"p_{k}", p).drop(f"n_{k}", f"c_{k}")
    return table.select("gram", (F.log("p_accepted") - F.log("p_rejected")).alias("gain"))


def judge_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    max_false_blocks: float = 0.01,
    smoothing: float = 4.0,
) -> DataFrame:
    """One row per row of ``pages`` (``page_id``, ``url``): ``page_id``, ``host``,
    ``path``, ``rule`` (the longest that fits, else null), ``verdict`` (``allow`` or
    ``block``: the rule's, else the models') and ``score``.

    Null, empty and malformed URLs have an empty host and path and are judged as
    such. Without examples of both kinds every score is near 0 and the verdict of
    the models is ``allow``. Other columns are ignored.
    """
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    longest_first = sorted(rules, key=lambda r: (-len(r.pattern), r.pattern))
    found = [F.when(r.fits(F.col("host"), F.col("path")), F.struct(F.lit(r.pattern).alias("rule"), F.lit(r.allow).alias("allow"))) for r in longest_first]
    ruled = F.coalesce(*found) if found else F.lit(None).cast("struct<rule:string,allow:boolean>")
    parts = parts.withColumn("ruled", ruled)
    sites = parts.select("host", "path", F.col("ruled.allow").alias("allow")).distinct()
    for_tuning = F.crc32(F.concat("host", "path")) % 5 == 0
    sites = cut(sites.withColumn("tuning", for_tuning))
    grams = sites.select("host", "path", "allow", "tuning", F.explode(_grams(_symbols(F.col("host"), F.col("path")))).alias("gram"))
    counted = lambda allow: F.count(F.when((F.col("allow") == allow) & ~F.col("tuning"), 1))
    counts = cut(grams.groupBy("gram").agg(counted(True).alias("accepted"), counted(False).alias("rejected")))
    scores = broadcast_up_to(cut(_gram_scores(counts, smoothing)), MAX_BROADCAST_GRAMS)
    scored = cut(grams.join(scores, "gram").groupBy("host", "path", "allow", "tuning").agg(F.avg("gain").alias("score")))
    tuned = scored.where("allow and tuning").agg(F.percentile_approx("score", max_false_blocks, 10_000)).first()[0]
    threshold = min(tuned, 0.0) if tuned is not None else 0.0
    learned = F.when(F.col("score") < threshold, "block").otherwise("allow")
    by_rule = F.when(F.col("ruled.allow"), "allow").when(~F.col("ruled.allow"), "block")
    return parts.join(scored.select("host", "path", "score"), ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("ruled.rule").alias("rule"), F.coalesce(by_rule, learned).alias("verdict"), "score"
    )
