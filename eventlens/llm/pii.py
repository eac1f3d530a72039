"""Personal data and the words that give it away.

Patterns find mail and network addresses, payment cards and phone numbers. What they
find are the entities to protect. A word can reveal one that was masked, if it hardly
ever occurs elsewhere: over the whole corpus, the entity's information content is
``-log2 P(entity)``, and what a word discloses of it is the pointwise mutual
information of the two near each other. Words that leave less than ``MAX_BITS_LEFT``
bits of the entity open go as well, wherever they occur: those with a digit and names
become a general mark, others are removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.common import broadcast_up_to, cut

# The patterns find what the plain ones in the comments find, without trying again
# inside a run that has failed, and without a stack that grows with the text.
LOCAL = "A-Za-z0-9._%+-"
PATTERNS = {
    # [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
    "email": rf"(?:\G|(?<![{LOCAL}]))[{LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    # [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    # [0-9]([\x20-]?[0-9])+
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    # \+[0-9][\x20().0-9-]+[0-9]
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = (*PATTERNS, "term")
SIGNS = {"email": "@", "phone": "+"}  # without it there is nothing to look for
WORD = r"[\p{L}\p{N}]++"
# Words in lower case have four letters at least; names, numbers and words of scripts without case any.
TERM = r"[\p{L}\p{N}]{4,}+|(?<![\p{L}\p{N}])(?!\p{Ll}++(?!\p{N}|\p{L}))[\p{L}\p{N}]{1,3}+"
REACH = 60  # characters on each side that count as near
MIN_CONTEXTS = 3
MAX_BITS_LEFT = 1.0
MAX_BROADCAST_TERMS = 1_000_000


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the check digit fits. At most 19 digits are looked at."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.ascii(d) - 48 + F.when(i % 2 == 1, F.ascii(d) - 48 - F.when(d > "4", 9).otherwise(0)).otherwise(0))
    return F.aggregate(values, F.lit(0), lambda total, v: total + v) % 10 == 0


def _holds(kind: Column, match: Column) -> Column:
    length = F.length(_digits(match))
    part = lambda p: F.regexp_replace(p, "^0+", "")
    ip = F.forall(F.split(match, r"\."), lambda p: (F.length(part(p)) < 3) | ((F.length(part(p)) == 3) & (part(p) <= "255")))
    card = F.when(length.between(13, 19), _luhn(_digits(match))).otherwise(False)
    return (
        F.when(kind == "ip", ip).when(kind == "card", card).when(kind == "phone", length.between(9, 15)).otherwise(True)
    )


def _text_keys(text: Column) -> dict[str, Column]:
    return {"t1": F.xxhash64(text), "t2": F.xxhash64(F.lit(1), text)}


def _without_addresses(text: Column) -> Column:
    """``text`` with a space for everything that a pattern finds."""
    for kind, pattern in PATTERNS.items():
        masked = F.regexp_replace(text, pattern, " ")
        text = F.when(F.contains(text, F.lit(SIGNS[kind])), masked).otherwise(text) if kind in SIGNS else masked
    return text


def _placed(texts: DataFrame, patterns: dict[str, str]) -> DataFrame:
    """Matches of each text (``t1``, ``t2``, ``text``) with their places in characters:
    the text between two matches has a length, and the lengths are summed up."""
    found = []
    for kind, pattern in patterns.items():
        text = F.col("text")
        pieces = F.split(text, pattern, -1)
        parts = F.transform(
            F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
            lambda m, i: F.struct(
                m.alias("match"), F.length(F.get("pieces", i)).alias("gap"),
                F.right(F.get("around", i), F.lit(REACH)).alias("before"), F.left(F.get("around", i + 1), F.lit(REACH)).alias("after"),
            ),
        )
        some = texts.where(F.contains(text, F.lit(SIGNS[kind]))) if kind in SIGNS else texts.where(text.rlike(pattern))
        # What surrounds an address is read without the other addresses in it.
        around = F.transform(pieces, _without_addresses) if kind in PATTERNS else F.array(F.lit(""))
        found.append(some.withColumns({"pieces": pieces, "around": around}).select("t1", "t2", F.lit(kind).alias("kind"), F.posexplode(parts).alias("n", "part")))
    rows = found[0]
    for more in found[1:]:
        rows = rows.unionAll(more)
    # Copies of a text have the same matches; they count once.
    rows = rows.groupBy("t1", "t2", "kind", "n").agg(F.first("part").alias("part"))
    upto = Window.partitionBy("t1", "t2", "kind").orderBy("n")
    end = F.sum(F.col("part.gap") + F.length("part.match")).over(upto)
    return rows.select("t1", "t2", "kind", "part.*", end.alias("end")).withColumn("start", F.col("end") - F.length("match"))


def _words(text: Column, pattern: str) -> Column:
    """The different words of a text, in lower case."""
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.lower))


def revealing_terms(keyed: DataFrame, matches: DataFrame) -> DataFrame:
    """Words (``term``, lower-cased) near the entities in ``matches`` that disclose one.

    ``P(entity | word)`` is the share of the documents with the word that have it near
    the entity. Copies count on both sides, and words inside an address on neither. It
    must rest on ``MIN_CONTEXTS`` different surroundings, so that a text and its copies
    reveal nothing."""
    near = matches.select(
        "t1", "t2", F.xxhash64("kind", F.lower("match")).alias("entity"), F.xxhash64("before", "after").alias("context"),
        F.explode(_words(F.concat_ws(" ", "before", "after"), TERM)).alias("term"),
    )
    often = near.groupBy("entity", "term").agg(F.count_distinct("context").alias("contexts")).where(F.col("contexts") >= MIN_CONTEXTS)
    often = cut(often.select("entity", "term"))
    if not often.limit(1).count():
        return often.select("term")
    copies = keyed.groupBy("t1", "t2").agg(F.count(F.lit(1)).alias("copies"))
    together = (
        near.join(often, ["entity", "term"], "left_semi").select("entity", "term", "t1", "t2").distinct()
        .join(copies, ["t1", "t2"]).groupBy("entity", "term").agg(F.sum("copies").alias("together"))
    )
    # Counted before they are joined: a frequent word is one row per task by then.
    times = keyed.select(F.explode(_words(_without_addresses(F.col("text")), WORD)).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("times"))
    # information content - mutual information = -log2 P(entity | word)
    left_open = -F.log2(F.least(F.col("together") / F.col("times"), F.lit(1.0)))
    return together.join(times, "term").where(left_open < MAX_BITS_LEFT).select("term").distinct()


def personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) to ``doc_id``, ``text``, ``t1``, ``t2`` and ``spans``:
    an array of (``kind``, ``start``, ``end``, ``mark``) in the order of ``KINDS``, then
    by start; characters are counted, the end is exclusive. Spans of one kind never
    overlap, those of different kinds may. ``mark`` is what stands for it in a cleaned
    text. Null and empty texts have no span. One row per row, repeats included."""
    keyed = docs.select("doc_id", "text", *[c.alias(n) for n, c in _text_keys(F.col("text")).items()])
    matches = cut(_placed(keyed, PATTERNS).where(_holds(F.col("kind"), F.col("match"))))
    spans = matches.select("t1", "t2", "kind", "start", "end", F.format_string("[%s]", "kind").alias("mark"))
    terms = cut(revealing_terms(keyed, matches))
    if terms.limit(1).count():
        known = broadcast_up_to(terms, MAX_BROADCAST_TERMS)
        words = keyed.select("t1", "t2", F.explode(_words(F.col("text"), TERM)).alias("term"))
        holding = cut(words.join(known, "term", "left_semi").select("t1", "t2").distinct())
        texts = keyed.join(broadcast_up_to(holding, MAX_BROADCAST_TERMS), ["t1", "t2"], "left_semi")
        found = _placed(texts, {"term": TERM}).withColumn("term", F.lower("match")).join(known, "term", "left_semi")
        general = F.when(F.col("match").rlike(r"\p{N}"), "[number]").when(F.col("match").rlike(r"^\p{Lu}"), "[name]").otherwise("")
        spans = spans.unionAll(found.select("t1", "t2", "kind", "start", "end", general.alias("mark")))
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    # The spans of one text, which its length bounds.
    by_text = spans.groupBy("t1", "t2").agg(
        F.array_sort(F.collect_list(F.struct(order.alias("order"), "start", "end", "kind", "mark"))).alias("spans")
    )
    fields = lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["mark"].alias("mark"))
    none = F.array().cast("array<struct<kind:string,start:bigint,end:bigint,mark:string>>")
    return keyed.join(by_text, ["t1", "t2"], "left").select(
        "doc_id", "text", "t1", "t2", F.coalesce(F.transform("spans", fields), none).alias("spans")
    )


def sanitised(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` with a mark in place of each span (where spans overlap, the
    one that starts first counts, then the longer), and ``spans``. Null stays null."""
    found = personal_data(docs)
    ordered = F.array_sort(F.transform("spans", lambda s: F.struct(s["start"].alias("start"), (-s["end"]).alias("end"), s["mark"].alias("mark"))))
    state = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(done: Column, s: Column) -> Column:
        before = F.substring(F.col("text"), (done["at"] + 1).cast("int"), (s["start"] - done["at"]).cast("int"))
        return F.when(s["start"] < done["at"], done).otherwise(
            F.struct((-s["end"]).alias("at"), F.concat(done["parts"], F.array(before, s["mark"])).alias("parts"))
        )

    rest = lambda done: F.concat(F.array_join(done["parts"], ""), F.substring(F.col("text"), (done["at"] + 1).cast("int"), F.length("text")))
    clean = F.when(F.size("spans") == 0, F.col("text")).otherwise(F.aggregate(ordered, state, step, rest))
    return found.select("doc_id", clean.alias("text"), "spans")
