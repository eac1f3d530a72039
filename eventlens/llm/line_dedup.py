"""Removal of lines that repeat across a corpus, exactly or but for one word.

Exact repeats are found by their hash. For the others, a line is split into one segment
more than the one edit allowed, so two halves, and a similar line holds one of them
unchanged, at a place that the two lengths confine. A line is indexed by its halves and
probes for those of lines one word shorter. Only hashes are exchanged to find the halves
that two different lines share.

Many lines may share a half and differ in the rest, so they aren't compared with each
other. Their differing half is narrowed down to the word: a line yields one key for
each word, made of all the others. Lines with equal keys differ in that word alone, and
each needs comparing with the earliest of them only. So a family of similar lines, or a
template that begins millions of lines, costs as much as it has words. The pairs that
remain are verified by bounded edit distance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.common import broadcast_up_to, cut, free_names, let
from eventlens.llm.edit_distance import within_edits

MIN_LENGTH = 20
MIN_WORDS = 8  # of lines that may differ in one
MAX_WORD_LENGTH = 15  # on average; text beyond it has no spaces between words
SHORT_LINE_DOCUMENTS = 10
MAX_BROADCAST_ROWS = 1_000_000  # of a few numbers each


def words_of(line: Column) -> Column:
    """The parts between spaces, or the characters if those are too long for words."""
    return let(F.split(line, " "), lambda spaced: F.when(F.length(line) > MAX_WORD_LENGTH * F.size(spaced), F.split(line, "")).otherwise(spaced))


def _lines(docs: DataFrame, words: bool = False) -> DataFrame:
    """Every line that isn't blank, with the hashes of its normal form, and with its
    ``words`` if asked for."""
    lines = F.transform(F.split(F.lower("text"), "\n"), lambda line: F.btrim(line, F.lit(" \t\r\f\x0b")))
    # Split before the lines become rows; a filter on a column of words would split again.
    found = F.transform(lines, lambda line: F.struct(line.alias("line"), *[words_of(line).alias("words")] * words))
    return (
        docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.posexplode(found).alias("line_no", "found"))
        .select("doc_id", "text_key", "line_no", "found.*")
        .withColumn("size", F.length("line"))
        .where(F.col("size") > 0)
        .withColumns({"h1": F.xxhash64("line"), "h2": F.xxhash64(F.lit(1), "line")})
    )


def _digests(docs: DataFrame, min_length: int) -> DataFrame:
    """Every line as a few numbers, computed once for all later steps: where it stands,
    its hashes, whether it is ``short``, and the ``keys`` of its segments, null for lines
    that must be equal."""
    compared = (F.col("size") >= min_length) & (F.size("words") >= MIN_WORDS)
    return cut(_lines(docs, words=True).select(
        "doc_id", "text_key", "line_no", "h1", "h2", (F.col("size") < min_length).alias("short"),
        F.when(compared, segment_keys(F.col("words"))).alias("keys")))


def segment_keys(words: Column) -> Column:
    """Hashes of the two halves of a line, and of its parts that can equal a half of a
    line one word shorter."""
    keys = []
    for shorter in (0, 1):
        size = F.size(words) - shorter
        half = F.floor(size / 2).cast("int")
        keys += [F.xxhash64(size, F.lit(0), F.slice(words, 1, half)), F.xxhash64(size, F.lit(1), F.slice(words, half + shorter + 1, size - half))]
    return F.array(*keys)


def _joined(hashes: Column) -> Column:
    return F.aggregate(hashes, F.lit(0).cast("bigint"), lambda a, b: a.bitwiseXOR(b))


def _one_word_apart(texts: DataFrame) -> DataFrame:
    """Lines (``h1``, ``h2``, ``first``, ``words``) to pairs of hashes: each line with the
    earliest of those that differ from it in the word at one place (``a`` is the later
    line then), and with those that have one word less. Pairs grow with the words, not
    with the number of similar lines.

    A line's hash joins those of its words and their places, or of its neighbouring
    words, by exclusive or. Taking a word out of it again is one operation."""
    word = lambda i: F.coalesce(F.get("words", i), F.lit(""))
    texts = cut(
        texts.withColumns({
            "n": F.size("words"),
            "placed": F.transform("words", lambda w, i: F.xxhash64(i, w)),
            "beside": F.transform(F.sequence(F.lit(0), F.size("words")), lambda i: F.xxhash64(word(i - 1), word(i))),
            "skipping": F.transform("words", lambda w, i: F.xxhash64(word(i - 1), word(i + 1))),
        }).withColumns({"all_placed": _joined(F.col("placed")), "all_beside": _joined(F.col("beside"))}).drop("words")
    )
    line = F.struct("first", "h1", "h2").alias("line")
    replaced = texts.select(line, "n", "all_placed", F.posexplode("placed").alias("at", "out")).select(
        "line", F.xxhash64("n", "at", F.col("all_placed").bitwiseXOR(F.col("out"))).alias("key")
    )
    families = replaced.groupBy("key").agg(F.min("line").alias("other"), F.max("line").alias("last")).where("other <> last")
    families = cut(families.select("key", "other"))
    replaced = replaced.join(broadcast_up_to(families, MAX_BROADCAST_ROWS), "key").where("line <> other")

    changes = F.zip_with(
        F.zip_with(F.slice("beside", F.lit(1), F.col("n")), F.slice("beside", F.lit(2), F.col("n")), lambda a, b: a.bitwiseXOR(b)),
        "skipping", lambda a, b: a.bitwiseXOR(b),
    )
    without = texts.select(line, "n", "all_beside", F.explode(F.array_distinct(changes)).alias("change")).select(
        "line", F.xxhash64(F.col("n") - 1, F.col("all_beside").bitwiseXOR(F.col("change"))).alias("key")
    )
    whole = texts.select(line.alias("other"), F.xxhash64("n", "all_beside").alias("key"))
    inserted = without.join(broadcast_up_to(whole, MAX_BROADCAST_ROWS), "key")
    return replaced.unionByName(inserted).select("line", "other").distinct()


def _similar(docs: DataFrame, digests: DataFrame) -> DataFrame:
    """``h1`` and ``h2`` of the lines that have an earlier one that differs in one word.
    The text is fetched only of lines that share a segment with another."""
    with_keys = digests.select("h1", F.explode("keys").alias("key"))
    shared = with_keys.groupBy("key").agg(F.min("h1").alias("a"), F.max("h1").alias("b")).where("a <> b").select("key")
    concerned = cut(with_keys.join(broadcast_up_to(cut(shared), MAX_BROADCAST_ROWS), "key", "left_semi").select("h1").distinct())
    here = F.struct("doc_id", "text_key", "line_no")
    texts = (
        _lines(docs).join(broadcast_up_to(concerned, MAX_BROADCAST_ROWS), "h1", "left_semi")
        .groupBy("h1", "h2").agg(F.min(F.struct(here.alias("first"), "line")).alias("found"))
    )
    texts = cut(texts.select("h1", "h2", "found.first", words_of(F.col("found.line")).alias("words")))

    words = lambda side: texts.select(F.col("h1").alias(f"{side}1"), F.col("h2").alias(f"{side}2"), F.col("words").alias(side))
    pairs = _one_word_apart(texts).select(
        F.greatest("line", "other").alias("later"), *[F.col(f"{c}.h{i}").alias(f"{s}{i}") for c, s in (("line", "a"), ("other", "b")) for i in (1, 2)]
    )
    pairs = pairs.join(words("a"), ["a1", "a2"]).join(words("b"), ["b1", "b2"])  # a has no fewer words
    return pairs.where(within_edits(F.col("a"), F.col("b"), 1)).select("later.h1", "later.h2").distinct()


def repeated_lines(docs: DataFrame, min_length: int = MIN_LENGTH, short_line_documents: int = SHORT_LINE_DOCUMENTS) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) to the lines that go: ``doc_id``, ``text_key``
    (hash of the text) and ``removed``, the sorted numbers (from 0) of the lines that
    equal an earlier one, or that differ in one word (replaced, added or missing) from a
    line whose first occurrence is earlier. Earlier means a smaller id, then a smaller
    number. Case and white space at the ends don't count.

    Lines below ``min_length`` characters may repeat by chance. Of those, only exact
    repeats go, and only if ``short_line_documents`` documents hold the line. Lines of
    fewer than eight words must be equal too: a word makes a difference there. Text
    without spaces is compared by character. Blank lines always stay."""
    lines = _digests(docs, min_length)
    long_lines, short_lines = lines.where(~F.col("short")), lines.where("short")
    here = F.struct("doc_id", "text_key", "line_no")
    repeats = long_lines.groupBy("h1", "h2").agg(F.min(here).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    common = (
        short_lines.groupBy("h1", "h2", "doc_id", "text_key").agg(F.min("line_no").alias("line_no"))
        .groupBy("h1", "h2").agg(F.min(here).alias("first"), F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= short_line_documents)
    )
    repeats = repeats.unionByName(common).drop("n")
    going = repeats.unionByName(_similar(docs, lines), allowMissingColumns=True).groupBy("h1", "h2").agg(
        # A null first occurrence, of a similar line, wins: nothing of it stays.
        F.when(F.count("first") == F.count(F.lit(1)), F.min("first")).alias("first")
    )
    going = cut(going)
    return (
        lines.drop("short", "keys").join(broadcast_up_to(going, MAX_BROADCAST_ROWS), ["h1", "h2"])
        .where(F.col("first").isNull() | (F.col("first") != here))
        .groupBy("doc_id", "text_key")
        .agg(F.array_sort(F.collect_set("line_no")).alias("removed"))
    )


def without_repeated_lines(docs: DataFrame, min_length: int = MIN_LENGTH, short_line_documents: int = SHORT_LINE_DOCUMENTS) -> DataFrame:
    """``docs`` with the lines of ``repeated_lines`` taken out of ``text``, and one more
    column ``removed`` with their numbers, empty if none (a free name if taken).

    Every row stays, also one that loses all its lines and has an empty text then.
    Null and empty texts are left as they are. Rows that repeat an id and text count
    as one document and are cleaned alike."""
    removed, its_id, its_key = free_names(docs, "removed", "its_id", "its_key")
    found = repeated_lines(docs, min_length, short_line_documents).toDF(its_id, its_key, removed)
    joined = docs.join(found, docs["doc_id"].eqNullSafe(F.col(its_id)) & (F.xxhash64(docs["text"]) == F.col(its_key)), "left")

    def rest(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col(removed))
        return F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")

    text = F.when(F.col(removed).isNull(), docs["text"]).otherwise(let(F.split(docs["text"], "\n"), rest))
    columns = [text.alias(c) if c == "text" else docs[c] for c in docs.columns]
    return joined.select(*columns, F.coalesce(F.col(removed), F.array().cast("array<int>")).alias(removed))
