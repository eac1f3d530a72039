"""Benchmark items in documents, also with other numbers, names and units.

Texts become templates: numbers, names and units after a number are replaced by a mark
of their type, other words are lower-cased and punctuation is dropped. Names are
capitalised words inside a sentence, and those at its start that aren't common words;
several in a row are one name. Runs of ``WINDOW`` template words of the items are joined
by hash with those of the documents. An inserted or missing word shifts what follows
it, so an item may be found in several pieces; those with neighbouring shifts are one
passage. Where a passage holds enough of an item, its slots are compared, each in its
own piece: a value of the item must stand for the same value in the document wherever
it occurs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.common import broadcast_up_to, cut, let

WINDOW = 6
MIN_PLAIN_WORDS = 4  # of a window; the others may be slots
MIN_SHARE = 0.3  # of an item's windows
MIN_AGREEMENT = 0.8  # of its slots
MAX_SHIFT = 0.5  # of an item's length, from one piece of a passage to the next
MAX_BROADCAST_WINDOWS = 2_000_000
UNITS = (
    "mm cm m km in ft yd mi mile miles meter meters metre metres g kg mg lb lbs oz gram grams kilogram kilograms "
    "pound pounds ounce ounces l ml liter liters litre litres gallon gallons s sec second seconds min minute minutes "
    "h hr hour hours day days week weeks month months year years cent cents dollar dollars euro euros usd eur percent "
    "mph kmh degree degrees celsius fahrenheit watt watts volt volts joule joules newton newtons"
).split()
NUMBER, NAME, UNIT = 1, 2, 3
MAX_COMMON_WORDS = 1000
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}]"  # every character counts as a word
MARK = "\x01"  # set before names inside a sentence
# A name right after another word keeps the space between them.
WORD = rf"\p{{N}}++(?:[.,]\p{{N}}++)*+|{UNSPACED}|(?:(?<=[\p{{L}}\p{{M}}]) {MARK}|{MARK})?\p{{L}}[\p{{L}}\p{{M}}\p{{N}}]*+"


def common_words(benchmark: DataFrame) -> list[str]:
    """The words that the items most often have in lower case."""
    words = benchmark.select(F.explode(F.regexp_extract_all("text", F.lit(r"(?<![\p{L}\p{M}\p{N}])\p{Ll}[\p{L}\p{M}\p{N}]*+"), F.lit(0))).alias("word"))
    counts = words.groupBy(F.lower("word").alias("word")).count().orderBy(F.desc("count"), "word")
    return [r["word"] for r in counts.limit(MAX_COMMON_WORDS).collect()]


def _is_marked(word: Column) -> Column:
    return word < "!"


def _starts_as_name(word: Column, common: list[str]) -> Column:
    """Whether an unmarked word is capitalised and not common."""
    may_be = (word < "a") | (word > "\x7f")  # spares most words the pattern
    return may_be & word.rlike(r"^\p{Lu}\p{Ll}") & ~F.lower(word).isin(common)


def template_words(text: Column, common: list[str]) -> Column:
    """Words and numbers of a text, names inside a sentence with a ``MARK`` before
    them. Of several names in a row only the first is left."""
    inside = r"(?<=[\p{Ll}\p{N},;] )(?=\p{Lu}\p{Ll})"
    every = F.regexp_extract_all(F.regexp_replace(text, inside, MARK), F.lit(WORD), F.lit(0))

    def goes_on(word: Column, before: Column) -> Column:
        return word.startswith(" ") & F.coalesce(_is_marked(before) | _starts_as_name(before, common), F.lit(False))

    return let(every, lambda words: F.filter(words, lambda word, i: ~goes_on(word, F.get(words, i - 1))))


def _is_number(word: Column) -> Column:
    return (word >= "0") & (word < ":")


def template_codes(words: Column, common: list[str] | None) -> Column:
    """A number for each word: the mark of a slot's type, or the hash of the word.
    Without ``common``, no word at the start of a sentence is a name."""

    def code(word: Column, before: Column) -> Column:
        lower = F.lower(word)
        is_name = _is_marked(word) if common is None else _is_marked(word) | _starts_as_name(word, common)
        unit = lower.isin(UNITS) & F.coalesce(_is_number(before), F.lit(False))
        return (
            F.when(_is_number(word), F.lit(NUMBER).cast("bigint"))
            .when(is_name, F.lit(NAME).cast("bigint"))
            .when(unit, F.lit(UNIT).cast("bigint"))
            .otherwise(F.xxhash64(lower))
        )

    return let(words, lambda all_words: F.transform(all_words, lambda word, i: code(word, F.get(all_words, i - 1))))


def _windows(codes: Column, lengths: list[int]) -> Column:
    """For each of ``lengths``, the hashes of every run of so many codes."""

    def runs(c: Column, n: int) -> Column:
        starts = F.when(F.size(c) >= n, F.sequence(F.lit(0), F.size(c) - n)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(c, i + k) for k in range(n)]))

    return let(codes, lambda c: F.array(*[runs(c, n) for n in lengths]))


def _is_slot(code: Column) -> Column:
    return code.isin(NUMBER, NAME, UNIT)


def leaked_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) and ``benchmark`` (``item_id``, ``text``) to one
    row per document and item found in it: ``doc_id``, ``item_id``, ``share`` (of the
    item's windows), ``agreement`` (of its slots) and ``first_word`` (where it starts).

    Clean documents have no row. Null and empty texts match nothing. An item below
    ``WINDOW`` words must be there as a whole; one below ``MIN_PLAIN_WORDS`` words that
    are no slots is too short to tell from chance and is left out. Documents or
    items that repeat a row give one row; a null id is an id."""
    common = common_words(benchmark)
    items = benchmark.select("item_id", template_words(F.col("text"), common).alias("words")).distinct()
    # A document may have the first word of an item's sentence inside one of its own, in
    # lower case, so the items are also looked for with those words as they are.
    items = items.withColumns({"codes": template_codes(F.col("words"), common), "as_words": template_codes(F.col("words"), None)})
    items = cut(items.where(F.size("codes") >= MIN_PLAIN_WORDS))
    short = items.select(F.size("codes").alias("n")).where(F.col("n") < WINDOW).distinct().collect()  # a few lengths
    lengths = [WINDOW, *sorted(r["n"] for r in short)]
    size = F.size("read")
    of_item = F.when(size >= WINDOW, _windows(F.col("read"), [WINDOW])[0])
    for n in lengths[1:]:
        of_item = of_item.when(size == n, _windows(F.col("read"), [n])[0])
    plain = lambda i: F.size(F.filter(F.slice("read", i + 1, WINDOW), lambda c: ~_is_slot(c)))
    wanted = (
        items.select("item_id", F.xxhash64("words").alias("item_key"), F.explode(F.array("codes", "as_words")).alias("read"))
        .select("*", F.posexplode(of_item).alias("item_at", "window"))
        .where(plain(F.col("item_at")) >= MIN_PLAIN_WORDS)
        .select("item_id", "item_key", "item_at", "window")
    )
    wanted = cut(wanted.distinct())
    totals = wanted.groupBy("item_id", "item_key").agg(F.countDistinct("item_at").alias("windows"))
    key = F.xxhash64("text").alias("text_key")
    # The words are made and used up inside one expression: a row that is spread over
    # its windows carries only numbers.
    read = docs.select("doc_id", key, _windows(template_codes(template_words(F.col("text"), common), common), lengths).alias("found"))
    met = read.select("doc_id", "text_key", F.explode("found").alias("run")).select("doc_id", "text_key", F.posexplode("run").alias("at", "window")).join(
        broadcast_up_to(wanted, MAX_BROADCAST_WINDOWS), "window"
    )
    pair = ["doc_id", "text_key", "item_id", "item_key"]
    here = F.col("item_id").eqNullSafe(F.col("i")) & (F.col("item_key") == F.col("k"))
    pieces = (
        met.groupBy(*pair, (F.col("at") - F.col("item_at")).alias("offset"))
        .agg(F.collect_set("item_at").alias("matched"))
        .join(totals.withColumnsRenamed({"item_id": "i", "item_key": "k"}), here)
        .select(
            *pair, "windows", "offset", "matched",
            F.struct((-F.size("matched")).alias("rank"), "offset", F.array_min("matched").alias("low"), F.array_max("matched").alias("high")).alias("piece"),
        )
    )
    pieces = cut(pieces)
    by_offset = Window.partitionBy(*pair).orderBy("offset")
    jump = F.col("offset") - F.lag("offset").over(by_offset) > (F.col("windows") + WINDOW) * MAX_SHIFT
    passages = (
        pieces.withColumn("jump", F.coalesce(jump, F.lit(False)).cast("int"))
        .withColumn("passage", F.sum("jump").over(by_offset))
        .groupBy(*pair, "windows", "passage")
        .agg(F.flatten(F.collect_list("matched")).alias("matched"), F.array_sort(F.collect_list("piece")).alias("pieces"))
        .where(F.size("pieces") > 1)
        .select(*pair, "windows", "matched", "pieces")
    )
    # A piece that is enough by itself also counts alone: its slots needn't agree with its neighbours'.
    alone = pieces.select(*pair, "windows", "matched", F.array("piece").alias("pieces"))
    # A changed word breaks all windows around it. What counts is the words that the found
    # windows cover, as the number of windows that they make in one run.
    words = F.size(F.array_distinct(F.flatten(F.transform("matched", lambda i: F.sequence(i, i + (WINDOW - 1))))))
    share = F.least((words - (WINDOW - 1)) / F.col("windows"), F.lit(1.0))
    aligned = alone.unionByName(passages).withColumn("share", share).drop("matched").where(F.col("share") >= MIN_SHARE)
    aligned = cut(aligned)
    slots = items.select(
        F.col("item_id").alias("i"), F.xxhash64("words").alias("k"), "words",
        F.filter(F.sequence(F.lit(0), F.size("codes") - 1), lambda p: _is_slot(F.get("codes", p))).alias("slots"),
    )
    suspects = broadcast_up_to(aligned.select(F.col("doc_id").alias("d"), F.col("text_key").alias("t")).distinct(), MAX_BROADCAST_WINDOWS)
    texts = docs.select("doc_id", key, "text").join(
        suspects, F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("text_key") == F.col("t")), "left_semi"
    )
    texts = texts.dropDuplicates(["doc_id", "text_key"]).select(
        F.col("doc_id").alias("d"), F.col("text_key").alias("t"), template_words(F.col("text"), common).alias("doc_words")
    )
    value = lambda words, p: F.lower(F.btrim(F.get(words, p), F.lit(f" {MARK}")))
    covering = lambda p: F.filter("pieces", lambda piece: (p >= piece["low"]) & (p < piece["high"] + WINDOW))
    read_at = lambda p: p + F.get(covering(p), F.lit(0))["offset"]
    compared = F.transform(
        F.filter("slots", lambda p: F.size(covering(p)) > 0),
        lambda p: F.struct(value("words", p).alias("here"), value("doc_words", read_at(p)).alias("there")),
    )

    def agreement(slots: Column) -> Column:
        # Only a value that comes again can agree with its first use, or not.
        first = lambda slot: F.array_position(slots["here"], slot["here"]).cast("int") - 1
        again = F.filter(slots, lambda slot, i: first(slot) != i)
        agrees = F.filter(again, lambda slot: slot["there"].eqNullSafe(F.get(slots, first(slot))["there"]))
        return F.when(F.size(again) == 0, 1.0).otherwise(F.size(agrees) / F.size(again))

    return (
        aligned.join(slots, here)
        .join(texts, F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("text_key") == F.col("t")))
        .withColumn("agreement", let(compared, agreement))
        .where(F.col("agreement") >= MIN_AGREEMENT)
        .groupBy("doc_id", "item_id")
        .agg(
            F.max("share").alias("share"), F.max("agreement").alias("agreement"),
            F.min(F.array_min(F.transform("pieces", lambda piece: piece["low"] + piece["offset"]))).cast("bigint").alias("first_word"),
        )
    )
