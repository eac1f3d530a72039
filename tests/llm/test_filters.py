"""URL, quality, language, page and personal-data operators, and the mix."""

import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventlens.llm.common import held_out
from eventlens.llm.decontamination import leaked_items
from eventlens.llm.html_extraction import consistent_choice, extract_main_text, layouts, main_texts, trained_trees, PageTree
from eventlens.llm.language_id import CrossParser, labelled_sample, predict_languages, suffix_automaton
from eventlens.llm.mixing import mix, mixed_copies
from eventlens.llm.pii import PATTERNS, personal_data, sanitised
from eventlens.llm.quality import quality_scores, train, train_on
from eventlens.llm.queries import URL_RULES
from eventlens.llm.url_filter import judge_urls


def test_url_rules_and_parts(spark):
    cases = {
        "https://A.Example.com/en/1?x#y": ("a.example.com", "/en/1", "example.com/en/", "block"),
        "http://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://x.net/es/a://b": ("x.net", "/es/a://b", "net/es/", "block"),
        "http://shop.com/": ("shop.com", "/", "com/", "allow"),
        "http://shop.com": ("shop.com", "", None, None),
        "http://telecom/": ("telecom", "/", None, None),
        "no scheme": ("", "", None, None),
        "": ("", "", None, None),
        None: ("", "", None, None),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate([*cases, *cases])], "page_id bigint, url string, rule string")
    rows = judge_urls(pages, URL_RULES).collect()
    assert len(rows) == 2 * len(cases)
    for row in rows:
        host, path, rule, verdict = [*cases.values()][row["page_id"] % len(cases)]
        assert (row["host"], row["path"], row["rule"]) == (host, path, rule)
        assert row["verdict"] == verdict if verdict else row["verdict"] in ("allow", "block")


def test_url_models_learn_from_the_rules(spark):
    """Made-up URLs: the rules decide .com and .net/es, the models the others."""
    r = random.Random(4)
    urls = [f"http://{r.choice('abc')}{i}.com/news/{i}" for i in range(200)] + [f"http://casino{i}.net/es/win-{i}" for i in range(200)]
    asked = ["http://b7.org/news/5", "http://casino7.org/es/win-5"]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls + asked)], "page_id bigint, url string")
    verdicts = {r["page_id"]: r["verdict"] for r in judge_urls(pages, URL_RULES).where("rule is null").collect()}
    assert verdicts == {400: "allow", 401: "block"}


@pytest.fixture(scope="module")
def corpus(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.01/documents.parquet"), spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")


def test_quality_on_held_out_labels(corpus):
    docs, labels = corpus
    network = train_on(docs, labels.where(~held_out(F.col("doc_id"))))
    rows = quality_scores(docs.join(labels, "doc_id").where(held_out(F.col("doc_id"))), network).select("quality", "score").collect()
    assert sum((r["score"] >= 0.3) == r["quality"] for r in rows) / len(rows) > 0.93


def test_quality_of_odd_rows(spark):
    network = train([b"good words here"] * 5 + [b"### $$$ %%%"] * 5, [1] * 5 + [0] * 5)
    texts = [None, "", "a", "good words here", "### $$$ %%%", "good words here. " * 200_000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, score string")
    scores = [r["score_"] for r in quality_scores(docs, network).orderBy("doc_id").collect()]
    assert all(0 <= s <= 1 for s in scores) and scores[0] == scores[1] and scores[3] > 0.5 > scores[4]
    assert network.predict([b"good words here. " * 200_000])[0] == pytest.approx(scores[5])
    assert train([], []).predict([b"x"])[0] == pytest.approx(0.5)


def test_languages_on_held_out_labels(corpus):
    docs, _ = corpus
    sample = labelled_sample(docs.where(~held_out(F.col("doc_id"))))
    rows = predict_languages(docs, sample).join(docs.select("doc_id", "lang"), "doc_id").where(held_out(F.col("doc_id"))).collect()
    assert sum(r["lang"] == r["lang_pred"] for r in rows) / len(rows) > 0.95


def test_suffix_automaton_knows_exactly_the_pieces():
    text = "abcbcabbcacb"
    step = suffix_automaton([ord(c) for c in text])
    pieces = {text[i:j] for i in range(len(text)) for j in range(i, len(text) + 1)}

    def known(word):
        state = 0
        for c in word:
            if ord(c) not in step[state]:
                return False
            state = step[state][ord(c)]
        return True

    r = random.Random(2)
    for word in pieces | {"".join(r.choices("abc", k=r.randint(1, 6))) for _ in range(300)}:
        assert known(word) == (word in pieces)


def test_language_of_odd_texts():
    parser = CrossParser((("en", "the quick brown fox and the dog"), ("de", "der schnelle braune fuchs und der hund")))
    found = parser.predict([None, "", "123 !?", "the dog and the fox", "der hund und der fuchs", "DER HUND " * 1000])
    assert list(found["lang_pred"]) == ["und", "und", "und", "en", "de", "de"]
    assert found["score"].between(0, 1).all()
    assert list(CrossParser(()).predict(["text"])["lang_pred"]) == ["und"]


def test_main_text_of_unseen_layouts():
    pages = layouts(60, seed=77)
    expected = ["\n\n".join(t for _, t, _ in PageTree(p).runs if t.startswith("@")) for p in pages]
    assert sum(a == b for a, b in zip(main_texts(pages, trained_trees()), expected)) / len(pages) > 0.85


def test_choice_keeps_no_child_of_a_dropped_element():
    assert consistent_choice([-1, 0, 1, 1, 0], np.array([0.0, -3.0, 5.0, 0.5, -1.0])).tolist() == [True, True, True, True, False]
    assert consistent_choice([-1, 0, 1], np.array([0.0, -3.0, 1.0])).tolist() == [True, False, False]


def test_pages_with_odd_markup(spark):
    article = "<p>Fish &amp; chips&nbsp;cost  5 &lt; 6.</p><p>They are sold in long rows of small shops by the sea.<br>Always."
    pages = [
        None, "", "<", "<script>var x = '<p>no</p>'", "<!-- <p>no</p>",
        f"<nav><a href='/'>Home</a></nav><article>{article}</article><script>bad()</script><footer>&copy; us</footer>",
    ]
    docs = spark.createDataFrame([(i, "u", h, 1) for i, h in enumerate(pages)], "page_id bigint, url string, html string, text int")
    rows = [r["text"] for r in extract_main_text(docs).orderBy("page_id").collect()]
    assert rows[0] == rows[1] == rows[3] == rows[4] == ""
    assert rows[5] == "Fish & chips cost 5 < 6.\n\nThey are sold in long rows of small shops by the sea. Always."


def test_pages_without_head_or_body_tags():
    article = "<h2>News</h2>" + "<p>Boats came home late in the evening, and nobody knew why.</p>" * 4
    for before in ("<html><head><meta charset=utf-8><title>A title</title>", "<title>A title</title>", "<head><title>A title</title></head>"):
        text = main_texts([f"{before}<article>{article}</article>"], trained_trees())[0]
        assert text.startswith("News") and text.count("Boats") == 4 and "A title" not in text


@pytest.mark.parametrize("broken", ["<a ", "<a '\"> ", "<!--", "<div>", "</p>", "<li><ul>"])
def test_broken_pages_are_read_in_linear_time(broken):
    start = time.process_time()
    main_texts([broken * (1_000_000 // len(broken))], trained_trees())
    assert time.process_time() - start < 60


def test_personal_data_matches_plain_patterns(spark):
    """Addresses and numbers are made up for the test."""
    plain = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    r = random.Random(8)
    parts = ["a.b@c.de", "x@y.zz_foo@bar.com", "@", "+49 (30) 123-4567", "4111 1111 1111 1111", "4111-1111-1111-1112", "1.2.3.4", "1.2.3.4.5.6.7.8", "300.1.1.1", "0001.002.3.255", "🎈", " ", ".", "-", "é", "+", "12", "b@c", "\n"]
    texts = ["".join(r.choices(parts, k=r.randint(1, 9))) for _ in range(400)] + [None, "", "9" * 5000, "a" * 5000, "1-" * 5000, "a@b" + ".c" * 5000]

    def holds(kind, match):
        digits = re.sub("[^0-9]", "", match)
        luhn = sum(v - 9 * (v > 9) for v in (int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits)))) % 10 == 0 if kind == "card" else None
        return {"email": True, "ip": kind == "ip" and all(int(p) < 256 for p in match.split(".")), "card": 13 <= len(digits) <= 19 and luhn, "phone": 9 <= len(digits) <= 15}[kind]

    expected = [[(k, m.start(), m.end()) for k, p in plain.items() for m in re.finditer(p, t or "") if holds(k, m[0])] for t in texts]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id bigint, text string, spans int")
    for row in personal_data(docs).collect():
        assert [(s["kind"], s["start"], s["end"]) for s in row["spans"] if s["kind"] in PATTERNS] == expected[row["doc_id"]], row


def test_terms_that_reveal_an_entity_go_with_it(spark):
    """Made-up people: one word stands almost only beside one address."""
    texts = [f"{w} wrote Zanzibarist to jo@mail.example about it" for w in ("first", "second", "third", "fourth")]
    texts += ["the Zanzibarist was about", "she wrote about it first"] + ["about what he wrote"] * 5
    rows = {r["doc_id"]: r["text"] for r in sanitised(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()}
    assert rows[0] == "first wrote [name] to [email] about it"
    assert rows[4] == "the [name] was about" and rows[5] == texts[5]


def test_revealing_names_in_copies_in_the_address_and_short_ones(spark):
    """Made-up people and addresses."""
    days = ("monday", "tuesday", "friday", "sunday")
    texts = [f"on {d} Ottoline wrote to jo@mail.example again" for d in days] + ["on monday Ottoline wrote to jo@mail.example again"] * 5
    texts += [f"on {d} Miller wrote to miller@mail.example again" for d in days] + ["again miller@mail.example wrote"] * 9
    texts += [f"on {d} Kim wrote to k.l@mail.example again" for d in days]
    texts += [f"on {d} she wrote to them again, {n}" for d in days for n in range(20)]
    rows = {r["doc_id"]: r["text"] for r in sanitised(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()}
    assert rows[0] == rows[9] == rows[22] == "on monday [name] wrote to [email] again"
    assert rows[26] == texts[26]


def test_words_that_stand_only_in_other_addresses_reveal_nothing(spark):
    """Made-up addresses: a host's name is near a network address, but inside a mail address."""
    texts = [f"{w} mail support@harbour.example or call 10.0.0.7 for help" for w in ("first", "second", "third", "fourth")]
    texts += ["the harbour was calm"] + [f"{w} mail or call for help" for w in ("first", "second", "third", "fourth")] * 3
    rows = {r["doc_id"]: r["text"] for r in sanitised(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()}
    assert rows[4] == texts[4] and rows[0] == "first mail [email] or call [ip] for help"


def test_short_items_and_those_without_spaces_are_found(spark):
    chinese = "小明有十二个苹果他把五个给了小红然后他又买了七个现在小明一共有多少个苹果请写出答案"
    items = [(1, chinese), (2, "name four noble gases"), (3, "too short")]
    texts = [f"题目{chinese}完", "now name four noble gases please", "name some noble gases", "小明今天没有去学校他在家里看书", "too short"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = leaked_items(docs, spark.createDataFrame(items, "item_id bigint, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(0, 1), (1, 2)}


def test_one_value_that_changes_its_meaning_is_no_leak(spark):
    r = random.Random(1)
    words = ["".join(r.choices("abcdefgh", k=6)) for _ in range(40)]
    for at, value in zip((3, 8, 13, 18, 23, 28, 33, 36), ("12", "15", "17", "21", "33", "41", "56", "12")):
        words[at] = value
    other = [*words[:36], "99", *words[37:]]  # 12 is 12 at first and 99 later
    docs = spark.createDataFrame([(0, " ".join(words)), (1, " ".join(other))], "doc_id bigint, text string")
    bench = spark.createDataFrame([(1, " ".join(words))], "item_id bigint, text string")
    assert {r["doc_id"] for r in leaked_items(docs, bench).collect()} == {0}


def test_leaks_with_other_numbers_and_names(spark):
    item = "In the old town Alice has 12 apples and gives 5 kg of them to Bob before Alice walks home with the rest of her 12 apples today."
    other = item.replace("Alice", "Carol").replace("12", "30").replace("Bob", "Dan").replace("kg", "lb")
    mixed = other.replace("Carol walks", "Erin walks").replace("30 apples today", "7 apples today").replace("to Dan", "to Dan")
    texts = [item, "Well. " + other.replace(" the ", "  the ") + " So.", mixed, item.lower(), "In the old town nothing was sold for 12 days.", None, ""]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(0, item, 1)], "doc_id bigint, text string, window int")
    bench = spark.createDataFrame([(1, item), (2, "too short"), (3, None), (1, item)], "item_id bigint, text string")
    found = {(r["doc_id"], r["item_id"]) for r in leaked_items(docs, bench).collect()}
    assert {(0, 1), (1, 1)} <= found and not {d for d, _ in found} & {2, 4, 5, 6}
    assert leaked_items(docs.limit(0), bench).count() == leaked_items(docs, bench.limit(0)).count() == 0


def test_leaks_with_words_inserted_or_missing(spark):
    """Made-up items: each change shifts the words after it."""
    r = random.Random(9)
    word = lambda: "".join(r.choices("abcdefgh", k=6))
    words = [word() for _ in range(36)]
    words[5] = words[20] = words[30] = "12"
    item = " ".join(words)
    inserted = " ".join([*words[:12], "well", *words[12:24], "very", "well", *words[24:]])
    missing = " ".join([*words[:12], *words[13:24], *words[25:]])
    other = inserted.replace("12", "70")
    mixed = inserted.replace("12", "70", 1).replace("12", "80", 1)
    far = " ".join([*words[:9], *[word() for _ in range(300)], *words[27:]])
    texts = [inserted, missing, f"{word()} {other} {word()}", mixed, far, f"{other} {inserted}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    bench = spark.createDataFrame([(1, item)], "item_id bigint, text string")
    found = {r["doc_id"]: r["first_word"] for r in leaked_items(docs, bench).collect()}
    assert found == {0: 0, 1: 0, 2: 1, 5: 0}


def test_leaks_with_other_names_at_sentence_starts(spark):
    """Made-up questions: every sentence begins with the name."""
    item = (
        "Tom has twelve red apples in the basket. Tom gives seven of them to neighbours. "
        "The rest goes home. Tom counts how many are left today."
    )
    longer = item.replace("Tom", "Anna Bell")
    mixed = item.replace("Tom", "Anna", 1).replace("Tom", "Eve", 1).replace("Tom", "Kim", 1)
    joined = item.replace(". The rest", ", and the rest").replace("Tom", "Zoe")
    texts = [item.replace("Tom", "Anna"), f"So. {longer} Yes.", mixed, joined, "Anna has twelve red apples. The rest goes home today."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    bench = spark.createDataFrame([(1, item)], "item_id bigint, text string")
    assert {r["doc_id"] for r in leaked_items(docs, bench).collect()} == {0, 1, 3}


def test_mix_meets_its_targets(spark):
    r = random.Random(6)
    rows = [(i, " ".join(["w"] * r.randint(0, 80)) or None, r.choice(["b", "b", "b", "a", "c", None]), 1) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, copies int")
    found = mixed_copies(docs).collect()
    assert sorted(found) == sorted(mixed_copies(docs.repartition(7)).collect())
    taken, target = {}, {}
    for row in found:
        assert 0 <= row["copies"] <= 3
        taken[row["source"]] = taken.get(row["source"], 0) + row["copies"] * row["size"]
        target[row["source"]] = row["target"]
    total = sum(len((t or "").split()) for _, t, _, _ in rows)
    assert sum(target.values()) == pytest.approx(total)
    assert all(taken[s] == pytest.approx(target[s], rel=0.02) for s in target)
    mixed = mix(docs)
    assert mixed.columns == ["doc_id", "text", "source", "copies", "copy"]
    assert mixed.count() == sum(row["copies"] for row in found)
    assert mix(docs.limit(0)).count() == 0


def test_mix_meets_its_targets_without_ids(spark):
    rows = [(None, f"{i} w w w w", s) for i in range(1000) for s in "ab"]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    assert abs(mix(docs).count() - len(rows)) <= 2
