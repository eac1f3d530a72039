"""Main text of web pages from boosted trees over the nodes of the page.

A page becomes a tree of its block elements. Each gets features of its tag, the
words in its ``class``, ``id`` and ``role``, its depth and siblings, and the density
of text and links in its subtree. Boosted trees give the odds that an element holds
main text. Decoding picks the most likely consistent choice: an element may be kept
only inside kept ones, so a menu's items go with the menu however they look.

The trees learn from page layouts that ``layouts`` composes by rule; only their
structure counts, never their words.
"""

from __future__ import annotations

import random
import re
from functools import lru_cache
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.boosting import BoostedTrees, boost

# Elements that never hold visible text of the page.
SILENT = frozenset("head script style noscript template svg iframe object select textarea button canvas audio video map".split())
BLOCKS = frozenset(
    "html body main article section div p h1 h2 h3 h4 h5 h6 header footer nav aside form fieldset ul ol li dl dt dd table "
    "thead tbody tfoot tr td th caption blockquote pre figure figcaption address details summary dialog menu center hr".split()
) | SILENT
EMPTY = frozenset("hr img br input meta link area base col embed source track wbr".split())
# Opening one of the right ends an open one of the left.
ENDED_BY = {"p": BLOCKS - SILENT, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}
# An open element of the left isn't ended through one of the right.
WALLS = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"table"}, "th": {"table"}, "p": {"div", "td", "li", "section", "article"}}
TAG_GROUPS = ["p", "h1 h2 h3 h4 h5 h6", "li dt dd", "ul ol dl menu", "div section center", "article main", "nav", "header", "footer", "aside", "form fieldset", "table thead tbody tr td th", "blockquote pre figure figcaption", "html body", "dialog details summary"]
WORD_GROUPS = {
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs crumbs pagination pager tabs toolbar topbar skip toc",
    "frame": "header footer masthead banner copyright legal colophon site bottom top",
    "side": "sidebar side aside widget related recommended more popular trending tags share social sharing links recirc",
    "advert": "ad ads advert adverts advertisement sponsor sponsored promo promotion outbrain taboola affiliate",
    "notice": "cookie cookies consent gdpr notice alert popup modal overlay newsletter subscribe signup paywall disclaimer",
    "comment": "comment comments respond reply replies discussion disqus reviews feedback thread",
    "form": "form search login contact register survey",
    "main": "article content post entry story main body text prose page blog news",
}
GROUP_OF_TAG = {t: i for i, group in enumerate(TAG_GROUPS) for t in group.split()}
GROUP_OF_WORD = {w: i for i, words in enumerate(WORD_GROUPS.values()) for w in words.split()}
# A comment, an element with raw text, a declaration, or the start of a tag.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|(\Z))|<(script|style|title)\b[^>]*>.*?(?:</\2\s*>|(\Z))|<[!?][^>]*>|<(/?)([a-z][^\s/>]*+)""",
    re.S | re.I,
)
ATTRIBUTES = re.compile(r"""((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>""")
ATTRIBUTE = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
# Any other element, and text, ends an open head.
IN_HEAD = frozenset("title meta link base script style noscript template".split())
MAX_DEPTH = 256  # elements inside more others than that hold none themselves
ENDS_SENTENCE = re.compile(r"[.!?。！？](?:\s|$)")


class PageTree:
    """Block elements in page order, and the runs of text between their tags."""

    def __init__(self, html: str):
        self.tags, self.parents, self.words = ["#page"], [-1], [0]
        self.open = [0]
        self.runs: list[tuple[int, str, int]] = []  # element, text, characters in links
        self.pieces: list[str] = []
        self.linked, self.links = 0, 0
        self.silent = 0
        # A tag that the page ends in is dropped, as is what follows it.
        complete, quotes_match = html.rfind(">") + 1, True
        at = 0
        while at < complete and (found := MARKUP.search(html, at, complete)):
            if found.start() > at:
                self._text(html[at : found.start()])
            at = found.end()
            if tag := found[5]:
                attributes = ATTRIBUTES.match(html, at, complete) if quotes_match else None
                if attributes is None:
                    # A quote is never closed. From here on the next ">" ends a tag, so
                    # that the rest of the page is looked through once only.
                    quotes_match = False
                    end = html.index(">", at, complete)
                else:
                    end = attributes.end() - 1
                if found[4]:
                    self._end_tag(tag.lower())
                else:
                    self._start_tag(tag.lower(), html[at:end])
                at = end + 1
            elif found[1] is not None or found[3] is not None:
                at = len(html)  # never closed, so all that follows belongs to it
        self._text(re.split("<[a-zA-Z/!?]", html[at:], maxsplit=1)[0])
        self._end_run()

    def _end_run(self) -> None:
        if self.pieces:
            if text := " ".join("".join(self.pieces).split()):
                self.runs.append((self.open[-1], text, min(self.linked, len(text))))
            self.pieces, self.linked = [], 0

    def _end(self, place: int) -> None:
        self._end_run()
        for node in self.open[place:]:
            self.silent -= self.tags[node] in SILENT
        del self.open[place:]

    def _end_head(self) -> None:
        if self.tags[self.open[-1]] == "head":
            self._end(len(self.open) - 1)

    def _start_tag(self, tag: str, attributes: str) -> None:
        if tag not in IN_HEAD:
            self._end_head()
        if tag not in BLOCKS:
            if tag == "a":
                self.links = 1
            elif tag == "br":
                self.pieces.append("\n")
            return
        self._end_run()
        for place in range(len(self.open) - 1, 0, -1):
            inside = self.tags[self.open[place]]
            if tag in ENDED_BY.get(inside, ()):
                self._end(place)
                break
            if inside in WALLS.get(tag, ()) or inside in WALLS["p"]:
                break
        words = 0
        for value in ATTRIBUTE.findall(attributes) if attributes else ():
            for word in re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", value).lower()):
                if (group := GROUP_OF_WORD.get(word)) is not None:
                    words |= 1 << group
        self.tags.append(tag), self.parents.append(self.open[-1]), self.words.append(words)
        if tag not in EMPTY and len(self.open) < MAX_DEPTH:
            self.open.append(len(self.tags) - 1)
            self.silent += tag in SILENT

    def _end_tag(self, tag: str) -> None:
        if tag == "a":
            self.links = 0
        if tag in BLOCKS:
            for place in range(len(self.open) - 1, 0, -1):
                if self.tags[self.open[place]] == tag:
                    self._end(place)
                    break

    def _text(self, data: str) -> None:
        if data and not data.isspace():
            self._end_head()
        if not self.silent:
            data = unescape(data) if "&" in data else data
            self.pieces.append(data)
            if self.links:
                self.linked += len(data)


def features(pages: list[PageTree]) -> np.ndarray:
    """Elements of all pages x features. The first element of each is the page itself."""
    counts = [len(page.tags) for page in pages]
    starts = np.concatenate([[0], np.cumsum(counts)[:-1]]).astype(int).tolist()
    n = sum(counts)
    tags = [t for page in pages for t in page.tags]
    words = [w for page in pages for w in page.words]
    parents = [p + start if p >= 0 else -1 for page, start in zip(pages, starts) for p in page.parents]
    own, link, end, run, size = [0] * n, [0] * n, [0] * n, [0] * n, [1] * n
    for page, start in zip(pages, starts):
        for node, text, linked in page.runs:
            own[start + node] += len(text)
            link[start + node] += linked
            end[start + node] += len(ENDS_SENTENCE.findall(text))
            run[start + node] += 1
    text = own.copy()
    for i in range(n - 1, 0, -1):
        if (p := parents[i]) >= 0:
            text[p] += text[i]
            link[p] += link[i]
            end[p] += end[i]
            run[p] += run[i]
            size[p] += size[i]
    depth, above, place, children = [0] * n, [0] * n, [0] * n, [0] * n
    same: dict[tuple[int, str], int] = {}
    for i in range(n):
        if (p := parents[i]) >= 0:
            depth[i] = depth[p] + 1
            above[i] = above[p] | words[p]
            place[i] = children[p]
            children[p] += 1
        key = (p, tags[i])
        same[key] = same.get(key, 0) + 1
    alike = np.array([same[key] for key in zip(parents, tags)])
    own, text, link, end, run, size, place, children = (
        np.array(a, dtype=np.float32) for a in (own, text, link, end, run, size, place, children)
    )
    up = np.maximum(np.array(parents), 0)
    group = np.array([GROUP_OF_TAG.get(t, -1) for t in tags])
    words, above = np.array(words), np.array(above)
    columns = [group == g for g in range(len(TAG_GROUPS))]
    columns += [group[up] == g for g in range(len(TAG_GROUPS))]
    columns += [words >> g & 1 for g in range(len(WORD_GROUPS))]
    columns += [above >> g & 1 for g in range(len(WORD_GROUPS))]
    siblings = np.maximum(children[up], 1)
    whole = np.repeat(text[starts], counts)
    way = np.concatenate([np.arange(c) / c for c in counts])
    columns += [
        np.array(depth), place, siblings, place / siblings, alike, own, text, text / size, link / np.maximum(text, 1),
        end / np.maximum(run, 1), text / np.maximum(run, 1), text / np.maximum(whole, 1), text / np.maximum(text[up], 1), way,
    ]
    out = np.empty((n, len(columns)), dtype=np.float32)
    for k, column in enumerate(columns):
        out[:, k] = column
    return out


def consistent_choice(parents: list[int], odds: np.ndarray) -> np.ndarray:
    """The most likely set of kept elements in which every kept one has a kept parent.
    ``odds`` are log-odds. Element 0, the page, is always kept."""
    n = len(parents)
    gain = odds.tolist()  # of keeping an element, with the best choice below it
    for i in range(n - 1, 0, -1):
        if gain[i] > 0:
            gain[parents[i]] += gain[i]
    kept = np.zeros(n, dtype=bool)
    kept[0] = True
    for i in range(1, n):
        kept[i] = kept[parents[i]] and gain[i] > 0
    return kept


def layouts(pages: int = 300, seed: int = 3) -> list[str]:
    """Page layouts composed by rule, made up for training. Main text carries the
    mark ``@`` in each run, everything else doesn't."""
    r = random.Random(seed)
    pick = r.choice

    def words(low, high, mark=""):
        out = " ".join("x" * r.randint(2, 9) for _ in range(r.randint(low, high)))
        return mark + out + (pick([".", ".", ".", "!", ""]) if high > 8 else "")

    def named(kind, share=0.8):
        if r.random() > share:
            return pick(["", ' class="c1"', ' class="row"', ' id="b2"'])
        word = pick(WORD_GROUPS[kind].split())
        return f' {pick(["class", "class", "id"])}="{pick(["", "", "main-", "the_", "x-"])}{word}{pick(["", "", "-box", " col", "-list"])}"'

    def links(low, high):
        item = lambda: f'<a href="/{r.randint(1, 99)}">{words(1, 4)}</a>'
        if r.random() < 0.7:
            return "<ul>" + "".join(f"<li>{item()}</li>" for _ in range(r.randint(low, high))) + "</ul>"
        return " | ".join(item() for _ in range(r.randint(low, high)))

    def junk(kind):
        body = {
            "menu": lambda: links(3, 12),
            "frame": lambda: pick([words(2, 25), f"<p>{words(3, 30)}</p>", links(2, 8) + words(2, 20), f"<h1>{words(1, 5)}</h1>"]),
            "side": lambda: f"<h3>{words(1, 4)}</h3>" + pick([links(3, 9), f"<p>{words(5, 40)}</p>", links(2, 5)]),
            "advert": lambda: pick([words(3, 30), f"<p>{words(3, 30)}</p>", f'<a href="/x">{words(2, 15)}</a>']),
            "notice": lambda: f"<p>{words(6, 45)}</p>" + pick(["", "<button>xx</button>", f'<a href="/p">{words(1, 3)}</a>']),
            "comment": lambda: f"<h3>{words(1, 3)}</h3>" + "".join(f"<{t}{named('comment', 0.5)}><p>{words(4, 60)}</p></{t}>" for t in [pick(["div", "li"])] * r.randint(1, 8)),
            "form": lambda: f"<label>{words(1, 4)}</label><input><p>{words(2, 15)}</p>",
        }[kind]()
        tags = {"menu": ["nav", "nav", "div", "ul"], "frame": ["header", "footer"], "side": ["aside", "aside", "div", "section"], "form": ["form"]}.get(kind, ["div", "div", "section", "aside"])
        tag = pick(tags)
        plain = tag in ("nav", "header", "footer", "aside", "form")
        return f"<{tag}{named(kind, 0.5 if plain else 1.0)}>{body}</{tag}>"

    def article():
        parts = [f"<h1>{words(1, 14, '@')}</h1>"] if r.random() < 0.8 else []
        for _ in range(pick([0, 1, 1, 1, 2, 2, 3, 5, 8, 14, 25])):
            parts.append(f"<p>{words(*pick([(1, 5), (1, 12), (8, 40), (30, 120), (60, 200)]), '@')}" + pick(["</p>", "</p>", ""]))
            if r.random() < 0.12:
                parts.append(pick([
                    f"<h2>{words(1, 8, '@')}</h2>", f"<blockquote><p>{words(5, 50, '@')}</p></blockquote>",
                    "<ul>" + "".join(f"<li>{words(1, 20, '@')}</li>" for _ in range(r.randint(2, 7))) + "</ul>",
                    f"<pre>{words(3, 40, '@')}</pre>", f"<figure><figcaption>{words(2, 15, '@')}</figcaption></figure>",
                    "<table>" + f"<tr><td>{words(1, 4, '@')}</td><td>{words(1, 9, '@')}</td></tr>" * r.randint(1, 5) + "</table>",
                ]))
            if r.random() < 0.06:
                parts.append(junk(pick(["advert", "side", "notice", "form"])))
        if not parts or r.random() < 0.1:
            parts.append(words(3, 120, "@"))
        tag = pick(["article", "article", "main", "div", "div", "section"])
        body = f"<{tag}{named('main', 1.0 if tag in ('div', 'section') else 0.4)}>" + "".join(parts) + f"</{tag}>"
        return f"<div{named('main', 0.5)}>{body}</div>" if r.random() < 0.3 else body

    made = []
    for _ in range(pages):
        before = [junk(k) for k in ("notice", "frame", "menu", "advert", "form", "side") if r.random() < 0.4]
        after = [junk(k) for k in ("comment", "side", "advert", "menu", "form", "notice", "frame") if r.random() < 0.4]
        r.shuffle(before)
        page = "".join(before) + article() + "".join(after)
        if r.random() < 0.3:
            page = f'<div class="{pick(["wrap", "container", "page", "row"])}">{page}</div>'
        made.append(f"<html><head><title>x</title></head><body>{page}</body></html>")
    return made


def labelled_nodes(html: str) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of a layout: whether an element's subtree has main text."""
    page = PageTree(html)
    main = np.zeros(len(page.tags), dtype=bool)
    for node, text, _ in page.runs:
        main[node] |= text.startswith("@")
    for i in range(len(main) - 1, 0, -1):
        main[page.parents[i]] |= main[i]
    seen = np.zeros(len(main), dtype=bool)
    for node, _, _ in page.runs:
        seen[node] = True
    for i in range(len(main) - 1, 0, -1):
        seen[page.parents[i]] |= seen[i]
    return features([page])[seen], main[seen]


@lru_cache(maxsize=1)
def trained_trees() -> BoostedTrees:
    x, y = zip(*[labelled_nodes(h) for h in layouts()])
    return boost(np.concatenate(x), np.concatenate(y).astype(float))


def main_texts(pages: list[str], trees: BoostedTrees) -> list[str]:
    """The main text of each page: its kept runs, joined by an empty line."""
    parsed = [PageTree(html) for html in pages]
    odds = trees.log_odds(features(parsed)) if parsed else np.zeros(0)
    out, at = [], 0
    for page in parsed:
        kept = consistent_choice(page.parents, odds[at : at + len(page.tags)])
        at += len(page.tags)
        out.append("\n\n".join(text for node, text, _ in page.runs if kept[node]))
    return out


def extract_main_text(pages: DataFrame, trees: BoostedTrees | None = None, batch: int = 200) -> DataFrame:
    """``pages`` (``page_id``, ``url``, ``html``) to ``page_id``, ``url``, ``text`` and
    ``n_chars``. Null html counts as empty and gives an empty text, as does a page
    without main text. Broken markup is read as browsers do, as far as it goes. One
    row per row, whole pages; other columns are ignored."""
    trees = trees or trained_trees()

    @F.pandas_udf("string")
    def extracted(html: pd.Series) -> pd.Series:
        texts = [h if isinstance(h, str) else "" for h in html]
        return pd.Series([t for at in range(0, len(texts), batch) for t in main_texts(texts[at : at + batch], trees)], dtype=object)

    found = pages.select("page_id", "url", extracted("html").alias("text"))
    return found.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))
