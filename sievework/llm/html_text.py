"""Extract a page's main text with a tree-structured graphical model.

Every block element of a page is a variable: main text or not. Its own features
(tag, words of class and id, length, links, sentences) give a local potential,
and each parent and child share one of four potentials. Messages up and down
the tree give every block's exact marginal. The weights maximise the likelihood
of labelled pages, in which ``data-main`` marks the blocks of the main text.
"""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterator
from functools import cache
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>|<[!?/][^>]*>""", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
#: Elements without main text, skipped whole.
SKIPPED = {"script", "style", "title", "noscript", "template", "iframe", "object", "svg", "select", "button", "textarea"}
#: Those of them that pages often leave open.
UNCLOSED = {"object", "select", "button"}
#: Elements that do not begin a block.
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label link mark meta q s samp small span strike strong sub sup time tt u var wbr br".split())
#: Start tags that end an open element of the same set, up to the element that holds them.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
HOLDERS = {"ul", "ol", "dl", "table", "tbody", "thead", "div", "section", "article", "body"}
TAGS = "article main section div p h1 h2 h3 ul ol li table tr td pre blockquote figcaption nav header footer aside form html body".split()
#: Parts of class and id names that tell what a block is for.
HINTS = tuple(
    re.compile(p, re.I)
    for p in (
        r"article|content|main|post\b|entry|story|text",
        r"nav|menu|breadcrumb|tabs|toc\b",
        r"head|top|logo|banner|masthead",
        r"foot|bottom|copyright|legal|imprint",
        r"side|widget|related|recommend|popular|tags|author",
        r"comment|reply|discuss|disqus|respon",
        r"\bad\b|\bads\b|advert|sponsor|promo|sale",
        r"cookie|consent|notice|popup|modal|gdpr|alert",
        r"share|social|follow|subscribe|newsletter|login|sign|search|form",
    )
)
N_FEATURES = len(TAGS) + len(HINTS) + 6


class Block:
    __slots__ = ("parent", "tag", "attributes", "text", "linked")

    def __init__(self, parent: int, tag: str, attributes: str):
        self.parent, self.tag, self.attributes, self.text, self.linked = parent, tag, attributes, [], 0


def skipped_to(page: str, at: int, tag: str, parent: str) -> int:
    """Where the page goes on after an element to skip whose start tag ends at ``at``.

    A button, list or object whose end tag is missing, or follows the next one's start, ends with the element that
    holds it. Anything else without an end tag takes the rest of the page, as in browsers.
    """
    end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(page, at)
    if tag in UNCLOSED:
        limit = end.start() if end else len(page)
        again = re.compile(rf"<{tag}\b", re.I).search(page, at, limit)
        if again or not end:
            outer = re.compile(rf"</{re.escape(parent)}\b", re.I).search(page, at)
            return min(again.start() if again else len(page), outer.start() if outer else len(page))
    return end.end() if end else len(page)


def read_blocks(page: str) -> tuple[list[Block], list[tuple[int, str]]]:
    """The block elements, parents first, and runs of text in page order with the block that each belongs to."""
    blocks, runs, open_blocks, links, at = [Block(-1, "html", "")], [], [0], 0, 0

    def add(text: str) -> None:
        if text:
            k = open_blocks[-1]
            runs.append((k, text))
            blocks[k].text.append(text)
            blocks[k].linked += len(text) * (links > 0)

    while match := TAG.search(page, at):
        add(html.unescape(page[at : match.start()]))
        at = match.end()
        tag = (match[2] or match[5] or "").lower()
        closes = bool(match[1] or match[4])
        if not tag or tag == "html":
            continue
        if tag in SKIPPED:
            if not closes and not (tag == "svg" and match[0].endswith("/>")):
                at = skipped_to(page, at, tag, blocks[open_blocks[-1]].tag)
        elif tag in INLINE:
            links = max(0, links + (-1 if closes else 1)) if tag == "a" else links
            if tag == "br":
                add(" ")
        elif closes:
            names = [blocks[k].tag for k in open_blocks]
            if tag in names[1:]:
                del open_blocks[len(names) - 1 - names[::-1].index(tag) :]
            runs.append((-1, ""))
        else:
            if blocks[open_blocks[-1]].tag == "p":
                open_blocks.pop()
            while len(open_blocks) > 1 and (name := blocks[open_blocks[-1]].tag) not in HOLDERS and name in CLOSED_BY.get(tag, ()):
                open_blocks.pop()
            runs.append((-1, ""))
            blocks.append(Block(open_blocks[-1], tag, match[3] or match[6] or ""))
            if tag not in ("hr", "base", "col"):
                open_blocks.append(len(blocks) - 1)
    add(html.unescape(page[at:]))
    return blocks, runs


def features(blocks: list[Block]) -> np.ndarray:
    out = np.zeros((len(blocks), N_FEATURES))
    for row, block in zip(out, blocks, strict=True):
        if block.tag in TAGS:
            row[TAGS.index(block.tag)] = 1
        names = " ".join(filter(None, (x for m in NAMES.findall(block.attributes) for x in m))) if block.attributes else ""
        for k, hint in enumerate(HINTS if names else ()):
            row[len(TAGS) + k] = bool(hint.search(names))
        text = "".join(block.text).strip()
        length = len(text)
        row[-6:] = 1, math.log1p(min(length, 400)) / 6, length > 80, block.linked > 0.5 * max(1, length), text[-1:] in ".!?", length == 0
    return out


def marginals(parents: np.ndarray, local: np.ndarray, pair: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each block's probability to be main text, and the probability of each parent-child pair of states.

    ``parents`` come before their children. One pass upward and one downward, in log space.
    """
    up, sent = local.copy(), np.zeros_like(local)
    for k in range(len(parents) - 1, 0, -1):
        a, b = pair[0] + up[k], pair[1] + up[k]
        sent[k] = np.logaddexp(a[0], a[1]), np.logaddexp(b[0], b[1])
        up[parents[k]] += sent[k]
    belief, pairs = up.copy(), np.zeros((len(parents), 2, 2))
    for k in range(1, len(parents)):
        joint = (belief[parents[k]] - sent[k])[:, None] + pair + up[k]
        belief[k] = np.logaddexp(joint[0], joint[1])
        joint = np.exp(joint - joint.max())
        pairs[k] = joint / joint.sum()
    return 1 / (1 + np.exp(np.clip(belief[:, 0] - belief[:, 1], -50, 50))), pairs


def labels(blocks: list[Block]) -> np.ndarray:
    """1 for marked blocks and for what holds them, up to the block that holds all of them."""
    marked = np.array(["data-main" in b.attributes for b in blocks], int)
    below = marked.copy()
    for k in range(len(blocks) - 1, 0, -1):
        below[blocks[k].parent] += below[k]
    whole = int(np.flatnonzero(below == below[0])[-1])
    return ((below > 0) & ((below < below[0]) | (np.arange(len(blocks)) == whole))).astype(int)


def train(pages: list[str], steps: int = 600, rate: float = 0.3, decay: float = 0.0005) -> tuple[np.ndarray, np.ndarray]:
    """Weights and pair potentials from labelled pages, by gradient ascent on their likelihood."""
    known = []
    for page in pages:
        blocks, _ = read_blocks(page)
        known.append((features(blocks), np.array([b.parent for b in blocks]), labels(blocks)))
    weights, pair, total = np.zeros(N_FEATURES), np.zeros((2, 2)), sum(len(x[1]) for x in known)
    for _ in range(steps):
        slope, turn = -decay * total * weights, -decay * total * pair
        for x, parents, label in known:
            p, pairs = marginals(parents, np.stack([np.zeros(len(x)), x @ weights], 1), pair)
            slope += (label - p) @ x
            np.add.at(turn, (label[parents[1:]], label[1:]), 1)
            turn -= pairs[1:].sum(0)
        weights, pair = weights + rate * slope / 10, pair + rate * turn / 10
    return weights, pair


@cache
def default_model() -> tuple[np.ndarray, np.ndarray]:
    """The model of the labelled pages that come with the library."""
    return train((files(__package__) / "labelled_pages.html").read_text(encoding="utf-8").split("<!-- page -->"))


def main_text(page: str | None, model: tuple[np.ndarray, np.ndarray]) -> str:
    """The main text: blocks in page order with one space between them, white space turned into single spaces."""
    if not page:
        return ""
    blocks, runs = read_blocks(page)
    x = features(blocks)
    chosen = marginals(np.array([b.parent for b in blocks]), np.stack([np.zeros(len(x)), x @ model[0]], 1), model[1])[0] > 0.5
    return " ".join("".join(" " if k < 0 else text for k, text in runs if k < 0 or chosen[k]).split())


def extract_main_text(pages: DataFrame, html_col: str = "html", model: tuple[np.ndarray, np.ndarray] | None = None) -> DataFrame:
    """``pages`` with ``text`` and ``n_chars`` in place of the html column and of columns with these names.

    Null and empty pages have an empty text.
    """
    model = model or default_model()
    rest = [c for c in pages.columns if c not in (html_col, "text", "n_chars")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(x.as_py(), model) for x in batch.column(len(rest))]
            columns = [*batch.columns[:-1], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=[*rest, "text", "n_chars"])

    ordered = pages.select(*rest, html_col)
    schema = ordered.drop(html_col).schema.add("text", "string").add("n_chars", "long")
    return ordered.mapInArrow(run, schema)
