"""The main text of web pages.

A page is read as a flat list of text blocks. Each block is described by its words and link density and
those of its neighbours, by whether a surrounding element names itself as something other than the
article, and by whether it lies in an element for the article. Elements around the whole article do not
count as something else, whatever their names say. A decision tree, trained on the labelled
blocks in ``page_examples.html``, tells which blocks belong to the article.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import pandas as pd
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from flowsni.sources.tables import new_run_folder

#: One line per block: its label (+ article, - not), then HTML with {n} for n words. A lone sign ends a page.
EXAMPLES = Path(__file__).with_name("page_examples.html")

#: The attributes of a tag. Quotes matter after an equals sign only; a tag that never ends takes all that is left.
_REST = r"""(?:[^>=]+|=\s*"[^"]*(?:"|\Z)|=\s*'[^']*(?:'|\Z)|=)*(?:>|\Z)"""
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|svg|math|iframe|object|select|textarea|title|button)(?![\w:-])"
    rf"{_REST}.*?(?:</(?P=raw)\s*>|\Z)"
    rf"|<(?P<end>/?)(?P<tag>[a-zA-Z][a-zA-Z0-9:-]*)(?P<rest>{_REST})"
    r"|<[!?][^>]*(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

#: Elements whose text runs on with the text around them.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
#: Elements that surround blocks.
CONTAINERS = frozenset(
    "body div section article main nav header footer aside form fieldset ul ol dl table tbody thead tr td "
    "figure details dialog menu".split()
)
#: Elements, and words in names of elements, for parts of a page other than its article.
OTHER_TAGS = frozenset("nav header footer aside form dialog menu".split())
OTHER_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies "
    "consent gdpr notice popup modal newsletter subscribe signup comment comments disqus reply replies respond "
    "nav navbar navigation menu breadcrumb breadcrumbs sidebar widget related recommended share sharing social "
    "footer masthead copyright login search pagination pager toolbar".split()
)
COMMENT_NAMES = frozenset("comment comments disqus reply replies respond".split())
ARTICLE_TAGS = frozenset(["article", "main"])
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
HEADINGS = frozenset(["h1", "h2", "h3", "h4", "h5", "h6"])

#: Text, words, words in links, whether it lies in a part other than the article, and in an element for an article.
Block = tuple[str, int, int, bool, bool]


@dataclass
class Part:
    """An element that names itself as something other than the article, such as a sidebar."""

    around: Part | None
    may_wrap: bool  # it and all parts around it
    words: int = 0  # outside links and parts within
    begins_article: bool = False


def wrappers(parts: list[Part], plain_words: int) -> list[Part]:
    """The parts that surround the article after all, such as a layout named for its sidebar or a form around the page:
    of those in which an article begins, the one with most words, if it has more than the page outside all parts."""
    found = max((p for p in parts if p.begins_article and p.may_wrap), key=lambda p: p.words, default=None)
    if found is None or found.words <= plain_words:
        return []
    chain = []
    while found is not None:
        chain.append(found)
        found = found.around
    return chain


def text_blocks(page: str) -> list[Block]:
    """The page's text blocks in order, with character references decoded and white space joined."""
    blocks: list[tuple[str, int, int, Part | None, bool]] = []
    texts: list[tuple[str, bool]] = []
    around: list[tuple[str, Part | None, bool]] = [("", None, False)]  # open containers: tag, innermost part, article
    opened: Counter[str] = Counter()
    parts: list[Part] = []
    in_link = seen_article = False
    plain_words = 0

    def close() -> None:
        nonlocal plain_words
        text = " ".join(html.unescape("".join(t for t, _ in texts)).split())
        if text:
            words, linked = text.count(" ") + 1, sum(len(html.unescape(t).split()) for t, link in texts if link)
            _, part, article = around[-1]
            blocks.append((text, words, linked, part, article))
            if part is None:
                plain_words += words - linked
            else:
                part.words += words - linked
        texts.clear()

    at = 0
    for m in MARKUP.finditer(page):
        if m.start() > at:
            texts.append((page[at : m.start()], in_link))
        at = m.end()
        tag = (m["tag"] or "").lower()
        if not tag:
            continue
        if tag == "a":
            in_link = not m["end"]
        elif tag == "br":
            texts.append((" ", False))
        if tag in INLINE:
            continue
        close()
        in_link = False
        if tag == "h1" and around[-1][1]:
            around[-1][1].begins_article = True
        if tag not in CONTAINERS:
            continue
        if m["end"]:
            if opened[tag]:
                closed = ""
                while closed != tag:
                    closed = around.pop()[0]
                    opened[closed] -= 1
        elif not m["rest"].endswith("/>"):
            names = {w.lower() for n in NAMES.findall(m["rest"]) for w in WORD.findall("".join(n))}
            _, part, inside = around[-1]
            # A header within an article holds the article's own heading.
            other = tag in OTHER_TAGS and not (tag == "header" and inside) or bool(names & OTHER_NAMES)
            if other and tag != "body":
                may_wrap = (tag == "form" or tag not in OTHER_TAGS) and not names & COMMENT_NAMES
                part = Part(part, may_wrap and (part is None or part.may_wrap))
                parts.append(part)
            if tag in ARTICLE_TAGS:
                if part and not seen_article:
                    part.begins_article = True
                inside = seen_article = True
            around.append((tag, part, inside))
            opened[tag] += 1
    if at < len(page):
        texts.append((page[at:], in_link))
    close()
    wrapping = {id(p) for p in wrappers(parts, plain_words)}
    return [(t, n, k, part is not None and id(part) not in wrapping, article) for t, n, k, part, article in blocks]


def block_features(blocks: list[Block]) -> list[list[float]]:
    """Words and link density of each block and of the ones before and after it, and what is around it."""
    own = [(float(b[1]), min(1.0, b[2] / b[1])) for b in blocks]
    ends = [(0.0, 0.0), *own, (0.0, 0.0)]
    return [[*ends[i + 1], *ends[i], *ends[i + 2], float(b[3]), float(b[4])] for i, b in enumerate(blocks)]


def labelled_blocks(examples: str) -> list[tuple[list[float], float]]:
    """The features and labels of the example blocks."""
    rows: list[tuple[list[float], float]] = []
    page: list[str] = []
    for line in [*examples.splitlines(), "-"]:
        if len(line) > 1:
            page.append(line)
        elif page:
            filled = "\n".join(re.sub(r"\{(\d+)\}", lambda m: " ".join(["word"] * int(m[1])), x[1:]) for x in page)
            features = block_features(text_blocks(filled))
            rows += [(f, float(x[0] == "+")) for f, x in zip(features, page, strict=True)]
            page = []
    return rows


#: A node: feature, threshold, left, right; leaves have no children and their prediction as threshold.
Node = tuple[int, float, int, int]


def train_block_tree(spark: SparkSession, depth: int = 5) -> list[Node]:
    """The decision tree for blocks, as its nodes in order; the first is the root."""
    rows = [(Vectors.dense(x), y) for x, y in labelled_blocks(EXAMPLES.read_text(encoding="utf-8"))]
    table = spark.createDataFrame(rows, ["features", "label"]).coalesce(1)
    model = DecisionTreeClassifier(maxDepth=depth, seed=1).fit(table)
    path = new_run_folder(spark, "block_tree")
    model.save(path)
    nodes = spark.read.parquet(f"{path}/data").orderBy("id").collect()
    return [
        (n["split"]["featureIndex"], n["split"]["leftCategoriesOrThreshold"][0], n["leftChild"], n["rightChild"])
        if n["leftChild"] >= 0 else (-1, n["prediction"], -1, -1)
        for n in nodes
    ]


def main_text(page: str | None, tree: list[Node]) -> str:
    """The blocks of a page's article, one per line; empty for a null page or one without an article."""
    blocks = text_blocks(page or "")
    kept = []
    for block, features in zip(blocks, block_features(blocks), strict=True):
        feature, value, left, right = tree[0]
        while feature >= 0:
            feature, value, left, right = tree[left if features[feature] <= value else right]
        if value:
            kept.append(block[0])
    return "\n".join(kept)


def page_text(tree: list[Node], html_col: str = "html") -> Column:
    """The main text of the whole page in ``html_col``."""

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pd.Series([main_text(p, tree) for p in pages], dtype=object)

    return extract(F.col(html_col))
