"""Main text of web pages from flat text blocks.

A page is cut into blocks of text at its block-level tags. Each block is
described by its own and its neighbours' word count and share of linked words,
and by whether the mark-up around it names an article or page furniture. Names on an
element around all of the text don't count, as themes say there what furniture a
page has or lacks. A small decision tree, trained on the labelled blocks below,
tells main text from the rest.
"""

from __future__ import annotations

import html
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm.columns import small_batches

# Elements whose content is no mark-up: all up to their closing tag is skipped.
RAW = "script style noscript textarea iframe title".split()
# Elements whose text is not read: controls, pictures, and what stands in for media that don't play.
SILENT = set("template select button object svg canvas video audio".split())
# Elements that do not end a block.
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr math mfrac mi mn mo mrow msqrt msub msup mtext".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements that hold a page's text whatever their names say.
WHOLE = set("html body main article".split())
# An opening tag of these ends an open one of the same name.
SELF_ENDING = set("p li dt dd tr td th option".split())
FURNITURE_TAGS = set("nav header footer aside form menu dialog".split())
# Elements that are one piece of text: a name with other words too, such as "notice-period", says what it is about.
TEXT_TAGS = set("p h1 h2 h3 h4 h5 h6 li dt dd td th pre blockquote figcaption".split())
# Words in class, id and role attributes that name page furniture.
FURNITURE_WORDS = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies discussion disclaimer footer form header login masthead menu modal nav navbar navigation "
    "newsletter notice notices overlay pagination popup promo promoted related replies reply respond search share sharing "
    "sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
TOKENS = re.compile(
    r"<!--.*?(?:-->|$)|<(" + "|".join(RAW) + r")(?=[\s/>])[^>]*>.*?(?:</\1\s*>|$)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*)>|<[!?][^>]*>|([^<]+|<)",
    re.S | re.I,
)
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
# Names that only say what a page has or lacks.
STATES = re.compile(r"(?<![\w-])(?:no|has|with|without)[-_][\w-]+", re.I)
NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# An element that holds the headline, more than this share of a page's text and
# more letters than a notice has, is the page and no furniture.
PAGE_SHARE, PAGE_LETTERS = 0.9, 300

FEATURES = ["words", "linked", "words_before", "linked_before", "words_after", "linked_after", "article", "furniture"]
# Blocks labelled by hand: the features in this order, then 1 for main text.
LABELLED_BLOCKS = [
    # headlines and paragraphs of an article, also short ones and lists of links
    (9, 0.0, 1, 1.0, 80, 0.0, 1, 0, 1), (80, 0.0, 9, 0.0, 64, 0.05, 1, 0, 1), (64, 0.05, 80, 0.0, 1, 0.0, 1, 0, 1),
    (1, 0.0, 64, 0.05, 3, 0.0, 1, 0, 1), (3, 0.0, 1, 0.0, 15, 0.0, 1, 0, 1), (15, 0.2, 3, 0.0, 6, 1.0, 1, 0, 1),
    (6, 1.0, 15, 0.2, 40, 0.0, 1, 0, 1), (40, 0.0, 6, 1.0, 12, 0.1, 1, 0, 1), (2, 0.0, 40, 0.0, 7, 0.0, 1, 0, 1),
    (1, 0.0, 2, 0.0, 2, 0.0, 1, 0, 1), (4, 0.0, 1, 0.0, 0, 0.0, 1, 0, 1), (1, 1.0, 1, 1.0, 1, 1.0, 1, 0, 1), (3, 0.0, 0, 0.0, 1, 1.0, 1, 0, 1),
    # the same on pages that mark no article
    (70, 0.0, 5, 0.0, 90, 0.0, 0, 0, 1), (90, 0.02, 70, 0.0, 30, 0.0, 0, 0, 1), (30, 0.0, 90, 0.02, 45, 0.1, 0, 0, 1),
    (45, 0.1, 30, 0.0, 20, 0.0, 0, 0, 1), (20, 0.0, 45, 0.1, 4, 1.0, 0, 0, 1), (7, 0.0, 50, 0.0, 60, 0.0, 0, 0, 1),
    (5, 0.0, 35, 0.0, 48, 0.0, 0, 0, 1), (25, 0.1, 8, 0.0, 33, 0.0, 0, 0, 1),
    # short notes: a few words without links, among others like them
    (1, 0.0, 0, 0.0, 2, 0.0, 0, 0, 1), (2, 0.0, 1, 0.0, 2, 0.0, 0, 0, 1), (2, 0.0, 2, 0.0, 0, 0.0, 0, 0, 1),
    # the last words of an article
    (5, 0.0, 1, 0.0, 0, 0.0, 1, 0, 1), (7, 0.0, 3, 0.0, 0, 0.0, 1, 0, 1), (12, 0.0, 1, 0.0, 0, 0.0, 1, 0, 1), (6, 0.0, 9, 1.0, 0, 0.0, 1, 0, 1),
    (5, 0.0, 30, 0.0, 0, 0.0, 0, 0, 1), (8, 0.0, 6, 0.0, 0, 0.0, 0, 0, 1),
    # what comes first or right after the menu, with or without a marked article
    (6, 0.0, 1, 1.0, 57, 0.0, 0, 0, 1), (5, 0.0, 2, 1.0, 45, 0.0, 0, 0, 1), (3, 0.0, 1, 1.0, 30, 0.0, 0, 0, 1), (8, 0.0, 4, 1.0, 90, 0.0, 0, 0, 1),
    (5, 0.0, 0, 0.0, 40, 0.0, 0, 0, 1), (9, 0.0, 0, 0.0, 5, 0.0, 0, 0, 1), (6, 0.0, 0, 0.0, 70, 0.0, 1, 0, 1), (4, 0.0, 0, 0.0, 0, 0.0, 1, 0, 1),
    # menus, adverts, notices and footers by their mark-up, also long ones and inside an article
    (1, 1.0, 0, 0.0, 1, 1.0, 0, 1, 0), (1, 1.0, 1, 1.0, 7, 0.0, 0, 1, 0), (7, 0.0, 1, 1.0, 9, 0.0, 0, 1, 0),
    (18, 0.0, 70, 0.0, 0, 0.0, 0, 1, 0), (60, 0.0, 40, 0.0, 35, 0.0, 0, 1, 0), (35, 0.0, 60, 0.0, 50, 0.0, 1, 1, 0),
    (50, 0.1, 35, 0.0, 2, 1.0, 1, 1, 0), (4, 0.0, 50, 0.1, 22, 0.0, 1, 1, 0), (90, 0.0, 12, 0.0, 80, 0.0, 0, 1, 0),
    # the same without telling mark-up
    (2, 1.0, 0, 0.0, 2, 1.0, 0, 0, 0), (2, 1.0, 2, 1.0, 3, 1.0, 0, 0, 0), (3, 1.0, 2, 1.0, 60, 0.0, 0, 0, 0),
    (12, 0.9, 60, 0.0, 8, 1.0, 0, 0, 0), (8, 1.0, 12, 0.9, 6, 0.0, 0, 0, 0), (6, 0.0, 8, 1.0, 0, 0.0, 0, 0, 0),
    (4, 0.0, 3, 1.0, 2, 1.0, 0, 0, 0), (25, 0.8, 5, 1.0, 5, 1.0, 0, 0, 0), (3, 0.0, 0, 0.0, 2, 1.0, 0, 0, 0),
]


def text_blocks(page: str) -> tuple[list[tuple[str, float, int, int]], list[int], list[bool]]:
    """Text, linked share, in an article, innermost furniture around it - of each
    block in page order; and of each furniture element the next one around it,
    and whether a headline is inside. Furniture is numbered in page order; 0 is
    the page itself."""
    stack: list[tuple[str, bool, int]] = []  # open elements: name, in an article, in which furniture
    blocks: list[tuple[str, float, int, int]] = []
    around, headed = [0], [True]
    silent: list[int] = []  # open silent elements: how many others are open around each
    parts: list[str] = []
    linked, in_link, where = 0, False, (False, 0)

    def end_block():
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            blocks.append((text, min(1.0, linked / len(text.split())), int(where[0]), where[1]))

    for token in TOKENS.finditer(page):
        _, closing, name, attributes, text = token.groups()
        if text is not None and silent:
            continue
        if text is not None:
            parts.append(text)
            linked += in_link and len(html.unescape(text).split())
            continue
        name = (name or "br").lower()
        if name in SILENT:
            # Pictures may close themselves.
            if closing:
                silent = silent[:-1]
            elif not attributes.endswith("/"):
                silent.append(len(stack))
            continue
        if name in INLINE:
            if name == "a":
                in_link = not closing
            if name == "br":
                parts.append(" ")
            if name in VOID or not (closing or NAMED.search(attributes or "")) and name != "span":
                continue
            if not closing and not _names_furniture(attributes):
                continue
            if closing and not any(e[0] == name for e in stack):
                continue
        end_block()
        parts, linked = [], 0
        if closing:
            while any(e[0] == name for e in stack) and stack.pop()[0] != name:
                pass
            # One that was never closed ends with the element around it.
            silent = [depth for depth in silent if depth <= len(stack)]
        elif name not in VOID:
            if name in SELF_ENDING and stack and stack[-1][0] == name:
                stack.pop()
            article, furniture = stack[-1][1:] if stack else (False, 0)
            named = name in FURNITURE_TAGS or name not in WHOLE and _names_furniture(attributes, name in TEXT_TAGS)
            # The header of an article holds its headline.
            if named and not (name == "header" and article):
                around.append(furniture)
                headed.append(False)
                furniture = len(around) - 1
            outer = furniture if name in ("h1", "main") else 0
            while outer:
                headed[outer], outer = True, around[outer]
            stack.append((name, article or name in ("article", "main"), furniture))
        where = stack[-1][1:] if stack else (False, 0)
    end_block()
    return blocks, around, headed


def _names_furniture(attributes: str | None, only: bool = False) -> bool:
    """Whether a name has a word for furniture; ``only``: and no other word."""
    every = all if only else any
    for value in NAMED.findall(attributes or ""):
        for name in STATES.sub("", value).strip("\"'").split():
            words = NAME_WORDS.findall(name)
            if words and every(w.lower() in FURNITURE_WORDS for w in words):
                return True
    return False


def train(spark: SparkSession) -> list[tuple]:
    """The decision tree as nodes (feature, threshold, left, right) and leaves (label,)."""
    rows = spark.createDataFrame([tuple(map(float, r)) for r in LABELLED_BLOCKS], [*FEATURES, "label"])
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)
    model = DecisionTreeClassifier(maxDepth=5, seed=1).fit(rows)
    nodes: list[tuple] = []

    def add(node) -> int:
        nodes.append(())
        place = len(nodes) - 1
        if node.subtreeDepth():
            split = node.split()
            nodes[place] = (split.featureIndex(), split.threshold(), add(node.leftChild()), add(node.rightChild()))
        else:
            nodes[place] = (bool(node.prediction()),)
        return place

    add(model._java_obj.rootNode())
    return nodes


def extractor(nodes: list[tuple]) -> Callable[[str], str]:
    """A function from a page to its main text."""

    def is_main(features: list[float]) -> bool:
        node = nodes[0]
        while len(node) > 1:
            feature, threshold, left, right = node
            node = nodes[left if features[feature] <= threshold else right]
        return node[0]

    def extract(page: str) -> str:
        blocks, around, headed = text_blocks(page)
        letters = [0] * len(around)
        for text, _, _, furniture in blocks:
            letters[furniture] += len(text)
        for inner in range(len(around) - 1, 0, -1):
            letters[around[inner]] += letters[inner]
        marked = [0] * len(around)
        for at in range(1, len(around)):
            whole = headed[at] and letters[at] > max(PAGE_LETTERS, PAGE_SHARE * letters[0])
            marked[at] = marked[around[at]] if whole else 1
        sizes = [(0, 0.0), *((len(text.split()), linked) for text, linked, *_ in blocks), (0, 0.0)]
        kept = [
            text
            for at, (text, _, article, furniture) in enumerate(blocks)
            if is_main([*sizes[at + 1], *sizes[at], *sizes[at + 2], article, marked[furniture]])
        ]
        return "\n".join(kept)

    return extract


def extract_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """The main text of every page: ``pages`` with ``text`` for the html.

    References are decoded, white space inside a block is one space, blocks are
    joined by a line feed. A null or empty page, and one without main text, has
    an empty text. A column named ``text`` is replaced, the others stay."""
    nodes = train(pages.sparkSession)
    pages = pages.drop("text")
    others = [f for f in pages.schema if f.name != html_column]
    names = [f.name for f in others]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        extract = extractor(nodes)
        for batch in batches:
            texts = pa.array([extract(page.as_py() or "") for page in batch.column(html_column)], pa.string())
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), texts], names=[*names, "text"])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in others]
    return small_batches(pages).mapInArrow(run, ", ".join([*fields, "text string"]))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every web page and its length."""
    pages = spark.read.parquet(f"{tables}/pages.parquet").select("page_id", "url", "html")
    return extract_text(pages).withColumn("n_chars", F.length("text").cast("long"))
