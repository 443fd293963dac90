"""Main text of web pages, told from the rest by how a site's pages differ.

The pages of a host are merged into a site style tree: elements with the same styles from the body
down are one node. A node's importance is the entropy, over the pages that have it, of what it
shows there, the text of its whole branch and its arrangement of children: menus, footers and notices
say much the same everywhere, articles do not. Names of classes, ids and roles count beside it, the
less the more of the text a node holds, and an article or main element counts a little for all in it.
Branches of low importance are removed, and elements made for other things than the main text, such
as nav and footer.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .common import pieces, read, saved

THRESHOLD = 0.3
FEW = 4
NAMES = 1.4
MARKED = 0.1
# Quotes hold a tag together only right after an equals sign: "title=it's" ends with its tag.
_TAG = re.compile(r"<!--.*?(?:-->|$)|<[!?][^>]*(?:>|$)|<(/?)([a-zA-Z][^\s/>]*+)"
                  r"((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+'|[^\s>]*+))*+)(?:>|$)", re.S)
_STYLE = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
# Elements whose content is not text of the page; only its own end tag ends one of the first.
_RAW = frozenset("script style textarea title iframe".split())
_SILENT = frozenset("noscript template svg math object canvas video audio select button".split())
# Elements within a line of text; all others begin and end a block.
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label "
                    "mark q ruby rb rp rt s samp small span strike strong sub sup time tt u var "
                    "wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_NOISE_TAGS = frozenset("nav footer aside dialog menu".split())
# Names of what lies beside a text, but not of a layout that only has it: "with-sidebar".
_NOISE = re.compile(
    r"(?:^|[\s_-])(?<!\bwith[_-])(?<!\bhas[_-])(?<!\bno[_-])"
    r"(?:nav(?:bar|igation)?|menus?|footer|sidebar|aside|ads?|adverts?|"
    r"advertisement|sponsor(?:ed)?|cookies?|consent|promo|popup|modal|share|social|"
    r"comments?|replies|related|recommended|newsletter|subscribe|signup|login|search|breadcrumbs?|"
    r"pagination|complementary|contentinfo)(?:$|[\s_-])", re.I)
# Within an article these head or stress its own text.
_HEADING = re.compile(r"(?:^|[\s_-])(?:header|masthead|banner|notices?|alert)(?:$|[\s_-])", re.I)


class Node:
    """An element: the hash of its styles from the body down, and what its markup says of it."""

    # main: the article or main element around it; beside: in an element made for other things than
    # the main text; doubt: 0 to 1, how far its names speak against it; text: also hashes of branches.
    __slots__ = ("tag", "path", "parent", "main", "beside", "doubt", "size", "order", "text")

    def __init__(self, tag: str, style: str, parent: Node | None) -> None:
        self.tag, self.parent = tag, parent
        self.path = xxhash.xxh64_intdigest(f"{parent.path if parent else ''}>{tag} {style}") >> 1
        above = parent.main if parent else None
        self.main = self if tag in ("article", "main") else above
        self.beside = bool(parent and parent.beside or tag in _NOISE_TAGS
                           or tag == "header" and not above)
        self.doubt = float(bool(tag == "form" or _NOISE.search(style)
                                or not above and _HEADING.search(style)))
        self.size = 0
        self.order: list[str] = []
        self.text: list[str] = []


def _weigh_names(nodes: list[Node]) -> None:
    """Lessen the doubt in elements by the share that they hold of the text around them.

    That text is the article's or, on a page that marks none, the page's. There is no doubt in a branch
    that holds an article or main element.
    """
    for node in reversed(nodes):
        if node.parent:
            node.parent.size += node.size
    marked = {id(node) for node in nodes if node.main is node}
    for node in reversed(nodes):
        if id(node) in marked:
            node.doubt = 0.0
            if node.parent:
                marked.add(id(node.parent))
        elif node.doubt and (node.main or not marked):
            node.doubt -= node.size / max((node.main or nodes[0]).size, 1)


def _is_open(node: Node, name: str) -> bool:
    while node.parent and node.tag != name:
        node = node.parent
    return node.parent is not None


def blocks(page: str) -> tuple[list[Node], list[tuple[Node, str]]]:
    """The block elements of a page, and its blocks of text in order with the element of each."""
    node = Node("body", "", None)
    nodes, found, line, at = [node], [], [], 0
    silent: list[str] = []  # open elements from the silent one inwards

    def close() -> None:
        text = " ".join(html.unescape("".join(line)).split())
        line.clear()
        if text:
            found.append((node, text))
            node.size += len(text)
            node.text.append(text)

    for tag in _TAG.finditer(page):
        if tag.start() < at:
            continue
        if not silent:
            line.append(page[at:tag.start()])
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        alone = name in _VOID or (tag[3] or "").endswith("/") and (silent or name in ("svg", "math"))
        if silent:
            if tag[1] and name in silent:
                del silent[len(silent) - 1 - silent[::-1].index(name):]
                continue
            if not tag[1] or not _is_open(node, name):
                if not tag[1] and not alone:
                    silent.append(name)
                continue
            silent.clear()  # the end of an element around it ends it too
        if name == "br":
            line.append(" ")
        elif name in _INLINE:
            continue
        elif name in _RAW and not tag[1]:
            end = re.compile(rf"</{name}\b[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif name in _SILENT:
            if not tag[1] and not alone:
                silent.append(name)
        elif name in ("html", "head", "body"):
            close()
        elif tag[1]:
            close()
            up = node
            while up.parent and up.tag != name:
                up = up.parent
            if up.parent:  # an end tag without its start changes nothing
                node = up.parent
        else:
            close()
            if name in ("p", "li", "dt", "dd", "tr", "td", "th", "option") and node.tag == name:
                node = node.parent
            elif node.tag == "p":  # a paragraph cannot hold another block
                node = node.parent
            if name not in _VOID:
                style = " ".join(m[2] or m[3] or m[4] or "" for m in _STYLE.finditer(tag[3] or ""))
                node.order.append(f"{name} {style}")
                node = Node(name, style, node)
                nodes.append(node)
    if not silent:
        line.append(page[at:])
    close()
    _weigh_names(nodes)
    return nodes, found


def page_trees(pages: DataFrame) -> DataFrame:
    """For each row of ``host``, ``page`` and ``html``, what its nodes show: the branch's text and order.

    ``copy`` is equal for pages that differ only beside their text.
    """
    def shown(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "html"):
            copies, trees = [], []
            for page in batch.column("html").to_pylist():
                looks: dict[int, tuple[list[str], list[str]]] = {}
                nodes = blocks(page or "")[0]
                for node in reversed(nodes):  # children before their parents
                    if not node.beside:
                        text, order = looks.setdefault(node.path, ([], []))
                        text.extend(node.text)
                        order.extend(node.order)
                        if node.parent and node.text and node.doubt <= 0.5:
                            node.parent.text.append(xxhash.xxh64_hexdigest("\n".join(node.text)))
                copies.append(xxhash.xxh64_intdigest("\n".join(nodes[0].text)) >> 1)
                trees.append([(path, *(xxhash.xxh64_intdigest("\n".join(part)) >> 1 for part in look))
                              for path, look in looks.items() if look[0]])
            yield pa.record_batch({"host": batch.column("host"), "page": batch.column("page"),
                                   "copy": pa.array(copies, pa.int64()),
                                   "tree": pa.array(trees, pa.list_(look_type))})

    look_type = pa.struct([("path", pa.int64()), ("text", pa.int64()), ("order", pa.int64())])
    return pages.select("host", "page", "html").mapInArrow(
        shown, "host string, page string, copy long, "
        "tree array<struct<path: long, text: long, order: long>>")


def node_importance(trees: DataFrame) -> DataFrame:
    """Importance, 0 to 1, of every node of every site's style tree: ``host``, ``path``, ``weight``.

    It is the larger of two entropies over the pages where the node has text, of its branch's text and of
    its children's arrangement, as a share of the most that so many pages could show. Pages that
    differ only beside their text count once, or a much copied text would look like a menu. A node seen
    on fewer than ``FEW`` different pages has importance 1.
    """
    looks = trees.groupBy("host", "copy").agg(F.min("tree").alias("tree")).select(
        "host", F.inline("tree"))
    counts = looks.select("host", "path", F.inline(F.array(
        F.struct(F.lit(0).alias("kind"), F.col("text").alias("look")),
        F.struct(F.lit(1).alias("kind"), F.col("order").alias("look"))))).groupBy(
        "host", "path", "kind", "look").agg(F.count("*").alias("n"))
    sums = counts.groupBy("host", "path", "kind").agg(
        F.sum("n").alias("m"), F.sum(F.col("n") * F.log("n")).alias("s"))
    entropy = F.when(F.col("m") >= FEW, 1 - F.col("s") / (F.col("m") * F.log("m"))).otherwise(1.0)
    return sums.groupBy("host", "path").agg(F.max(entropy).alias("weight"))


def own_weights(trees: DataFrame, weights: DataFrame, shares: int = 16) -> DataFrame:
    """The weights under 1 of the nodes that a page has itself, as one map for each ``host`` and ``page``.

    The nodes of a much visited site are spread over ``shares`` keys, to which its weights are copied.
    """
    nodes = trees.select("host", "page", F.explode("tree.path").alias("path")).distinct().withColumn(
        "share", F.pmod(F.xxhash64("page"), F.lit(shares)).cast("int"))
    spread = weights.where("weight < 1").withColumn(
        "share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))))
    return nodes.join(spread, ["host", "path", "share"]).groupBy("host", "page").agg(
        F.map_from_entries(F.collect_list(F.struct("path", "weight"))).alias("weights"))


def extract_text(pages: DataFrame, url_col: str = "url", html_col: str = "html",
                 threshold: float = THRESHOLD) -> DataFrame:
    """Add ``text``, the page's main text, to every row; a column of this name is replaced.

    Character references are decoded, white space in a block becomes one space, and blocks are
    joined by one space. A null or empty page has an empty text; repeated pages have equal texts. Pages
    whose url is null or has no host are compared with each other. Missing end tags are made up for as in
    a browser, where a script, style or title without one hides the rest of the page.
    """
    names = [c for c in pages.columns if c.lower() != "text"]
    at, link = f"c{names.index(html_col)}", f"c{names.index(url_col)}"
    host = F.lower(F.regexp_replace(F.regexp_extract(
        F.coalesce(link, F.lit("")), r"^\s*(?:[a-zA-Z][\w+.-]*:)?//([^/?#\s]*)", 1), "^.*@", ""))
    rows = pages.select(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(names)]).withColumns(
        {"host": host, "page": F.md5(F.coalesce(at, F.lit("")))})
    trees = saved(page_trees(rows.withColumnRenamed(at, "html")), "page-trees")
    weights = saved(own_weights(trees, node_importance(trees)), "node-weights")

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, at):
            texts = []
            for page, known in zip(batch.column(at).to_pylist(), batch.column("weights").to_pylist(),
                                   strict=True):
                known, stay = dict(known or ()), set()
                nodes, found = blocks(page or "")
                for node in nodes:  # parents before their children
                    weight = known.get(node.path, 1.0) + (MARKED if node.main else 0.0)
                    if not node.parent or id(node.parent) in stay and not node.beside and (
                            weight - NAMES * node.doubt >= threshold):
                        stay.add(id(node))
                texts.append(" ".join(text for node, text in found if id(node) in stay))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(texts, pa.string())],
                names=[*batch.schema.names[:-1], "text"])

    schema = T.StructType([*rows.schema.fields[:-2], T.StructField("text", T.StringType())])
    return rows.join(weights, ["host", "page"], "left").select(
        *rows.columns[:-2], "weights").mapInArrow(extracted, schema).toDF(*names, "text")


def page_texts(spark: SparkSession, base_path: str) -> DataFrame:
    """Main text of every page, and its length in code points."""
    return extract_text(read(spark, base_path, "pages").select("page_id", "url", "html")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
