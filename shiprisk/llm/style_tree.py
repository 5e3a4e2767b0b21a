"""Main text of web pages: site style trees tell content from template."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiprisk.llm.common import pieces, saved

_MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*>|(/?)([a-zA-Z][\w:-]*)((?:=\s*(?:"[^"]*"|'[^']*')|[^>])*+)(?:>|\Z))""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Elements whose content is no text of the page.
_RAW = frozenset("script style noscript template textarea title iframe svg select button label legend object head".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp "
                    "small span strike strong sub sup time tt u var wbr".split())
#: Elements that end an open one of the same kind.
_SIBLINGS = frozenset("p li dt dd tr td th option".split())
#: Elements made for what is not the page's text.
_TEMPLATE_TAGS = frozenset("nav footer aside dialog menu".split())
_TEMPLATE_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer "
    "header menu nav navbar navigation newsletter notice popup promo related share sharing sidebar social sponsor "
    "sponsored subscribe widget".split())
#: Names of adverts, which also stand inside lines, and of what readers write.
_ADVERTS = frozenset("ad ads advert advertisement promo sponsor sponsored".split())
_READERS = frozenset("comment comments disqus replies responses".split())
#: Words in names that only tell an element's place or form.
_PLACES = frozenset("area bar block bottom box container inner item left list outer panel right section slot top unit wrap "
                    "wrapper".split())
#: A form with less text than this is a form; with more, it is around the page's text.
_FORM_CHARS = 200


class _Element:
    """An open element: its place in the style tree, and what stands in it."""

    __slots__ = ("tag", "path", "prior", "doubt", "text", "shape", "article", "holds_article")

    def __init__(self, tag: str, path: str, prior: float, doubt: float = 0.0, around: _Element | None = None):
        self.tag, self.path, self.prior, self.doubt, self.text, self.shape = tag, path, prior, doubt, [], []
        self.holds_article = tag in ("article", "main") and prior > 0
        #: The outermost article around the element, or else the page.
        self.article = around if around and (around.tag or not self.holds_article) else self


def _named(classes: list[str], names: frozenset[str]) -> bool:
    """Whether a class or id is made of ``names`` alone, but for words that tell its place."""
    return any(words and words <= names for words in (set(re.findall("[a-z]+", c)) - _PLACES for c in classes))


def _prior(tag: str, classes: list[str], above: float) -> float:
    """What the elements around a branch say of it: more in an article, less than nothing in template elements.

    What readers write differs from page to page as the page's own text does, so its name decides.
    """
    if above < 0 or tag in _TEMPLATE_TAGS or tag not in ("html", "body", "main") and _named(classes, _READERS):
        return -1.0
    return 0.44 if above == 0.44 or tag in ("article", "main") else 0.4


def _doubt(tag: str, classes: list[str]) -> float:
    """What an element's names take from its importance.

    A name of template words alone (``sidebar``) says more than one that also has other
    words (``has-sidebar``), which often tells a state of the page.
    """
    if tag == "header" or _named(classes, _TEMPLATE_NAMES):
        return 0.48
    return 0.3 if tag == "form" or not _TEMPLATE_NAMES.isdisjoint(re.findall("[a-z]+", " ".join(classes))) else 0.0


def _classes(attributes: str) -> list[str]:
    found = _NAMES.findall(attributes) if "=" in attributes else []
    return [c for names in found for c in "".join(names).lower().split()]


def parse(page: str | None) -> tuple[list[tuple[str, str]], list[_Element]]:
    """Blocks of text with their element's path, in page order, and all block elements.

    A path names the elements from the root, with classes. Unclosed and stray tags are
    taken as browsers take them: a paragraph ends where the next block begins. Adverts inside
    a line are left out of it.
    """
    page = page or ""
    root = _Element("", "", 0.4)
    stack, done, blocks, held, at = [root], [root], [], [], 0
    inside: list[tuple[str, int | None]] = []  # open elements of the line, and where adverts among them began

    def flush() -> None:
        text = " ".join(html.unescape("".join(held)).split()) if held else ""
        held.clear()
        inside.clear()
        if text:
            blocks.append((stack[-1].path, text))
            for element in stack:
                element.text.append(text)

    while True:
        tag = _MARKUP.search(page, at)
        if tag is None:
            held.append(page[at:])
            break
        held.append(page[at:tag.start()])
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if name in _INLINE:
            if name == "br":
                held.append(" ")
            elif tag[1]:
                last = next((i for i in range(len(inside) - 1, -1, -1) if inside[i][0] == name), len(inside))
                for _, start in inside[last:last + 1]:
                    if start is not None:
                        del held[start:]
                del inside[last:]
            elif name not in _VOID:
                inside.append((name, len(held) if _named(_classes(tag[3]), _ADVERTS) else None))
            continue
        if name in _RAW and not tag[1] and name != "head":
            close = re.compile(rf"</{name}\b[^>]*>", re.I).search(page, at)
            at = close.end() if close else (len(page) if name in ("script", "style") else at)
            continue
        if name in ("html", "head"):
            continue
        flush()
        if tag[1]:
            open_ = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == name), 0)
            del stack[open_ or len(stack):]
            continue
        if stack[-1].tag == "p" or name in _SIBLINGS and stack[-1].tag == name:
            stack.pop()
        if name in _VOID:
            continue
        classes = _classes(tag[3])
        above = stack[-1]
        path = f"{above.path}/{'.'.join([name, *classes])}"
        above.shape.append(name)
        stack.append(_Element(name, path, _prior(name, classes, above.prior), _doubt(name, classes), above.article))
        done.append(stack[-1])
        if stack[-1].holds_article:
            for element in stack:
                element.holds_article = True
        if name == "h1":  # a branch with the headline is judged by what it shows, not by its names
            for element in stack:
                element.doubt = 0.0
    flush()
    for element in done:
        if element.tag == "form" and element.doubt and sum(map(len, element.text)) < _FORM_CHARS:
            element.doubt = 0.48
    return blocks, done


def _key(path: str) -> int:
    digest = xxhash.xxh64_intdigest(path)
    return digest - (digest >> 63 << 64)


def style_nodes(pages: DataFrame) -> DataFrame:
    """The nodes of each page in its site's style tree: what they show, and in what arrangement.

    ``around`` tells the text of the article that a node is part of, or of the whole page.
    """
    names = ["host", "node", "around", "prior", "content", "shape"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, 512):
            rows = []
            for host, page in zip(*(c.to_pylist() for c in batch.columns)):
                merged: dict[str, tuple[float, list, list, dict]] = {}
                for e in parse(page)[1][1:]:
                    same = merged.setdefault(e.path, (e.prior - e.doubt, [], [], {}))
                    same[1].extend(e.text)
                    same[2].extend(e.shape)
                    same[3][e.article] = None
                shown = {a: _key("\n".join(a.text)) for a in {a: None for m in merged.values() for a in m[3]}}
                rows += [(host, _key(path), _key(" ".join(str(shown[a]) for a in articles)), prior,
                          _key("\n".join(text)), _key(" ".join(shape)))
                         for path, (prior, text, shape, articles) in merged.items() if text]
            columns = zip(*rows) if rows else [[]] * 6
            types = [pa.string(), pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return pages.select("host", "html").mapInArrow(
        run, "host string, node long, around long, prior double, content long, shape long")


def template_nodes(pages: DataFrame, least: float = 0.5) -> DataFrame:
    """(host, node, named) of the branches whose importance is below ``least``.

    Pages of a host that differ in a node's text or in the arrangement of its children make
    it important; its entropy over the host's pages, as a share of the greatest possible,
    measures this. The entropy of the text counts for 0.45 and that of the arrangement for
    0.15, and the markup (see ``_prior`` and ``_doubt``) adds at most 0.44. So a branch that is the
    same everywhere goes even from articles, and one that always differs stays whatever its
    class. ``named`` branches would go by their markup even if their text always differed.

    Copies say nothing of what a site repeats: pages with equal text count once, and so do
    equal articles for the branches in them. A branch seen once counts as one whose text differs.
    """
    distinct = style_nodes(pages).dropDuplicates(["host", "node", "around"])
    one = distinct.select("host", "node", "prior", F.explode(F.array(
        F.struct(F.lit(0.45).alias("weight"), F.col("content").alias("value")),
        F.struct(F.lit(0.15).alias("weight"), F.col("shape").alias("value")))).alias("f"))
    counted = one.groupBy("host", "node", "f").agg(F.count("*").alias("n"), F.sum("prior").alias("prior"))
    parts = counted.groupBy("host", "node", "f.weight").agg(
        F.sum("n").alias("pages"), F.sum(F.col("n") * F.log("n")).alias("s"), F.sum("prior").alias("prior"))
    share = F.when(F.col("pages") == 1, (F.col("weight") == 0.45).cast("double")).otherwise(
        (F.log("pages") - F.col("s") / F.col("pages")) / F.log(F.greatest("pages", F.lit(2))))
    return (parts.groupBy("host", "node").agg(
        F.min(F.col("prior") / F.col("pages")).alias("prior"), F.sum(F.col("weight") * share).alias("differs"))
        .where(F.col("prior") + F.col("differs") < least)
        .select("host", "node", (F.col("prior") + 0.45 < least).alias("named")))


def _left(blocks: list[tuple[str, str]], kept: set[str], template: list[int] | None) -> str:
    """The text of the blocks that lie in no template branch; branches in ``kept`` are none."""
    gone, known = set(template or ()), dict.fromkeys(kept | {""}, False)

    def template_branch(path: str) -> bool:
        if path not in known:
            known[path] = _key(path) in gone or template_branch(path.rpartition("/")[0])
        return known[path]

    return "\n".join(text for path, text in blocks if not template_branch(path))


def main_text(pages: DataFrame, most_shared: int = 500_000) -> DataFrame:
    """Main text of ``pages`` (page_id, url, html), without the branches that are site template.

    Pages of one host (from ``url``; null counts as a host of its own) share a style tree.
    Branches of low importance go with all that is in them, unless they hold an article or
    main element. Where nothing would be left, only branches that their markup calls template
    go. The text of the others is
    decoded, white space inside a block becomes one space, and blocks are joined by line
    feeds in page order. If the template table has at most ``most_shared`` rows, every task
    gets it whole; otherwise pages are joined to it by host.

    Returns (page_id, url, text) for every row, repeated rows too. Null or empty pages and
    pages without content have empty text. Other columns are ignored.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^(?:[A-Za-z][\w+.-]*:)?//([^/?#]*)", 1)), F.lit(""))
    pages = pages.select("page_id", F.col("url").cast("string"), F.col("html").cast("string"), host.alias("host"))
    template = saved(template_nodes(pages), "template-nodes")
    sites = template.groupBy("host").agg(F.collect_list("node").alias("template"), F.collect_list(F.when(F.col("named"), F.col("node"))).alias("named"))
    if template.count() <= most_shared:
        sites = F.broadcast(sites)
    joined = pages.join(sites, "host", "left").select("page_id", "url", "html", "template", "named")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, 256):
            texts = []
            for page, template, named in zip(*(c.to_pylist() for c in batch.columns[2:])):
                blocks, elements = parse(page)
                kept = {e.path for e in elements if e.holds_article}
                texts.append(_left(blocks, kept, template) or _left(blocks, kept, named))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())],
                                             ["page_id", "url", "text"])

    return joined.mapInArrow(run, f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string")
