"""Main text of web pages from container paths that a host's pages agree on.

1. Every page looks for the lowest container that holds its whole article, and
   names it by its path: tags and classes with digits generalised.
2. Spark counts these votes by host; each host gets one winning path.
3. The text of every page is taken from its elements at the host's path, or
   from its own best container where the page has no such element.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propensa.llm import words
from propensa.llm.storage import saved

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(script|style|noscript|template|textarea|iframe|svg|title)\b.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+)>""",
    re.S | re.I,
)
# Elements that aren't part of an article, by tag and by words of class, id or role.
ASIDE_TAGS = {"nav", "header", "footer", "aside", "form", "button", "select", "dialog", "menu", "head"}
ASIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|sponsored|banner|cookies?|consent|notices?|sidebar|comments?|respond|repl(?:y|ies)"
    r"|menu|nav|navigation|navbar|breadcrumbs?|share|social|promo|related|newsletter|subscribe|popup|modal|footer|header)(?:$|[\s_-])",
    re.I,
)
# Layout classes such as "has-sidebar" name what is beside an element, not the element.
LAYOUT = re.compile(r"(?:^|(?<=[\s_-]))(?:has|no|with|without)[_-]\S+", re.I)
NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.I)
# Elements that stand in a line of text; all others begin and end a block.
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark",
    "q", "ruby", "rt", "rp", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "br", "img",
}
VOID = {"area", "base", "col", "embed", "hr", "input", "link", "meta", "param", "source", "track"}
# Elements that hold the article, whatever their classes say.
WHOLE = {"html", "body", "main"}
# Elements that hold text, not other blocks: a new block ends them.
TEXT_BLOCKS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "dt"}
# Elements that are parts of an article, never all of it.
PARTS = {"ul", "ol", "li", "dl", "dd", "table", "thead", "tbody", "tfoot", "tr", "td", "th", "pre", "blockquote", "figure", "figcaption"}
MARKED = re.compile(r"(?:^|/)(?:article|main)(?:[./]|$)")


def blocks(html: str) -> Iterator[tuple[str, str, int]]:
    """(path of the container, text, letters in links) of every block of text
    in page order, without what is beside the article."""
    stack: list[tuple[str, str, bool]] = []
    text: list[str] = []
    links = at = 0
    in_link = False

    def path() -> str:
        return "/".join(name for tag, name, _ in stack if tag not in TEXT_BLOCKS)

    def block() -> Iterator[tuple[str, str, int]]:
        nonlocal links
        whole = " ".join(unescape("".join(text)).split())
        text.clear()
        if whole:
            yield path(), whole, links
        links = 0

    for found in TOKEN.finditer(html):
        if found.start() > at and not (stack and stack[-1][2]):
            text.append(html[at : found.start()])
            if in_link:
                links += found.start() - at
        at = found.end()
        if not found[3]:
            continue
        tag = found[3].lower()
        if tag in INLINE:
            if tag == "br":
                text.append(" ")
            elif tag == "a":
                in_link = not found[2]
            continue
        yield from block()
        if found[2]:
            for depth in range(len(stack) - 1, -1, -1):
                if stack[depth][0] == tag:
                    del stack[depth:]
                    break
        elif tag not in VOID:
            if stack and stack[-1][0] in TEXT_BLOCKS:
                stack.pop()
            names = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in NAMES.finditer(found[4])} if found[4] else {}
            beside = tag in ASIDE_TAGS or tag not in WHOLE and any(ASIDE_NAMES.search(LAYOUT.sub("", x)) for x in names.values())
            name = re.sub(r"\d+", "0", ".".join([tag, *sorted(names.get("class", "").split())]))
            stack.append((tag, name, beside or bool(stack) and stack[-1][2]))
    if not (stack and stack[-1][2]):
        text.append(html[at:])
    yield from block()


def best_container(found: list[tuple[str, str, int]]) -> tuple[str, float]:
    """The path of the lowest container with all text, and the letters in it;
    text in links counts against its block, and blocks of little but links
    don't count.  Where most text is inside ``article`` or ``main``, the rest
    doesn't count."""
    own: dict[str, int] = {}
    for path, text, links in found:
        own[path] = own.get(path, 0) + max(len(text) - 2 * links, 0)
    marked = {path: letters for path, letters in own.items() if MARKED.search(path)}
    if 2 * sum(marked.values()) > sum(own.values()):
        own = marked
    held: dict[str, int] = {"": 0}
    for path, letters in own.items():
        names = path.split("/") if path else []
        whole = next((i for i, name in enumerate(names) if name.partition(".")[0] in PARTS), len(names))
        for depth in range(whole + 1):
            outer = "/".join(names[:depth])
            held[outer] = held.get(outer, 0) + letters
    if not held[""]:
        return "", 0.0
    best = max((path for path, letters in held.items() if letters == held[""]), key=len)
    return best, float(held[best])


def within(path: str, container: str) -> bool:
    return path == container or path.startswith(container + "/") or not container


def article(html: str, container: str | None) -> str:
    """The blocks inside ``container``, or inside the page's best container if
    there are none."""
    found = list(blocks(html))
    inside = [text for path, text, _ in found if container is not None and within(path, container)]
    if not inside and found:
        own, _ = best_container(found)
        inside = [text for path, text, _ in found if within(path, own)]
    return "\n\n".join(inside)


def _votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in words.slices(batches, "html"):
        best = [best_container(list(blocks(h or ""))) for h in batch.column("html").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("host"), pa.array([b[0] for b in best]), pa.array([b[1] for b in best])], ["host", "path", "score"]
        )


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in words.slices(batches, "html"):
        pages = zip(batch.column("html").to_pylist(), batch.column("path").to_pylist(), strict=True)
        texts = [article(html or "", path) for html, path in pages]
        yield pa.RecordBatch.from_arrays([batch.column("rest"), pa.array(texts, pa.string())], ["rest", "text"])


def main_text(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``pages`` with ``text`` in place of the html: the blocks of the article,
    white space made single, joined by empty lines.

    Null and empty pages have an empty text and take no part in the vote;
    pages without a host vote together.  A column ``text`` is replaced."""
    host = F.coalesce(F.lower(F.regexp_extract(F.col(url_col), "://([^/?#]*)", 1)), F.lit(""))
    # The other columns travel as one, so that their names can't clash.
    rest = [c for c in pages.columns if c not in (html_col, "text")]
    source = pages.select(F.struct(*rest).alias("rest"), host.alias("host"), F.col(html_col).alias("html"))
    votes = source.select("host", "html").mapInArrow(_votes, "host string, path string, score double")
    counted = votes.where("score > 0").groupBy("host", "path").agg(F.count("*").alias("n"), F.sum("score").alias("score"))
    # Written out: Spark sends few hosts to every task, and splits a large host otherwise.
    winners = saved(
        counted.groupBy("host").agg(F.min(F.struct(-F.col("n"), -F.col("score"), "path")).alias("best")).select("host", "best.path")
    )
    packed = source.join(winners, "host", "left").select("rest", "html", "path")
    kind = packed.schema["rest"].dataType.simpleString()
    return packed.mapInArrow(_texts, f"rest {kind}, text string").select("rest.*", "text")
