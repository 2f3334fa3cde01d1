"""Main text of web pages by deducing the template that the pages of a host share.

A page is a sequence of tokens: its tags, and the blocks of text between them.
Tokens whose counts agree on every page of a host have the same occurrence
vector and form an equivalence class.  A class that occurs once a page and
covers nearly all of the host's pages is part of the template: its tags nest
into the page's skeleton, its texts are menus, notices and imprints, whatever
elements hold them.  What varies between the pages are the slots; the main text
is read from these.  Names of elements and classes only help to tell which of
the slots hold adverts, comments and the like.

Occurrence vectors are compared by a sum of hashed page ids, so that classes
are found by grouping alone, however many pages a host has.
"""

from __future__ import annotations

import hashlib
import html as entities
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimflow.llm.tables import BROADCAST_ROWS
from dimflow.session import checkpoint_root

#: Share of a host's pages that a template class of tags, and one of texts, must cover.
LEAST_SHARE, LEAST_TEXT_SHARE = 0.5, 0.9
#: Pages that a host needs before repeated texts say anything, outside and inside of articles.
#: Articles can quote each other, so that a few that agree prove no template.
LEAST_PAGES, LEAST_ARTICLE_PAGES = 3, 20

#: Elements that never hold article text, wherever they stand.
BOILERPLATE_TAGS = frozenset("head nav footer aside form script style noscript template iframe svg button select textarea dialog menu object title".split())
#: Words in an element's class, id or role that mark menus, notices, adverts, sidebars or reader comments.
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie cookies copyright disclaimer disqus "
    "footer login menu modal nav navbar navigation newsletter notice pagination popup promo promoted related replies search share sharing sidebar "
    "signup skip social sponsor sponsored subscribe subscription toolbar widget".split()
)
#: Words that turn a name such as ``no-sidebar`` into one of the layout around it.
NEGATIONS = frozenset("has hide no non with without".split())
MAIN_TAGS = frozenset(["article", "main"])
HEADINGS = frozenset(["h1", "h2", "h3", "h4", "h5", "h6"])
#: Elements that stand in a line of text; all others begin and end a block.
INLINE_TAGS = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose content is not markup.
_RAW = re.compile(r"</(script|style|textarea|title|iframe|noscript)\s*>", re.I)
_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^<>"']|"[^"]*"|'[^']*')*)/?>""", re.S)
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_SPACES = re.compile(r"\s+")


def tokens(page: str) -> Iterator[tuple[str, str, frozenset[str]]]:
    """Text, opening and closing tags in order: kind (``text``, ``open``, ``close``), value, and names of an opening tag."""
    at = 0
    while match := _TAG.search(page, at):
        if match.start() > at:
            yield "text", page[at : match.start()], frozenset()
        at = match.end()
        if not match[2]:
            continue
        tag = match[2].lower()
        if match[1]:
            yield "close", tag, frozenset()
            continue
        names = " ".join(next(filter(None, found), "") for found in _NAMES.findall(match[3])).lower()
        yield "open", tag, frozenset(names.split())
        if tag in ("script", "style", "textarea", "title", "iframe", "noscript"):
            end = next((m for m in _RAW.finditer(page, at) if m[1].lower() == tag), None)
            yield "close", tag, frozenset()
            at = end.end() if end else len(page)
    if at < len(page):
        yield "text", page[at:], frozenset()


def tag_token(kind: str, tag: str, names: frozenset[str]) -> str:
    return f"/{tag}" if kind == "close" else " ".join([tag, *sorted(names)])


def marks_boilerplate(tag: str, names: frozenset[str], words: frozenset[str] = BOILERPLATE_NAMES) -> bool:
    """Whether one of an element's names speaks of menus, adverts and the like.

    ``no-sidebar`` does not, and in a heading or paragraph only a whole name does:
    ``share-prices`` is what the heading is about.
    """
    if names & words:
        return True
    if tag == "p" or tag in HEADINGS:
        return False
    return any(not words.isdisjoint(parts) and NEGATIONS.isdisjoint(parts) for parts in (re.split("[_-]+", name) for name in names))


class Block(NamedTuple):
    """A block of text outside boilerplate elements."""

    text: str
    place: str | None  # ``article``, ``main`` or neither
    heading: bool
    linked: bool  # nothing but links

    @property
    def token(self) -> str:
        """What stands for the text in occurrence vectors, apart from the tags."""
        digest = hashlib.blake2b(self.text.encode("utf-8", "replace"), digest_size=9).hexdigest()
        return f"{'+' if self.place == 'article' else '='}{digest}"


def _token_counts(pages: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for host, page, content in zip(*(batch.column(c).to_pylist() for c in ("host", "page", "html"))):
                stream = list(tokens(content))
                counts = Counter(tag_token(*token) for token in stream if token[0] != "text")
                counts.update(block.token for block in text_blocks(stream, frozenset()) if not (block.place and block.heading))
                rows += [{"host": host, "page": page, "token": token, "n": n} for token, n in counts.items()]
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("host", pa.string()), ("page", pa.int64()), ("token", pa.string()), ("n", pa.int64())]))

    return pages.mapInArrow(run, "host string, page bigint, token string, n bigint")


def host_templates(pages: DataFrame) -> DataFrame:
    """For each ``host`` the tags and texts of its ``template``, from pages ``host``, ``page`` (a hash of the id) and ``html``."""
    sizes = pages.groupBy("host").agg(F.count("*").alias("n_pages"))
    # Two tokens with the same counts on the same pages have the same sum; others hardly ever.
    vectors = _token_counts(pages).groupBy("host", "token").agg(
        F.sum((F.col("page") % (1 << 40)) * F.col("n")).alias("vector"), F.count("*").alias("n_with"), F.max("n").alias("most")
    )
    in_article = F.col("token").startswith("+")
    is_text = in_article | F.col("token").startswith("=")
    pages_needed = F.when(in_article, LEAST_ARTICLE_PAGES).when(is_text, LEAST_PAGES).otherwise(1)
    share_needed = F.when(is_text, LEAST_TEXT_SHARE).otherwise(LEAST_SHARE)
    # Most tokens occur on one page only and are left out before the join.
    once = vectors.where((F.col("most") == 1) & (F.col("n_with") >= pages_needed * share_needed)).join(sizes, "host")
    once = once.where((F.col("n_pages") >= pages_needed) & (F.col("n_with") >= share_needed * F.col("n_pages")))
    classes = once.groupBy("host", "vector", "n_with").agg(F.collect_set("token").alias("tokens"))
    # A class of tags is valid if it holds both ends of an element; single tags tell nothing about nesting.
    closed = F.exists("tokens", lambda t: ~t.startswith("/") & F.array_contains("tokens", F.concat(F.lit("/"), F.split_part(t, F.lit(" "), F.lit(1)))))
    texts = F.filter("tokens", lambda t: t.startswith("+") | t.startswith("="))
    return classes.select("host", F.when(closed, F.col("tokens")).otherwise(texts).alias("tokens")).groupBy("host").agg(F.flatten(F.collect_list("tokens")).alias("template"))


def main_text(page: str, template: frozenset[str]) -> str:
    """The blocks of the page's slots, joined by one space.

    Where a page has an article or main element, only the slots inside count.
    Texts of the template are left out, except for headings inside these
    elements, which belong to what follows them; so are blocks outside of
    articles that are nothing but links.  A page on which the template leaves
    nothing is a copy of the host's other pages, and is read without it.
    """
    blocks = text_blocks(list(tokens(page)), template)
    if any(block.place for block in blocks):
        blocks = [block for block in blocks if block.place]
    slots = [block for block in blocks if block.token not in template or (block.place and block.heading)]
    slots = [block for block in slots if block.place == "article" or block.heading or not block.linked]
    return " ".join(block.text for block in slots if block.text) or " ".join(block.text for block in blocks)


def text_blocks(stream: list[tuple[str, str, frozenset[str]]], template: frozenset[str]) -> list[Block]:
    """The page's blocks of text outside boilerplate elements, in page order.

    An element left open ends with the element around it.
    """
    blocks: list[Block] = []
    block: list[str] = []
    open_tags: list[tuple[str, bool]] = []  # name, and whether it begins boilerplate
    inside: Counter[str] = Counter()  # open article and main elements
    skipped = links = headings = 0
    linked = True

    def end_block() -> None:
        nonlocal linked
        text = _SPACES.sub(" ", entities.unescape("".join(block))).strip()
        if text:
            place = "article" if inside["article"] else "main" if inside["main"] else None
            blocks.append(Block(text, place, headings > 0, linked))
        block.clear()
        linked = True

    for kind, value, names in stream:
        if kind == "text":
            if not skipped:
                block.append(value)
                linked = linked and (links > 0 or not value.strip())
            continue
        if value not in INLINE_TAGS:
            end_block()
        if kind == "open" and value not in VOID_TAGS:
            page_header = not inside.total() and (value == "header" or marks_boilerplate(value, names, frozenset(["header"])))
            marked = value not in ("html", "body") and marks_boilerplate(value, names)
            boilerplate = value in BOILERPLATE_TAGS or page_header or marked
            if value in MAIN_TAGS and not boilerplate and skipped and _left_open(open_tags, template):
                open_tags, skipped, links, headings = [], 0, 0, 0
            open_tags.append((value, boilerplate))
            skipped += boilerplate
            links += value == "a"
            headings += value in HEADINGS
            inside[value] += value in MAIN_TAGS and not skipped
        elif kind == "close" and any(name == value for name, _ in open_tags):
            while open_tags:
                name, boilerplate = open_tags.pop()
                inside[name] -= name in MAIN_TAGS and not skipped
                skipped -= boilerplate
                links -= name == "a"
                headings -= name in HEADINGS
                if name == value:
                    break
    end_block()
    return blocks


def _left_open(open_tags: list[tuple[str, bool]], template: frozenset[str]) -> bool:
    """Whether the boilerplate around a container is a template element that this page forgot to close.

    In the template such an element and the container are side by side, each
    once a page; reader comments and the like are no part of it.
    """
    return all(name in template and f"/{name}" in template and name in BOILERPLATE_TAGS for name, boilerplate in open_tags if boilerplate)


def extract(pages: DataFrame, id_column: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Id, url and main ``text`` of every page; a null or empty html has an empty text.

    Pages without a readable host share one template.  Repeated rows stay.
    """
    checkpoint_root(pages.sparkSession)
    host = F.coalesce(F.lower(F.regexp_extract(F.col(f"`{url}`"), r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    rows = pages.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{url}`").alias("url"), host.alias("host"), F.coalesce(F.col(f"`{html}`"), F.lit("")).alias("html"))
    templates = host_templates(rows.select("host", F.xxhash64("id", "url").alias("page"), "html")).checkpoint()
    n_tokens = templates.agg(F.sum(F.size("template"))).first()[0] or 0
    schema = T.StructType([rows.schema["id"], rows.schema["url"], T.StructField("text", T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page, frozenset(template or ())) for page, template in zip(batch.column("html").to_pylist(), batch.column("template").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("url"), pa.array(texts, pa.string())], names=schema.names)

    # Pages only move where the templates of all hosts are too large to send to them.
    joined = rows.join(F.broadcast(templates) if n_tokens <= BROADCAST_ROWS else templates, "host", "left").select("id", "url", "html", "template")
    return joined.mapInArrow(run, schema).withColumnRenamed("id", id_column).withColumnRenamed("url", url)
