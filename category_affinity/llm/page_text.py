"""Main text of web pages, by deducing each site's page template.

The pages of one host share a template.  Its elements and its fixed texts are
the tokens of a page, named by their path: tokens that occur equally often in
the same pages, those with one occurrence vector, form a class.  A class found
once in most pages of the host that holds an element belongs to the template,
so a greeting that every page repeats counts as template and a story does not.
The classes are nested as their elements are, and the text between them fills
the template's slots.  The element whose slots hold most text that changes from
page to page is where the host's articles stand.  From every page the text in
it is taken, without the template's own.

What changes with every page but is no part of the article, such as menus,
adverts and reader comments, is told by element and class names.

Vectors are compared by sums of hashes of (page, count), which Spark adds up
over any number of pages, so that a host of any size is never gathered.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from html import unescape

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from category_affinity.llm.storage import read_corpus_table, written

PIECE = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|select|svg|iframe|title)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<rest>(?:[^'\">]++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<[!?/][^>]*>"
    r"|(?P<text>[^<]+|<)",
    re.S | re.I,
)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

# Elements that stand inside a line of text.
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data dfn del em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that hold a passage of text rather than a part of the page.
PASSAGE = frozenset("blockquote br dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hr li ol p pre table tbody td th tr ul".split())
ARTICLE = frozenset(("article", "main"))

# Parts of a page that are not its article: by element, and by a word of class, id or role.
SIDE_TAGS = frozenset("aside button footer form head header nav menu".split())
SIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|header|menu"
    r"|nav|navbar|navigation|newsletter|notices?|pagination|popup|promo|related|share|sharing|sidebar|social|sponsored"
    r"|subscribe|toolbar|widget)(?:$|[\s_-])",
    re.I,
)


def text_runs(html: str) -> Iterator[tuple[tuple[str, ...], str]]:
    """The page in order: (path of open elements, text); an empty text marks a new element or block.

    Paths name elements by tag and class; a leading ``!`` marks those beside the article.
    """
    path: list[str] = []
    for piece in PIECE.finditer(html):
        tag = (piece["tag"] or "").lower()
        if piece["text"]:
            yield tuple(path), piece["text"]
        elif not tag or tag in INLINE:
            continue
        elif piece["close"]:
            names = [name.lstrip("!").partition(".")[0] for name in path]
            if tag in names:
                del path[len(names) - 1 - names[::-1].index(tag) :]
            yield tuple(path), ""
        else:
            if path and tag in PASSAGE and path[-1].partition(".")[0] == "p":
                path.pop()  # a paragraph ends where another block begins
            names = " ".join("".join(found) for found in NAMES.findall(piece["rest"]))
            # An article's own header holds its title.
            own_header = tag == "header" and any(p.partition(".")[0] in ARTICLE for p in path)
            side = (tag in SIDE_TAGS and not own_header) or (tag not in ARTICLE and tag != "body" and SIDE_NAMES.search(names))
            if tag not in EMPTY:
                label = ".".join([tag, *names.split()]).replace("/", "_").replace("!", "_")
                path.append(f"!{label}" if side else label)
            yield tuple(path), ""


def _container(path: tuple[str, ...]) -> tuple[str, ...]:
    """The part of the page that a passage stands in."""
    n = len(path)
    while n and path[n - 1].partition(".")[0] in PASSAGE:
        n -= 1
    return path[:n]


def _text_code(place: tuple[str, ...], text: str) -> int:
    """Names a text by its words and the part of the page it stands in; 0 names no text."""
    words = " ".join(text.split())
    return (xxhash.xxh3_64_intdigest(f"{'/'.join(place)} {words}".encode()) >> 1) + 1 if words else 0


def page_tokens(html: str) -> dict[tuple[tuple[str, ...], int], list[int]]:
    """A page's elements, as (path, 0), and texts, as (part of the page, code): [how often, characters]."""
    tokens: dict = defaultdict(lambda: [0, 0])
    last: tuple[str, ...] = ()
    for path, text in text_runs(html):
        if not text and len(path) > len(last):
            tokens[path, 0][0] += 1
        elif text and not any(name[0] == "!" for name in path):
            place = _container(path)
            code = _text_code(place, text)
            if code:
                token = tokens[place, code]
                token[0] += 1
                token[1] += len(text.strip())
        last = path
    return tokens


def _best(paths: dict[tuple[str, ...], int]) -> tuple[str, ...]:
    """Where the article stands: an article element if there is one, else where most text is."""
    articles = {p: n for p, n in paths.items() if any(name.partition(".")[0] in ARTICLE for name in p)}
    best = min(articles or paths, key=lambda p: (-paths[p], p), default=())
    cut = next((i + 1 for i, name in enumerate(best) if name.partition(".")[0] in ARTICLE), len(best))
    return best[:cut]


def main_text(html: str | None, place: str | None, fixed: Iterable[int] = ()) -> str:
    """Text of the element at path ``place`` apart from the template's ``fixed`` texts.

    A page without that element gives the text of its own best one, and a page
    with nothing but fixed texts there keeps them: it is a copy of other pages.
    """
    runs = list(text_runs(html or ""))
    inside = tuple((place or "").split("/"))
    if not any(path[: len(inside)] == inside for path, _ in runs):
        chars: Counter = Counter()
        for path, text in runs:
            if text.strip() and not any(name[0] == "!" for name in path):
                chars[_container(path)] += len(text.strip())
        inside = _best(chars)
    kept = [
        (path, text)
        for path, text in runs
        if not text or (path[: len(inside)] == inside and not any(name[0] == "!" for name in path))
    ]
    template = frozenset(fixed)
    own = [text for path, text in kept if not template or _text_code(_container(path), text) not in template]
    return _joined(own) or _joined([text for _, text in kept])


def _joined(parts: list[str]) -> str:
    """Blocks in page order; an empty part ends a block."""
    blocks = _blocks([part or "\n" for part in parts])
    return " ".join(block for part in blocks if (block := " ".join(unescape(part).split())))


def _blocks(parts: list[str]) -> Iterator[str]:
    block: list[str] = []
    for part in parts:
        if part == "\n" and block:
            yield "".join(block)
            block = []
        elif part != "\n":
            block.append(part)
    yield "".join(block)


HOST = r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)"
ARTICLE_PATH = r"^(?:.*?/)?(?:article|main)(?:\.[^/]*)?(?=/|$)"
# Fewer pages do not tell a template's text from an article's.
LEAST_PAGES = 3


def site_templates(pages: DataFrame) -> DataFrame:
    """``host, place, fixed``: the element in which each host's articles stand, and the template's texts there.

    ``pages`` has ``page_id, host, html``.  Every fixed text stands in most pages
    of the host, so there are at most twice as many as a page has texts.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sums: dict = defaultdict(lambda: [0, 0, 0, 0, 0])
            for page_id, host, html in zip(batch.page_id, batch.host, batch.html, strict=True):
                codes: dict[int, int] = {}
                for (path, code), (times, chars) in page_tokens(html or "").items():
                    if times not in codes:
                        codes[times] = xxhash.xxh3_64_intdigest(f"{page_id} {times}".encode())
                    vector = codes[times]
                    total = sums[host, "/".join(path), code]
                    for i, x in enumerate((1, times, vector >> 32, vector & 0xFFFFFFFF, chars)):
                        total[i] += x
            yield pd.DataFrame(
                [(*key, *values) for key, values in sums.items()],
                columns=["host", "path", "code", "pages", "times", "high", "low", "chars"],
            )

    counted = pages.select("page_id", "host", "html").mapInPandas(
        count, "host string, path string, code long, pages long, times long, high long, low long, chars long"
    )
    names = ("pages", "times", "high", "low", "chars")
    tokens = written(counted.groupBy("host", "path", "code").agg(*(F.sum(c).alias(c) for c in names)), "page_tokens")
    # Tokens of one class have equal vectors: found in the same pages, equally often in each.
    most = tokens.where("code = 0").groupBy("host").agg(F.max("pages").alias("all_pages"))
    classes = tokens.where("code = 0 AND times = pages").groupBy("host", "high", "low").agg(F.max("pages").alias("support"))
    template = written(classes.join(most, "host").where("2 * support > all_pages"), "page_classes")
    found = tokens.join(template, ["host", "high", "low"], "left")
    fixed = F.col("support").isNotNull() & (F.col("support") >= LEAST_PAGES)
    slots = (
        found.where("code <> 0")
        .groupBy("host", "path")
        .agg(F.sum(F.when(fixed, 0).otherwise(F.col("chars"))).alias("changing"), F.collect_set(F.when(fixed, F.col("code"))).alias("texts"))
    )
    article = F.regexp_extract("path", ARTICLE_PATH, 0)
    # A few pages show too little of a template, so there an article element goes first.
    named = (article != "") & (F.col("all_pages") < LEAST_PAGES)
    places = found.where("code = 0 AND support IS NOT NULL").select("host", "path", "all_pages")
    best = F.max(F.struct(named.cast("int"), "changing", F.when(article != "", article).otherwise(F.col("path")).alias("place")))
    chosen = places.join(slots, ["host", "path"]).where("changing > 0").groupBy("host").agg(best["place"].alias("place"))
    return chosen.join(slots.groupBy("host").agg(F.flatten(F.collect_list("texts")).alias("fixed")), "host")


def extract_text(pages: DataFrame) -> DataFrame:
    """Main text of every page of ``pages`` (page_id, url, html): ``page_id, url, text``.

    Blocks of the article are joined by one space, character references are
    decoded and white space is collapsed.  Null or empty html and pages without
    running text give an empty text; pages without a host in their url are
    treated as one site; repeated rows are kept and other columns are ignored.
    """
    hosted = pages.select("page_id", "url", "html", F.coalesce(F.regexp_extract("url", HOST, 1), F.lit("")).alias("host"))
    templates = written(site_templates(hosted), "site_templates").withColumnRenamed("host", "_host")

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            text = [
                main_text(html, place, () if fixed is None else fixed)
                for html, place, fixed in zip(batch.html, batch.place, batch.fixed, strict=True)
            ]
            yield pd.DataFrame({"page_id": batch.page_id, "url": batch.url, "text": text})

    placed = hosted.join(templates, F.col("host") == F.col("_host"), "left").select("page_id", "url", "html", "place", "fixed")
    return placed.mapInPandas(extract, "page_id long, url string, text string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of all pages, with its length."""
    return extract_text(read_corpus_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
