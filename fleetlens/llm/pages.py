"""Main text of web pages, told from boilerplate by markup and by what a host's pages repeat.

Pages are cut into text blocks.  Blocks in menus, footers, forms and the like go.  The others are compared
over all pages of the host: blocks that stand on several different pages are boilerplate and go.  A
declared article speaks for its blocks, so these go only when more pages share them.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetlens.llm.tables import written_by
from fleetlens.llm.words import slices

#: Elements whose text is never shown as text.
SKIPPED = set("script style noscript template head title button select textarea svg iframe object canvas".split())
#: Elements, and class, id and role words, that stand beside the main text.
ASIDE = set("nav footer aside menu dialog".split())
HINTS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|banner|cookies?|consent|notice|popup|modal|breadcrumbs?"
    r"|comments?|disqus|replies|related|share|sharing|social|newsletter|subscribe|promo)(?:$|[\s_-])",
    re.IGNORECASE,
)
#: Words that name a part of the layout, or a wrapper of the whole page that has or lacks it ("no-sidebar").
LAYOUT = re.compile(r"(?:^|[\s_-])(?:nav|navbar|navigation|menu|sidebar|footer|header|widget)(?:$|[\s_-])", re.IGNORECASE)
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
BLOCKS = HEADINGS | SKIPPED | ASIDE | set(
    "address article blockquote body center dd details div dl dt fieldset figcaption figure form header hr"
    " html li main ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements that an end tag, or a start tag that ends others, does not reach out of.
CELLS = set("table td th caption object template".split())
#: Start tags that end an open element whose end tag was left out: which, and where the search for it stops.
ROWS = set("tr tbody thead tfoot".split())
ENDS = {
    "li": ({"li"}, CELLS | {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, CELLS | {"dl"}), "dd": ({"dt", "dd"}, CELLS | {"dl"}),
    "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"}), "tr": ({"tr"}, {"table"}),
    **{tag: (ROWS - {"tr"}, {"table"}) for tag in ROWS - {"tr"}},
}
VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: A block of this many words on two different pages or more is boilerplate.
LONG = 8
#: A shorter block is boilerplate on this many different pages, if they are half of the host's or more.
SHORT_PAGES = 3
#: In a declared article a block is boilerplate from this many different pages on, as articles quote each other.
ARTICLE_PAGES = 5
#: An article that would lose more than this share of its words is a copy of others, and stays whole.
COPIED = 0.75


class Element(NamedTuple):
    tag: str
    hidden: bool
    beside: tuple[int, ...]  # the open elements that seem to stand beside the main text
    articles: tuple[int, ...]


class Blocks(HTMLParser):
    """Text blocks of a page, each with whether a declared article holds it."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.open = [Element("", False, (), ())]
        self.tags: Counter[str] = Counter()  # of the open elements
        self.text: list[tuple[str, tuple[int, ...]]] = []
        self.found: list[tuple[list[tuple[str, tuple[int, ...]]], bool]] = []
        self.layout: list[bool] = []  # of each element beside the text: a form or part of the layout
        self.articles: list[tuple[bool, tuple[int, ...]]] = []  # <article> rather than <main>, elements around it
        self.article_words: list[int] = []
        self.feed(html)
        self.close()
        self.end_block()
        skipped = self.skipped()
        texts = [(" ".join("".join(t for t, beside in parts if skipped.isdisjoint(beside)).split()), a) for parts, a in self.found]
        self.blocks = [(text, article) for text, article in texts if text]

    def skipped(self) -> set[int]:
        """The elements that do stand beside the main text, rather than around it."""
        parts = [(len(text.split()), beside) for texts, _ in self.found for text, beside in texts]

        def largest(without: set[int]) -> tuple[int, tuple[int, ...]]:
            """Words of the largest article, and the elements around it."""
            known = [(own, words, around) for (own, around), words in zip(self.articles, self.article_words) if words and without.isdisjoint(around)]
            return max(known, default=(False, 0, ()))[1:]

        def sizes(without: set[int]) -> tuple[int, Counter[int]]:
            words: Counter[int] = Counter()
            for n, beside in parts:
                if without.isdisjoint(beside):
                    words.update(dict.fromkeys((-1, *beside), n))
            return words[-1], words

        (_, around), (total, words) = largest(set()), sizes(set())
        skipped = {i for i, layout in enumerate(self.layout) if not layout and not (i in around and 2 * words[i] > total)}
        if any(self.layout):
            (article, around), (total, words) = largest(skipped), sizes(skipped)
            skipped |= {
                i for i, layout in enumerate(self.layout)
                if layout and i not in around and not (2 * words[i] > total and words[i] > 2 * article)
            }
        return skipped

    def end_block(self) -> None:
        if self.text:
            self.found.append((self.text, bool(self.open[-1].articles)))
        self.text = []

    def end(self, tags: set[str], within: set[str]) -> None:
        """End the innermost open element of ``tags``, and all in it, unless one of ``within`` holds it off."""
        if not any(self.tags[tag] for tag in tags):
            return
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in tags:
                self.tags.subtract(element.tag for element in self.open[i:])
                del self.open[i:]
                break
            if self.open[i].tag in within:
                break

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.end_block()
            if tag not in SKIPPED:
                self.end({"p"}, CELLS)
            if tag in ENDS:
                self.end(*ENDS[tag])
            if tag in HEADINGS and self.open[-1].tag in HEADINGS:
                self.tags[self.open.pop().tag] -= 1
        elif tag == "br":
            self.text.append((" ", self.open[-1].beside))
        if tag in VOID:
            return
        _, hidden, beside, articles = self.open[-1]
        declared = tag in ("article", "main")
        hints = "" if declared or tag in ("html", "body") else " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
        aside = tag in ASIDE or tag == "header" and not articles or HINTS.search(hints) is not None
        if aside or tag == "form" or LAYOUT.search(hints):
            beside += (len(self.layout),)
            self.layout.append(not aside)
        if declared:
            articles += (len(self.articles),)
            self.articles.append((tag == "article", beside))
            self.article_words.append(0)
        self.tags[tag] += 1
        self.open.append(Element(tag, hidden or tag in SKIPPED or any(k == "hidden" for k, _ in attrs), beside, articles))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_block()
        self.end({tag}, {"table"} if tag in CELLS | ROWS else CELLS if tag in BLOCKS else BLOCKS)

    def handle_data(self, data: str) -> None:
        top = self.open[-1]
        if not top.hidden:
            self.text.append((data, top.beside))
            for article in top.articles:
                self.article_words[article] += len(data.split())


def hashed(text: str) -> int:
    return int.from_bytes(blake2b(text.encode(), digest_size=8).digest(), "little", signed=True)


def described(html: str | None) -> list[dict]:
    """The blocks of a page.  ``beside`` names the two largest others, but none that is small next to this one.

    Pages that share a block but not what stands beside it are different pages; copies and near copies share both.
    """
    blocks = [{"text": text, "article": article, "words": text.count(" ") + 1, "hash": hashed(text)} for text, article in Blocks(html or "").blocks]
    largest = sorted({(b["words"], b["hash"]) for b in blocks})[-3:]
    for block in blocks:
        others = [key for words, key in largest if key != block["hash"] and 4 * words >= block["words"]][-2:]
        block["beside"] = hashed(str(others)) if others else 0
    return blocks


def repeated_blocks(parsed: DataFrame) -> DataFrame:
    """``host, hash, common`` of the boilerplate blocks; ``common`` ones are boilerplate in articles too."""
    blocks = parsed.select("host", F.explode("blocks").alias("b")).select("host", "b.hash", "b.words", "b.beside")
    counts = blocks.groupBy("host", "hash", "words").agg(F.count_distinct("beside").alias("n")).where("n > 1")
    totals = parsed.groupBy("host").agg(F.count_distinct(F.hash("blocks.hash")).alias("total"))
    short = (F.col("n") >= SHORT_PAGES) & (2 * F.col("n") >= F.col("total"))
    long = F.col("words") >= LONG
    return counts.join(totals, "host").where(long | short).select("host", "hash", (long & (F.col("n") >= ARTICLE_PAGES)).alias("common"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` for every row of ``pages`` (``page_id, url, html``).

    What a host repeats is counted over all its different pages, block by block, so a host of any size takes
    many tasks.  Copies and near copies of a page count as one and keep their text.  A null or empty page gives an
    empty text; pages without a host are judged together; repeated rows stay; an empty table gives an empty
    result.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]*)", 1)), F.lit(""))
    hosted = pages.select("page_id", "url", "html", F.xxhash64(host).alias("host"))
    blocks = StructType.fromDDL("blocks array<struct<text: string, article: boolean, words: int, hash: long, beside: long>>")
    schema = StructType([*hosted.drop("html").schema.fields, *blocks.fields])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            found = pa.array([described(html) for html in batch.column("html").to_pylist()], to_arrow_schema(blocks)[0].type)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("page_id", "url", "host")), found], names=schema.names)

    # In buckets, so that the texts are not shuffled to meet what is repeated.
    parsed = written_by(hosted.mapInArrow(parse, schema).withColumn("page", F.monotonically_increasing_id()), "page_blocks", "page")
    places = parsed.select("page", "host", F.explode(F.array_distinct("blocks.hash")).alias("hash"))
    repeated = places.join(repeated_blocks(parsed), ["host", "hash"]).groupBy("page").agg(
        F.collect_list("hash").alias("repeated"), F.collect_list(F.when(F.col("common"), F.col("hash"))).alias("common")
    )

    def words(blocks: Column) -> Column:
        return F.aggregate(blocks, F.lit(0), lambda n, b: n + b["words"])

    article = F.filter("blocks", lambda b: b["article"])
    copied = words(F.filter(article, lambda b: F.array_contains("common", b["hash"]))) > COPIED * words(article)
    gone = F.when(copied, F.array().cast("array<long>")).otherwise(F.col("common"))
    left = F.filter("blocks", lambda b: ~F.coalesce(F.array_contains(F.when(b["article"], F.col("gone")).otherwise(F.col("repeated")), b["hash"]), F.lit(False)))
    text = F.array_join(F.transform(left, lambda b: b["text"]), "\n\n")
    return parsed.join(repeated, "page", "left").withColumn("gone", gone).select("page_id", "url", text.alias("text"))
