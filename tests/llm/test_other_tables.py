"""Chat, vector and page jobs, and the whole corpus pipeline; all rows are made up for the tests."""

import math
import os
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fleetlens.llm import bpe, chat, pages, search
from tests.llm import plain

RANKS = bpe.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def test_chats_read_back_with_only_assistant_texts_learned(spark):
    turns = [
        (1, 1, "assistant", "<|end|> fine <\\|turn|> </s>"), (1, 0, "user", "say <|end|><|turn|>"), (1, 2, "assistant", ""),
        (2, 0, None, None), (2, 0, "assistant", "é\n"), (None, None, "user", "x"), (2, 0, "assistant", "é\n"), (3, 0, "<|body|>", "b"),
    ]
    formatted = chat.format_chats(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), RANKS)
    found = {r["conv_id"]: r for r in chat.read_chats(formatted, RANKS).collect()}
    for conv in {t[0] for t in turns}:
        own = sorted([(-1 if n is None else n, role or "", text or "") for c, n, role, text in turns if c == conv])
        assert [(t["role"], t["text"]) for t in found[conv]["turns"]] == [t[1:] for t in own]
        assert "".join(found[conv]["learned"]) == "".join(text for _, role, text in own if role == "assistant")
        assert found[conv]["formatted"].count("<|end|>") == len(own)  # those inside texts are escaped


def test_search_equals_all_products(spark):
    chance = np.random.default_rng(0)
    centre = chance.normal(size=(5, 8))
    table = [(i, (centre[i % 5] * (1 + i % 3) + chance.normal(size=8) * 0.05).tolist()) for i in range(300)]
    table += [(300, None), (301, [1.0, None] * 4), (302, [math.nan] * 8), (303, [0.0] * 8), (None, table[0][1]), table[20], (304, [1.0] * 3)]
    found = search.top_products(spark.createDataFrame(table, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, k=7)
    usable = [(i, np.floor(64 * np.array(v))) for i, v in table if v and all(x is not None and math.isfinite(x) for x in v) and len(v) == 8]
    expected = Counter()
    for q, (i, vector) in enumerate(usable):
        if i is not None and i % 20 == 0:
            scores = sorted((-int(v @ vector), math.inf if j is None else j) for r, (j, v) in enumerate(usable) if r != q)
            expected.update((i, rank, None if j == math.inf else j, -score) for rank, (score, j) in enumerate(scores[:7], 1))
    assert Counter(tuple(r) for r in found.collect()) == expected


def page(body):
    return f"<html><head><title>t</title></head><body><nav>Home</nav>{body}<footer>&copy; us</footer></body></html>"


def test_pages_keep_the_article_whole(spark):
    article = page("<div class='ad'>Buy</div><article><h1>A &amp; B</h1><p>one<br>two <b>three<p>four</p><form>mail</form><div class=comments>me too</div></article>")
    notice = "<p>this very same notice stands on each and every page here</p>"
    loose = [page(f"{notice}<p>unique text number {i} of its page</p><p>More</p>") for i in range(3)]
    rows = [(1, "http://a.org/1", article), (1, "http://a.org/1", article), (2, None, None), (3, "x", "<p>a&nbsp; b<"), (4, "http://b.org", "")]
    rows += [(10 + i, f"http://user@Host.com:80/{i}", html) for i, html in enumerate(loose)]
    found = Counter(tuple(r) for r in pages.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect())
    main = "A & B\n\none two three\n\nfour"
    texts = [main, main, "", "a b", "", *(f"unique text number {i} of its page" for i in range(3))]
    assert {k[0]: k[2] for k in found}[3].startswith("a b")
    assert Counter((k[0], k[2]) for k in found.elements() if k[0] != 3) == Counter((r[0], t) for r, t in zip(rows, texts) if r[0] != 3)


def test_pipeline_keeps_the_document_columns_until_it_packs(spark):
    """The extra columns are named like those that the stages use inside."""
    clashing = """root personal kept n_words clean_text simhash base_failed near s spans first last task number ids start length piece
        sequence_id offset __a __group __starts component_id least mask key""".split()
    docs = spark.createDataFrame([(i, t, "en", 7) for i, t in plain.odd_documents()], "doc_id long, text string, lang string, n_chars long")
    docs = docs.select("*", *[F.concat(F.lit(c), F.coalesce("doc_id", F.lit(-1))).alias(c) for c in clashing])
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
        assert docs.columns == columns
    for row in docs.collect():
        own = -1 if row["doc_id"] is None else row["doc_id"]
        assert [row[c] for c in clashing] == [f"{c}{own}" for c in clashing] and row["n_chars"] == len(row["text"])
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, "")
    assert {"doc_id", "ids", "sequence_id", "offset"} <= set(packed.columns) and packed.count() > 0


def test_wrappers_and_omitted_end_tags_do_not_hide_the_text():
    story = "<p>The whole story of the page stands in these words</p>"
    text = "The whole story of the page stands in these words"

    def found(body):
        return [text for text, _ in pages.Blocks(page(body)).blocks]

    assert found(f"<form><div class=sidebar>Links</div>{story}</form>") == [text]
    assert found(f"<div class='no-sidebar'><article>{story}</article></div><div class=sidebar>Links</div>") == [text]
    assert found(f"<div class='with-sidebar'>{story}</div><div class=related><article>Other</article></div>") == [text]
    assert found(f"<p class=share>Share{story}<ul><li class=ad>Buy<li>one</ul>") == [text, "one"]
    assert found(f"<table><tr><td class=menu>Home<td>{story}</table>") == [text]


def main_texts(spark, rows):
    found = pages.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    return {r["page_id"]: r["text"] for r in found.collect()}


def test_copies_of_a_page_are_one_page(spark):
    words = " ".join(f"w{i}" for i in range(20))
    rows = [(1, "http://a.org/a", page(f"<p>{words}</p><h2>Overview</h2>")), (2, "http://a.org/a?utm_source=feed", page(f"<p>{words}</p><h2>Overview</h2><script>2</script>"))]
    rows.append((3, "http://a.org/b", page("<h2>Overview</h2><p>another text</p>")))
    assert main_texts(spark, rows) == {1: f"{words}\n\nOverview", 2: f"{words}\n\nOverview", 3: "Overview\n\nanother text"}


def test_boilerplate_on_two_pages_of_a_large_host_goes(spark):
    notice = "<p>this notice of ten words stands on two pages only</p>"
    rows = [(i, f"http://a.org/{i}", page(f"<p>text {i} of its own</p>{notice if i in (7, 1900) else ''}")) for i in range(2000)]
    assert main_texts(spark, rows) == {i: f"text {i} of its own" for i in range(2000)}


def test_an_article_is_evidence_for_its_own_blocks_only(spark):
    notice = "<p>this closing notice of nine words ends every article</p>"
    rows = [(i, f"http://a.org/{i}", page(f"<article><p>text {i} of its own</p>{notice}</article>")) for i in range(6)]
    rows.append((6, "http://a.org/6", page("<div>the story itself</div><article>another story</article>")))
    assert main_texts(spark, rows) == {i: f"text {i} of its own" for i in range(6)} | {6: "the story itself\n\nanother story"}


@pytest.mark.parametrize("copies", [2, 5, 50])
@pytest.mark.parametrize("tag", ["article", "div"])
def test_near_copies_of_a_page_keep_their_text(spark, tag, copies):
    story = [" ".join(f"w{part}x{i}" for i in range(60)) for part in range(3)]
    html = "".join(f"<p>{part}</p>" for part in story)
    rows = [(i, f"http://a.org/{i}", page(f"<{tag}>{html}<p>Read {i} times</p></{tag}>")) for i in range(copies)]
    assert main_texts(spark, rows) == {i: "\n\n".join([*story, f"Read {i} times"]) for i in range(copies)}


def test_boilerplate_equals_a_plain_count(spark):
    """Blocks of one size; those on two different pages of a host or more go."""
    chance = np.random.default_rng(4)
    blocks = [" ".join(f"b{n}w{i}" for i in range(9)) for n in range(30)]
    own = [[f"page {i} has nine words of its very own here", *(blocks[n] for n in sorted(chance.choice(30, 3, False)))] for i in range(12)]
    rows = [(i, f"http://{'ab'[i % 2]}.org/{i}", page("".join(f"<p>{b}</p>" for b in part))) for i, part in enumerate(own)]
    on = Counter((i % 2, b) for i, part in enumerate(own) for b in part)
    assert main_texts(spark, rows) == {i: "\n\n".join(b for b in part if on[i % 2, b] == 1) for i, part in enumerate(own)}
    assert main_texts(spark, []) == {}


def test_unclosed_tags_take_linear_time():
    began = time.time()
    assert len(pages.Blocks("<b>one<p>two" * 40_000).blocks) == 40_001 and time.time() - began < 20
