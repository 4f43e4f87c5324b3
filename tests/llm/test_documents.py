"""Document jobs against plain Python versions, over odd rows."""

import os
import time
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetlens.llm import bpe, licenses, packing, personal, quality, repeats, simhash
from tests.llm import plain

ROWS = plain.odd_documents()
VOCABULARY = os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def docs(spark):
    """The odd documents with extra columns that are named like results."""
    df = spark.createDataFrame(ROWS, "doc_id long, text string").repartition(3)
    return df.withColumns({"n_words": F.lit("own"), "ids": F.lit(1), "kept": F.lit(2), "simhash": F.lit(3), "personal": F.lit(4)})


def rows(df):
    return Counter(tuple(row) for row in df.collect())


def test_tokens_equal_the_library_and_decode_to_the_text(docs):
    ranks = bpe.load_ranks(os.path.join(VOCABULARY, "byte_bpe_50k.tiktoken"))
    encoder = bpe.encoding(ranks)
    decoded = bpe.decode(bpe.encode(docs, ranks), ranks)
    found = Counter((r["doc_id"], tuple(r["ids"]), bytes(r["decoded"])) for r in decoded.collect())
    assert found == Counter((i, tuple(encoder.encode_ordinary(t or "")), (t or "").encode()) for i, t in ROWS)


def test_license_phrases_stand_where_their_words_do(docs):
    found = Counter()
    for row in licenses.scan_licenses(docs).collect():
        found[row["doc_id"], row["n_words"], tuple(sorted((s["first"], s["label"]) for s in row["spans"] if s["base"]))] += 1
    expected = Counter()
    for i, text in ROWS:
        count, places = plain.phrases(text or "", licenses.PHRASES)
        expected[i, count, tuple(places)] += 1
    assert found == expected


def test_a_notice_with_a_lost_word_is_found(spark):
    text = "see permission is hereby granted free of charge to any person obtaining copy of this software now"
    spans = licenses.scan_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()["spans"]
    assert [(s["label"], s["first"]) for s in spans] == [("mit", 1)] and 0.75 <= spans[0]["share"] < 1


#: Opening words of licenses as projects print them, some shortened, and texts that only look like one.
NOTICES = {
    "This is free software; you can redistribute it and/or modify it under the same terms as Perl itself.": "perl",
    "This program is free software: you can redistribute it and/or modify it under the terms of the Artistic License 2.0.": "artistic",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License": "gpl",
    "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License": "lgpl",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License": "agpl",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "mpl-2.0",
    "This Source Code Form is subject to the terms of the Acme Public License, v. 2.0.": "",
    "Licensed under CC BY-NC 4.0": "cc-by-nc", "Licensed under CC BY-NC-ND 3.0": "cc-by-nc-nd", "Licensed under CC BY-SA 4.0": "cc-by-sa", "Licensed under CC BY 4.0": "",
    "Licensed under the Apache License 2.0": "apache-2.0", "Licensed under the Apache License, Version 1.1": "", "Released under MIT License": "mit",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated files": "mit",
    "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and": "bsl-1.0",
    "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted": "isc",
}


def test_notices_get_the_label_of_their_own_license(spark):
    texts = [*NOTICES, "\n\n".join(NOTICES)]
    found = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    labels = {r["doc_id"]: [s["label"] for s in sorted(r["spans"], key=lambda s: s["first"]) if not s["base"]] for r in found}
    expected = [[label] if label else [] for label in NOTICES.values()]
    assert [labels[i] for i in range(len(texts))] == [*expected, sum(expected, [])]


@pytest.mark.parametrize("length", [8, 35])
def test_repeated_passages_go_everywhere(docs, length):
    found = repeats.remove_repeats(docs, length, keep_spacing=False)
    expected = plain.repeats([t for _, t in ROWS], length)
    assert rows(found.select("doc_id", "n_words", "n_removed", F.coalesce("text", F.lit("")))) == Counter(
        (i, *want) for (i, _), want in zip(ROWS, expected)
    )


def test_kept_words_keep_their_spacing(spark):
    shared = " ".join(f"w{i}" for i in range(35))
    df = spark.createDataFrame([(1, f"one\n two {shared}\n\nthree  four"), (2, shared)], "doc_id long, text string")
    assert rows(repeats.remove_repeats(df).select("doc_id", "text")) == Counter([(1, "one\n two three  four"), (2, "")])


def test_personal_data_includes_every_base_span(docs):
    names = [kind.name for kind in personal.KINDS]
    found = Counter()
    for row in personal.find_personal_data(docs.drop("personal")).collect():
        found[row["doc_id"], ",".join(f"{names[s['kind']]}:{s['start']}:{s['end']}" for s in row["personal"] if s["sure"])] += 1
    assert found == Counter((i, plain.personal(t or "")) for i, t in ROWS)


def test_a_text_full_of_numbers_is_quick(spark):
    text = "12345, " * 300_000 + "4111 1111 1111 1111"
    began = time.time()
    spans = personal.find_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()["personal"]
    assert [(s["start"], s["end"]) for s in spans] == [(2_100_000, 2_100_019)] and time.time() - began < 60


def test_redaction_leaves_the_rest_of_the_text(spark):
    df = spark.createDataFrame([(1, "é me@site.org, 10.0.0.1 end"), (2, "nothing here"), (3, None)], "doc_id long, text string")
    assert rows(personal.redact(df)) == Counter([(1, "é [EMAIL], [IP] end"), (2, "nothing here"), (3, None)])


def test_vote_reliabilities_are_recovered():
    """Votes drawn with known reliabilities give the true class back for nearly all spans."""
    chance, counts, right = np.random.default_rng(1), Counter(), Counter()
    for truth in chance.random(20000) < 0.4:
        votes = chance.random(4) < (0.9 if truth else 0.15)
        code = int(votes @ [1, 2, 4, 8])
        counts[code] += 1
        right[code] += truth
    found = personal.span_probabilities(counts)
    assert sum(right[c] if found[c] > 0.5 else counts[c] - right[c] for c in counts) > 0.95 * 20000


def fingerprint(text, length=4):
    words = [w.decode() for w in (text or "").encode().lower().split()]
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + length]), 42) for i in range(max(1, len(words) - length + 1))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups_are_all_linked_chains(docs):
    prints = [fingerprint(t) for _, t in ROWS]
    group = list(range(len(ROWS)))
    for _ in ROWS:
        group = [min(group[j] for j in range(len(ROWS)) if (prints[i] ^ prints[j]).bit_count() <= 4) for i in range(len(ROWS))]
    least = {g: min((ROWS[i][0] for i in range(len(ROWS)) if group[i] == g and ROWS[i][0] is not None), default=None) for g in group}
    expected = Counter((ROWS[i][0], prints[i], least[group[i]]) for i in range(len(ROWS)))
    found = simhash.near_duplicates(docs).collect()
    assert Counter((r["doc_id"], r["simhash"] % 2**64, r["component_id"]) for r in found) == expected
    kept = simhash.one_of_each_group(docs)
    assert kept.count() == len(set(group)) and kept.columns == docs.columns


def test_every_close_pair_shares_a_covering_table():
    masks, chance = simhash.covering_masks(4), np.random.default_rng(3)
    for _ in range(3000):
        flips = sum(1 << int(b) for b in chance.choice(64, 4, replace=False))
        assert any(not flips & mask for mask in masks)


def test_packing_holds_every_token_once(docs):
    path = os.path.join(VOCABULARY, "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    expected = Counter()
    for i, text in ROWS:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        for piece, at in enumerate(range(0, len(ids), 256)):
            expected[i, piece, at, zlib.crc32(ids[at : at + 256].tobytes())] += 1
    packed = packing.pack(docs.select("doc_id", "text"), path, size=256).collect()
    assert Counter((r["doc_id"], r["piece"], r["start"], zlib.crc32(r["ids"])) for r in packed) == expected
    ends = Counter()
    for r in sorted(packed, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends[r["sequence_id"]]
        ends[r["sequence_id"]] += r["length"]
    assert max(ends.values()) <= 256


def test_plans_come_close_to_the_bound():
    chance = np.random.default_rng(4)
    counts = Counter(np.clip(chance.lognormal(6, 1, 50_000).astype(int), 1, 2048).tolist())
    assert packing.best_plan(counts, 2048).sequences <= 1.002 * sum(k * v for k, v in counts.items()) / 2048 + 1


def test_quality_figures(docs):
    found = quality.apply_line_rules(docs).select("doc_id", *quality.MEASURES)
    assert rows(found) == Counter((i, *plain.rule_figures(t or "")) for i, t in ROWS)


def test_failing_lines_go_and_documents_that_lose_too_much(spark):
    clean = "\n".join(" ".join(f"word{i}of{j}" for i in range(12)) + "." for j in range(9))
    menu = "Home | News | Sport | About"
    texts = [clean, f"{menu}\n{clean}\nAll rights reserved.", "\n".join(f"buy### {i}*** now$$$" for i in range(40)), "too short", None]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: (r["kept"], r["clean_text"]) for r in quality.apply_line_rules(df).collect()}
    assert found[0] == (True, clean) and found[1] == (True, clean + "\n")
    assert not found[2][0] and not found[3][0] and found[4] == (False, None)


def test_empty_tables(spark, docs):
    none = docs.select("doc_id", "text").limit(0)
    ranks = bpe.load_ranks(os.path.join(VOCABULARY, "byte_bpe_50k.tiktoken"))
    for result in (
        bpe.decode(bpe.encode(none, ranks), ranks), licenses.scan_licenses(none), repeats.remove_repeats(none), personal.redact(none),
        simhash.near_duplicates(none), packing.pack(none, os.path.join(VOCABULARY, "word_bpe_49k.json")), quality.apply_line_rules(none),
    ):
        assert result.count() == 0


def test_ordinary_lines_pass_and_notices_fail():
    good = ["Come here!", "# Introduction", "x = y", "if (a[i] != b) { c[i] = d_1; }", "They share this house.", "And oftheshare onstor."]
    bad = ["All rights reserved.", "This site uses cookies.", "Share on Facebook", "BUY!! THIS!! NOW!!", "Home | News | Sport"]
    found = quality.measure(pa.array(["\n".join(good + bad)]), 0, 1.0)
    assert found["clean_text"][0].split("\n") == [*good, ""]


def test_short_notices_may_lose_a_word_but_not_their_name(spark):
    texts = {
        "Released under MIT License": ["mit"], "Licensed under the Apache License 2.0": ["apache-2.0"], "Released under the GPL license": [],
        "Licensed under CC BY-SA 4.0": ["cc-by", "cc-by-sa"], "It was released under the bridge": [],
    }
    found = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: sorted(s["label"] for s in r["spans"]) for r in found} == dict(enumerate(texts.values()))
