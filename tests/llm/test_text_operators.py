"""Main text, near duplicates, licences, decontamination and the two classifiers."""

import random

import numpy as np
import pytest
import xxhash

import corpus_pipeline
from ordercash.llm import decontamination, quality, toxicity
from ordercash.llm.licenses import LICENSE_TEXTS, find_licenses, telling_pairs
from ordercash.llm.main_text import extract_main_text, main_text
from ordercash.llm.simhash import fingerprint, fingerprint_links, fuzzy_keys, near_duplicates

DOCS = "doc_id long, text string, component_id string, item_id string"
BODY = "".join(f"<p>Sentence number {i} of the long story goes on and on here.</p>" for i in range(8))


@pytest.mark.parametrize("page, want", [
    ("<html><head><title>T</title><style>p{}</style></head><body><nav><a>Home</a></nav><div class=ad>Buy</div><article>"
     "<h1>Head &amp; more</h1><p><b>One\n two.<br><p>x</p></article><footer>&copy;</footer>", "Head & more\n\nOne two.\n\nx"),
    ("<div id=menu><a>a</a><a>b</a></div><div class=content><h2>Title</h2>" + BODY + "<p>Ok.</p></div>"
     "<div class='user-comments'><p>" + "A reader wrote this long remark. " * 9 + "</p></div>", None),
    ("<article><p>Text.</p><form><input>Name</form><aside>Also</aside><script>var a='<p>no</p>'</script></article>", "Text."),
    (None, ""), ("", ""), ("<p></p>", ""), ("just text", "just text"), ("<div><p>unclosed", "unclosed")])
def test_main_text(page, want):
    got = main_text(page)
    if want is None:
        assert got.startswith("Title\n\nSentence number 0") and got.endswith("Ok.") and "reader" not in got
    else:
        assert got == want


def test_main_text_without_an_article_element():
    page = ("<body><div id=menu><a href=/>Home</a></div><h1>Title</h1><div class=content>" + BODY + "</div><div><p>Last part.</p></div>"
            "<div><ul><li><a href=/a>Other page</a><li><a href=/b>Another page</a></ul></div><div class=footer>Imprint</div></body>")
    got = main_text(page).split("\n\n")
    assert (got[0], got[-1], len(got)) == ("Title", "Last part.", 10)


def test_names_made_from_headings_hide_nothing():
    page = ("<article><div class='entry-header'><h1>Title</h1></div><h2 id='related-work'>Related work</h2><p>One.</p>"
            "<section id='social-history'><h2 id='search-results'>Social history</h2><p>Two.</p></section>"
            "<section id='discussion'><p>Three.</p></section><section id='comments'><p>Nice!</p></section></article>")
    assert main_text(page).split("\n\n") == ["Title", "Related work", "One.", "Social history", "Two.", "Three."]


LINKS = "<ul>" + "".join(f"<li><a href=/{i}>Go {i}</a></li>" for i in range(9)) + "</ul>"


def test_dense_text_chooses_among_articles():
    teasers = "".join(f"<article><h2><a href=/{i}>Other story {i}</a></h2><p>Short.</p></article>" for i in range(5))
    assert main_text(f"{teasers}<article><h1>Title</h1>{BODY}</article>{teasers}").split("\n\n")[::8] == [
        "Title", "Sentence number 7 of the long story goes on and on here."]


def test_density_decides_where_names_only_hint_at_surroundings():
    page = f"<article>{BODY}<p class='ad-free'>This telephone is free of adverts.</p>{BODY}{LINKS}<div class='acme-share'>Mail it</div>{LINKS}</article>"
    got = main_text(page).split("\n\n")
    assert "This telephone is free of adverts." in got and "Mail it" not in got and "Go 8" in got
    assert main_text("<div class='acme-share'>Mail it</div>") == "Mail it"


def test_lines_far_from_dense_text_are_left_out_without_an_article():
    page = f"<h1>Title</h1>{LINKS}<div class=text>{BODY}</div>{LINKS}<div>Imprint</div>"
    got = main_text(page).split("\n\n")
    assert (got[0], got[-1][:17], len(got)) == ("Title", "Sentence number 7", 9)


def test_an_article_shorter_than_the_notice_beside_it():
    assert main_text(f"<article><h1>A</h1><p>Short.</p></article><div>{BODY}</div>") == "A\n\nShort."
    assert main_text("<article><math><mi>x</mi><mo>=</mo><mn>2</mn></math></article>") == "x=2"


def test_large_pages_without_end_tags():
    cells = "<table>" + "<tr><td>cell<td>x" * 20000
    assert main_text(cells).count("cell") == 20000
    assert main_text("<div>text" * 20000 + "</b>" * 20000).count("text") == 20000


def test_main_text_keeps_other_columns(spark):
    pages = spark.createDataFrame([(1, "u", "<p>a", "old"), (1, "u", None, None)], "page_id long, url string, html string, text string")
    assert sorted(map(tuple, extract_main_text(pages).collect())) == [(1, "u", ""), (1, "u", "a")]
    assert extract_main_text(pages.limit(0)).count() == 0


def slow_fingerprint(text):
    words = [w for w in "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
             .translate({i: " " for i in range(9, 14)}).split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups_equal_brute_force(spark):
    rng = random.Random(5)
    base = [" ".join(rng.choice(["An", "of", "the", "É", "x y", "tree", "run"]) + str(rng.randrange(40)) for _ in range(150))
            for _ in range(6)]
    texts = [None, "", " \t", "one", "One", "two words"]
    for text in base:
        for _ in range(25):
            words = text.split(" ")
            words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    prints = [slow_fingerprint(t) for t in texts]
    assert [fingerprint(t) for t in texts] == prints
    root = list(range(len(texts)))
    for _ in texts:
        root = [min(root[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 2) for i in range(len(texts))]
    rows = [(i, t, "a", None) for i, t in enumerate(texts)]
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == {i: (f"{p:016x}", r) for i, (p, r) in enumerate(zip(prints, root, strict=True))}
    assert len(set(root)) < len(set(prints))
    assert near_duplicates(spark.createDataFrame([], DOCS)).count() == 0


@pytest.mark.parametrize("around", [6, 300])
def test_links_join_what_differs_in_two_bits_and_nothing_else(spark, around):
    rng = random.Random(around)
    base = rng.getrandbits(64)  # one set of near values, small or large, and others by themselves
    prints = sorted({base ^ sum(1 << b for b in rng.sample(range(20, 64), rng.randrange(5))) for _ in range(around)}
                    | {rng.getrandbits(64) for _ in range(40)})
    signed = [p - (p >> 63 << 64) for p in prints]
    links = {(r.a, r.b) for r in fingerprint_links(spark.createDataFrame([(p,) for p in signed], "fingerprint long")).collect()}
    assert all(0 < ((a ^ b) & (1 << 64) - 1).bit_count() <= 2 for a, b in links)
    def groups(pairs):
        root = {p: p for p in signed}
        for _ in signed:
            before = dict(root)
            for a, b in pairs:
                root[a] = root[b] = min(root[a], root[b])
            if root == before:
                return root
    assert groups(links) == groups([(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 2])


def test_fingerprints_within_two_bits_share_a_key():
    rng = random.Random(2)
    for _ in range(500):
        one = rng.getrandbits(64)
        other = one ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(3)))
        at, keys = fuzzy_keys(np.array([one, other], dtype=np.uint64))
        assert set(keys[at == 0]) & set(keys[at == 1])


def test_licenses(spark):
    rows = [(1, "code\nReleased under the MIT license\nend"), (2, None), (3, ""), (4, "Licensed under the  Apache License version 2.0"),
            (5, LICENSE_TEXTS[2][1].replace(", ", ",\n")), (6, "one"), (7, "Licensed under nothing at all, friend."),
            (8, "word " * 5000), (4, "Licensed under the  Apache License version 2.0")]
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows], "doc_id long, text string, line string, dice string")
    got = sorted((r.doc_id, r.line, r.license_id) for r in find_licenses(docs).collect())
    assert got == [(1, 2, "MIT"), (4, 1, "Apache-2.0"), (4, 1, "Apache-2.0"), (5, 0, "MIT")]
    assert find_licenses(docs.limit(0)).count() == 0 and find_licenses(docs, ()).count() == 0


def test_licenses_inside_other_text(spark):
    # The names and the prose around the notices are made up for the test.
    prose = "\n".join(f"int value_{i} = compute(value_{i - 1}); // step {i} of the sum" for i in range(60))
    rows = [(1, "Copyright (c) 2020 Jane Doe. Released under the MIT License."), (2, prose + "\nLicensed under CC BY 4.0. Thanks!"),
            (3, "We wrote this in May. It is, as agreed, licensed under\nthe Apache License, version 2.0, and free."), (4, prose),
            (5, "Released under the MIT License. Licensed under CC BY 4.0.")]
    got = sorted((r.doc_id, r.line, r.license_id) for r in find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert got == [(1, 1, "MIT"), (2, 61, "CC-BY-4.0"), (3, 1, "Apache-2.0"), (5, 1, "CC-BY-4.0"), (5, 1, "MIT")]


def test_whole_licence_texts_and_source_headers(spark):
    # The names, programs and code around the licences are made up for the test.
    texts = dict(LICENSE_TEXTS[-11:])
    code = "\n".join(f"int value_{i} = compute(value_{i - 1}); // step {i} of the sum" for i in range(60))
    gpl = ("/* Sum, a program that adds.\n * This program is free software: you can redistribute it and/or modify\n * it under the terms of the "
           "GNU General Public License as published by\n * the Free Software Foundation, either version 3 of the License, or\n"
           " * (at your option) any later version.\n */\n")
    rows = [(1, "MIT License\n\nCopyright (c) 2020 Jane Doe\n\n" + texts["MIT"]), (2, gpl + code),
            (3, "/* Copyright Jane Doe\n" + texts["BSD-2-Clause"] + "*/\n" + code)]
    rows += [(10 + i, "Copyright (c) 2020 Jane Doe\n\n" + text) for i, text in enumerate(texts.values())]
    got = sorted((r.doc_id, r.line, r.license_id) for r in find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert got == [(1, 0, "MIT"), (2, 2, "GPL-3.0"), (3, 2, "BSD-2-Clause"), *((10 + i, 0, name) for i, name in enumerate(texts))]


def test_leaks_with_edits_anywhere_in_the_text(spark):
    rng = random.Random(3)

    def words(n):
        return [f"w{rng.randrange(3000)}" for _ in range(n)]

    items = [words(rng.randrange(1, 60)) for _ in range(60)]
    docs, want = [(900, None), (901, ""), (902, " ".join(words(3000)))], set()
    for i, item in enumerate(items):
        own = list(item)
        for _ in range(len(own) // 6):
            own[rng.randrange(len(own))] = "other"
        if len(item) > 4:  # shorter ones also occur by chance
            docs.append((i, " ".join(words(200)) + "\n" + ", ".join(own).upper() + "! " + " ".join(words(rng.randrange(3)))))
            want.add((i, i))
    d = spark.createDataFrame([(*r, "a", "b") for r in docs], DOCS)
    b = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items) if len(t) > 4] + [(99, None), (98, "")], "item_id long, text string")
    for block_words in (500_000, 700):
        got = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(d, b, block_words=block_words).collect()}
        assert got <= want and len(got) >= 0.95 * len(want)
    kept = {r.doc_id for r in decontamination.without_leaks(d, b).collect()}
    assert {900, 901, 902} <= kept and not kept & {i for i, _ in got}
    assert decontamination.find_leaks(d, b.limit(0)).count() == 0 and decontamination.find_leaks(d.limit(0), b).count() == 0


def test_rows_are_kept_and_dropped_on_their_own(spark):
    rng = random.Random(8)
    one, two, three, item = (" ".join(f"w{rng.randrange(5000)}" for _ in range(80)) for _ in range(4))
    # The first document is loaded twice, and some rows have no doc_id.
    docs = spark.createDataFrame([(2, one), (2, one), (7, one), (None, one), (None, two), (None, two), (5, three)],
                                 "doc_id long, text string")
    kept = sorted(((r.doc_id or 0), r.text[:20]) for r in corpus_pipeline.one_of_each(spark, docs, "").collect())
    assert len(kept) == 3 and (2, one[:20]) in kept and (5, three[:20]) in kept
    docs = spark.createDataFrame([(None, "a " + item), (1, "b " + item), (1, one), (None, two)], "doc_id long, text string")
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    left = decontamination.without_leaks(docs, items)
    assert left.columns == ["doc_id", "text"] and {tuple(r) for r in left.collect()} == {(1, one), (None, two)}


def test_edit_distance_to_a_stretch():
    item = np.array([1, 2, 3, 4], dtype=np.uint32)
    for text, want in (([9, 1, 2, 3, 4, 9], 0), ([1, 3, 4], 1), ([1, 2, 8, 3, 4], 1), ([7, 7], 4), ([], 4)):
        assert decontamination.edit_distance_within(item, np.array(text, dtype=np.uint32)) == want


@pytest.fixture(scope="module")
def labelled(spark, sf001):
    return spark.read.parquet(f"{sf001}/documents.parquet"), spark.read.parquet(f"{sf001}/labels.parquet")


def test_quality_on_held_out_documents(spark, labelled):
    from pyspark.sql import functions as F
    docs, labels = labelled
    net = quality.fit_quality(docs, labels)
    rows = docs.join(labels, "doc_id").filter(quality.held_out(F.col("doc_id"))).select(
        "quality", quality.quality_score(F.col("text"), net).alias("score")).toPandas()
    good, bad = (rows["score"][rows["quality"] == q].to_numpy() for q in (1, 0))
    assert (good[:, None] > bad[None]).mean() > 0.97 and ((rows["score"] >= 0.3) == rows["quality"]).mean() > 0.93
    odd = spark.createDataFrame([(None,), ("",), ("x" * 300_000,)], "text string")
    assert all(0 <= r[0] <= 1 for r in odd.select(quality.quality_score(F.col("text"), net)).collect())
    assert quality.fit_quality(docs.limit(0), labels) is None


def test_toxicity_chain_on_unseen_documents(spark, labelled):
    from pyspark.sql import functions as F
    docs, labels = labelled
    labels = labels.withColumn("junk", 1 - F.col("quality"))
    chain = toxicity.fit_toxicity(docs, labels.filter("doc_id % 4 != 0"), ["junk", "toxic"])
    rows = docs.join(labels, "doc_id").filter("doc_id % 4 = 0").select(
        F.col("toxic").alias("label"), toxicity.toxicity(F.col("text"), chain)["toxic"].alias("p")).toPandas()
    toxic, clean = (rows["p"][rows["label"] == y].to_numpy() for y in (1, 0))
    assert (toxic[:, None] > clean[None]).mean() > 0.9 and (clean >= 0.5).mean() < 0.05
    assert chain.predict([None, "", "x " * 100_000]).shape == (3, 2)
    none = toxicity.fit_toxicity(docs, labels.limit(0), ["junk", "toxic"])
    assert none.predict(["anything"]).tolist() == [[0.0, 0.0]]


def test_later_categories_see_earlier_ones():
    rng = random.Random(1)
    texts = [" ".join(rng.choice(["red", "blue", "green", "grey"]) for _ in range(6)) for _ in range(400)]
    first = np.array(["red" in t for t in texts], dtype=int)
    chain = toxicity.ToxicityChain(["a", "b"]).fit(texts, np.stack([first, first], axis=1))
    assert len(chain.models[1].extra) == 2 and chain.models[1].extra[0] > 0
    assert ((chain.predict(texts)[:, 1] >= 0.5) == first).all()


def test_texts_without_telling_pairs_cannot_be_similar():
    rng = random.Random(6)
    given = [[f"{a} {b}" for a, b in zip(words, words[1:], strict=False)]
             for words in (rng.sample([f"w{i}" for i in range(40)], n) for n in (2, 3, 5, 9, 30))]
    telling = set(telling_pairs(given, 0.8))
    for pairs in given:
        left = [p for p in pairs if p not in telling]
        assert 2 * len(left) / (len(left) + len(pairs)) < 0.8


@pytest.mark.parametrize("kind", ["changed", "extra", "missing"])
def test_passages_at_the_largest_distance_are_caught(kind):
    """Made-up items hidden in made-up texts with a fifth of their words changed, added or left out."""
    rng = np.random.default_rng(8)
    items = [(i, rng.integers(1, 1 << 32, rng.integers(10, 60), dtype=np.uint32)) for i in range(600)]
    texts = []
    for _, item in items:
        edits = int(0.2 * len(item))
        at = np.sort(rng.choice(len(item), edits, replace=False))
        new = rng.integers(1, 1 << 32, edits, dtype=np.uint32)
        if kind == "changed":
            passage = item.copy()
            passage[at] = new
        else:
            passage = np.delete(item, at) if kind == "missing" else np.insert(item, at, new)
        texts.append(np.concatenate([rng.integers(1, 1 << 32, 30, dtype=np.uint32), passage, rng.integers(1, 1 << 32, 30, dtype=np.uint32)]))
    samples = 3
    index = decontamination.ItemIndex(items, 0.2, decontamination.Walks(decontamination.repeats_for(0.95, samples), samples))
    found = {(text, item) for text, item, _, _ in index.leaks(texts)}
    assert all(text == item for text, item in found) and len(found) >= 0.95 * len(items)
