"""Prefix hashes against plain string comparison, and fingerprints of documents in order."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from ordercash.llm import fingerprints
from ordercash.llm.fingerprints import PrefixHashes, fingerprint_documents, likeness


def words(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(n))


@pytest.mark.parametrize("segment", [7, 1 << 18])
def test_spans_and_common_extensions(monkeypatch, segment):
    monkeypatch.setattr(fingerprints, "SEGMENT", segment)
    rng = random.Random(1)
    for _ in range(60):
        a = "".join(rng.choices("ab\U0001f642", k=rng.randint(0, 40)))
        b = "".join(rng.choices("ab\U0001f642", k=rng.randint(0, 40)))
        f, g = PrefixHashes.of(a), PrefixHashes.of(b)
        i, j = rng.randint(0, len(a)), rng.randint(0, len(b))
        same = next((k for k in range(min(len(a) - i, len(b) - j)) if a[i + k] != b[j + k]), min(len(a) - i, len(b) - j))
        assert f.common_extension(i, g, j) == same
        assert (f.span(i, len(a) - i) == g.span(j, len(b) - j)) == (a[i:] == b[j:])
        joined = f.spliced(i, g, j)
        assert [x.tolist() for x in joined.values] == [x.tolist() for x in PrefixHashes.of(a[:i] + b[:j]).values]


def test_likeness_is_the_common_share():
    rng = random.Random(2)

    def near(a, b):
        return likeness(PrefixHashes.of(a).fingerprint(), PrefixHashes.of(b).fingerprint())

    for n in (40, 300, 5000):
        text, other = words(rng, n), words(rng, n)
        half = len(text) // 2
        assert near(text, text) == 1
        assert near(text, other) < 0.05
        assert 0.3 < near(text, text[:half] + other[:half]) <= 0.55
        assert 0.3 < near(text, other[:half] + text[half:]) <= 0.55
        assert near(text, text[:half] + " inserted words " + text[half:]) > 0.6
    assert near("", "") == 1 and near("", "a") == 0 and near("a", "b") == 0
    assert near("ab" * 50_000, "ab" * 50_000 + "c") <= 1 and len(PrefixHashes.of("ab" * 50_000).fingerprint()) < 3000


def expected(rows):
    rows = sorted(rows, key=lambda r: (-r[0], r[1] or ""))
    for (doc_id, text), (_, following) in zip(rows, rows[1:] + rows[:1], strict=True):
        text, following = text or "", following or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        prints = [PrefixHashes.of(t).fingerprint() for t in (text, edited, following)]
        yield (doc_id, len(text), sha256(edited.encode()).hexdigest(), prints[0], prints[1],
               likeness(prints[0], prints[1]), likeness(prints[0], prints[2]))


@pytest.mark.parametrize("n", [0, 1, 2, 300])
def test_documents_are_edited_with_the_next_one(spark, n):
    rng = random.Random(n)
    rows = [(i * 7 % 1009, rng.choice([None, "", "é\U0001f642", words(rng, 3), words(rng, 80)])) for i in range(n)]
    rows += [rows[i] for i in range(0, n, 50)] + ([(2000, "top"), (2000, "tip"), (2000, "top")] if n == 300 else [])
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("bucket", F.lit("clash"))
    assert sorted(map(tuple, fingerprint_documents(df).collect())) == sorted(expected(rows))


def test_null_ids_come_last(spark):
    df = spark.createDataFrame([(None, "zz"), (5, "aa"), (None, "yy")], "doc_id long, text string")
    out = {(r.doc_id, r.edited_sha256) for r in fingerprint_documents(df).collect()}
    assert out == {(i, sha256(t.encode()).hexdigest()) for i, t in [(5, "ay"), (None, "yz"), (None, "za")]}
