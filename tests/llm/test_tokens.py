"""Token ids, packed sequences and token files against the tokenizers library."""

import os
import sys
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordercash.llm.packing import pack_documents
from ordercash.llm.partition import near_equal_parts, pack_windows
from ordercash.llm.token_files import read_token_files, write_token_files
from ordercash.llm.tokens import TextEncoder

WORD = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BYTE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
# Made-up texts with odd spacing, signs, scripts and the strings of special tokens.
ODD = ["", " ", "  a  b", "a\n b", "a \n\n b\n", "it's 'tis we'll ''s x'_a _b__c", "İstanbul ΣΑΣ é á",
       "<|endoftext|> a", "１２ ²³x²3 don't 'quoted' it's5 '5s", "日本語 텍스트 🙂🙂", "a\x00b c", "tab\tx \ty", "x y  z"]


def plain(encoder, text):
    return encoder.tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("path", [WORD, BYTE])
def test_cached_pieces_give_the_ids_of_whole_texts(path):
    encoder = TextEncoder(path, limit=5)  # small, so that kept pieces are dropped in between
    for _ in range(2):
        assert [x.tolist() for x in encoder.encode(ODD)] == [plain(encoder, t) for t in ODD]


def test_partition_is_near_equal_and_fits():
    sizes = np.random.default_rng(0).integers(1, 4096, 300)
    sums = np.bincount(near_equal_parts(sizes, 40), weights=sizes, minlength=40)
    assert sums.sum() == sizes.sum() and sums.max() - sums.min() < 0.02 * sums.mean()
    assert sorted(np.bincount(near_equal_parts(np.array([8, 7, 6, 5, 4]), 2), weights=[8, 7, 6, 5, 4])) == [14, 16]
    window = pack_windows(sizes, 4096)
    assert np.bincount(window, weights=sizes).max() <= 4096
    assert sizes.sum() / (4096 * (window.max() + 1)) > 0.95


@pytest.fixture(scope="module")
def docs(spark):
    long = " ".join(f"w{i}" for i in range(9000))
    rows = [(i, t, "clash") for i, t in enumerate(ODD)] + [(100, None, "x"), (101, long, None), (102, "again", ""), (102, "again", "")]
    return spark.createDataFrame(rows, "doc_id long, text string, length string")


def test_pieces_cover_every_document_once(spark, docs):
    rows = pack_documents(docs.filter("doc_id != 102"), WORD, with_ids=True).toPandas()
    encoder = TextEncoder(WORD)
    texts = {r.doc_id: r.text for r in docs.collect()}
    for doc_id, pieces in rows.sort_values("start").groupby("doc_id"):
        ids = np.frombuffer(b"".join(pieces["ids"]), dtype="<u4")
        assert ids.tolist() == [*plain(encoder, texts[doc_id]), 2] and (pieces["doc_tokens"] == len(ids)).all()
        assert [zlib.crc32(x) for x in pieces["ids"]] == pieces["ids_crc32"].tolist()
    assert set(rows["doc_id"]) == set(texts) - {102}
    for _, pieces in rows.sort_values("offset").groupby("sequence_id"):
        assert pieces["offset"].tolist() == [0, *np.cumsum(pieces["length"])[:-1]] and pieces["length"].sum() <= 4096
    assert pack_documents(docs.filter("doc_id = 102"), WORD).count() == 2
    assert pack_documents(docs.limit(0), WORD).count() == 0


def test_token_files_round_trip_and_single_documents(spark, docs, tmp_path):
    files = write_token_files(docs, str(tmp_path / "tokens"), BYTE)
    back = read_token_files(spark, files).orderBy("start").collect()
    encoder = TextEncoder(BYTE)
    want = [(r.doc_id, [*plain(encoder, r.text), 2]) for r in docs.orderBy("doc_id").collect()]
    assert [(r.doc_id, r.ids) for r in back] == want
    assert [r.start for r in back] == [0, *np.cumsum([len(ids) for _, ids in want])[:-1]]
    assert all(r.ids_crc32 == zlib.crc32(np.array(r.ids, dtype="<u4").tobytes()) and r.n_tokens == len(r.ids) for r in back)
    one = read_token_files(spark, files, doc_ids=[5]).collect()
    assert [r.ids for r in one] == [dict(want)[5]]
    assert write_token_files(docs.limit(0), str(tmp_path / "none"), BYTE).count() == 0
    # A changed byte is noticed.
    name = files.orderBy(F.desc("tokens")).first()["file"]
    data = bytearray(open(name, "rb").read())
    data[len(data) // 3] ^= 0x55
    open(name, "wb").write(data)
    with pytest.raises(Exception, match="damaged|zstd|decompress|Decompress"):
        read_token_files(spark, files).collect()


def test_encoder_forgets_only_what_came_up_once():
    small, large = TextEncoder(WORD, limit=60), TextEncoder(WORD)
    for i in range(30):
        texts = ["the cat's paw, again", f"only{i} here{i} " + " ".join(f"w{i}x{k}" for k in range(20)), None, "two  spaces"]
        for a, b in zip(small.encode(texts), large.encode(texts), strict=True):
            assert a.tolist() == b.tolist()
        assert len(small.chunk) == len(small.chunks) == len(small.alone) <= 60 + 40
    small._forget()
    assert " paw," in small.chunk and "only29" not in small.chunk


@pytest.mark.parametrize("path", [WORD, BYTE])
def test_cuts_next_to_unusual_letters_and_white_space(path):
    # Made-up texts: a letter that lower case makes two characters, combining marks, and runs of white space.
    texts = ["x İ. y", "a.b\u0308!c", "=\u0338a", "one.\nTwo\n\nThree\t\tx\n", "a\n\n", "b\u00a0c\u3000d \u3000e", "x\x1fy\x85z", "..'s,'t a''ll"]
    encoder = TextEncoder(path)
    assert [x.tolist() for x in encoder.encode(texts)] == [plain(encoder, t) for t in texts]


def test_new_words_take_few_python_calls():
    encoder = TextEncoder(WORD)
    text = " ".join(f"{a}{b}{c}ing," for a in "bcdfghklmn" for b in "aeiou" for c in "bcdfghklmn" * 2) + " again" * 5000
    calls = 0

    def count(frame, event, arg):
        nonlocal calls
        calls += event in ("call", "c_call")

    sys.setprofile(count)
    try:
        ids = encoder.encode([text])[0]
    finally:
        sys.setprofile(None)
    assert ids.tolist() == plain(encoder, text)
    assert calls < 2000  # 500 different words
