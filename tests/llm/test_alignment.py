"""Aligned tokenizers against a plain alignment of whole texts."""

import os
from collections import Counter
from hashlib import sha256

import pytest
from tokenizers import Tokenizer

from ordercash.llm.alignment import WordAligner, align_tokenizers, split_words

A = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
B = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
# Made-up texts with odd spacing, scripts, signs and the strings of special tokens.
TEXTS = ["", None, " ", "a", "a ", " a", "the  cat", "a   b    the     dog", "a\n b", "a\n  b", "a \n b", "x \ny", "tokenization is unbelievable, isn't it?",
         "café café", "▁ x", "<|endoftext|> <s> </s>", "日本語 \U0001f642 ok", "a\x00b c", "ﬁx", "12345 6,789.00",
         "internationalisation " * 40, "internationalisation " * 40, "  indented\n\n   text   here  ", " a 　b", "a\x1c b \x1cc"]


HF = Tokenizer.from_file(A)
HF.encode_special_tokens = True


def plain(known, text):
    """Groups and links of a whole text, by comparing all byte ranges."""
    if not text:
        return [], []
    a = HF.encode(" " + text, add_special_tokens=False).ids
    b = known.b.encode(text)
    whole = (" " + text).encode()
    if b"".join(known.a_bytes[i] for i in a) != whole or b"".join(known.b_bytes[i] for i in b) != whole:
        return [], []

    def ranges(ids, size):
        out, end = [], 0
        for i in ids:
            out.append((i, end, end + len(size[i])))
            end += len(size[i])
        return out

    ra, rb = ranges(a, known.a_bytes), ranges(b, known.b_bytes)
    links = [(i, j) for i, s, e in ra for j, t, f in rb if s < f and t < e]
    groups, start = [], 0
    for cut in sorted({e for _, _, e in ra} & {e for _, _, e in rb}):
        groups.append(([i for i, s, _ in ra if start <= s < cut], [j for j, s, _ in rb if start <= s < cut]))
        start = cut
    return groups, links


@pytest.mark.parametrize("block_chars", [1, 1 << 21])
def test_alignment_equals_a_plain_one(spark, block_chars):
    docs = spark.createDataFrame([(i if i else None, t, "clash") for i, t in enumerate(TEXTS)], "doc_id long, text string, block string")
    known = WordAligner(A, B)
    found = {r.doc_id: r for r in align_tokenizers(docs.repartition(3), A, B, block_chars).collect()}
    assert len(found) == len(TEXTS)
    all_links = [plain(known, t)[1] for t in TEXTS]
    count = Counter(link for links in all_links for link in links)
    best = {}
    for (_, j), n in count.items():
        best[j] = max(best.get(j, 0), n)
    for i, text in enumerate(TEXTS):
        groups, links = plain(known, text)
        r = found[i if i else None]
        written = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        assert r.groups_sha256 == (sha256(written.encode()).hexdigest() if groups else ""), text
        assert (r.n_a, r.n_b) == (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups))
        assert (r.n_groups, r.n_links) == (len(groups), len(links))
        assert r.count_sum == sum(count[x] for x in links)
        assert r.n_best == sum(count[x] == best[x[1]] for x in links)


def test_no_documents(spark):
    assert align_tokenizers(spark.createDataFrame([], "doc_id long, text string"), A, B).count() == 0


def test_words_are_cut_only_where_no_token_reaches_across():
    assert split_words("a b\nc") == ["a", "b\nc"]
    assert split_words("a  b c ") == ["a  b", "c "]
    assert split_words("a\n \nb") == ["a\n \nb"]
