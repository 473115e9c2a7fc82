import hashlib
import os

import numpy as np
import pytest
import tiktoken

from trackreel.llm import bpe, jobs


@pytest.fixture(scope="module")
def vocabulary():
    return jobs.vocabulary()


@pytest.fixture(scope="module")
def library(vocabulary):
    return tiktoken.Encoding("own", pat_str=vocabulary.pattern, mergeable_ranks=vocabulary.ranks, special_tokens={})


TEXTS = [
    "The cat's hat, and 12345 mice!  \n\n  End.",
    "",
    None,
    "<|endoftext|> is plain text",
    "Straße señor Éire 日本語のテキスト 🙂🙂",
    "a" * 5000,
    "ab" * 300 + "xyzxyz" * 200,
    "天地玄黄宇宙洪荒" * 200,
    " \t\r\n\x0b ",
    "The cat's hat, and 12345 mice!  \n\n  End.",
]


def test_ids_equal_the_library(documents, vocabulary, library):
    got = {r.doc_id: r for r in bpe.encode_texts(documents(list(enumerate(TEXTS))), vocabulary).collect()}
    for i, text in enumerate(TEXTS):
        assert np.frombuffer(got[i].token_ids, "<u4").tolist() == library.encode_ordinary(text or "")


def test_digests_and_round_trip(documents, vocabulary):
    rows = bpe.token_digests(documents(list(enumerate(TEXTS))), vocabulary).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        assert r.decoded_sha256 == hashlib.sha256((TEXTS[r.doc_id] or "").encode()).hexdigest()


def test_long_and_short_merges_agree(vocabulary):
    rng = np.random.default_rng(1)
    for size in (1, 2, 7, 60, 250):
        piece = bytes(rng.choice(list(b"aabbcethr \xc3\xa9"), size).tolist())
        assert vocabulary._merge_rows([piece])[0].tolist() == vocabulary._merge_long(
            vocabulary.byte_ids[np.frombuffer(piece, np.uint8)]
        ).tolist()


def test_empty_table_and_clashing_column(documents, vocabulary):
    assert bpe.token_digests(documents([]), vocabulary).count() == 0
    odd = documents([(1, "x", "old"), (None, "x", None)], "doc_id long, text string, token_ids string")
    assert [r.token_ids for r in bpe.encode_texts(odd, vocabulary).collect()] == [b"W\x00\x00\x00"] * 2
