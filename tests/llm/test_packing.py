import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from trackreel.llm import jobs, packing


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return tokenizer


def check(rows, ids_of):
    """Every id lies in exactly one piece, and pieces fill their sequences without gaps. Returns the padding."""
    by_document, by_sequence = {}, {}
    for r in rows:
        by_document.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
        assert r.length > 0 and len(r.ids) == 4 * r.length
    assert by_document.keys() == ids_of.keys()
    for key, pieces in by_document.items():
        pieces.sort(key=lambda r: r.start)
        assert [r.start for r in pieces] == np.cumsum([0, *(r.length for r in pieces)])[:-1].tolist()
        assert np.frombuffer(b"".join(r.ids for r in pieces), "<u4").tolist() == ids_of[key]
        assert {r.doc_tokens for r in pieces} == {len(ids_of[key])}
    for pieces in by_sequence.values():
        pieces.sort(key=lambda r: r.offset)
        assert [r.offset for r in pieces] == np.cumsum([0, *(r.length for r in pieces)])[:-1].tolist()
        assert pieces[-1].offset + pieces[-1].length <= packing.CAPACITY
    return 1 - sum(r.length for r in rows) / (packing.CAPACITY * len(by_sequence))


def test_documents_fill_their_sequences(spark, library, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    ids = {k: [*library.encode(t, add_special_tokens=False).ids, 0] for k, t in texts.items()}
    assert check(packing.pack(docs, jobs.vocabulary()).collect(), ids) < 0.02


def test_odd_texts(documents, library):
    texts = ["", None, "<|endoftext|>", "word " * 5000, " " * 300_000 + "x", "ab" * 40_000, "a", "a", "日本 🙂\r\n"]
    ids = {i: [*library.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(texts)}
    check(packing.pack(documents(list(enumerate(texts))), jobs.vocabulary()).collect(), ids)
    assert packing.pack(documents([]), jobs.vocabulary()).count() == 0
    odd = documents([(None, "a", 1), (7, "a", 2), (7, "a", 2)], "doc_id long, text string, ids int")
    assert [r.doc_id for r in packing.pack(odd, jobs.vocabulary()).orderBy("doc_id").collect()] == [None, 7, 7]


def test_classes_take_a_fixed_number_of_pieces():
    for length in range(1, 3000):
        pieces = packing.cuts(length)
        assert sum(n for _, n in pieces) == length
        assert all(k * n <= packing.CAPACITY and k * n > 0.8 * packing.CAPACITY for k, n in pieces)
