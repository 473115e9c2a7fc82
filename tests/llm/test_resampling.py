import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from trackreel.llm import resampling


def runs(text):
    """Runs of one to three words, spelled out."""
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower)
    return len(words), [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def plainly(docs, target):
    """(n_features, weight, score, rank) of each document, one after the other."""
    bucket = lambda run: zlib.crc32(run.encode()) % 10000
    s = Counter(bucket(r) for _, text in docs for r in runs(text)[1])
    t = Counter(bucket(r) for text in target for r in runs(text)[1])
    gain = lambda b: math.floor(
        1000 * math.log((t[b] + 1) * (s.total() + 10000) / ((s[b] + 1) * (t.total() + 10000)))
    )
    rows = {}
    for key, text in docs:
        n_words, features = runs(text)
        weight = sum(gain(bucket(r)) for r in features)
        h = int(hashlib.sha256(f"42:{key}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows[key] = (n_words, len(features), weight, score)
    enough = sorted((-r[3], key) for key, r in rows.items() if r[0] >= 20)
    rank = {key: i for i, (_, key) in enumerate(enough[: len(enough) * 5 // 100], 1)}
    return {key: (*r[1:], rank.get(key)) for key, r in rows.items()}


TEXTS = ["", None, "One", "Ünï-code ÉCOLE straße 日本語 x", "a  b\nc\ta,b;c " * 9, "w" * 5000 + " end", "\x00 \x7f ~", "İI ẞ K"]


def test_equals_the_plain_version(spark, documents):
    texts = [*TEXTS, *(" ".join(f"w{i * j % 41}" for j in range(i)) for i in range(120))]
    target = ["w1 w2 w3 w4", "end", None, "A b C", "w7 " * 30]
    docs = documents(list(enumerate(texts)))
    want = plainly(list(enumerate(texts)), target)
    got = resampling.resampling_report(docs, spark.createDataFrame([(t,) for t in target], "text string")).collect()
    assert {r.doc_id: (r.n_features, r.weight, r.score, r.rank) for r in got} == want
    assert sum(r.rank is not None for r in got) == 5


def test_odd_tables(spark, documents):
    empty = documents([])
    assert resampling.resampling_report(empty, empty).count() == 0
    odd = documents([(1, "a b", "x"), (1, "a b", "x"), (None, "c", None)], "doc_id long, text string, weight string")
    got = resampling.importance(odd, empty.select("text")).collect()
    assert [r.n_words for r in got] == [2, 2, 1] and got[0].weight == got[1].weight
    assert resampling.resampling_report(odd, empty).count() == 3


@pytest.mark.parametrize("first, second", [(b"", b""), (b"ab", b""), (b"", b"xyz"), (b"some", b" word" * 999)])
def test_joined_crc(first, second):
    import numpy as np

    parts = [np.array([zlib.crc32(x)], np.uint32) for x in (first, second)]
    assert resampling.joined_crc(*parts, np.array([len(second)]))[0] == zlib.crc32(first + second)
