import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa

from trackreel.llm import jobs, language_model


def tokens(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), "\n"]


def test_base_scores_against_plain_python(documents):
    texts = ["The cat SAT", "the cat sat \x0b on", "", None, "É é the the", *(f"the word{i % 5} x" for i in range(40))]
    held = [zlib.crc32(str(i).encode()) % 7 == 2 for i in range(len(texts))]
    counts = Counter(t for x, h in zip(texts, held, strict=True) if not h for t in tokens(x))
    n, v = sum(counts.values()), len(counts)
    rows = {r.doc_id: r for r in language_model.score_texts(documents(list(enumerate(texts)))).collect()}
    for i, x in enumerate(texts):
        want = sum(math.log10((counts[t] + 1) / (n + v + 1)) for t in tokens(x))
        r = rows[i]
        assert (r.held_out, r.n_tokens, r.train_tokens) == (held[i], len(tokens(x)), n)
        assert r.n_known == sum(counts[t] > 0 for t in tokens(x)) and math.isclose(r.base_score, want, rel_tol=1e-9)
        assert r.score < 0


def spelling(spark, counts):
    scores = language_model.spelling_scores(spark.createDataFrame(list(counts.items()), "word string, c long"))
    return {r.word: r.spelling for r in scores.collect()}


def test_bits_are_probabilities(spark):
    got = spelling(spark, {"the": 2500, "then": 250, "there": 250, "a": 1000, "and": 1000, "zzz": 0, "thx": 0})
    seen, unseen = [got[w] for w in ("the", "then", "there", "a", "and")], [got["zzz"], got["thx"]]
    assert sum(10**s for s in seen) < 1.0001 and min(seen) > max(unseen)


def shared_bits(a, b):
    return next((i for i in range(8) if (a ^ b) >> (7 - i) & 1), 8)


def test_counts_of_every_context_over_all_ranges(spark, monkeypatch):
    monkeypatch.setattr(language_model, "RANGE_BYTES", 500)
    draw = np.random.default_rng(1)
    words = {"".join(map(chr, w)): int(c) for w, c in zip(draw.integers(97, 101, (600, 7)), draw.integers(0, 5, 600), strict=True)}
    words |= {"é" * 40: 2, "é" * 41 + "x": 3, "\n": 9}
    followed = [Counter() for _ in range(language_model.PREDICTORS)]

    def contexts(word, i):
        padded = b"\0\0" + word
        return b"", padded[i + 1 : i + 2], (min(i, 15), padded[i + 1 : i + 2]), padded[i : i + 2], word[:i]

    for word, c in words.items():
        data = word.encode() + b" "
        for i, byte in enumerate(data):
            for k, context in enumerate(contexts(data, i)):
                for bits in range(9):
                    followed[k][context, bits, byte >> (8 - bits)] += c
    dealt = language_model.in_ranges(spark.createDataFrame(list(words.items()), "word string, c long"))
    counts = language_model.Counts.over(dealt)
    rows = dealt.toPandas()
    assert rows["range"].nunique() > 5 and len(counts.parent)
    for _, part in rows.groupby("range"):
        own = language_model.Range(pa.Table.from_pandas(part), counts)
        seen = np.concatenate([c for _, _, c in own.parts(100)])[own.which]
        starts = [(w.encode() + b" ", i) for w in part.word for i in range(len(w.encode()) + 1)]
        for (data, i), got in zip(starts, seen, strict=True):
            want = [[followed[k][x, bits, data[i] >> (8 - bits)] for bits in range(9)] for k, x in enumerate(contexts(data, i))]
            assert got.tolist() == want


def loss(weights, parts):
    total = 0
    for byte, n, counts in parts:
        for x, gate, bit in language_model.Mixer.inputs(byte, counts, 1):
            odds = np.clip((x * weights[gate]).sum(axis=1), -8, 8)
            total += (n * np.logaddexp(0, np.where(bit == 1, -odds, odds))).sum()
    return total


def test_weights_learned_in_one_pass_are_close_to_the_best(spark, monkeypatch):
    monkeypatch.setattr(language_model, "RANGE_BYTES", 50_000)
    draw = np.random.default_rng(2)
    words = {"".join(map(chr, w)): int(c) for w, c in zip(draw.integers(97, 117, (25_000, 5)), draw.zipf(1.5, 25_000) % 10_000 + 1, strict=True)}
    words["long" * 100] = 50_000
    dealt = language_model.in_ranges(spark.createDataFrame(list(words.items()), "word string, c long"))
    counts = language_model.Counts.over(dealt)
    mixer = language_model.learned(dealt, counts)
    parts = [p for _, part in dealt.toPandas().groupby("range") for p in language_model.Range(pa.Table.from_pandas(part), counts).parts(4096)]
    assert sum(n.sum() for _, n, _ in parts) == sum(c * (len(w) + 1) for w, c in words.items())
    best = language_model.Mixer()
    for _ in range(12):  # whole passes of Newton's method
        best.bends = np.tile(np.eye(language_model.PREDICTORS), (language_model.GATES, 1, 1))
        slope = np.zeros_like(best.weights)
        for byte, n, seen in parts:
            for x, gate, bit in best.inputs(byte, seen, 1):
                p = 1 / (1 + np.exp(-(x * best.weights[gate]).sum(axis=1)))
                np.add.at(slope, gate, (n * (bit - p))[:, None] * x)
                np.add.at(best.bends, gate, (n * p * (1 - p))[:, None, None] * x[:, :, None] * x[:, None, :])
        step = np.linalg.solve(best.bends, slope[:, :, None])[:, :, 0]
        best.weights += step / np.maximum(1, np.abs(step).max(axis=1, keepdims=True) / 2)
    first, online, least = (loss(w, parts) for w in (language_model.Mixer().weights, mixer.weights, best.weights))
    # Few words teach in one pass most of what many passes over them would.
    assert first - online > 0.75 * (first - least)


def test_order_of_words_counts(documents):
    rows = [(i, "the cat sat on the mat and the dog sat on the rug") for i in range(200)]
    rows += [(1000, "the cat sat on the rug"), (1001, "rug the on sat cat the")]
    got = {r.doc_id: r.score for r in language_model.score_texts(documents(rows)).collect()}
    assert got[1000] > got[1001] + 1


def test_words_further_back_count(documents):
    rows = [(i, " . ".join(["red is hot", "blue is cold"] * 10)) for i in range(100)]
    rows += [(1000, "red is hot . blue is cold"), (1001, "red is cold . blue is hot")]
    got = {r.doc_id: r.score for r in language_model.score_texts(documents(rows)).collect()}
    assert got[1000] > got[1001] + 1


def test_classes_at_a_place_are_probabilities(documents):
    order = language_model.class_order(documents([(i, f"a b c{i % 7} a") for i in range(50)]).select("text"))
    a, b = language_model.classes(pa.array(["a", "b", "\n"]), np.array([0, 1]))
    texts = np.array([[a, b, c, 0] for c in range(language_model.CLASSES)], np.uint16)
    third = order.log10(texts.ravel(), order.mixed()).reshape(texts.shape)[:, 2]
    assert math.isclose((10.0**third).sum(), 1, rel_tol=1e-3)


def test_known_words_score_better_than_by_frequency_alone(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rows = jobs.language_model_scores(spark, data_dir).where("held_out and n_known = n_tokens and n_tokens > 1").toPandas()
    assert len(rows) and rows.score.sum() > rows.base_score.sum()


def test_held_out_texts_take_fewer_bits_than_single_bytes_would(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    held = jobs.language_model_scores(spark, data_dir).where("held_out").toPandas()
    texts = spark.read.parquet(f"{data_dir}/documents.parquet").toPandas().set_index("doc_id").text
    data = Counter(b"".join(" ".join(tokens(texts[i])).encode() for i in held.doc_id))
    share = np.array(list(data.values())) / data.total()
    assert -held.score.sum() / math.log10(2) < -0.8 * data.total() * (share * np.log2(share)).sum()


def test_empty_table(documents):
    assert language_model.score_texts(documents([])).count() == 0


def test_odd_rows(documents):
    rows = [(None, "x" * 2_000_000, "a"), (None, None, "b"), (3, "", None), (3, "the \x00 é", None), (3, "the \x00 é", None)]
    scored = language_model.score_texts(documents(rows, "doc_id long, text string, block string")).collect()
    assert sorted(r.n_tokens for r in scored) == [1, 1, 2, 4, 4] and all(-1e9 < r.score < 0 for r in scored)
