import numpy as np

from trackreel.llm import mixing


def plain_raking(tokens, targets, keep, rounds=200):
    p = np.full(tokens.shape, keep)
    budget = keep * tokens.sum()
    for _ in range(rounds):
        for axis, target in enumerate(targets):
            others = tuple(a for a in range(tokens.ndim) if a != axis)
            factor = target * budget / (tokens * p).sum(axis=others)
            p = np.minimum(1, p * factor.reshape([-1 if a == axis else 1 for a in range(tokens.ndim)]))
    return p


def test_raking_against_numpy(spark):
    tokens = np.random.default_rng(4).integers(50, 200, (3, 2, 2)).astype(float)
    targets = [np.array([0.3, 0.3, 0.4]), np.array([0.45, 0.55]), np.array([0.5, 0.5])]
    rows = [
        (str(i), str(j), str(k), int(tokens[i, j, k]), float(targets[0][i]), float(targets[1][j]), float(targets[2][k]))
        for i, j, k in np.ndindex(tokens.shape)
    ]
    schema = "source string, lang string, topic string, tokens long, target_source double, target_lang double, target_topic double"
    raked = mixing.rake(spark.createDataFrame(rows, schema), keep=0.5, close=1e-5).collect()
    got = {(r.source, r.lang, r.topic): r.probability for r in raked}
    want = plain_raking(tokens, targets, 0.5)
    assert all(abs(got[str(i), str(j), str(k)] - want[i, j, k]) < 1e-3 for i, j, k in np.ndindex(want.shape))


def test_documents_are_drawn_by_their_probability(spark):
    rows = [(i, f"text {i} " + "word " * (i % 7), "big" if i % 3 else f"s{i % 5}", "en" if i % 2 else None) for i in range(3000)]
    docs = spark.createDataFrame([*rows, (None, None, None, None), rows[0]], "doc_id long, text string, source string, lang string")
    mixed = mixing.mix(docs).toPandas()
    assert len(mixed) == 3002 and mixed.probability.between(0, 1).all()
    assert abs(mixed.sampled.mean() - mixed.probability.mean()) < 0.03
    assert mixed[mixed.source == "big"].probability.mean() < mixed[mixed.source != "big"].probability.mean()
    assert mixing.mixing_report(docs.limit(0)).count() == 0


def test_copies_are_drawn_independently(spark):
    copies = [(i, "the same text", "a", "en") for i in range(1000)]
    repeated = [(7, "one row again and again", "b", "en")] * 1000
    empty = [(i, None, "c", "en") for i in range(2000, 3000)]
    docs = spark.createDataFrame([*copies, *repeated, *empty], "doc_id long, text string, source string, lang string")
    for _, rows in mixing.mix(docs).toPandas().groupby("source"):
        assert 0 < rows.probability.iloc[0] < 1 and abs(rows.sampled.mean() - rows.probability.mean()) < 0.06


def test_topics(documents):
    texts = {1: "Licensed under the Apache licence", 2: "a | b | c | d", 3: "x = 5", 4: "write to me@example.org", 5: "prose", 6: None}
    got = {r.doc_id: r.topic for r in mixing.with_topic(documents(list(texts.items()))).collect()}
    assert got == {1: "legal", 2: "tabular", 3: "technical", 4: "contact", 5: "prose", 6: "prose"}
