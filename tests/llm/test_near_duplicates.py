import random

import numpy as np

from trackreel.llm import near_duplicates as near


def shingles(text):
    words = (text or "").split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def corpus(n=60, seed=3):
    draw = random.Random(seed)
    base = [" ".join(f"w{draw.randrange(400)}" for _ in range(draw.randrange(40, 160))) for _ in range(n)]
    texts = list(base)
    for x in base[: n // 2]:
        for _ in range(draw.randrange(1, 5)):
            words = x.split()
            for _ in range(draw.randrange(0, 4)):
                words[draw.randrange(len(words))] = "new"
            texts.append(" ".join(words))
    return [*texts, "short text", "short  text", "", None]


def expected(texts):
    sets = [frozenset(shingles(x)) for x in texts]
    distinct = list(dict.fromkeys(sets))
    linked = {s: [t for t in distinct if t != s and s and t and len(s & t) >= 0.8 * len(s | t)] for s in distinct}
    group = {s: s for s in distinct}

    def top(s):
        while group[s] != s:
            s = group[s]
        return s

    for s, others in linked.items():
        for t in others:
            group[top(s)] = top(t)
    least = {}
    for i, s in enumerate(sets):
        least.setdefault(top(s), i)
    return [(i, least[top(s)], sets.index(s), len(linked[s])) for i, s in enumerate(sets)]


def test_links_against_all_pairs(documents, monkeypatch):
    texts = corpus()
    want = expected(texts)
    assert [tuple(r) for r in sorted(near.find_links(documents(list(enumerate(texts)))).collect())] == want
    monkeypatch.setattr(near, "BLOCK", 2)  # families cut into blocks give the same links
    assert [tuple(r) for r in sorted(near.find_links(documents(list(enumerate(texts)))).collect())] == want


def test_prefix_length_reaches_recall():
    n = near.prefix_length()
    assert 1 - (1 - 0.8**n) ** near.TREES >= near.RECALL > 1 - (1 - 0.8 ** (n + 1)) ** near.TREES


def test_components_of_a_chain(spark):
    nodes = list(np.random.default_rng(1).permutation(200))
    edges = [(int(a), int(b)) for a, b in zip(nodes, nodes[1:], strict=False)] + [(900, 901)]
    found = near.components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert sorted(map(tuple, found)) == [(i, 0) for i in range(200)] + [(900, 900), (901, 900)]


def test_one_of_each_stays(documents):
    rows = [(3, "a b c d e f", "x"), (1, "a b c d e f", "y"), (1, "a b c d e f", "y"), (None, "q", "z"), (7, "other", "x")]
    kept = near.keep_one_of_each(documents(rows, "doc_id long, text string, class string")).collect()
    assert sorted((r.doc_id or 0, r["class"]) for r in kept) == [(0, "z"), (1, "y"), (7, "x")]
    assert near.find_links(documents([])).count() == 0
