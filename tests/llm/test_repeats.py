import hashlib
import random
from collections import Counter

from trackreel.llm import repeats


def brute_force(texts):
    data = [(x or "").encode() for x in texts]
    length = repeats.LENGTH
    times = Counter(x[p : p + length] for x in data for p in range(len(x) - length + 1))
    for x in data:
        gone = bytearray(len(x))
        for p in range(len(x) - length + 1):
            if times[x[p : p + length]] > 1:
                gone[p : p + length] = b"\1" * length
        kept = bytes(c for c, g in zip(x, gone, strict=True) if not g)
        runs = sum(g and not before for g, before in zip(gone, b"\0" + gone, strict=False))
        yield len(x), sum(gone), runs, hashlib.sha256(kept).hexdigest()


def prose(draw, n):
    return "".join(draw.choice("abcdefghij é\n") for _ in range(n))


def test_removed_bytes_against_brute_force(documents):
    draw = random.Random(8)
    shared = [prose(draw, n) for n in (380, 395, 420, 700, 2500)]
    texts = [prose(draw, 900) + s + prose(draw, draw.randrange(500)) for s in shared for _ in range(3)]
    texts += [s[draw.randrange(60) :] + prose(draw, 50) + s[: draw.randrange(300, len(s))] for s in shared]
    texts += [texts[0], "a" * 1500, "a" * 399, "ab" * 300, "b" + "ab" * 210, "", None, prose(draw, 400), shared[3][:400]]
    rows = sorted(repeats.repeat_report(documents(list(enumerate(texts)))).collect())
    assert [tuple(r)[1:] for r in rows] == list(brute_force(texts))


def test_empty_table(documents):
    assert repeats.repeat_report(documents([])).count() == 0
