import os
import random
import re
from collections import Counter

from trackreel.llm import jobs, quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_measures(text):
    words = WORD.findall(text or "")
    windows = Counter(zip(words, words[1:], words[2:], strict=False))
    covered = {
        i + k for i, w in enumerate(zip(words, words[1:], words[2:], strict=False)) if windows[w] > 1 for k in range(3)
    }
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(covered),
    )


def columns(r):
    return r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words


def test_measures_against_plain_python(documents):
    draw = random.Random(2)
    texts = ["", None, " \n\t\x0b\x0c\r ", "a", "a a", "a a a a", "é é # x\n\n x\nx\n x", "a b c"]
    for _ in range(200):
        n = draw.choice([3, 10, 60, 300])
        texts.append("".join(draw.choice(["a", "b", "cc", "é"]) + draw.choice([" ", " ", "\n", "  ", "|"]) for _ in range(n)))
    got = quality.measures(documents(list(enumerate(texts)))).collect()
    assert [columns(r) for r in sorted(got)] == [plain_measures(x) for x in texts]


def test_accuracies_are_learned_without_labels(spark):
    draw = random.Random(3)
    right, rows, truth = [0.95, 0.9, 0.8, 0.7, 0.6], Counter(), []
    for _ in range(20_000):
        good = draw.random() < 0.7
        votes = tuple((1 if (draw.random() < a) == good else -1) if draw.random() < 0.8 else 0 for a in right)
        rows[votes] += 1
        truth.append((votes, good))
    votes = spark.createDataFrame([(list(v), n) for v, n in rows.items()], "votes array<int>, count long")
    learned = quality.learn_accuracies(votes.coalesce(1).checkpoint(), len(right), rounds=30, guess_weight=0.001)
    assert abs(learned.share - 0.7) < 0.05
    assert all(abs(1 - good - a) < 0.05 for good, a in zip(learned.good, right, strict=True))
    assert all(abs(bad - a) < 0.05 for bad, a in zip(learned.bad, right, strict=True))


def test_labelled_documents(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    judged = jobs.quality_report(spark, data_dir).join(spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id")
    counts = {(r.quality, r.kept): r["count"] for r in judged.where("not base_failed").groupBy("quality", "kept").count().collect()}
    assert counts[1, True] >= 0.99 * (counts[1, True] + counts.get((1, False), 0)), counts
    assert counts[0, False] >= 0.9 * (counts[0, False] + counts.get((0, True), 0)), counts


def test_odd_rows(documents):
    assert quality.quality_report(documents([])).count() == 0
    rows = [(None, None, 7), (1, "x", 7), (1, "x", 7)]
    got = quality.judge(documents(rows, "doc_id long, text string, n_words int")).collect()
    assert sorted(r.n_words for r in got) == [0, 1, 1] and all(0 <= r.p_good <= 1 for r in got)
