"""Quality of texts by weak supervision: simple rules vote, and their votes are weighed by accuracy.

Each rule votes good or bad for a text or abstains. Expectation-maximisation estimates from
the agreement of all votes how often each rule is right, without labels; a text is kept when
the posterior probability that it is good is at least one half. Everything runs as DataFrame
functions inside the JVM.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters that separate words.
SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"

#: Each rule is a pair of SQL conditions over the measures: when it votes bad, and when good.
#: Otherwise it abstains.
RULES = {
    "length": ("n_words < 50", "n_words >= 100"),
    "repeated_words": ("100 * n_repeat_words > 30 * n_words", "n_words >= 50 and 100 * n_repeat_words <= 10 * n_words"),
    "word_length": (
        "n_words > 0 and (word_chars > 12 * n_words or word_chars < 2.5 * n_words)",
        "word_chars between 3 * n_words and 9 * n_words",
    ),
    "symbols": ("10 * n_symbols > n_words", "50 * n_symbols <= n_words"),
    "symbol_words": ("4 * n_symbols > n_words", "n_symbols = 0"),
    "repeated_lines": ("n_lines > 0 and 2 * n_dup_lines > n_lines", "n_lines >= 3 and 20 * n_dup_lines <= n_lines"),
}

#: Rounds of expectation-maximisation.
ROUNDS = 12

#: First guess of the share of good texts, and of how often a rule that doesn't abstain votes bad
#: for bad and for good texts. Junk of one kind passes the rules against other kinds, so a
#: good vote says little and a bad one much.
FIRST_SHARE, FIRST_BAD, FIRST_GOOD = 0.8, 0.4, 0.005

#: Texts that the guess counts for, as a share of all texts. Without it the bad class would
#: settle on the most frequent kind of junk alone.
GUESS_WEIGHT = 1.0


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without ``text`` and with counts of its whole content; null counts as empty.

    ``n_repeat_words`` counts the words covered by three-word windows that the text holds
    twice or more. Windows are compared by a 64-bit hash, sorted with their positions.
    """
    kept = [c for c in docs.columns if c != text]
    words = F.filter(F.split("_text", f"[{SPACES}]+"), lambda w: w != "")
    lines = F.filter(F.split("_text", "\n"), lambda line: line.rlike(f"[^{SPACES}]"))
    read = docs.select(*kept, F.coalesce(text, F.lit("")).alias("_text"))
    split = read.select("*", words.alias("_words"), lines.alias("_lines"))
    windows = F.expr(
        "if(size(_words) < 3, array(), transform(sequence(0, size(_words) - 3), "
        "i -> xxhash64(_words[i], _words[i + 1], _words[i + 2])))"
    )
    hashed = split.select(
        *kept,
        F.size("_words").cast("long").alias("n_words"),
        F.char_length(_without(F.col("_text"), SPACES)).cast("long").alias("word_chars"),
        (F.char_length("_text") - F.char_length(_without(F.col("_text"), SYMBOLS))).cast("long").alias("n_symbols"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        windows.cast("array<bigint>").alias("_windows"),
    )
    # Only a text that repeats a window needs the positions of its windows.
    placed = hashed.withColumn(
        "_sorted",
        F.when(
            F.size(F.array_distinct("_windows")) < F.size("_windows"),
            F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
        ),
    )
    repeated = placed.withColumn(
        "_starts",
        F.expr(
            "sort_array(transform(filter(_sorted, (x, k) -> (k > 0 and _sorted[k - 1].h = x.h) "
            "or (k < size(_sorted) - 1 and _sorted[k + 1].h = x.h)), x -> x.i))"
        ),
    )
    covered = F.expr(
        "coalesce(aggregate(_starts, struct(0L as n, -3 as last), (a, i) -> "
        "struct(a.n + least(3, i - a.last) as n, i as last), a -> a.n), 0L)"
    )
    return repeated.withColumn("n_repeat_words", covered).drop("_windows", "_sorted", "_starts")


@dataclass
class Accuracies:
    """The share of good texts; how often each rule votes bad for bad and for good texts when it votes."""

    share: float
    bad: list[float]
    good: list[float]

    def posterior(self, votes: Column) -> Column:
        """Probability that a text is good, given its votes. Abstaining says nothing."""
        odds = F.lit(math.log(self.share / (1 - self.share)))
        for i, (b, g) in enumerate(zip(self.bad, self.good, strict=True)):
            says = F.when(votes[i] < 0, math.log(g / b)).when(votes[i] > 0, math.log((1 - g) / (1 - b))).otherwise(0.0)
            odds = odds + says
        return 1 / (1 + F.exp(-odds))


def add_votes(measured: DataFrame, rules: dict[str, tuple[str, str]] = RULES) -> DataFrame:
    """``measured`` with ``votes``, an array of 1 (good), -1 (bad) and 0 (abstains) in the order of the rules."""
    votes = [F.when(F.expr(bad), -1).when(F.expr(good), 1).otherwise(0) for bad, good in rules.values()]
    return measured.withColumn("votes", F.array(*votes).cast("array<int>"))


def learn_accuracies(
    votes: DataFrame, n_rules: int, rounds: int = ROUNDS, guess_weight: float = GUESS_WEIGHT
) -> Accuracies:
    """How rules vote for good and for bad texts, from ``votes`` and their ``count``.

    There are at most three to the power of ``n_rules`` rows, so each round is one small
    aggregation: every combination of votes gets its posterior under the last estimates, and
    the posteriors count how often each rule votes in which way for either class.
    """
    learned = Accuracies(FIRST_SHARE, [FIRST_BAD] * n_rules, [FIRST_GOOD] * n_rules)
    for _ in range(rounds):
        good = learned.posterior(F.col("votes"))
        rows = (
            votes.select(F.posexplode("votes").alias("rule", "vote"), "count", (F.col("count") * good).alias("good"))
            .groupBy("rule", "vote")
            .agg(F.sum("good").alias("good"), F.sum(F.col("count") - F.col("good")).alias("bad"))
        ).collect()
        if not rows:
            break
        found = {(r.rule, r.vote): r for r in rows}
        in_class = {c: sum(r[c] for r in rows if r.rule == 0) for c in ("good", "bad")}
        texts = sum(in_class.values())

        def votes_bad(c: str, first: float, share: float) -> list[float]:
            guess = guess_weight * texts * share
            cast = [[found[i, v][c] if (i, v) in found else 0.0 for v in (-1, 1)] for i in range(n_rules)]
            return [(bad + guess * first) / (bad + good + guess) for bad, good in cast]

        learned = Accuracies(
            (in_class["good"] + guess_weight * texts * FIRST_SHARE) / (texts * (1 + guess_weight)),
            votes_bad("bad", FIRST_BAD, 1 - FIRST_SHARE),
            votes_bad("good", FIRST_GOOD, FIRST_SHARE),
        )
    return learned


def judge(docs: DataFrame, text: str = "text", rules: dict[str, tuple[str, str]] = RULES) -> DataFrame:
    """``docs`` without ``text``, with its measures, votes and ``p_good``, the posterior quality.

    Null and empty texts have only zero counts and get the votes of a short text. Repeated
    rows are judged alike and all count. Input columns named like a measure are replaced.
    """
    made = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "votes", "p_good")
    # The measures are written once, so that texts are read and split only once.
    voted = add_votes(measures(docs.drop(*made), text), rules).checkpoint()
    learned = learn_accuracies(voted.groupBy("votes").count().checkpoint(), len(rules))
    return voted.withColumn("p_good", learned.posterior(F.col("votes")))


def quality_report(docs: DataFrame) -> DataFrame:
    """Per document: its counts, whether a hard limit fails, and whether it is kept.

    Fewer than 50 words, or half of the words in repeated windows, always fail.
    """
    judged = judge(docs.select("doc_id", "text"))
    failed = F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")
    return judged.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & (F.col("p_good") >= 0.5)).alias("kept"),
        "p_good",
    )
