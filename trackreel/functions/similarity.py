"""String similarity scores for record linkage.

All scores lie in 0-100 and rest on the length of the longest common
subsequence (LCS), computed with the bit-parallel method of Hyyrö (2004):
one bit per character of the shorter string, one word operation per
character of the longer one.

* ``ratio(a, b) = 200 * LCS(a, b) / (len(a) + len(b))``; 100 for two empty
  strings.
* ``partial_ratio``: the best ratio of the shorter string (length m) against
  every length-m window of the longer one and every prefix and suffix of it
  shorter than m; equal lengths are tried both ways; 0 if exactly one
  string is empty.
* ``token_set_ratio``: word sets A and B; 0 if either is empty, 100 if one
  contains the other; otherwise, with I the sorted common words and SA, SB
  I followed by each side's sorted remainder, the best of ``ratio(I, SA)``,
  ``ratio(I, SB)`` and ``ratio(SA, SB)``.

Scores divide once, from integers, so a threshold such as 50 is exact.

The Spark entry point is :func:`pair_scores`, an Arrow-batched pandas UDF
that scores a track name against both forms of a title and caches repeated
triples within a batch.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Executors may start in another directory than the driver, so this module
# travels with the UDF instead of being imported by name.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _bit_masks(pattern: str) -> dict[str, int]:
    masks: dict[str, int] = {}
    for i, ch in enumerate(pattern):
        masks[ch] = masks.get(ch, 0) | (1 << i)
    return masks


def lcs_length(a: str, b: str) -> int:
    """Length of the longest common subsequence of ``a`` and ``b``."""
    if not a or not b:
        return 0
    if len(a) > len(b):
        a, b = b, a
    masks = _bit_masks(a)
    full = (1 << len(a)) - 1
    v = full
    for ch in b:
        u = v & masks.get(ch, 0)
        v = ((v + u) | (v - u)) & full
    return len(a) - v.bit_count()


def ratio(a: str, b: str) -> float:
    total = len(a) + len(b)
    if total == 0:
        return 100.0
    return 200 * lcs_length(a, b) / total


def _prefix_lcs(pattern: str, text: str, count: int) -> list[int]:
    """LCS(pattern, text[:k]) for k = 1..count, in one pass over ``text``."""
    masks = _bit_masks(pattern)
    full = (1 << len(pattern)) - 1
    v = full
    out = []
    for ch in text[:count]:
        u = v & masks.get(ch, 0)
        v = ((v + u) | (v - u)) & full
        out.append(len(pattern) - v.bit_count())
    return out


def _window_lcs(short: str, long: str) -> np.ndarray:
    """LCS(short, long[i:i+m]) for every window start i, m = len(short).

    All windows advance together, side by side in one integer. Each has a spare bit above its
    own, which takes the carry of its sums.
    """
    m, width = len(short), len(short) + 1
    count = len(long) - m + 1
    own = {ch: f"{mask:0{width}b}" for ch, mask in _bit_masks(short).items()}
    absent = "0" * width
    masks = int("".join([own.get(ch, absent) for ch in reversed(long)]), 2)
    full = v = int(("0" + "1" * m) * count, 2)
    for _ in range(m):
        u = v & masks
        v = ((v + u) | (v - u)) & full
        masks >>= width
    left = f"{v:0{width * count}b}"
    return np.array([m - left[i : i + width].count("1") for i in range(width * (count - 1), -1, -width)])


def _partial_one_way(short: str, long: str) -> float:
    if short in long:
        return 100.0
    m = len(short)
    top = int(_window_lcs(short, long).max())
    # Best score so far as the fraction best_num / best_den (times 100).
    best_num, best_den = 2 * top, 2 * m
    if m > 1:
        prefixes = _prefix_lcs(short, long, m - 1)
        suffixes = _prefix_lcs(short[::-1], long[::-1], m - 1)
        for k, (p, s) in enumerate(zip(prefixes, suffixes), start=1):
            lcs = max(p, s)
            if 2 * lcs * best_den > best_num * (m + k):
                best_num, best_den = 2 * lcs, m + k
    return 100 * best_num / best_den


def partial_ratio(a: str, b: str) -> float:
    if not a and not b:
        return 100.0
    if not a or not b:
        return 0.0
    short, long = (a, b) if len(a) <= len(b) else (b, a)
    best = _partial_one_way(short, long)
    if len(short) == len(long) and best < 100.0:
        best = max(best, _partial_one_way(long, short))
    return best


def token_set_ratio(a: str, b: str) -> float:
    words_a, words_b = set(a.split()), set(b.split())
    if not words_a or not words_b:
        return 0.0
    common = words_a & words_b
    rest_a, rest_b = words_a - words_b, words_b - words_a
    if common and (not rest_a or not rest_b):
        return 100.0
    joined_common = " ".join(sorted(common))
    joined_a = " ".join(w for w in [joined_common, " ".join(sorted(rest_a))] if w)
    joined_b = " ".join(w for w in [joined_common, " ".join(sorted(rest_b))] if w)
    # The common words open both texts, so they are their own longest common subsequence with each.
    n = len(joined_common)
    return max(200 * n / (n + min(len(joined_a), len(joined_b))), ratio(joined_a, joined_b))


SCORES_TYPE = T.StructType(
    [
        T.StructField("token_set_primary", T.DoubleType()),
        T.StructField("token_set_original", T.DoubleType()),
        T.StructField("partial_primary", T.DoubleType()),
        T.StructField("partial_original", T.DoubleType()),
    ]
)


def score_frame(track: pd.Series, primary: pd.Series, original: pd.Series) -> pd.DataFrame:
    """Score each (track, primary title, original title) triple of a batch."""
    cache: dict[tuple[str, str, str], tuple[float, float, float, float]] = {}
    rows = []
    for key in zip(track.fillna(""), primary.fillna(""), original.fillna("")):
        hit = cache.get(key)
        if hit is None:
            t, p, o = key
            by_words, partial = token_set_ratio(t, p), partial_ratio(t, p)
            # Most titles have one form only.
            hit = (by_words, by_words, partial, partial) if o == p else (by_words, token_set_ratio(t, o), partial, partial_ratio(t, o))
            cache[key] = hit
        rows.append(hit)
    return pd.DataFrame(rows, columns=[f.name for f in SCORES_TYPE.fields], dtype="float64")


# Declared non-deterministic only so that filters on the scores are not
# pushed below the projection that computes them, which would score every
# pair twice.
_pair_scores_udf = F.pandas_udf(score_frame, returnType=SCORES_TYPE).asNondeterministic()


def pair_scores(track_key: Column, primary_key: Column, original_key: Column) -> Column:
    """Struct of the four similarity scores of a candidate pair."""
    return _pair_scores_udf(track_key, primary_key, original_key)
