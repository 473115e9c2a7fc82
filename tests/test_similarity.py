"""Similarity scorers against plain dynamic programming and their definitions."""

import time

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st

from trackreel.functions.similarity import _window_lcs, lcs_length, partial_ratio, ratio, token_set_ratio

ALPHABET = st.text(alphabet="abcde ", max_size=18)


def dp_lcs(a, b):
    prev = [0] * (len(b) + 1)
    for x in a:
        cur = [0]
        for j, y in enumerate(b, start=1):
            cur.append(prev[j - 1] + 1 if x == y else max(prev[j], cur[j - 1]))
        prev = cur
    return prev[-1]


def naive_ratio(a, b):
    return 100.0 if not a and not b else 200 * dp_lcs(a, b) / (len(a) + len(b))


def naive_partial(a, b):
    if not a and not b:
        return 100.0
    if not a or not b:
        return 0.0

    def one_way(s, l):
        m = len(s)
        best = max(naive_ratio(s, l[i:i + m]) for i in range(len(l) - m + 1))
        for k in range(1, m):
            best = max(best, naive_ratio(s, l[:k]), naive_ratio(s, l[-k:]))
        return best

    s, l = (a, b) if len(a) <= len(b) else (b, a)
    best = one_way(s, l)
    if len(a) == len(b):
        best = max(best, one_way(l, s))
    return best


@settings(max_examples=300, deadline=None)
@given(ALPHABET, ALPHABET)
def test_lcs_matches_dynamic_programming(a, b):
    assert lcs_length(a, b) == dp_lcs(a, b)


@settings(max_examples=300, deadline=None)
@given(ALPHABET, ALPHABET)
def test_partial_ratio_matches_definition(a, b):
    assert abs(partial_ratio(a, b) - naive_partial(a, b)) < 1e-9


@settings(max_examples=100, deadline=None)
@given(st.text(alphabet="ab", min_size=65, max_size=90), st.text(alphabet="ab", min_size=100, max_size=140))
def test_long_patterns_use_the_same_definition(a, b):
    assert abs(partial_ratio(a, b) - naive_partial(a, b)) < 1e-9


def test_token_set_rules():
    assert token_set_ratio("", "abc") == 0.0
    assert token_set_ratio("the idol", "idol the") == 100.0
    assert token_set_ratio("the idol show", "the idol") == 100.0
    assert token_set_ratio("ab cd", "ab ce") == max(ratio("ab", "ab cd"), ratio("ab", "ab ce"), ratio("ab cd", "ab ce"))


def test_published_scores():
    cases = [("the hills", "the idol", 80.0), ("after hours", "the idol", 50.0),
             ("the morning", "the idol", 71.42857142857143),
             ("house of balloons  glass table girls", "the idol", 53.333333333333336),
             ("dd", "the idol", 50.0), ("repeat after me interlude", "the idol", 50.0),
             ("hope", "spiderman into the spiderverse", 50.0), ("better now", "spiderman into the spiderverse", 50.0),
             ("lean wit me", "spiderman into the spiderverse", 63.63636363636363),
             ("liar", "cinderella", 66.66666666666667), ("dd", "fifty shades of grey", 50.0)]
    for a, b, want in cases:
        assert abs(max(token_set_ratio(a, b), partial_ratio(a, b)) - want) < 1e-9, (a, b)


@settings(max_examples=60, deadline=None)
@given(st.text(alphabet="abc", min_size=60, max_size=200), st.text(alphabet="abc", min_size=120, max_size=260))
def test_patterns_of_several_machine_words(a, b):
    short, long = sorted([a, b], key=len)
    expected = [dp_lcs(short, long[i : i + len(short)]) for i in range(0, len(long) - len(short) + 1, 7)]
    assert _window_lcs(short, long)[::7].tolist() == expected


def test_one_more_machine_word_costs_little():
    """65 characters need two words where 60 need one."""
    text = "the quick brown fox jumps over the lazy dog " * 12

    def seconds(length):
        started = time.perf_counter()
        for start in range(40):
            partial_ratio(text[start : start + length - 1] + "#", text)
        return time.perf_counter() - started

    assert min(seconds(65) for _ in range(5)) < 4 * min(seconds(60) for _ in range(5))


def test_a_title_with_one_form_is_compared_once(monkeypatch):
    from trackreel.functions import similarity

    compared = []
    monkeypatch.setattr(similarity, "partial_ratio", lambda a, b: compared.append((a, b)) or partial_ratio(a, b))
    tracks, titles, originals = (pd.Series(x) for x in (["dd", "dd"], ["the idol", "the idol"], ["the idol", "el idolo"]))
    scores = similarity.score_frame(tracks, titles, originals)
    assert compared == [("dd", "the idol"), ("dd", "the idol"), ("dd", "el idolo")]
    assert scores["partial_original"].tolist() == [partial_ratio("dd", "the idol"), partial_ratio("dd", "el idolo")]
