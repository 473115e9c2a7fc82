"""Secrets in texts: fixed patterns, and strings that compression finds to be new.

Beside the patterns, every long mixed string that stands near a word such as *key* or
*secret* is a candidate. Its novelty is the number of bytes it adds to the zstandard frame
of its surroundings, primed with a dictionary of common identifiers and corpus words, as a
share of what random strings of its length and alphabet add there. Names and repeated strings
compress away; random keys don't, and are reported.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from random import Random
from string import ascii_lowercase, ascii_uppercase

import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackreel.llm.texts import with_text_results

#: Pattern kinds in their order; the second number is the group that is measured, with its least length.
PATTERNS = (
    (
        "assign",
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
        ),
        2,
        8,
    ),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile(r"[0-9a-f]{32,}"), 0, 32),
)
KINDS = (*(name for name, *_ in PATTERNS), "novel")

#: Strings that may be keys: 20 characters or more with a digit among letters.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{20,}")

#: Words that make their surroundings sensitive.
SENSITIVE = re.compile(
    r"(?i)key|secret|token|passw|pwd|credential|auth|bearer|private|signature|session|cookie|sas\b|salt"
)

#: Characters before and after a candidate that count as its surroundings.
BEFORE, AFTER = 120, 40

#: The share of a random string's bytes that a candidate must add to be new, and the random strings it is compared with.
NOVELTY, DRAWS = 0.85, 4

#: Words of the corpus in the dictionary.
CORPUS_WORDS = 4000

#: Common words of configuration and code; the dictionary begins with them.
IDENTIFIERS = (
    "access account action address admin application argument array attribute authorization base boolean bucket buffer "
    "cache callback certificate client cluster column comment component config connection const container content "
    "context controller counter create credential database default delete description destination directory document "
    "domain element enabled endpoint environment error event example exception export false field file filter format "
    "function handler header host identifier image import index instance integer interface internal item key label "
    "language length level library license list local location manager message method module name network node null "
    "number object operation option output package parameter parent password path pattern payload permission platform "
    "pointer policy port position prefix previous private process profile project property provider proxy public query "
    "queue reference region register release remote request resource response result return role root schema scope "
    "secret section selector sequence server service session signature size source staging static status storage "
    "stream string struct subnet suffix system table target template text thread time timeout title token true type "
    "undefined update upload user username value variable vector version void volume width window worker"
)


def dictionary(words: list[str]) -> bytes:
    """Priming text: the most useful words last, since near matches cost least."""
    return " ".join([*sorted({*IDENTIFIERS.split(), *(w.title() for w in IDENTIFIERS.split())}), *words[::-1]]).encode()


def common_words(docs: DataFrame, text: str = "text") -> list[str]:
    """The words of letters that most often stand in all texts, most frequent first. Keys hold digits, so none is a word."""
    words = docs.select(F.explode(F.split(F.lower(text), "[^a-z0-9]+")).alias("word")).where("word rlike '^[a-z]{4,20}$'")
    counts = words.groupBy("word").agg(F.count("*").alias("n"))
    return [r.word for r in counts.orderBy(F.desc("n"), "word").limit(CORPUS_WORDS).collect()]


def random_like(string: str) -> Iterator[str]:
    """Random strings with the length and alphabet of ``string``, the same ones each time; its punctuation stays."""
    used = set(string)
    alphabet = next(
        (x for x in ("0123456789abcdef", "0123456789ABCDEF") if used <= {*x, *"+/_=-"}),
        "0123456789" + ascii_lowercase * (not used.isdisjoint(ascii_lowercase)) + ascii_uppercase * (not used.isdisjoint(ascii_uppercase)),
    )
    draw = Random(string)
    for _ in range(DRAWS):
        yield "".join(new if old.isalnum() else old for old, new in zip(string, draw.choices(alphabet, k=len(string)), strict=True))


class Novelty:
    """Marginal compressed size against the surroundings and a dictionary."""

    def __init__(self, priming: bytes):
        raw = zstandard.ZstdCompressionDict(priming, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        raw.precompute_compress(level=3)
        self._size = lambda x, c=zstandard.ZstdCompressor(level=3, dict_data=raw): len(c.compress(x))

    def share(self, text: str, start: int, end: int) -> float:
        """Bytes that a string adds to the frame of its surroundings, as a share of those that random ones like it add."""
        before, after = text[max(0, start - BEFORE) : start], text[end : end + AFTER]
        around = self._size((before + after).encode())
        own, *others = (
            self._size((before + x + after).encode()) - around for x in (text[start:end], *random_like(text[start:end]))
        )
        return own * len(others) / max(1, sum(others))


def pattern_spans(text: str) -> Iterator[tuple[int, int, int]]:
    """(start, rank of the kind, end) of each leftmost match that is long enough, kind by kind."""
    for rank, (_, pattern, group, least) in enumerate(PATTERNS):
        for m in pattern.finditer(text):
            if m.end(group) - m.start(group) >= least:
                yield m.start(), rank, m.end()


def novel_spans(text: str, novelty: Novelty, taken: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int]]:
    """Candidates in sensitive surroundings that don't compress and overlap no span in ``taken``."""
    for m in CANDIDATE.finditer(text):
        start, end = m.span()
        if any(a < end and start < b for a, _, b in taken):
            continue
        around = text[max(0, start - BEFORE) : start] + " " + text[end : end + AFTER]
        if SENSITIVE.search(around) and novelty.share(text, start, end) >= NOVELTY:
            yield start, len(PATTERNS), end


def all_spans(text: str, novelty: Novelty) -> list[tuple[int, int, int]]:
    """(start, rank of the kind, end) of every secret, by start, then kind."""
    found = list(pattern_spans(text))
    return sorted([*found, *novel_spans(text, novelty, found)])


def find_secrets(docs: DataFrame, text: str = "text", words: list[str] | None = None) -> DataFrame:
    """``docs`` with ``secrets``: an array of (kind, start, end) in each whole text, by start, then kind.

    Offsets count code points, the end is exclusive. ``words`` are common words of the corpus
    that join the dictionary, most frequent first; by default they are counted over all texts. Null and empty texts have no secrets; spans
    of different patterns may overlap; an input column named ``secrets`` is replaced.
    """
    priming = dictionary(common_words(docs, text) if words is None else words)

    def start():
        novelty = Novelty(priming)
        named = lambda spans: [{"kind": KINDS[k], "start": a, "end": b} for a, k, b in spans]
        return lambda texts: [[named(all_spans(x, novelty)) for x in texts]]

    return with_text_results(docs, "secrets array<struct<kind: string, start: long, end: long>>", start, text)


def masked(text: str, spans: list[tuple[int, int, int]], mark: str) -> str:
    """``text`` with one mark for each run of overlapping spans, which come by start."""
    parts, at = [], 0
    for start, _, end in spans:
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def redact_secrets(docs: DataFrame, text: str = "text", mark: str = "[secret]") -> DataFrame:
    """``docs`` with each secret in ``text`` replaced by ``mark``; overlapping secrets share one mark.

    All rows and columns stay. A text without secrets is unchanged; a null text becomes empty.
    """
    priming = dictionary(common_words(docs, text))

    def start():
        novelty = Novelty(priming)
        return lambda texts: [[masked(x, all_spans(x, novelty), mark) for x in texts]]

    return with_text_results(docs, f"`{text}` string", start, text).select(*docs.columns)


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document: secrets of each pattern, a digest of their spans, and all spans as text."""

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    found = find_secrets(docs.select("doc_id", "text"))
    kinds = F.transform("secrets", lambda s: s.kind)
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, name))).cast("long").alias(f"n_{name}") for name, *_ in PATTERNS
    ]
    base = F.filter("secrets", lambda s: s.kind != "novel")
    return found.select(
        "doc_id", *counts, F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans")
    )
