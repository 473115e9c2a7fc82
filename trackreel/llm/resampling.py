"""Importance resampling of documents towards a target distribution.

Texts are compared by hashed runs of one to three words. Each bucket of hashes gains what it is
more frequent in the target than in all documents; a document's weight is the gain of all its
runs, and random numbers added to the weights turn the greatest ones into a weighted sample.

Words are found batch by batch: the texts of a batch are joined with a separator that is in no
word, one pass of a pattern finds all words, and the offsets of the texts tell which runs of
words would cross from one text into the next. Hashes of runs come from the hashes of their
words, so no run is ever spelled out.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackreel.llm.sums import summed
from trackreel.llm.texts import slices, stored, with_text_results
from trackreel.operators.keys import dense_key

#: Bytes of words in lower-cased UTF-8: digits, ASCII letters and all of every other character.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")

BUCKETS = 10_000

#: Percentage of the documents with enough words that a sample draws, and how many words are enough.
DRAWN, ENOUGH_WORDS = 5, 20

SEED = 42


def _crc_steps(powers: int = 40) -> np.ndarray:
    """What 1, 2, 4, ... zero bytes do to a crc32, by table for each of its four bytes."""
    one = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        one = (one >> 1) ^ (np.uint32(0xEDB88320) * (one & 1))
    values = np.arange(256, dtype=np.uint32) << (8 * np.arange(4, dtype=np.uint32)[:, None])
    steps = [(values >> 8) ^ one[values & 255]]
    while len(steps) < powers:
        steps.append(_apply(steps[-1], steps[-1]))
    return np.stack(steps)


def _apply(step: np.ndarray, crc: np.ndarray) -> np.ndarray:
    return step[0][crc & 255] ^ step[1][(crc >> 8) & 255] ^ step[2][(crc >> 16) & 255] ^ step[3][crc >> 24]


CRC_STEPS = _crc_steps()


def joined_crc(first: np.ndarray, second: np.ndarray, length: np.ndarray) -> np.ndarray:
    """crc32 of pairs of byte strings, from those of both parts and the lengths of the second ones."""
    moved = first.copy()
    for power in range(int(length.max(initial=0)).bit_length()):
        at = np.flatnonzero(length >> power & 1)
        moved[at] = _apply(CRC_STEPS[power], moved[at])
    return moved ^ second


def word_runs(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(words of each text, text of each run, bucket of each run) for all runs of one to three words."""
    joined = b"\n".join(texts).lower()  # lower-cases A-Z only
    starts_of_texts = np.cumsum([0, *(len(t) + 1 for t in texts[:-1])])
    words = list(WORD.finditer(joined))
    starts = np.fromiter(map(re.Match.start, words), np.int64, len(words))
    lengths = np.fromiter(map(re.Match.end, words), np.int64, len(words)) - starts
    crc = np.fromiter(map(zlib.crc32, map(re.Match.group, words)), np.uint32, len(words))
    text = np.searchsorted(starts_of_texts, starts, "right") - 1

    spaced = joined_crc(np.full(len(crc), zlib.crc32(b" "), np.uint32), crc, lengths)
    two = joined_crc(crc[:-1], spaced[1:], lengths[1:] + 1)
    three = joined_crc(two[:-1], spaced[2:], lengths[2:] + 1)
    within_two, within_three = text[:-1] == text[1:], text[:-2] == text[2:]
    runs = np.concatenate([crc, two[within_two], three[within_three]])
    texts_of_runs = np.concatenate([text, text[:-1][within_two], text[:-2][within_three]])
    return np.bincount(text, minlength=len(texts)), texts_of_runs, runs % BUCKETS


def bucket_counts(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Runs of words in each bucket, over all whole texts."""

    def fold(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            texts = pc.fill_null(batch.column(0).cast(pa.binary()), b"")
            for a, b in slices(pc.binary_length(texts).to_pylist()):
                total += np.bincount(word_runs(texts[a:b].to_pylist())[2], minlength=BUCKETS)
        return total

    return summed(docs.select(text), fold, (BUCKETS,), int)


def gains(of_all: np.ndarray, of_target: np.ndarray) -> np.ndarray:
    """Thousandfold logarithm of how much more frequent each bucket is in the target, rounded down.

    Every bucket counts one run more than it has, so an empty target gives gains too.
    """
    s, t = of_all.astype(float), of_target.astype(float)
    ratio = (t + 1) * (s.sum() + BUCKETS) / ((s + 1) * (t.sum() + BUCKETS))
    return np.array([math.floor(1000 * math.log(x)) for x in ratio], float)


def importance(docs: DataFrame, target: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, ``n_features`` (runs of words) and ``weight``; old columns of these names go.

    A null or empty text has no words and weight 0. Repeated rows weigh the same, and each counts.
    """
    gain = gains(bucket_counts(docs, text), bucket_counts(target, text))
    shared = docs.sparkSession.sparkContext.broadcast(gain)

    def start():
        def weigh(texts: list[str]):
            n_words, of, bucket = word_runs([t.encode() for t in texts])
            weight = np.bincount(of, weights=shared.value[bucket], minlength=len(texts))
            return n_words, np.bincount(of, minlength=len(texts)), weight.astype(np.int64)

        return weigh

    return with_text_results(docs, "n_words long, n_features long, weight long", start, text)


def resample(
    docs: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text", drawn: int = DRAWN, seed: int = SEED
) -> DataFrame:
    """Every document's key, n_words, n_features, weight and score, and its ``rank`` if it is drawn.

    Of the documents with at least ``ENOUGH_WORDS`` words, ``drawn`` percent are drawn: those of
    the greatest score, the weight plus a random number from the hash of seed and key. Ties go
    to the smaller key; a null key hashes like empty text. Documents that aren't drawn have a
    null rank. Only keys and numbers are sorted, never texts.
    """
    lot = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((lot.cast("long") + 0.5) / 4294967296.0)))
    weighed = importance(docs.select(key, text), target, text).drop(text)
    scored = stored(weighed.withColumn("score", F.col("weight") + noise))
    enough = F.col("n_words") >= ENOUGH_WORDS
    size = scored.where(enough).count() * drawn // 100
    order = [(~enough).asc(), F.col("score").desc(), F.col(key).asc()]
    placed = dense_key(scored, order, "rank")
    return placed.withColumn("rank", F.when(enough & (F.col("rank") <= size), F.col("rank")))


def resampling_report(docs: DataFrame, target: DataFrame) -> DataFrame:
    """Weight, score and place in the sample of every document."""
    return resample(docs, target).select("doc_id", "n_features", "weight", "score", "rank")
