"""Removal of long passages that repeat within a text or across texts, by prefix-free parsing.

Rolling-hash triggers cut every text into phrases at places that depend only on the content,
so equal passages are cut alike wherever they stand. A phrase with its right context decides
for all positions in it at once: in the dictionary of such contexts one that occurs twice is
repeated as a whole, and one whose anchor occurs once is not repeated at all. Only where equal
anchors have different contexts, at the edges of repeats, are single positions compared, and
of each context there only one occurrence.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackreel.llm.texts import stored, with_text_results

#: Bytes of a passage that must repeat to be removed.
LENGTH = 400

#: Bytes that decide on a trigger, and the places from which the one of the least hash is chosen.
TRIGGER, WINDOW = 8, 120

#: Starts of a long text that are parsed at once, to bound the memory for it.
BLOCK = 500_000


class Rolling:
    """Hashes of any substring of a text, from running sums of its bytes' values times powers of a base."""

    base = np.uint64(0x9E3779B97F4A7C15)
    inverse = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
    values = np.random.default_rng(23).integers(0, 2**64, 256, np.uint64)
    powers = inverses = np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray):
        if len(self.powers) <= len(data):
            size = len(data)
            Rolling.powers = np.cumprod(np.append(np.uint64(1), np.full(size, self.base)))
            Rolling.inverses = np.cumprod(np.append(np.uint64(1), np.full(size, self.inverse)))
        self.sums = np.append(np.uint64(0), np.cumsum(self.values[data] * self.powers[: len(data)], dtype=np.uint64))

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        x = (self.sums[end] - self.sums[start]) * self.inverses[start] + (end - start).astype(np.uint64)
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return (x ^ (x >> np.uint64(32))).view(np.int64)


def parse(size: int, rolling: Rolling) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last start of each phrase in a text of ``size`` bytes, and the hash of its anchor.

    A start is a position at which a passage of LENGTH bytes begins. Its trigger is the place of
    the least hash among the WINDOW ones from it on, the first of equals, so equal passages have
    theirs at the same distance. Starts of one trigger form a phrase. The anchor is what all
    passages of a phrase hold after the trigger.
    """
    last, before, firsts, places = size - LENGTH, -1, [], []
    for start in range(0, last + 1, BLOCK):
        at = np.arange(start, min(start + BLOCK, last + 1) + WINDOW - 1)
        least = rolling.of(at, at + TRIGGER).view(np.uint64) >> np.uint64(32) << np.uint64(32) | at.astype(np.uint64)
        reach = 1
        while reach < WINDOW:
            step = min(reach, WINDOW - reach)
            least = np.minimum(least[:-step], least[step:])
            reach += step
        chosen = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
        new = np.flatnonzero(np.diff(chosen, prepend=before))
        before = chosen[-1]
        firsts.append(start + new)
        places.append(chosen[new])
    first, triggers = np.concatenate(firsts), np.concatenate(places)
    anchors = rolling.of(triggers, triggers + LENGTH - WINDOW + 1)
    return first, np.append(first[1:] - 1, last), anchors


def lists(counts: list[int], **columns: list[np.ndarray]) -> pa.Array:
    """An array of structs for each text."""
    parts = [pa.array(np.concatenate(c) if c else [], pa.int64()) for c in columns.values()]
    return pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(counts)), pa.int32()), pa.StructArray.from_arrays(parts, list(columns))
    )


def with_phrases(texts: DataFrame) -> DataFrame:
    """``texts`` with ``phrases``: packed first and last start, hash of the anchor, hash of the whole context."""

    def phrases(batch: list[str]):
        counts, spans, anchors, contexts = [], [], [], []
        for x in batch:
            data = np.frombuffer(x.encode(), np.uint8)
            if len(data) < LENGTH:
                counts.append(0)
                continue
            rolling = Rolling(data)
            first, last, anchor = parse(len(data), rolling)
            counts.append(len(first))
            spans.append((first << 32) | last)
            anchors.append(anchor)
            contexts.append(rolling.of(first, last + LENGTH))
        return [lists(counts, span=spans, anchor=anchors, context=contexts)]

    return with_text_results(
        texts, "phrases array<struct<span: long, anchor: long, context: long>>", lambda: phrases, "text"
    )


def unpack(spans: list[int]) -> np.ndarray:
    """All starts of packed spans."""
    spans = np.array(spans, np.int64)
    first, sizes = spans >> 32, (spans & 0xFFFFFFFF) - (spans >> 32) + 1
    return np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def with_passages(texts: DataFrame) -> DataFrame:
    """(text_id, start, passage) of all starts in the ``unclear`` spans."""

    def run(batches):
        for batch in batches:
            for text_id, text, unclear in zip(*batch.columns, strict=True):
                rolling = Rolling(np.frombuffer(text.as_py().encode(), np.uint8))
                starts = unpack(unclear.as_py())
                columns = [np.full(len(starts), text_id.as_py()), starts, rolling.of(starts, starts + LENGTH)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["text_id", "start", "passage"])

    return texts.select("text_id", "text", "unclear").mapInArrow(run, "text_id long, start long, passage long")


def repeated_spans(texts: DataFrame) -> DataFrame:
    """(text_id, spans): packed first and last starts of passages that begin anywhere else too."""
    phrases = stored(with_phrases(texts).select("text_id", F.inline("phrases")))
    anchors = phrases.groupBy("anchor").agg(
        F.count("*").alias("times"), (F.min("context") < F.max("context")).alias("differ")
    )
    # Written first, so that the join can split an anchor that holds a large part of all phrases.
    anchors = stored(anchors.where("times > 1").drop("times"))
    shared = stored(phrases.join(anchors, "anchor"))
    # Both values of ``first`` come from the same row.
    contexts = stored(
        shared.where("differ")
        .groupBy("anchor", "context")
        .agg(F.count("*").alias("times"), F.first("text_id").alias("text_id"), F.first("span").alias("span"))
    )
    whole = shared.where("differ").join(contexts.where("times > 1"), ["anchor", "context"], "left_semi")
    unclear = contexts.groupBy("text_id").agg(F.collect_list("span").alias("unclear"))
    passages = stored(with_passages(texts.dropDuplicates(["text_id"]).join(unclear, "text_id")))
    twice = passages.groupBy("passage").count().where("count > 1").select("passage")
    single = passages.join(twice, "passage").select(
        "text_id", (F.shiftleft("start", 32) + F.col("start")).alias("span")
    )
    known = shared.where("not differ").union(whole.select(*shared.columns)).select("text_id", "span")
    return known.union(single).groupBy("text_id").agg(F.collect_set("span").alias("spans"))


def remove_repeats(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without ``text``, with ``kept`` (the remaining bytes), ``n_bytes``, ``n_removed`` and ``n_spans``.

    Every byte goes that is covered by a passage of LENGTH bytes which also begins anywhere
    else, in the same text or another; passages may overlap and are judged on the input. A null
    text counts as empty. Repeated rows are copies of each other, so long ones go whole. Equal
    passages are recognised by 64-bit hashes.
    """
    docs = docs.drop("kept", "n_bytes", "n_removed", "n_spans")
    texts = docs.select(F.coalesce(text, F.lit("")).alias("text"), F.xxhash64(F.coalesce(text, F.lit(""))).alias("text_id"))
    spans = repeated_spans(texts)
    kept_columns = [c for c in docs.columns if c != text]
    joined = docs.withColumn("text_id", F.xxhash64(F.coalesce(text, F.lit("")))).join(spans, "text_id", "left")
    joined = joined.select(*kept_columns, "spans", F.coalesce(text, F.lit("")).alias("text"))
    width = len(kept_columns)

    def cut(batches):
        for batch in batches:
            made = []
            for spans_, x in zip(batch.column(width), batch.column(width + 1), strict=True):
                data = np.frombuffer(x.as_py().encode(), np.uint8)
                marks = np.zeros(len(data) + 1, np.int64)
                packed = np.array(spans_.as_py() or [], np.int64)
                np.add.at(marks, packed >> 32, 1)
                np.add.at(marks, (packed & 0xFFFFFFFF) + LENGTH, -1)
                gone = np.cumsum(marks[:-1]) > 0
                runs = int(np.count_nonzero(np.diff(np.append(False, gone).astype(np.int8)) == 1))
                made.append((data[~gone].tobytes(), len(data), int(gone.sum()), runs))
            results = [pa.array(c, t) for c, t in zip(zip(*made, strict=True), [pa.binary(), *[pa.int64()] * 3], strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:width], *results], names)

    results = {"kept": "binary", "n_bytes": "long", "n_removed": "long", "n_spans": "long"}
    names = [*kept_columns, *results]
    schema = docs.select(*kept_columns, *(F.lit(None).cast(t).alias(c) for c, t in results.items())).schema
    return joined.mapInArrow(cut, schema)


def repeat_report(docs: DataFrame) -> DataFrame:
    """Per document: its bytes, those removed and in how many runs, and a digest of the rest."""
    return remove_repeats(docs.select("doc_id", "text")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
