"""Packing of tokenised documents into sequences of fixed capacity.

Lengths fall into classes by how many pieces of that length fill a sequence: a whole one, a half,
a third and so on. Every sequence of a class takes the same fixed number of pieces, so a worker
fills it without looking at any other, and no worker waits for another. A piece that would leave
much of its place empty is cut to the next smaller class, and its rest is placed in turn.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from trackreel.llm.bpe import Vocabulary
from trackreel.llm.texts import slices

#: Tokens in a full sequence, and the id that ends each document.
CAPACITY, END = 1024, 0

#: A piece may leave this part of its place empty; one that would leave more is cut.
SLACK = 1 / 16

#: Sequences of a partition are numbered from its own number times this.
PARTITION_SEQUENCES = 2**40

PIECES = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"

#: So much white space in a row is too deep for the tokeniser's own pattern search.
_DEEP = regex.compile(r"\s{50000}")


def cuts(length: int, capacity: int = CAPACITY, slack: float = SLACK) -> list[tuple[int, int]]:
    """(class, length) of the pieces of a document: ``class`` pieces of such a length fill a sequence."""
    made = [(1, capacity)] * (length // capacity)
    rest = length % capacity
    while rest:
        per_sequence = capacity // rest
        if rest >= (1 - slack) * (capacity // per_sequence):
            return [*made, (per_sequence, rest)]
        made.append((per_sequence + 1, capacity // (per_sequence + 1)))
        rest -= capacity // (per_sequence + 1)
    return made


class Packer:
    """Fills the sequences of one worker. ``done`` holds (document, start, ids, sequence, offset) of placed pieces."""

    def __init__(self, first_sequence: int, capacity: int = CAPACITY):
        self.next, self.capacity = first_sequence, capacity
        self.open: dict[int, list[tuple]] = {}
        self.done: list[tuple] = []

    def _close(self, pieces: list[tuple]) -> None:
        offset = 0
        for document, start, ids in pieces:
            self.done.append((document, start, ids, self.next, offset))
            offset += len(ids)
        self.next += 1

    def add(self, document, ids: np.ndarray) -> None:
        """Cuts and places a document; a sequence is done as soon as its class's number of pieces is in it."""
        start = 0
        for per_sequence, length in cuts(len(ids), self.capacity):
            pieces = self.open.setdefault(per_sequence, [])
            pieces.append((document, start, ids[start : start + length].copy()))  # lets go of the rest of the document
            start += length
            if len(pieces) == per_sequence:
                self._close(self.open.pop(per_sequence))

    def finish(self) -> None:
        """Lays the pieces of unfinished sequences end to end, cut where a sequence is full."""
        row, room = [], self.capacity
        for per_sequence in sorted(self.open):
            for document, start, ids in self.open[per_sequence]:
                while len(ids):
                    row.append((document, start, ids[:room]))
                    start, ids, room = start + len(row[-1][2]), ids[room:], room - len(row[-1][2])
                    if not room:
                        self._close(row)
                        row, room = [], self.capacity
        if row:
            self._close(row)
        self.open = {}


def token_ids(words: tiktoken.Encoding, split: regex.Pattern, text: str) -> list[int]:
    """Ids of a whole text, in which the names of special tokens are ordinary text."""
    if len(text) < 50_000 or not _DEEP.search(text):
        return words.encode_ordinary(text)
    return [i for piece in split.findall(text) for i in words._encode_single_piece(piece)]


def pack(docs: DataFrame, vocabulary: Vocabulary, key: str = "doc_id", text: str = "text", capacity: int = CAPACITY) -> DataFrame:
    """A row for each piece of a document: where it starts, its ids, and its place in a sequence.

    Returns ``key`` and the columns of ``PIECES``; ``ids`` holds little-endian unsigned 32-bit
    integers and ``doc_tokens`` counts a document's ids with the one that ends it. A null or
    empty text is that id alone. Repeated rows are packed each for itself, under their common
    key. Sequence ids are unique but not dense, and depend on how the table is dealt out.

    Each partition packs its own rows. Besides the text at hand it holds at most one
    open sequence for each class.
    """
    shared = docs.sparkSession.sparkContext.broadcast(
        tiktoken.Encoding("ranks", pat_str=vocabulary.pattern, mergeable_ranks=vocabulary.ranks, special_tokens={})
    )
    pattern = vocabulary.pattern
    schema = docs.select(key).withColumns({n: F.lit(None).cast(t) for n, t in (c.split() for c in PIECES.split(", "))}).schema

    types = [to_arrow_type(f.dataType) for f in schema]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, split = shared.value, regex.compile(pattern)
        packer = Packer(TaskContext.get().partitionId() * PARTITION_SEQUENCES, capacity)

        def placed() -> pa.RecordBatch:
            rows, packer.done = packer.done, []
            documents, starts, ids, sequences, offsets = zip(*rows, strict=True)
            keys, sizes = zip(*documents, strict=True)
            made = (keys, starts, map(len, ids), (x.tobytes() for x in ids), sizes, sequences, offsets)
            return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(made, types, strict=True)], schema.names)

        for batch in batches:
            keys, texts = batch.columns
            for a, b in slices(pc.fill_null(pc.binary_length(texts), 0).to_pylist()):
                for own, whole in zip(keys[a:b].to_pylist(), texts[a:b].to_pylist(), strict=True):
                    ids = np.array([*token_ids(words, split, whole or ""), END], "<u4")
                    packer.add((own, len(ids)), ids)
                if packer.done:
                    yield placed()
        packer.finish()
        if packer.done:
            yield placed()

    return docs.select(key, text).mapInArrow(run, schema)


def packing_report(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """The place of every piece, with a checksum in place of its ids."""
    return pack(docs, vocabulary).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
