"""Byte-level BPE encoding and decoding of whole texts.

A text is split by a pattern, and each distinct piece is encoded once per task. Pieces of
similar length form the rows of a padded numpy matrix; in each round every row merges its
leftmost pair of least rank, and rows without a pair left are taken out of the matrix.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackreel.llm.texts import with_text_results

#: The split pattern that belongs to the public byte-level rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Rank of a pair that the vocabulary doesn't merge.
NO_MERGE = np.int64(2**40)

#: Pieces longer than this are merged one by one, all equal pairs at once.
LONGEST_ROW = 256

#: Cells of one padded matrix, and encoded pieces that a task remembers before it starts anew.
MATRIX_CELLS, REMEMBERED = 4_000_000, 500_000


class PairRanks:
    """Open-addressing hash table from a pair of token ids to the id of the merged token."""

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray):
        self.bits = max(4, int(np.ceil(np.log2(4 * len(left) + 1))))
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.values = np.full(1 << self.bits, NO_MERGE, np.int64)
        keys = (left.astype(np.int64) << 32) | right.astype(np.int64)
        slots, waiting = self._home(keys), np.arange(len(keys))
        while len(waiting):
            free = self.keys[slots[waiting]] == -1
            _, first = np.unique(slots[waiting[free]], return_index=True)
            placed = waiting[free][first]
            self.keys[slots[placed]], self.values[slots[placed]] = keys[placed], merged[placed]
            waiting = waiting[self.keys[slots[waiting]] != keys[waiting]]
            slots[waiting] = (slots[waiting] + 1) & (len(self.keys) - 1)

    def _home(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - self.bits)).astype(np.int64)

    def of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merged ids; ``NO_MERGE`` where there is none."""
        keys = (left << 32) | right
        slots, found, open_ = self._home(keys), np.full(len(keys), NO_MERGE), np.arange(len(keys))
        while len(open_):
            there = self.keys[slots[open_]]
            hit = there == keys[open_]
            found[open_[hit]] = self.values[slots[open_[hit]]]
            open_ = open_[~hit & (there != -1)]
            slots[open_] = (slots[open_] + 1) & (len(self.keys) - 1)
        return found


@dataclass
class Vocabulary:
    """Token bytes with their ranks, which are also their ids."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN
    pairs: PairRanks = field(init=False)
    tokens: dict[int, bytes] = field(init=False)
    byte_ids: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        pairs = [
            (self.ranks[a], self.ranks[b], rank)
            for token, rank in self.ranks.items()
            for i in range(1, len(token))
            if (a := token[:i]) in self.ranks and (b := token[i:]) in self.ranks
        ]
        self.pairs = PairRanks(*np.array(pairs or np.empty((0, 3)), np.int64).reshape(-1, 3).T)
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.byte_ids = np.array([self.ranks[bytes([b])] for b in range(256)], np.int64)

    @classmethod
    def read(cls, path: str, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Reads a rank file on the driver: lines of a base64 token and its rank."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(x): int(rank) for x, rank in map(bytes.split, lines)}, pattern)

    def encode_pieces(self, pieces: list[bytes]) -> Iterator[tuple[bytes, np.ndarray]]:
        """Each piece with its ids, in an order of its own."""
        rows = []
        for piece in pieces:
            if piece in self.ranks:
                yield piece, np.array([self.ranks[piece]])
            elif len(piece) > LONGEST_ROW:
                yield piece, self._merge_long(self.byte_ids[np.frombuffer(piece, np.uint8)])
            else:
                rows.append(piece)
        rows.sort(key=len)
        start = 0
        while start < len(rows):
            end = start + 1
            width = len(rows[start])
            while end < len(rows) and len(rows[end]) <= width * 5 // 4 + 1 and (end - start) * len(rows[end]) < MATRIX_CELLS:
                end += 1
            yield from zip(rows[start:end], self._merge_rows(rows[start:end]), strict=True)
            start = end

    def _merge_rows(self, pieces: list[bytes]) -> list[np.ndarray]:
        lengths = np.array([len(p) for p in pieces])
        width = int(lengths.max())
        filled = np.arange(width) < lengths[:, None]
        tokens = np.full((len(pieces), width), -1, np.int64)
        tokens[filled] = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        ranks = np.full((len(pieces), width), NO_MERGE)  # of the pair that starts at each cell
        both = filled[:, 1:]
        ranks[:, :-1][both] = self.pairs.of(tokens[:, :-1][both], tokens[:, 1:][both])
        left, done = np.arange(len(pieces)), [None] * len(pieces)
        while len(left):
            at = ranks.argmin(axis=1)
            best = ranks[np.arange(len(left)), at]
            open_ = best < NO_MERGE
            for row in np.flatnonzero(~open_):
                done[left[row]] = tokens[row, : lengths[row]].copy()
            left, at, best, lengths = left[open_], at[open_], best[open_], lengths[open_] - 1
            if not len(left):
                break
            row = np.arange(len(left))
            from_ = np.arange(tokens.shape[1] - 1)
            from_ = from_ + (from_ > at[:, None])
            tokens = np.take_along_axis(tokens[open_], from_, 1)
            ranks = np.take_along_axis(ranks[open_], from_, 1)
            tokens[row, at] = best
            ranks[row, at] = NO_MERGE
            for first, ok in ((at - 1, at > 0), (at, at < lengths - 1)):
                r, c = row[ok], first[ok]
                ranks[r, c] = self.pairs.of(tokens[r, c], tokens[r, c + 1])
        return done

    def _merge_long(self, tokens: np.ndarray) -> np.ndarray:
        """One piece; all pairs of the least rank merge at once, unless that would let a lower rank pass."""
        ranks = np.append(self.pairs.of(tokens[:-1], tokens[1:]), NO_MERGE)
        while (best := ranks.min()) < NO_MERGE:
            at = np.flatnonzero(ranks == best)
            if len(at) > 1:  # of overlapping pairs every second one merges, from the left
                run = np.cumsum(np.append(True, np.diff(at) != 1))
                place = np.arange(len(at)) - np.flatnonzero(np.append(True, np.diff(run) != 0))[run - 1]
                at = at[place % 2 == 0]
            merged, merged_ranks, touched = self._merge_at(tokens, ranks, at, best)
            if len(at) > 1 and merged_ranks[touched].min(initial=NO_MERGE) < best:
                merged, merged_ranks, _ = self._merge_at(tokens, ranks, at[:1], best)
            tokens, ranks = merged, merged_ranks
        return tokens

    def _merge_at(self, tokens, ranks, at, best):
        keep = np.ones(len(tokens), bool)
        keep[at + 1] = False
        tokens = tokens.copy()
        tokens[at] = best
        tokens, ranks = tokens[keep], ranks[keep]
        at = at - np.arange(len(at))
        touched = np.unique(np.concatenate([at[at > 0] - 1, at[at < len(tokens) - 1]]))
        ranks[at] = NO_MERGE
        ranks[touched] = self.pairs.of(tokens[touched], tokens[touched + 1])
        return tokens, ranks, touched


def encode_texts(docs: DataFrame, vocabulary: Vocabulary, text: str = "text") -> DataFrame:
    """``docs`` with ``token_ids``: the ids of each whole text as little-endian unsigned 32-bit integers.

    A null or empty text has no ids (an empty binary). Repeated rows are encoded alike. An
    input column named ``token_ids`` is replaced. No special tokens are made or recognised.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def start():
        words, split, known = shared.value, regex.compile(shared.value.pattern), {}

        def encode(texts: list[str]):
            if len(known) > REMEMBERED:
                known.clear()
            parts = [split.findall(x) for x in texts]
            new = set().union(*parts).difference(known)
            by_bytes = {piece.encode(): piece for piece in new}
            for piece, ids in words.encode_pieces(list(by_bytes)):
                known[by_bytes[piece]] = ids.astype("<u4").tobytes()
            return [[b"".join(map(known.__getitem__, pieces)) for pieces in parts]]

        return encode

    return with_text_results(docs, "token_ids binary", start, text)


def decode_ids(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``encoded`` with ``decoded``, the bytes that the ids in ``token_ids`` stand for.

    Null ids give empty bytes; an id outside the vocabulary is an error.
    """
    import pyarrow as pa

    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)
    kept = encoded.drop("decoded")
    at = kept.columns.index("token_ids")

    def decode(batches):
        token = shared.value.tokens.__getitem__
        for batch in batches:
            for i in range(0, len(batch), 256):
                part = batch.slice(i, 256)
                ids = (np.frombuffer(x.as_py() or b"", "<u4").tolist() for x in part.column(at))
                made = pa.array([b"".join(map(token, x)) for x in ids], pa.binary())
                yield pa.RecordBatch.from_arrays([*part.columns, made], [*part.schema.names, "decoded"])

    return kept.mapInArrow(decode, kept.withColumn("decoded", F.lit(b"")).schema)


def token_digests(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Per document: the number of tokens, and SHA-256 digests of the ids and of the decoded bytes."""
    encoded = encode_texts(docs.select("doc_id", "text"), vocabulary).select("doc_id", "token_ids")
    return decode_ids(encoded, vocabulary).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
