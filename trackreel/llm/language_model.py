"""Language-model scores of texts by online logistic context mixing.

A new word is predicted bit by bit. Several predictors each look up the bits seen after one
context: the last bytes, the place in the word, or the whole word so far. A gate, the place of
the bit in its byte, the number of predictors that know their context and how often the longest
known one was seen, chooses the weights that combine them. Weights are learned online, in one
pass over the words of the training texts, and a last table refines the mixed probability.

A word that was seen before also has its own frequency. How likely it is at its place depends on
the words before it: hashes deal all words into classes, in which frequent words stand out, and
along every text the bits of the next word's class are predicted after three contexts: none, the
word before, and the word before that. These predictions are mixed too, by weights that are
learned online, in one pass along the training texts.

Every distinct word is spelled once. Sorted words are dealt into ranges of bounded size, so
nearly all words with one start lie in one range; starts that reach across a border are
counted over all ranges.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackreel.llm.texts import fold, slices, stored

#: Predictors: no context, one byte, the place in the word with one byte, two bytes, the whole word so far.
SHORT, PREDICTORS = 4, 5

#: Gates of the mixer: places of a bit, steps of certainty, and numbers of known contexts.
GATES = 8 * 4 * (PREDICTORS + 1)

#: Word starts between two updates of the weights, and those scored at once.
STEP_ROWS, ROWS = 2048, 20_000

#: Steps of the table that refines a mixed probability.
STEPS = 33

#: Bytes of distinct words in a range, of text that one task scores, and of text split into words or scored at once.
RANGE_BYTES, BLOCK_BYTES, SPLIT_BYTES, SCORE_BYTES = 1_000_000, 40_000_000, 8_000_000, 2_000_000

#: Bits of a word's class, and classes. Tables of classes have the same size for every corpus.
CLASS_BITS = 10
CLASSES = 2**CLASS_BITS

#: Contexts of a class, and steps of how often the word before was seen, which choose the weights with the place of a bit.
CONTEXTS, SURE = 3, np.array([1, 30, 1000])

#: Words between two updates of these weights.
STEP_WORDS = 100_000

#: Texts are read with A to Z in lower case and one kind of white space: what each byte becomes.
PLAIN = np.frombuffer(bytes(range(256)).lower().translate(bytes.maketrans(b"\t\n\v\f\r", b"     ")), np.uint8)

#: The token at the end of every text. It holds white space, so no word equals it.
END = "\n"


#: Random numbers for each byte, from which words and their starts are hashed.
DRAWN = np.random.default_rng(7).integers(1, 2**63, 256, np.uint64)


def powers(sizes: np.ndarray) -> np.ndarray:
    """A factor for each place in words of these sizes."""
    return np.cumprod(np.full(int(sizes.max(initial=1)), 0x9E3779B97F4A7C15, np.uint64))


def squash(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


@dataclass
class Starts:
    """Every start of some words: the word's index, its length less one, hashes of it without and with its last byte, its last three bytes."""

    owner: np.ndarray
    place: np.ndarray
    parent: np.ndarray
    node: np.ndarray
    last: np.ndarray

    @classmethod
    def of(cls, words: list[bytes]) -> Starts:
        """A space ends each word, and zeros stand before its first byte."""
        data = np.frombuffer(b"".join(w + b" " for w in words), np.uint8)
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
        owner = np.repeat(np.arange(len(words)), sizes)
        first = (np.cumsum(sizes) - sizes)[owner]
        place = np.arange(len(data)) - first
        own = DRAWN[data] * powers(sizes)[place]
        summed = np.cumsum(own)
        node = summed - (summed - own)[first]
        last = data.astype(np.int64)
        for back in (1, 2):
            there = np.flatnonzero(place >= back)
            last[there] |= data[there - back].astype(np.int64) << (8 * back)
        return cls(owner, place, (node - own).view(np.int64), node.view(np.int64), last)

    def short(self) -> list[np.ndarray]:
        """The short contexts, each with the byte after it as its lowest eight bits."""
        placed = np.minimum(self.place, 15) << 16 | self.last & 0xFFFF
        return [self.last & 0xFF, self.last & 0xFFFF, placed, self.last]


def shared(key: np.ndarray, n: np.ndarray) -> np.ndarray:
    """How often each context was followed by a byte that shares the first 0 to 8 bits with the row's own.

    ``key`` is sorted, and holds the context above the eight bits of the byte.
    """
    counts = np.empty((len(key), 9))
    for bits in range(9):
        run = np.cumsum(np.diff(key >> (8 - bits), prepend=-1) != 0) - 1
        counts[:, bits] = np.bincount(run, n)[run] if len(run) else 0
    return counts


@dataclass
class Counts:
    """Counts over all ranges: of short contexts, and of the starts that words of several ranges share."""

    keys: list[np.ndarray] = field(default_factory=list)
    short: list[np.ndarray] = field(default_factory=list)
    parent: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))
    byte: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))
    n: np.ndarray = field(default_factory=lambda: np.empty(0))
    ranges: int = 1

    @classmethod
    def over(cls, dealt: DataFrame) -> Counts:
        """Three bytes have 16.7 million values at most, and a border has as many starts as its words share bytes."""
        ends = dealt.groupBy("range").agg(F.min("word"), F.max("word")).orderBy("range").collect()
        borders = set()
        for (_, _, a), (_, b, _) in zip(ends, ends[1:], strict=False):
            a, b = a.encode(), b.encode()
            same = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
            borders.update(Starts.of([a[:same]]).parent.tolist())
        across = np.array(sorted(borders), np.int64)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                starts = Starts.of(batch.column(0).cast(pa.binary()).to_pylist())
                c = batch.column(1).to_numpy()[starts.owner]
                there = np.isin(starts.parent, across)
                rows = [(starts.parent[there], starts.last[there] & 0xFF, c[there])]
                rows += [(key >> 8, key & 0xFF, c) for key in starts.short()]
                for kind, (context, byte, n) in enumerate(rows):
                    made = pd.DataFrame({"context": context, "byte": byte, "n": n}).groupby(["context", "byte"], as_index=False).sum()
                    yield pa.RecordBatch.from_pandas(made.assign(kind=kind), preserve_index=False)

        found = dealt.select("word", "c").mapInArrow(run, "context long, byte long, n long, kind long")
        rows = found.groupBy("kind", "context", "byte").agg(F.sum("n").alias("n")).toArrow()
        kind, context, byte, n = (rows.column(i).to_numpy() for i in range(4))
        counts = cls(parent=context[kind == 0], byte=byte[kind == 0], n=n[kind == 0].astype(float), ranges=len(ends))
        for k in range(1, SHORT + 1):
            key = context[kind == k] << 8 | byte[kind == k]
            order = np.argsort(key)
            counts.keys.append(key[order])
            counts.short.append(shared(key[order], n[kind == k][order]))
        return counts

    def whole(self, parent: np.ndarray, byte: np.ndarray, n: np.ndarray) -> np.ndarray:
        """What followed each whole start, as ``shared`` counts it, from the distinct starts of a range."""
        local = np.where(pd.Series(parent).isin(self.parent), 0, n)
        here = pd.Series(self.parent).isin(parent).to_numpy()
        context, _ = pd.factorize(np.append(parent, self.parent[here]))
        key = context << 8 | np.append(byte, self.byte[here])
        order = np.argsort(key)
        counts = np.empty((len(key), 9))
        counts[order] = shared(key[order], np.append(local, self.n[here])[order])
        return counts[: len(parent)]


class Range:
    """The distinct starts of the words of a range, with all counts of their contexts."""

    def __init__(self, words: pa.Table, counts: Counts):
        self.counts, self.n_words = counts, len(words)
        starts = Starts.of(words.column("word").cast(pa.binary()).to_pylist())
        self.owner = starts.owner
        self.which, distinct = pd.factorize(starts.node)
        at = np.empty(len(distinct), np.int64)
        at[self.which[::-1]] = np.arange(len(self.which))[::-1]
        self.n = np.bincount(self.which, words.column("c").to_numpy()[starts.owner], len(at))
        self.short = [key[at] for key in starts.short()]
        self.byte = self.short[0]
        self.whole = counts.whole(starts.parent[at], self.byte, self.n)

    def parts(self, rows: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Byte, count and each predictor's counts of the starts, ``rows`` at a time."""
        for start in range(0, len(self.byte), rows):
            part = slice(start, start + rows)
            looked_up = zip(self.counts.keys, self.counts.short, self.short, strict=True)
            short = [table[np.searchsorted(keys, own[part])] for keys, table, own in looked_up]
            yield self.byte[part], self.n[part], np.stack([*short, self.whole[part]], 1)


class Mixer:
    """The weights of each gate, and the refinement of mixed probabilities.

    ``bends`` sums the curvature of what was learned; it sets the size of the next step, and the
    say of these weights among those of other tasks.
    """

    def __init__(self):
        self.weights = np.full((GATES, PREDICTORS), 1.5 / PREDICTORS)
        self.bends = np.tile(np.eye(PREDICTORS), (GATES, 1, 1))
        self.seen, self.ones = np.ones((GATES, STEPS)), np.tile(squash(np.linspace(-8, 8, STEPS)), (GATES, 1))

    @staticmethod
    def inputs(byte: np.ndarray, counts: np.ndarray, own: int = 0) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(log odds of a one from each predictor, gate, bit) of each bit of the bytes; ``own`` occurrences are taken off."""
        counts = np.maximum(0, counts - own).transpose(2, 1, 0).astype(np.float32, order="C")
        row = np.arange(len(byte))
        for place in range(8):
            bit = (byte >> (7 - place)) & 1
            seen, same = counts[place], counts[place + 1]
            known = (seen > 0).sum(axis=0)
            deepest = seen[np.maximum(known - 1, 0), row]
            sure = (deepest > 1).astype(np.int64) + (deepest > 4) + (deepest > 30)
            odds = np.log((same + np.float32(0.3)) / (seen - same + np.float32(0.3))) * (2 * bit - 1).astype(np.float32)
            yield odds.T, (place * 4 + sure) * (PREDICTORS + 1) + known, bit

    def mixed(self, x: np.ndarray, gate: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The mixed probability of a one, and its place among the steps of the refinement."""
        odds = np.clip(sum(self.weights[:, i].take(gate) * x[:, i] for i in range(PREDICTORS)), -8, 8)
        return squash(odds), (odds + 8) * (STEPS - 1) / 16

    def learn(self, byte: np.ndarray, n: np.ndarray, counts: np.ndarray) -> None:
        """Predicts some bytes, each as often as texts hold it, then moves the weights towards what came.

        An occurrence is predicted from the counts of all others, as an unknown text will be.
        """
        slope, own, n = np.zeros_like(self.weights), GATES // 8, n.astype(np.float32)
        for place, (x, gate, bit) in enumerate(self.inputs(byte, counts, 1)):
            p, at = self.mixed(x, gate)
            slot = gate * STEPS + np.rint(at).astype(np.int64)
            self.seen += np.bincount(slot, n, GATES * STEPS).reshape(GATES, STEPS)
            self.ones += np.bincount(slot, n * bit, GATES * STEPS).reshape(GATES, STEPS)
            # A place has gates of its own, so sums over each gate are products with a small matrix.
            gates = slice(place * own, (place + 1) * own)
            chosen = (np.arange(gates.start, gates.stop)[:, None] == gate).astype(np.float32)
            squares = (x.T[:, None] * x.T).reshape(PREDICTORS**2, -1)
            slope[gates] = chosen * (n * (bit - p)).astype(np.float32) @ x
            self.bends[gates] += (chosen * (n * p * (1 - p)).astype(np.float32) @ squares.T).reshape(own, PREDICTORS, PREDICTORS)
        step = np.linalg.solve(self.bends, slope[:, :, None])[:, :, 0]
        self.weights += step / np.maximum(1, np.abs(step).max(axis=1, keepdims=True) / 2)

    def state(self) -> np.ndarray:
        """What was learned, in a form that can be summed over tasks."""
        pulls = (self.bends @ self.weights[:, :, None])[:, :, 0]
        return np.concatenate([a.ravel() for a in (self.bends, pulls, self.seen, self.ones)])

    @classmethod
    def joined(cls, summed: np.ndarray) -> Mixer:
        """The mixer whose weights are the mean of those of all tasks, each by its curvature."""
        mixer = cls()
        sizes = [a.size for a in (mixer.bends, mixer.weights, mixer.seen)]
        bends, pulls, seen, ones = np.split(summed, np.cumsum(sizes))
        mixer.bends = bends.reshape(mixer.bends.shape)
        mixer.weights = np.linalg.solve(mixer.bends, pulls.reshape(GATES, PREDICTORS, 1))[:, :, 0]
        mixer.seen, mixer.ones = seen.reshape(GATES, STEPS), ones.reshape(GATES, STEPS)
        return mixer

    def log10(self, byte: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """log10 of the probability of each byte after its contexts."""
        total, table = np.zeros(len(byte)), self.ones / self.seen
        for x, gate, bit in self.inputs(byte, counts):
            p, at = self.mixed(x, gate)
            low = np.minimum(at.astype(np.int64), STEPS - 2)
            slot = gate * STEPS + low
            refined = table.take(slot) * (low + 1 - at) + table.take(slot + 1) * (at - low)
            p = np.clip((p + refined) / 2, 1e-6, 1 - 1e-6)
            total += np.log10(np.where(bit == 1, p, 1 - p))
        return total


def learned(dealt: DataFrame, counts: Counts) -> Mixer:
    """The mixer that all ranges of ``dealt`` (word, c, range) taught, each in one pass over its words."""

    def run(words: pa.Table) -> pa.Table:
        mixer = Mixer()
        for byte, n, seen in Range(words, counts).parts(STEP_ROWS):
            known = n > 0
            mixer.learn(byte[known], n[known], seen[known])
        return pa.table({"state": [mixer.state()]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if len(batch):
                total = total + batch.column(0).flatten().to_numpy().reshape(len(batch), -1).sum(axis=0)
        if np.ndim(total):
            yield pa.RecordBatch.from_pydict({"state": [total]})

    # As many tasks add up states as each of them gets, so neither they nor the driver hold many.
    states = dealt.groupBy("range").applyInArrow(run, "state array<double>")
    sums = states.repartition(int(counts.ranges**0.5) + 1).mapInArrow(add, "state array<double>").toArrow()
    return Mixer.joined(np.sum(sums.column(0).to_pylist(), axis=0)) if len(sums) else Mixer()


def in_ranges(words: DataFrame) -> DataFrame:
    """``words`` (word, c) with the ``range`` of sorted words that each lies in."""
    n = int((words.agg(F.sum(F.octet_length("word"))).first()[0] or 0) // RANGE_BYTES) + 1
    return stored(words.select("word", "c").repartitionByRange(n, "word").withColumn("range", F.spark_partition_id()))


def spelling_scores(words: DataFrame) -> DataFrame:
    """``words`` (word, c) with ``spelling``, log10 of the probability of the word and the space after it."""
    dealt = in_ranges(words)
    counts = Counts.over(dealt)
    mixer = learned(dealt, counts)

    def score(words: pa.Table) -> pa.Table:
        own = Range(words, counts)
        by_start = np.concatenate([mixer.log10(byte, seen) for byte, _, seen in own.parts(ROWS)])
        spelling = np.bincount(own.owner, by_start[own.which], own.n_words)
        return words.select(["word", "c"]).append_column("spelling", pa.array(spelling))

    return dealt.groupBy("range").applyInArrow(score, "word string, c long, spelling double")


def plain(texts: pa.Array) -> pa.Array:
    """``texts``, none of them null, with each byte as ``PLAIN`` has it."""
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return texts
    ends = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = PLAIN[np.frombuffer(data, np.uint8)[ends[0] : ends[-1]]]
    return pa.StringArray.from_buffers(len(texts), pa.py_buffer(ends - ends[0]), pa.py_buffer(data))


def split(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct words of ``texts``, and for each token the index of its word and its text.

    The end of a text is a token too.
    """
    parts = pc.split_pattern(pc.binary_join_element_wise(plain(texts), END, " "), " ")
    coded = parts.flatten().dictionary_encode()
    index, row = coded.indices.to_numpy(), pc.list_parent_indices(parts).to_numpy()
    # Between two spaces lies an empty string, which is no word.
    real = index != pc.index(coded.dictionary, "").as_py()
    return coded.dictionary, index[real], row[real]


def classes(words: pa.Array, index: np.ndarray) -> np.ndarray:
    """The class of each token. Only the end of a text has class 0."""
    _, offsets, data = words.buffers()
    ends = np.frombuffer(offsets, np.int32)[words.offset : words.offset + len(words) + 1]
    data, ends = np.frombuffer(data, np.uint8)[ends[0] : ends[-1]], ends - ends[0]
    sizes = np.diff(ends)
    summed = np.append(np.uint64(0), np.cumsum(DRAWN[data] * powers(sizes)[np.arange(len(data)) - np.repeat(ends[:-1], sizes)]))
    drawn = ((summed[ends[1:]] - summed[ends[:-1]]) >> np.uint64(32)) % np.uint64(CLASSES - 1) + np.uint64(1)
    drawn[pc.equal(words, END).to_numpy(zero_copy_only=False)] = 0
    return drawn.astype(np.uint16)[index]


def words_by_block(rows: DataFrame) -> DataFrame:
    """(block, word, n): the words of each block, and how many of them are to learn from."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(pc.binary_length(batch.column(2)).to_pylist(), SPLIT_BYTES):
                block, held_out = (batch.column(i)[a:b].to_numpy(zero_copy_only=False) for i in (0, 1))
                words, index, row = split(batch.column(2)[a:b])
                key, at = np.unique(block[row].astype(np.int64) * len(words) + index, return_inverse=True)
                n = np.bincount(at, ~held_out[row].astype(bool)).astype(np.int64)
                block, word = np.divmod(key, len(words))
                yield pa.RecordBatch.from_arrays([pa.array(block), words.take(pa.array(word)), pa.array(n)], ["block", "word", "n"])

    found = rows.select("block", "held_out", "text").mapInArrow(run, "block long, word string, n long")
    return stored(found.groupBy("block", "word").agg(F.sum("n").alias("n")))


def before(own: np.ndarray) -> np.ndarray:
    """The classes of the word before each token of whole texts, and of the one before that. Ends stand before each text."""
    last = np.roll(own, 1)
    return np.stack([last, np.where(last == 0, 0, np.roll(own, 2))]).astype(np.int64)


def whole_texts(own: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of tokens that hold whole texts, of about ``STEP_WORDS`` words."""
    ends = np.append(0, np.flatnonzero(own == 0) + 1)
    for a, b in slices(np.diff(ends).tolist(), STEP_WORDS):
        yield ends[a], ends[b]


class Order:
    """Predicts each word's class from the words before it, bit by bit.

    ``followed`` counts how often each class came after each class, one word on and two words on.
    """

    def __init__(self, followed: np.ndarray):
        self.followed = followed
        self.sure = np.searchsorted(SURE, followed[0].sum(axis=1), "right").astype(np.uint8)
        self.weights = np.full((CLASS_BITS, len(SURE) + 1, CONTEXTS), 1 / CONTEXTS, np.float32)
        self.bends = np.tile(np.eye(CONTEXTS), (CLASS_BITS, len(SURE) + 1, 1, 1))

    def odds(self, own: int = 0) -> list[np.ndarray]:
        """For each context a table of the log odds of every branch of the tree of classes, against its sibling.

        ``own`` occurrences are taken off the branch.
        """
        tables = []
        for counts in (self.followed[0].sum(axis=0, keepdims=True), *self.followed):
            tree = np.zeros((len(counts), 2 * CLASSES), np.float32)
            tree[:, CLASSES:] = counts
            for bit in reversed(range(CLASS_BITS)):
                tree[:, 1 << bit : 2 << bit] = tree[:, 2 << bit : 4 << bit].reshape(len(counts), -1, 2).sum(axis=2)
            sibling = tree.reshape(len(counts), -1, 2)[:, :, ::-1].reshape(tree.shape)
            tables.append(np.log((np.maximum(0, tree - own) + 0.3) / (sibling + 0.3)).ravel())
        return tables

    def learn(self, own: np.ndarray, tables: list[np.ndarray]) -> None:
        """Predicts the classes of some texts, then moves the weights towards what came."""
        last, second = before(own)
        by_gate = np.argsort(self.sure[last], kind="stable")
        last, second, leaf = last[by_gate] * (2 * CLASSES), second[by_gate] * (2 * CLASSES), own[by_gate].astype(np.int64) + CLASSES
        ends = np.cumsum(np.bincount(self.sure[last // (2 * CLASSES)], minlength=len(SURE) + 1)).tolist()
        x, slope = np.empty((CONTEXTS, len(own)), np.float32), np.empty(self.weights.shape[1:])
        for place in range(CLASS_BITS):
            branch = leaf >> (CLASS_BITS - 1 - place)
            for i, at in enumerate((branch, last + branch, second + branch)):
                np.take(tables[i], at, out=x[i], mode="clip")
            for g, (a, b) in enumerate(zip([0, *ends], ends, strict=False)):
                there = x[:, a:b]
                missed = 1 / (1 + np.exp(np.clip(self.weights[place, g] @ there, -12, 12)))
                slope[g] = there @ missed
                self.bends[place, g] += (there * (missed * (1 - missed))) @ there.T
            step = np.linalg.solve(self.bends[place], slope[:, :, None])[:, :, 0]
            self.weights[place] += step / np.maximum(1, np.abs(step).max(axis=1, keepdims=True) / 0.5)

    def mixed(self) -> tuple[np.ndarray, np.ndarray]:
        """The tables of log odds, weighted: that of no context with the word before, and that of the one before it."""
        nothing, last, second = (t.reshape(-1, 2 * CLASSES) for t in self.odds())
        depth = np.log2(np.maximum(1, np.arange(2 * CLASSES))).astype(np.int64) - 1
        weights = self.weights[np.maximum(0, depth)]
        for gate in range(len(SURE) + 1):
            there = self.sure == gate
            last[there] = weights[:, gate, 0] * nothing + weights[:, gate, 1] * last[there]
        return last.ravel(), second.ravel()

    def log10(self, own: np.ndarray, tables: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        """log10 of the probability of each token's class at its place, from the ``mixed`` tables."""
        last, second = before(own)
        gate, last, second, leaf = self.sure[last], last * (2 * CLASSES), second * (2 * CLASSES), own.astype(np.int64) + CLASSES
        total = np.zeros(len(own), np.float32)
        for place in range(CLASS_BITS):
            branch = leaf >> (CLASS_BITS - 1 - place)
            odds = tables[1].take(second + branch, mode="clip") * self.weights[place, :, 2].take(gate)
            odds += tables[0].take(last + branch, mode="clip")
            total -= np.log(1 + np.exp(-np.clip(odds, -12, 12)))
        return total / np.float32(np.log(10))


def class_order(texts: DataFrame) -> Order:
    """What ``texts`` (text) teach about the order of words."""

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(pc.binary_length(batch.column(0)).to_pylist(), SPLIT_BYTES):
                words, index, _ = split(batch.column(0)[a:b])
                yield pa.RecordBatch.from_pydict({"classes": [classes(words, index).tobytes()]})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(2 * CLASSES**2, np.int64)
        for batch in batches:
            for data in batch.column(0):
                own = np.frombuffer(data.as_buffer(), np.uint16)
                for i, context in enumerate(before(own)):
                    total[i * CLASSES**2 : (i + 1) * CLASSES**2] += np.bincount(context * CLASSES + own, minlength=CLASSES**2)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["slot", "n"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order = Order(followed)
        tables = order.odds(1)
        for batch in batches:
            for data in batch.column(0):
                own = np.frombuffer(data.as_buffer(), np.uint16)
                for a, b in whole_texts(own):
                    order.learn(own[a:b], tables)
        pulls = order.bends @ order.weights[..., None]
        state = np.concatenate([order.bends.ravel(), pulls.ravel()])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(state))), pa.array(state)], ["slot", "x"])

    told = stored(texts.mapInArrow(classify, "classes binary"))
    found = told.mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    followed = np.zeros(2 * CLASSES**2, np.float32)
    followed[found.column(0).to_numpy()] = found.column(1).to_numpy()
    followed = followed.reshape(2, CLASSES, CLASSES)
    order = Order(followed)
    summed = told.mapInArrow(learn, "slot long, x double").groupBy("slot").agg(F.sum("x").alias("x")).orderBy("slot").toArrow()
    if len(summed):
        # The mean of the weights of all tasks, each by the curvature of what it learned.
        bends, pulls = np.split(summed.column(1).to_numpy(), [order.bends.size])
        solved = np.linalg.solve(bends.reshape(order.bends.shape), pulls.reshape(*order.weights.shape, 1))
        order.weights = solved[..., 0].astype(np.float32)
    return order


def score_texts(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Per row: key, held_out, n_tokens, n_known, train_tokens, base_score, score and bits_per_byte.

    ``score`` is the model's log10 probability of the text's words, in lower case, and of its
    end; ``base_score`` that of add-one smoothed word frequencies. Both learn from all texts
    that aren't held out. Null and empty texts hold only their end.

    Texts are dealt into blocks of bounded size, and each block gets the scores of its own
    words, so that no task or driver holds the whole vocabulary.
    """
    rows = docs.select(F.col(key).cast("long").alias("key"), F.coalesce(text, F.lit("")).alias("text"), (fold(key, 7) == 2).alias("held_out"))
    n_blocks = int((docs.agg(F.sum(F.octet_length(text))).first()[0] or 0) // BLOCK_BYTES) + 1
    rows = rows.withColumn("block", F.pmod(F.xxhash64("key", "text"), F.lit(n_blocks)))
    by_block = words_by_block(rows)
    words = stored(by_block.groupBy("word").agg(F.sum("n").alias("c")))
    n_train, n_distinct, n_once = (
        int(x or 0) for x in words.where("c > 0").agg(F.sum("c"), F.count("*"), F.count_if(F.col("c") == 1)).first()
    )
    # The next word is new about as often as words were seen only once.
    new = min(0.99, max(0.01, n_once / max(1, n_train)))
    order = class_order(rows.where("not held_out").select("text"))
    # How likely each class is anywhere. New words fall evenly into the classes.
    anywhere = order.followed[0].sum(axis=0, dtype=float)
    anywhere = (1 - new) * anywhere / max(1, anywhere.sum()) + new / CLASSES
    anywhere = np.log10(anywhere / anywhere.sum())
    # Tasks get the finished tables, of fixed size, and not the counts behind them.
    tables, order.followed = order.mixed(), None
    known = by_block.select("block", "word").join(spelling_scores(words), "word")

    def score_block(texts: pa.Table, vocabulary: pa.Table) -> pa.Table:
        known = vocabulary.column("word").combine_chunks()
        c, spelling = vocabulary.column("c").to_numpy(), vocabulary.column("spelling").to_numpy()
        base = np.log10((c + 1) / (n_train + n_distinct + 1))
        seen = np.log10(np.where(c > 0, c * ((1 - new) / max(1, n_train)) + new * 10.0**spelling, 1))
        score = np.where(c > 0, seen, np.log10(new) + spelling)
        made = []
        for a, b in slices(pc.binary_length(texts.column("text")).to_pylist(), SCORE_BYTES):
            part = texts.column("text").slice(a, b - a).combine_chunks()
            words, index, row = split(part)
            at = pc.index_in(words, known).fill_null(0).to_numpy()[index]
            own = classes(words, index)
            placed = np.concatenate([order.log10(own[i:j], tables) for i, j in whole_texts(own)])
            weights = np.ones(len(at)), c[at] > 0, base[at], score[at] + placed - anywhere[own]
            sums = [np.bincount(row, w, len(part)) for w in weights]
            made.append(np.stack([*sums, -sums[3] / np.log10(2) / (pc.binary_length(part).to_numpy() + 1)]))
        n_tokens, n_known, *scores = np.concatenate(made, axis=1)
        columns = [texts.column("key"), texts.column("held_out"), n_tokens.astype(np.int64), n_known.astype(np.int64)]
        return pa.table([*columns, np.full(len(texts), n_train), *scores], names)

    names = [key, "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte"]
    schema = (
        f"`{key}` long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
        "base_score double, score double, bits_per_byte double"
    )
    return rows.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(score_block, schema)
