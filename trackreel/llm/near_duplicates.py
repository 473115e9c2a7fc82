"""Join of documents whose word shingles overlap, by a MinHash LSH forest.

Texts with equal shingles form a class, and only classes are joined. Each class has a label
in every tree of the forest: a row of minimum hashes, of which two classes share the longer a
prefix, the more alike they are. Prefixes are shortened from the whole label until pairs at
the least similarity meet in some tree with the target recall. Classes that meet form
families, and all pairs within a family are verified on their whole shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackreel.llm.texts import with_text_results

#: Words in a shingle, and the least Jaccard similarity of linked texts.
WORDS, SIMILAR = 5, 0.8

#: Trees of the forest, the length of a whole label, and the share of pairs at the least similarity to find.
TREES, LABEL, RECALL = 24, 8, 0.9995

#: Classes of a family that one task compares with as many others.
BLOCK = 512

#: Words whose hash a task remembers before it starts anew.
REMEMBERED = 1_000_000


def prefix_length(similar: float = SIMILAR, trees: int = TREES, recall: float = RECALL, label: int = LABEL) -> int:
    """The longest prefix with which pairs of similarity ``similar`` meet in a tree at the target recall."""
    length = label
    while length > 1 and 1 - (1 - similar**length) ** trees < recall:
        length -= 1
    return length


class Shingles:
    """Sorted distinct 64-bit hashes of the shingles of a text."""

    def __init__(self, words: int = WORDS):
        self.words, self.known = words, {}
        self.factors = np.random.default_rng(11).integers(1, 2**63, words, np.uint64) * np.uint64(2) + np.uint64(1)

    def of(self, text: str) -> np.ndarray:
        """A text of fewer words than a shingle has one, of all its words; a text without words has none."""
        known, parts = self.known, text.split()
        if len(known) > REMEMBERED:
            known.clear()
        for w in set(parts).difference(known):
            known[w] = xxhash.xxh3_64_intdigest(w)
        hashes = np.fromiter(map(known.__getitem__, parts), np.uint64, len(parts))
        n = min(self.words, len(hashes))
        if not n:
            return hashes
        mixed = np.zeros(len(hashes) - n + 1, np.uint64)
        for i in range(n):
            mixed = (mixed ^ hashes[i : len(hashes) - n + 1 + i]) * self.factors[i]
            mixed ^= mixed >> np.uint64(29)
        return np.unique(mixed)


def forest_labels(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without ``text``, with ``class``, a digest of the shingle set, and ``prefixes``, one for each tree."""
    length = prefix_length()
    draw = np.random.default_rng(5)
    factor = draw.integers(0, 2**31, (TREES * length, 1), np.uint32) * np.uint32(2) + np.uint32(1)
    shift = draw.integers(0, 2**32, (TREES * length, 1), np.uint32)

    def label(shingles: np.ndarray) -> list[int]:
        least = np.full(len(factor), 2**32 - 1, np.uint32)
        low = (shingles >> np.uint64(32)).astype(np.uint32) ^ shingles.astype(np.uint32)
        for start in range(0, len(low), 2048):
            np.minimum(least, (low[start : start + 2048] * factor + shift).min(axis=1), out=least)
        rows = least.reshape(TREES, length)
        return [xxhash.xxh3_64_intdigest(r.tobytes(), seed=i) - 2**63 for i, r in enumerate(rows)]

    def start():
        shingles = Shingles()

        def labels(texts: list[str]):
            sets = [shingles.of(x) for x in texts]
            return [xxhash.xxh3_128_digest(s.tobytes()) for s in sets], [label(s) if len(s) else [] for s in sets]

        return labels

    return with_text_results(docs, "class binary, prefixes array<long>", start, text).drop(text)


def components(edges: DataFrame) -> DataFrame:
    """(node, root) of each node of ``edges`` (a, b), the root being the least node of its component.

    Each round links a node's larger neighbours to its least one, then a node and its smaller
    neighbours to their least; the number of rounds grows with the logarithm of the longest
    chain. Every round is written to the checkpoint folder.
    """

    def state(e: DataFrame) -> tuple:
        return tuple(e.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before, now = None, state(edges)
    while now != before:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        edges = small.select("a", F.col("m").alias("b")).union(small.where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b")))
        edges = edges.distinct().checkpoint()
        before, now = now, state(edges)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())


def links_within(sets: list[np.ndarray], first: np.ndarray, similar: float = SIMILAR) -> np.ndarray:
    """Which pairs of shingle sets are similar, as a matrix of the sets in ``first`` against the others.

    If all sets are in ``first``, they are compared with one another.
    """
    sizes = np.array([len(s) for s in sets])
    owners = np.repeat(np.arange(len(sets)), sizes)
    _, column, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = held[column] > 1  # the others lie in no intersection
    _, column = np.unique(column[shared], return_inverse=True)
    owners = owners[shared]
    order = np.argsort(column, kind="stable")
    column, owners = column[order], owners[order]
    rows, others = np.flatnonzero(first), np.flatnonzero(~first) if not first.all() else np.arange(len(sets))
    common = np.zeros((len(rows), len(others)), np.float32)
    width = 2048
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [start, start + width])
        part = np.zeros((len(sets), width), np.float32)
        part[owners[a:b], column[a:b] - start] = 1
        common += part[rows] @ part[others].T
    linked = common >= similar * (sizes[rows][:, None] + sizes[others] - common) - 1e-4
    return linked & (rows[:, None] != others)


def verified(families: DataFrame) -> DataFrame:
    """(class, linked, n) of each class in ``families`` (family, size, class, text).

    ``n`` counts the verified links that one task saw, and ``linked`` is the least class of
    those linked in it, directly or through others. A family of more than BLOCK classes is cut into blocks,
    and each pair of blocks is compared in a task of its own.
    """
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    placed = families.withColumn("block", F.pmod(F.xxhash64("class"), blocks).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), blocks - 1))
    )
    cells = placed.select(
        "family", "class", "text", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")
    )

    def compare(cell: pd.DataFrame) -> pd.DataFrame:
        shingles = Shingles()
        keys = cell["class"].to_numpy()
        first = (cell["block"] == cell["low"]).to_numpy()
        sets = [shingles.of(x) for x in cell["text"]]
        root, n = np.arange(len(keys)), np.zeros(len(keys), np.int64)

        def top(i: int) -> int:
            while root[i] != i:
                root[i] = i = root[root[i]]
            return i

        if first.any() and len(keys) > 1 and (first.all() == bool(cell["low"].iloc[0] == cell["high"].iloc[0])):
            matrix = links_within(sets, first)
            rows, others = np.flatnonzero(first), np.flatnonzero(~first) if not first.all() else np.arange(len(sets))
            n[rows] += matrix.sum(axis=1)
            if not first.all():
                n[others] += matrix.sum(axis=0)
            for i, j in zip(*(m.tolist() for m in np.nonzero(matrix)), strict=True):
                a, b = top(rows[i]), top(others[j])
                if a != b:
                    root[max(a, b)] = min(a, b)
        return pd.DataFrame({"class": keys, "linked": [keys[top(i)] for i in range(len(keys))], "n": n})

    return cells.groupBy("family", "low", "high").applyInPandas(compare, "class binary, linked binary, n long")


def find_links(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each row of ``docs``: its key, ``class_id``, ``copy_id`` and ``n_links``.

    ``copy_id`` is the least key of the rows with the same shingles, ``class_id`` the least key
    of all rows that verified links join, and ``n_links`` the number of other shingle sets with
    a similarity of at least 0.8. Null and empty texts are copies of one another. Rows with a
    null key are joined like others; a class of only such rows has a null id.
    """
    source = docs.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    labels = forest_labels(source.withColumn("row_hash", F.xxhash64("text"))).checkpoint()
    classes = labels.groupBy("class").agg(
        F.min("key").alias("copy_id"), F.min(F.struct("key", "row_hash")).alias("first"), F.first("prefixes").alias("prefixes")
    )
    classes = classes.checkpoint()
    met = classes.select("class", F.posexplode("prefixes").alias("tree", "prefix"))
    shared = met.groupBy("tree", "prefix").agg(F.min("class").alias("least"), F.count("*").alias("n")).where("n > 1")
    edges = met.join(shared, ["tree", "prefix"]).select(F.col("class").alias("a"), F.col("least").alias("b"))
    families = components(edges)
    sizes = families.groupBy("root").agg(F.count("*").alias("size"))
    wanted = (
        families.join(sizes, "root")
        .join(classes, families["node"] == classes["class"])
        .select(F.col("root").alias("family"), "size", "class", "first.key", "first.row_hash")
    )
    # One text of each class: the row that has its first key and hash. Repeated rows are dropped.
    texts = source.withColumn("row_hash", F.xxhash64("text"))
    same = texts["key"].eqNullSafe(wanted["key"]) & (texts["row_hash"] == wanted["row_hash"])
    found = verified(
        texts.join(wanted, same).select("family", "size", "class", "text").dropDuplicates(["class"])
    ).checkpoint()
    groups = components(found.select(F.col("class").alias("a"), F.col("linked").alias("b")))
    counts = found.groupBy("class").agg(F.sum("n").alias("n"))
    ids = classes.select("class", "copy_id").join(groups, classes["class"] == groups["node"], "left").drop("node")
    ids = ids.withColumn("root", F.coalesce("root", "class"))
    least = ids.groupBy("root").agg(F.min("copy_id").alias("class_id"))
    by_class = ids.join(least, "root").join(counts, "class", "left").select("class", "class_id", "copy_id", "n")
    return labels.select("key", "class").join(by_class, "class").select(
        F.col("key").alias(key), "class_id", "copy_id", F.coalesce("n", F.lit(0)).alias("n_links")
    )


def keep_one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with the row of least key of each class; all columns stay.

    Rows that share that key and the text are kept once; rows without a key all stay.
    """
    links = find_links(docs, key, text)
    own = links.where(F.col(key) == F.col("class_id")).select(F.col(key).alias("_key")).distinct()
    kept = docs.join(own, docs[key] == own["_key"], "left_semi").dropDuplicates([key, text])
    return kept.unionByName(docs.where(F.col(key).isNull()))
