"""Group the spelling variants of words with k-d trees over letter counts.

A word is a point whose coordinates say how often it has each letter. One inserted or
deleted letter moves it by one, a replaced letter by two at most. So the words one
edit away from a word lie in a small box around it, and only words of its own length
or one more or less can be there.

The words of each length are split by letter counts into cells, the upper part of a k-d
tree. Every cell is a group of rows of its own; a word asks all cells that its box
reaches. Inside a cell the tree goes on, and what is left is compared letter by letter.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settleflow.llm.links import by_tile, whole_groups
from settleflow.llm.shared import stored

LETTERS = re.compile(rb"(?:[A-Za-z]|\xc3[\x80-\xbf])+")  # A-Z, a-z and U+00C0 to U+00FF in UTF-8
COORDINATES = 32  # letters that share one make boxes wider, never too narrow
CELL = 4096
SAMPLE = 100_000
HELD = 1_000_000
LEAF = 1 << 13  # comparisons


def count_words(docs: DataFrame, least_length: int = 6, least_count: int = 5) -> DataFrame:
    """Count the runs of letters in all ``text``: ``word, n``, with only A to Z in lower case.

    Null texts have none. Words of fewer code points or occurrences are left out.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            words = {w.decode(): n for w, n in held.items()}
            words = {w: n for w, n in words.items() if len(w) >= least_length}
            held.clear()
            return pa.record_batch([pa.array(words, pa.string()), pa.array(words.values(), pa.int64())], names=["word", "n"])

        held: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch["text"]:
                held.update(LETTERS.findall((text.as_py() or "").encode("utf-8", "replace").lower()))
                if len(held) > HELD:
                    yield rows()
        yield rows()

    counted = docs.select("text").mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def letter_counts(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The letters of words of one length, a row each, and how often each coordinate's letters occur."""
    letters = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").reshape(len(words), -1)
    at = np.arange(len(words))[:, None] * COORDINATES + letters % COORDINATES
    counts = np.bincount(at.ravel(), minlength=len(words) * COORDINATES).reshape(-1, COORDINATES)
    return letters, counts.astype(np.int16 if letters.shape[1] < 1 << 15 else np.int64)


def best_split(points: np.ndarray) -> tuple[int, int] | None:
    """The coordinate and value that split points most evenly; None if all are alike."""
    values = np.floor(np.median(points, axis=0)).astype(int)
    values = np.maximum(np.minimum(values, points.max(0) - 1), points.min(0))
    below = (points <= values).sum(0)
    even = np.minimum(below, len(points) - below)
    at = int(even.argmax())
    return (at, int(values[at])) if even[at] else None


def box_distance(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    return np.maximum(low - points, 0).sum(1) + np.maximum(points - high, 0).sum(1)


def grow_cells(points: np.ndarray, levels: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Boxes (lowest and highest counts) that divide all of space, about equally many points in each."""
    boxes = [(np.zeros(COORDINATES, int), np.full(COORDINATES, 1 << 40), points)]
    for _ in range(levels):
        halves = []
        for low, high, own in boxes:
            split = best_split(own) if len(own) > 1 else None
            if split is None:
                halves.append((low, high, own))
                continue
            at, value = split
            left, right = high.copy(), low.copy()
            left[at], right[at] = value, value + 1
            under = own[:, at] <= value
            halves += [(low, left, own[under]), (right, high, own[~under])]
        boxes = halves
    return [(low, high) for low, high, _ in boxes]


def one_edit(words: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Whether each word, a row of letters, becomes the other one by one replaced or one deleted letter."""
    if words.shape[1] == others.shape[1]:
        return (words != others).sum(1) == 1
    start = np.logical_and.accumulate(words[:, :-1] == others, axis=1).sum(1)
    end = np.logical_and.accumulate((words[:, 1:] == others)[:, ::-1], axis=1).sum(1)
    return start + end >= others.shape[1]


def near_rows(asking: np.ndarray, points: np.ndarray, reach: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield rows of ``asking`` and of ``points`` at a distance of ``reach`` at most, by a k-d tree of the points."""
    stack = [(np.arange(len(asking)), np.arange(len(points)))]
    while stack:
        a, p = stack.pop()
        own = points[p]
        a = a[box_distance(asking[a], own.min(0), own.max(0)) <= reach]
        if not len(a):
            continue
        split = best_split(own) if len(a) * len(p) > LEAF else None
        if split:
            under = own[:, split[0]] <= split[1]
            stack += [(a, p[under]), (a, p[~under])]
            continue
        step = max(LEAF // len(p), 1)
        for i in range(0, len(a), step):
            near = np.abs(asking[a[i:i + step], None] - own[None]).sum(2) <= reach
            rows, columns = np.nonzero(near)
            yield a[i + rows], p[columns]


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words (``word, n``, each once) that are one edit apart, both ways: ``word, near, near_n``.

    The cells are fitted on about 100,000 words at most, chosen by a hash; every word is searched.
    """
    lengths = F.length("word")
    sizes = {r.length: r["count"] for r in words.groupBy(lengths.alias("length")).count().collect()}
    large = [n for n, count in sizes.items() if count > CELL]
    parts = -(-sum(sizes[n] for n in large) // SAMPLE) or 1
    sample = words.where(lengths.isin(large) & (F.pmod(F.xxhash64("word"), F.lit(parts)) == 0)).toPandas()["word"]
    cells = {n: grow_cells(letter_counts([w for w in sample if len(w) == n])[1], (sizes[n] // CELL).bit_length())
             for n in large if (sample.str.len() == n).any()}
    everywhere = grow_cells(np.zeros((0, COORDINATES), int), 0)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_length: dict[int, list[int]] = {}
            for i, word in enumerate(batch["word"].to_pylist()):
                by_length.setdefault(len(word), []).append(i)
            for length, rows in by_length.items():
                own = batch.take(pa.array(rows))
                _, counts = letter_counts(own["word"].to_pylist())
                # A word lies in one cell of its length, and asks those of its own and of the shorter words.
                for other, asks, reach in ((length, False, 0), (length, True, 2), (length - 1, True, 1)):
                    for cell, box in enumerate(cells.get(other, everywhere) if other in sizes else []):
                        found = pa.array(np.flatnonzero(box_distance(counts, *box) <= reach))
                        yield pa.record_batch(
                            [pa.array(np.full(len(found), v), t) for v, t in (
                                (other, pa.int32()), (cell, pa.int32()), (asks, pa.bool_()))] + own.take(found).columns,
                            names=["length", "tile", "asks", "word", "n"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, "length", "tile"):
            for a, b in zip(bounds[:-1], bounds[1:]):
                group = table.slice(a, b - a).combine_chunks()
                asks, sizes = group["asks"].to_numpy(), np.array([len(w) for w in group["word"].to_pylist()])
                held = group.filter(pa.array(~asks))
                if not held.num_rows:
                    continue
                letters, points = letter_counts(held["word"].to_pylist())
                for length in np.unique(sizes[asks]):
                    asking = group.filter(pa.array(asks & (sizes == length)))
                    own_letters, own = letter_counts(asking["word"].to_pylist())
                    shorter = length > letters.shape[1]
                    for i, j in near_rows(own, points, 1 if shorter else 2):
                        right = one_edit(own_letters[i], letters[j])
                        one, other = asking.take(i[right]), held.take(j[right])
                        yield from _pairs(one, other)
                        if shorter:  # the shorter word doesn't ask for longer ones
                            yield from _pairs(other, one)

    dealt = words.select("word", "n").mapInArrow(deal, "length int, tile int, asks boolean, word string, n long")
    return by_tile(dealt, "length").mapInArrow(search, "word string, near string, near_n long")


def _pairs(words: pa.Table, near: pa.Table) -> list[pa.RecordBatch]:
    return pa.table({"word": words["word"], "near": near["word"], "near_n": near["n"]}).to_batches()


def group_spellings(words: DataFrame, more: int = 5) -> DataFrame:
    """Find the usual form of each word: ``word, form, root, n, n_near, form_n``, one row per word.

    ``words`` has ``word, n``; empty and null words are left out. ``n_near`` counts the
    other words one edit away. The most frequent of them (ties: the first by code points)
    is the ``form`` if it occurs ``more`` times as often, else null. ``root`` is where the
    forms lead in the end.
    """
    words = stored(words.where("word <> ''").groupBy("word").agg(F.sum("n").alias("n")))
    near = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("_best"))
    often = -F.col("_best.less") >= more * F.col("n")
    found = stored(words.join(near, "word", "left").select(
        "word", F.when(often, F.col("_best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(often, -F.col("_best.less")).alias("form_n")))
    # Each pass doubles how far a word sees along the forms. They grow in number, so the ways are short.
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        roots = stored(roots)
        further = roots.alias("a").join(roots.alias("b"), F.col("a.root") == F.col("b.word"))
        if further.isEmpty():
            break
        roots = roots.alias("a").join(roots.alias("b"), F.col("a.root") == F.col("b.word"), "left").select(
            "a.word", F.coalesce("b.root", "a.root").alias("root"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
