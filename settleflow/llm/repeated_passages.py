"""Remove long passages that repeat across documents, found by recompression.

Recompression names runs of a word, then pairs of neighbouring symbols, round
after round. Names are hashes of what they stand for, so equal passages get equal
symbols everywhere, except at their edges where the outcome depends on text
outside. Each symbol keeps the range of words that decided it; it is certain for
every window of words that holds this range.

A window posts its longest certain symbol. Windows with equal words post the same
symbol, so only windows whose symbol occurs in several documents are compared in
full, by two 64-bit hashes. A window without a certain symbol posts itself.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settleflow.llm.shared import read_table, stored, text_slices
from settleflow.llm.words import Words, mixed, split_words

ROUNDS = 6
LONGEST = 16  # words in a symbol made of pairs
FAR = 1 << 40


def recompress(words: Words) -> tuple[np.ndarray, ...]:
    """Symbols of all texts: name, first word, end, and the range of words that decided them."""
    n = len(words.hashes)
    text = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    begins = np.ones(n, bool)
    begins[1:] = (words.hashes[1:] != words.hashes[:-1]) | (text[1:] != text[:-1])
    start = np.flatnonzero(begins)
    end = np.append(start[1:], n)
    name = mixed(words.hashes[start] + (end - start).astype(np.uint64))
    text = text[start]
    # A run is known by the different words around it.
    low = np.where(start == words.bounds[text], -FAR, start - 1)
    high = np.where(end == words.bounds[text + 1], FAR, end + 1)
    for turn in range(ROUNDS):
        if len(name) < 2:
            break
        opens = (mixed(name ^ np.uint64(turn + 1)) & np.uint64(1)).astype(bool)
        same = text[1:] == text[:-1]
        pairs = np.flatnonzero(opens[:-1] & ~opens[1:] & same & (end[1:] - start[:-1] <= LONGEST))
        # An opening symbol is decided by the next one, a closing symbol by the one before.
        next_high, before_low = np.full(len(name), FAR), np.full(len(name), -FAR)
        next_high[:-1][same] = high[1:][same]
        before_low[1:][same] = low[:-1][same]
        next_low, before_high = np.roll(low, -1), np.roll(high, 1)
        new_low = np.where(opens, np.where(next_high < FAR, np.minimum(low, next_low), low), np.minimum(low, before_low))
        high = np.where(opens, np.maximum(high, next_high), np.where(before_low > -FAR, np.maximum(high, before_high), high))
        low = new_low
        low[pairs], high[pairs] = np.minimum(low[pairs], low[pairs + 1]), np.maximum(high[pairs], high[pairs + 1])
        name = name.copy()
        name[pairs] = mixed(name[pairs] * np.uint64(3) + name[pairs + 1])
        end = end.copy()
        end[pairs] = end[pairs + 1]
        stays = np.ones(len(name), bool)
        stays[pairs + 1] = False
        name, start, end, low, high, text = (x[stays] for x in (name, start, end, low, high, text))
    return name, start, end, low, high


def window_symbols(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The symbol that each window of ``size`` words posts, with the windows' starts, ends and bounds by text."""
    starts, ends, begins = words.windows(size)
    name, first, end, low, high = recompress(words)
    certain = (high - low <= size) & (low >= 0)
    name, first, end, low, high = (x[certain] for x in (name, first, end, low, high))
    weight = (np.minimum(end - first, 255).astype(np.uint64) << np.uint64(56)) | (name >> np.uint64(8))
    # Windows from high - size to low hold the symbol; two powers of two cover that range.
    top = int(size).bit_length()
    best = np.zeros((top, len(words.hashes) + 1), np.uint64)
    from_ = np.maximum(high - size, 0)
    level = np.frexp((low - from_ + 1).astype(float))[1] - 1
    for k in range(top):
        at = level == k
        np.maximum.at(best[k], from_[at], weight[at])
        np.maximum.at(best[k], low[at] - (1 << k) + 1, weight[at])
    for k in range(top - 1, 0, -1):
        half = 1 << (k - 1)
        np.maximum(best[k - 1], best[k], out=best[k - 1])
        np.maximum(best[k - 1][half:], best[k][:-half], out=best[k - 1][half:])
    found = best[0][starts]
    bare = found == 0
    found[bare] = words.runs(starts[bare], ends[bare], size)
    return found.view(np.int64), starts, ends, begins


def _joined(words: Words, kept: np.ndarray) -> bytes:
    """The kept words, by number, with one space between them."""
    return b" ".join([words.data[a:b].tobytes() for a, b in zip(words.starts[kept], words.ends[kept])])


def _post(docs: DataFrame, size: int) -> DataFrame:
    """Per document: number of words, hashes of the whole sequence, digest and posted symbols."""

    def run(batches):
        for batch in batches:
            texts = batch["text"].fill_null("")
            for a, b in text_slices(texts):
                words = split_words(texts[a:b])
                symbols, _, _, begins = window_symbols(words, size)
                fresh = np.ones(len(symbols), bool)
                fresh[1:] = symbols[1:] != symbols[:-1]
                fresh[begins[:-1][np.diff(begins) > 0]] = True
                offsets = np.concatenate([[0], np.cumsum(fresh)])[begins].astype(np.int32)
                edges = words.bounds[:-1], words.bounds[1:]
                digests = [hashlib.sha256(_joined(words, slice(i, j))).hexdigest() for i, j in zip(*edges)]
                yield pa.record_batch(
                    [*batch.slice(a, b - a).columns[:2], pa.array(np.diff(words.bounds)),
                     pa.array(words.whole().view(np.int64)), pa.array(words.whole(True).view(np.int64)),
                     pa.array(digests), pa.ListArray.from_arrays(offsets, symbols[fresh])],
                    names=["doc_id", "text_key", "n_words", "whole_a", "whole_b", "digest", "symbols"])

    return docs.mapInArrow(run, "doc_id long, text_key long, n_words long, whole_a long, whole_b long, digest string, "
                                "symbols array<long>")


def _windows(candidates: DataFrame, size: int) -> DataFrame:
    """Hashes and starts of the windows whose symbol is shared."""

    def run(batches):
        for batch in batches:
            for a, b in text_slices(batch["text"]):
                part = batch.slice(a, b - a)
                words = split_words(part["text"])
                symbols, starts, ends, begins = window_symbols(words, size)
                shared = np.zeros(len(symbols), bool)
                for i, (x, y) in enumerate(zip(begins[:-1], begins[1:])):
                    shared[x:y] = np.isin(symbols[x:y], part["symbols"][i].values.to_numpy())
                starts, ends = starts[shared], ends[shared]
                row = np.searchsorted(words.bounds, starts, "right") - 1
                yield pa.record_batch(
                    [part["doc_id"].take(row), part["text_key"].take(row), pa.array(starts - words.bounds[row]),
                     pa.array(words.runs(starts, ends, size).view(np.int64)),
                     pa.array(words.runs(starts, ends, size, True).view(np.int64))],
                    names=["doc_id", "text_key", "start", "a", "b"])

    return candidates.mapInArrow(run, "doc_id long, text_key long, start long, a long, b long")


def _cut(marked: DataFrame, size: int) -> DataFrame:
    """Remove the words of the marked windows from each text."""

    def run(batches):
        for batch in batches:
            for a, b in text_slices(batch["text"]):
                part = batch.slice(a, b - a)
                words = split_words(part["text"])
                texts, removed = [], []
                for starts, x, y in zip(part["starts"], words.bounds[:-1], words.bounds[1:]):
                    change, at = np.zeros(y - x + 1, np.int64), starts.values.to_numpy()
                    np.add.at(change, at, 1)
                    np.add.at(change, at + size, -1)
                    kept = np.cumsum(change[:-1]) == 0
                    texts.append(_joined(words, x + np.flatnonzero(kept)).decode("utf-8", "replace"))
                    removed.append(int((~kept).sum()))
                yield pa.record_batch([part["doc_id"], part["text_key"], pa.array(removed, pa.int64()),
                                       pa.array(texts, pa.string())],
                                      names=["doc_id", "text_key", "n_removed", "kept_text"])

    return marked.select("doc_id", "text_key", "text", "starts").mapInArrow(
        run, "doc_id long, text_key long, n_removed long, kept_text string")


def find_repeats(docs: DataFrame, size: int = 50) -> tuple[DataFrame, DataFrame]:
    """Find the words of ``doc_id, text`` in windows of ``size`` words that start in a document with a smaller id.

    Returns two tables. The first has a row for every input row: ``doc_id,
    text_key, n_words, digest`` (SHA-256 of its words joined by spaces) and
    ``copy``, whether a smaller id has the same words throughout. The second has the
    other changed texts: ``doc_id, text_key, n_removed, kept_text``. Null and
    short texts have no window; rows without an id are neither cut nor compared.
    """
    keyed = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")
    posted = stored(_post(keyed, size))
    long_ = posted.where(f"doc_id is not null and n_words >= {int(size)}")
    originals = long_.groupBy("whole_a", "whole_b").agg(F.min("doc_id").alias("first_id"))
    rows = stored(posted.drop("symbols").join(originals, ["whole_a", "whole_b"], "left").withColumn(
        "copy", F.coalesce(F.col("n_words") >= size, F.lit(False)) & F.coalesce(F.col("doc_id") > F.col("first_id"), F.lit(False))
    ).select("doc_id", "text_key", "n_words", "digest", "copy"))

    # Copies add nothing that their original lacks, so they needn't be searched.
    own = ["doc_id", "text_key"]
    symbols = long_.join(rows.where("not copy").select(*own).distinct(), own, "left_semi").select(
        *own, F.explode("symbols").alias("symbol"))
    shared = symbols.groupBy("symbol").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where(
        "low < high").select("symbol")
    by_doc = symbols.join(shared, "symbol").groupBy(*own).agg(F.collect_set("symbol").alias("symbols"))
    candidates = stored(keyed.where("text is not null").join(by_doc, own))

    windows = stored(_windows(candidates, size))
    first = windows.groupBy("a", "b").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where(
        "low < high").select("a", "b", "low")
    starts = windows.join(first, ["a", "b"]).where("doc_id > low").groupBy(*own).agg(
        F.collect_set("start").alias("starts"))
    return rows, _cut(candidates.drop("symbols").join(starts, own), size)


def run_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of each document once passages of 50 words seen before are removed."""
    rows, changed = find_repeats(read_table(spark, tables_dir, "documents", "doc_id", "text"))
    changed = changed.select("doc_id", "text_key", "n_removed", F.sha2("kept_text", 256).alias("cut")).distinct()
    return rows.join(changed, ["doc_id", "text_key"], "left").select(
        "doc_id", "n_words",
        F.when(F.col("copy"), F.col("n_words")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
        F.when(F.col("copy"), F.sha2(F.lit(""), 256)).otherwise(F.coalesce("cut", "digest")).alias("kept_sha256"))
