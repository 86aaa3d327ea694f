"""Find near-duplicate documents with HyperMinHash sketches and exact verification.

A document is its set of word shingles. Each of 96 registers keeps the least
hash of the set as a count of leading zeros and the ten bits after them. Up to four
registers make a band; documents that share a band are compared by the estimated
similarity of their registers, corrected for chance agreement. Those that may be
similar enough form families, inside which the full sets decide.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settleflow.llm.links import by_tile, components, deal_groups, walk_links, whole_groups
from settleflow.llm.shared import read_table, stored, text_slices
from settleflow.llm.words import mixed, split_words

REGISTERS, BAND, MANTISSA = 96, 4, 10
MISSED = 1 / 300_000  # of the pairs at the limit
TILE = 4096
_FACTORS = np.random.default_rng(3).integers(0, 1 << 63, REGISTERS, np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, and where each text's begin."""
    split = split_words(texts, lower=True)
    starts, ends, begins = split.windows(words, shorter=True)
    hashes = split.runs(starts, ends, words)
    for a, b in zip(begins[:-1], begins[1:]):
        hashes[a:b].sort()
    first = np.ones(len(hashes), bool)
    first[1:] = hashes[1:] != hashes[:-1]
    first[begins[:-1][np.diff(begins) > 0]] = True
    return hashes[first], np.concatenate([[0], np.cumsum(first)])[begins]


def registers(hashes: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """HyperMinHash registers of non-empty sets, one row each."""
    found = np.empty((len(begins), REGISTERS), np.uint16)
    for i, factor in enumerate(_FACTORS):
        fraction, exponent = np.frexp(np.minimum.reduceat(hashes * factor, begins).astype(np.float64))
        zeros = np.minimum(64 - exponent, 63)
        found[:, i] = (zeros << MANTISSA) | np.clip((2 * fraction - 1) * (1 << MANTISSA), 0, (1 << MANTISSA) - 1).astype(int)
    return found


@cache
def chance_agreement(size: int = 1000) -> float:
    """How often registers of two unrelated sets agree; nearly the same for all sizes."""
    lows = 2.0 ** -np.arange(1, 64)[:, None] * (1 + np.arange(1 << MANTISSA) / (1 << MANTISSA))
    widths = 2.0 ** -np.arange(1, 64)[:, None] / (1 << MANTISSA)
    cells = (1 - lows) ** size - np.maximum(1 - lows - widths, 0) ** size
    return float((cells ** 2).sum())


def estimated_similarity(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    chance = chance_agreement()
    return ((others == one).mean(-1) - chance) / (1 - chance)


def sketch(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id, n_shingles``, a 128-bit hash of the set and the bands of its registers."""

    def run(batches):
        for batch in batches:
            texts = batch["text"].fill_null("")
            for a, b in text_slices(texts):
                hashes, begins = shingle_sets(texts[a:b], words)
                sizes = np.diff(begins)
                full = np.flatnonzero(sizes)
                keys, bands = np.zeros((2, b - a), np.int64), np.zeros((b - a, REGISTERS // BAND), np.int64)
                if len(full):
                    at = begins[:-1][full]
                    keys[0, full] = np.add.reduceat(mixed(hashes), at).view(np.int64)
                    keys[1, full] = np.add.reduceat(mixed(hashes ^ np.uint64(0x5851F42D4C957F2D)), at).view(np.int64)
                    bands[full] = registers(hashes, at).view(np.int64)
                lists = pa.ListArray.from_arrays(np.arange(0, bands.size + 1, bands.shape[1], np.int32), bands.ravel())
                yield pa.record_batch([batch["doc_id"][a:b].cast(pa.int64()), pa.array(sizes), pa.array(keys[0]),
                                       pa.array(keys[1]), lists],
                                      names=["doc_id", "n_shingles", "set_a", "set_b", "bands"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>")


def band_width(percent: int) -> int:
    """The most registers a band can have if sets that share ``percent`` are to share a band but for ``MISSED``."""
    for width in (BAND, BAND // 2, 1):
        if (1 - (percent / 100) ** width) ** (REGISTERS // width) <= MISSED:
            return width
    raise ValueError(f"{REGISTERS} registers can't find sets that share only {percent} percent")


def _families(sets: DataFrame, percent: int) -> DataFrame:
    """``id, family`` of sets that may be similar, directly or through others."""
    bits = 16 * band_width(percent)
    bands = F.col("bands")
    if bits < 64:
        bands = F.flatten(F.transform("bands", lambda x: F.array(*[
            F.shiftrightunsigned(x, at).bitwiseAND((1 << bits) - 1) for at in range(0, 64, bits)])))
    # Estimates stray most for sets that share half.
    least = percent / 100 - max(0.2, 0.5 * (percent / 100 * (1 - percent / 100)) ** 0.5)
    posted = sets.select("id", F.posexplode(bands)).select("id", F.xxhash64("pos", "col").alias("band"))
    shared = posted.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select("band")
    members = stored(posted.join(shared, "band"))
    dealt = deal_groups(members, "band", "id", TILE).join(sets.select("id", "bands"), "id")

    def link(batches):
        for table, bounds in whole_groups(batches, "band", "tile"):
            ids = table["id"].to_numpy()
            held = table["bands"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1).view(np.uint16)
            pairs = []
            for a, b in zip(bounds[:-1], bounds[1:]):
                group = held[a:b]
                pairs += [(ids[a + i], ids[a + j]) for i, j in walk_links(
                    b - a, lambda i, others: estimated_similarity(group[i], group[others]) >= least)]
            yield _pairs(pairs)

    found = components(by_tile(dealt.select("band", "tile", "id", "bands"), "band").mapInArrow(link, "a long, b long"))
    heads = found.select("component_id").distinct().select(F.col("component_id").alias("id"), "component_id")
    return found.union(heads).withColumnRenamed("component_id", "family")


def _pairs(pairs: list[tuple[int, int]]) -> pa.RecordBatch:
    columns = np.array(pairs, np.int64).reshape(-1, 2)
    return pa.record_batch([pa.array(columns[:, 0]), pa.array(columns[:, 1])], names=["a", "b"])


def _verified(docs: DataFrame, families: DataFrame, words: int, percent: int) -> DataFrame:
    """Links ``a, b`` that connect all documents of a family whose full sets are similar enough."""
    dealt = stored(deal_groups(families, "family", "id", TILE))
    texts = docs.join(dealt, docs["doc_id"] == dealt["id"]).select("family", "tile", "id", "text")

    def shingle(batches):
        for batch in batches:
            texts = batch["text"].fill_null("")
            for a, b in text_slices(texts):
                hashes, begins = shingle_sets(texts[a:b], words)
                sets = pa.array([hashes[i:j].tobytes() for i, j in zip(begins[:-1], begins[1:])], pa.binary())
                yield pa.record_batch([*batch.slice(a, b - a).columns[:3], sets],
                                      names=["family", "tile", "id", "shingles"])

    def link(batches):
        for table, bounds in whole_groups(batches, "family", "tile"):
            ids, data = table["id"].to_numpy(), table["shingles"].to_pylist()
            pairs = []
            for a, b in zip(bounds[:-1], bounds[1:]):
                sets = [np.frombuffer(x, np.uint64) for x in data[a:b]]
                sizes = np.array([len(x) for x in sets])
                names, flat = np.unique(np.concatenate(sets), return_inverse=True)
                numbers, marked = np.split(flat, np.cumsum(sizes)[:-1]), np.zeros(len(names), bool)

                def similar(i, others):
                    marked[numbers[i]] = True
                    begins = np.cumsum(sizes[others]) - sizes[others]
                    both = np.add.reduceat(marked[np.concatenate([numbers[j] for j in others])], begins, dtype=np.int64)
                    marked[numbers[i]] = False
                    return 100 * both >= percent * (sizes[i] + sizes[others] - both)

                pairs += [(ids[a + i], ids[a + j]) for i, j in walk_links(b - a, similar)]
            yield _pairs(pairs)

    sets = texts.mapInArrow(shingle, "family long, tile int, id long, shingles binary")
    return by_tile(sets, "family").mapInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents (``doc_id, text``) whose sets of ``words``-word shingles share ``percent`` of their union.

    Returns ``doc_id, n_shingles, component_id, kept`` for every row, where
    ``component_id`` is the smallest id reachable by links. Words are split at
    ASCII white space with A to Z in lower case; a text with fewer words is one
    shingle, and one without words links with nothing. Rows without an id take
    part in no link and are kept, unless a document has the same set. A pair at
    the limit shares no band in at most one of 300,000 cases; a ``percent`` too
    low for that (below 13) is an error.
    """
    docs = docs.select("doc_id", "text")
    sketches = stored(sketch(docs, words))
    sets = stored(sketches.where("n_shingles > 0 and doc_id is not null").groupBy("set_a", "set_b").agg(
        F.min("doc_id").alias("id"), F.first("bands").alias("bands")))
    families = stored(_families(sets, percent))
    found = components(_verified(docs, families, words, percent))
    groups = sets.select("set_a", "set_b", "id").join(found, "id", "left").select(
        "set_a", "set_b", F.coalesce("component_id", "id").alias("component_id"))
    joined = sketches.drop("bands").join(groups, ["set_a", "set_b"], "left")
    component = F.coalesce(F.when(F.col("n_shingles") > 0, F.col("component_id")), "doc_id")
    return joined.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull()))


def drop_near_duplicates(docs: DataFrame, **how) -> DataFrame:
    """One document of each group, with its own columns; rows that repeat an id count as one."""
    found = near_duplicates(docs, **how)
    kept = found.where("kept and doc_id is not null").select("doc_id").distinct()
    single = docs.where("doc_id is not null").join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return single.select(*docs.columns).union(docs.where("doc_id is null"))


def run_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document, by four-word shingles."""
    return near_duplicates(read_table(spark, tables_dir, "documents", "doc_id", "text"), words=4)
