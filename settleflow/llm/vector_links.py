"""Link near-duplicate vectors of one label by tiled comparison in principal-component order.

After a rotation the first dimensions hold most of the variance. Products are
summed over leading dimensions first; what the rest can add is at most the
product of the two remaining norms. Pairs that can no longer reach the threshold
are dropped, and the others are decided on the original vectors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settleflow.llm.links import by_tile, components, deal_groups, whole_groups
from settleflow.llm.shared import read_table, stored
from settleflow.llm.vectors import matrix, sample, usable

TILE = 4096
STRIP = 512
SAMPLE = 20_000


def similar_pairs(one: np.ndarray, other: np.ndarray, basis: np.ndarray, least: float):
    """Yield arrays (i, j) of the pairs of unit vectors with a cosine of ``least`` or more."""
    a, b = one @ basis, other @ basis
    steps = [d for d in (8, 16, 32) if d < a.shape[1]]
    slack = 1e-9
    for top in range(0, len(a), STRIP):
        strip, product, start = a[top:top + STRIP], 0.0, 0
        for end in steps:
            product = product + strip[:, start:end] @ b[:, start:end].T
            rest = np.linalg.norm(strip[:, end:], axis=1)[:, None] * np.linalg.norm(b[:, end:], axis=1)
            possible, start = product + rest >= least - slack, end
            if possible.mean() < 0.01:
                break
        else:
            possible = strip @ b.T >= least - slack
        i, j = np.nonzero(possible)
        for k in range(0, len(i), 1 << 18):
            rows, columns = i[k:k + (1 << 18)] + top, j[k:k + (1 << 18)]
            linked = np.einsum("ij,ij->i", one[rows], other[columns]) >= least
            yield rows[linked], columns[linked]


def _join(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Merge the groups of linked items; ``root`` names each item's group by its smallest member."""
    while True:
        low = np.minimum(root[i], root[j])
        if (root[i] == root[j]).all():
            return root
        np.minimum.at(root, root[i], low)
        np.minimum.at(root, root[j], low)
        while (root[root] != root).any():
            root = root[root]


def link_vectors(vectors: DataFrame, least: float = 0.98) -> DataFrame:
    """Link rows of ``vec_id, embedding, label`` with equal labels and a cosine of ``least`` or more.

    Returns ``vec_id, n_links, component_id, kept`` for each distinct id: the
    number of other vectors it is linked with, and the smallest id it reaches.
    Rows without a label, and null, zero or non-finite vectors, link with
    nothing. Exact repeats of a row count once. Vectors of one label must have
    one length; the rotation is fitted on up to 20,000 vectors and changes only speed.
    """
    good = stored(vectors.where("label is not null and vec_id is not null").where(usable()).select(
        "vec_id", "label", "embedding").distinct())
    fitted = sample(good, SAMPLE)
    fitted = fitted / np.linalg.norm(fitted, axis=1, keepdims=True) if len(fitted) else np.zeros((1, 1))
    basis = np.linalg.eigh(fitted.T @ fitted)[1][:, ::-1]

    def compare(batches):
        for table, bounds in whole_groups(batches, "label", "tile"):
            ids, blocks = table["vec_id"].to_numpy(), table["block"].to_numpy()
            units = matrix(table["embedding"])
            units /= np.linalg.norm(units, axis=1, keepdims=True)
            for a, b in zip(bounds[:-1], bounds[1:]):
                order = a + np.argsort(blocks[a:b], kind="stable")
                own, cut = ids[order], np.searchsorted(blocks[order], blocks[order[0]], "right")
                # A tile of one block holds its inner pairs; one of two blocks only those across.
                inner = cut == len(order)
                left, right = order[:cut], order if inner else order[cut:]
                counts, root = np.zeros(len(order), np.int64), np.arange(len(order))
                for i, j in similar_pairs(units[left], units[right], basis, least):
                    j = j if inner else j + cut
                    other = own[i] != own[j]
                    i, j = i[other], j[other]
                    counts += np.bincount(i, minlength=len(order))
                    if not inner:
                        counts += np.bincount(j, minlength=len(order))
                    root = _join(root, i, j)
                linked = counts > 0
                yield pa.record_batch([pa.array(own[linked]), pa.array(own[root[linked]]), pa.array(counts[linked])],
                                      names=["a", "b", "n"])

    dealt = deal_groups(good, "label", "vec_id", TILE)
    found = stored(by_tile(dealt, "label").select(F.col("label").cast("long"), "tile", "block", "vec_id", "embedding")
                   .mapInArrow(compare, "a long, b long, n long"))
    counts = found.groupBy(F.col("a").alias("vec_id")).agg(F.sum("n").alias("n_links"))
    joined = vectors.select("vec_id").distinct().join(counts, "vec_id", "left").join(
        components(found.select("a", "b")).withColumnRenamed("id", "vec_id"), "vec_id", "left")
    return joined.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                         F.coalesce("component_id", "vec_id").alias("component_id"),
                         F.col("component_id").isNull().alias("kept"))


def run_vector_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return link_vectors(read_table(spark, tables_dir, "embeddings", "vec_id", "embedding", "label"))
