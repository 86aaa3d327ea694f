"""Score text quality by how well examples of good and bad text compress it.

Two zstandard dictionaries hold excerpts of texts labelled good and bad. A text
like the good ones compresses better with the good dictionary. The difference of
the two compressed sizes, divided by the length of the text, is turned into a
probability by a logistic curve fitted on other labelled texts.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import zstandard as zstd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from settleflow.llm.shared import crc32_of_id, read_table, stored

CHUNK = 2048
LEVEL = 6


@dataclass
class QualityModel:
    """Two dictionaries and the curve from their size difference to a probability."""

    good: bytes
    bad: bytes
    slope: float = 1.0
    offset: float = 0.0

    def scorer(self):
        """A function from a text to its normalised size difference; more is better."""
        compressors = []
        for content in (self.good, self.bad):
            dictionary = zstd.ZstdCompressionDict(content, dict_type=zstd.DICT_TYPE_RAWCONTENT)
            dictionary.precompute_compress(level=LEVEL)
            compressors.append(zstd.ZstdCompressor(level=LEVEL, dict_data=dictionary, write_content_size=False,
                                                   write_dict_id=False))
        good, bad = compressors

        def difference(text: str | None) -> float:
            data = (text or "").encode("utf-8", "surrogatepass")
            with_good = with_bad = 0
            # The dictionary helps each chunk anew, so that all of a long text counts.
            for i in range(0, len(data), CHUNK):
                chunk = data[i:i + CHUNK]
                with_good += len(good.compress(chunk))
                with_bad += len(bad.compress(chunk))
            return (with_bad - with_good) / max(len(data), 1)

        return difference

    def probability(self, difference):
        return 1 / (1 + np.exp(-np.clip(self.slope * difference + self.offset, -40, 40)))


def _fit_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve, by Newton steps with a little shrinkage."""
    scale = x.std() or 1.0
    design, beta = np.column_stack([x / scale, np.ones(len(x))]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        hessian = design.T @ (design * (p * (1 - p))[:, None]) + 1e-3 * np.eye(2)
        beta -= np.linalg.solve(hessian, design.T @ (p - y) + 1e-3 * beta)
    return beta[0] / scale, beta[1]


def learn_quality(docs: DataFrame, labels: DataFrame, teachers: int = 1000, excerpt: int = 300,
                  sample: int = 1500) -> QualityModel:
    """Learn from documents (``doc_id, text``) and labels (``doc_id, quality`` of 0 or 1).

    Of each class, at most ``teachers`` labelled rows, chosen by a hash, give the
    dictionaries an excerpt of at most ``excerpt`` characters each. Up to ``sample`` others
    fit the curve in the proportion of all labels. With no label of a class every text
    scores alike.
    """
    usable = labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", "quality").distinct()
    usable = usable.withColumn("teaches", F.xxhash64(F.lit(7), "doc_id") % 2 == 0)
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    groups = [usable.where((F.col("quality") == q) & (F.col("teaches") == t)).orderBy(*order).limit(most)
              for q in (0, 1) for t, most in ((True, teachers), (False, sample))]
    rows = stored(docs.join(stored(reduce(DataFrame.unionByName, groups)), "doc_id").where("text is not null").select(
        "doc_id", "text", "quality", "teaches"))
    size = F.length("text")
    start = F.floor(F.pmod(F.xxhash64(F.lit(9), "doc_id"), F.greatest(size - excerpt, F.lit(0)) + 1)).cast("int") + 1
    texts = rows.where("teaches").select("quality", F.substring("text", start, F.lit(excerpt)).alias("excerpt")).orderBy(
        F.xxhash64("doc_id"), "excerpt").toPandas()
    good, bad = ("\n".join(texts[texts["quality"] == q]["excerpt"]).encode() for q in (1, 0))
    model = QualityModel(good or b" " * 8, bad or b" " * 8)

    def measure(batches):
        difference = model.scorer()
        for batch in batches:
            yield pa.record_batch([pa.array([difference(t.as_py()) for t in batch["text"]], pa.float64()),
                                   batch["quality"].cast(pa.int64())], names=["x", "quality"])

    held = rows.where("not teaches").select("text", "quality").mapInArrow(measure, "x double, quality long").toPandas()
    if held["quality"].nunique() == 2:
        # Rows are thinned by class; the offset puts the classes' true shares back.
        sizes = {r.quality: r["count"] for r in usable.where("not teaches").groupBy("quality").count().collect()}
        drawn = {q: min(n, sample) for q, n in sizes.items()}
        slope, offset = _fit_curve(held["x"].to_numpy(), held["quality"].to_numpy(float))
        model.slope = float(slope)
        model.offset = float(offset + np.log(sizes[1] / drawn[1]) - np.log(sizes[0] / drawn[0]))
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Score rows of ``doc_id, text``: ``doc_id, score`` from 0 (bad) to 1 (good).

    A null or empty text compresses alike either way and gets the curve's middle.
    """

    def score(batches):
        difference = model.scorer()
        for batch in batches:
            values = np.array([difference(t.as_py()) for t in batch["text"]], float)
            yield pa.record_batch([batch["doc_id"], pa.array(model.probability(values), pa.float64())],
                                  names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, StructType([docs.schema["doc_id"]]).add("score", "double"))


def run_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, learned from two thirds of the labels."""
    docs = read_table(spark, tables_dir, "documents", "doc_id", "text")
    labels = read_table(spark, tables_dir, "labels", "doc_id", "quality")
    held_out = crc32_of_id() % 3 == 1
    scored = score_quality(docs, learn_quality(docs, labels.where(~held_out)))
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
