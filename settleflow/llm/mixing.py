"""Mix sources to target weights by repeating and sampling whole documents.

Sources get word targets in proportion to their weights. A source's repetition
rate is its target over its own words; every document is emitted floor(rate)
times, and once more with a probability equal to the fraction. A hash of the
document is its lot, so reruns agree. The lots of a source win up to a limit at
which the winners' words come closest to the missing part of the target; with many
documents the limit is the fraction itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from settleflow.llm.shared import numbered, read_table, set_aside, stored

WORD = r"[^\x20\x09-\x0D]+"
DIGIT = 10  # bits of a lot that one pass decides
PASSES = 4


def source_targets(sized: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """Word targets by source: ``source, source_size, target``.

    ``sized`` has ``source`` and ``size``. Sources in code-point order (null
    last) take the weights in turn. Together they get ``share`` times all words;
    none gets more than ``most`` times its own words, and what it can't take
    goes to the others by weight.
    """
    if share > most:
        raise ValueError("the share of all words can't exceed the most that each source may give")
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = numbered(totals, [F.col("source").asc_nulls_last()], "_rank")
    turn = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("_rank") % len(weights) + 1).cast("int"))
    ranked = stored(ranked.select("source", "source_size", turn.alias("_weight"),
                                  (F.col("source_size") * F.lit(float(most))).alias("_most")))
    wanted = share * (ranked.agg(F.sum("source_size")).first()[0] or 0)
    # Words per unit of weight. Each pass fixes the sources that are full and shares the rest anew.
    level, full = 0.0, -1
    while True:
        is_full = F.col("_most") <= F.col("_weight") * F.lit(level)
        count, fixed, open_weight = ranked.agg(
            F.count_if(is_full), F.sum(F.when(is_full, F.col("_most"))), F.sum(F.when(~is_full, F.col("_weight")))).first()
        if count == full or not open_weight:
            break
        level, full = (wanted - (fixed or 0.0)) / open_weight, count
    return ranked.select("source", "source_size",
                         F.least("_most", F.col("_weight") * F.lit(level)).alias("target"))


def winning_lots(sized: DataFrame, wanted: DataFrame) -> DataFrame:
    """By source, the limit below which a ``lot`` wins: ``source, limit``.

    ``sized`` has ``source, size, lot`` and ``wanted`` the words to win, ``extra``. Each
    pass sums the words by the next digit of the lots, at most 1024 sums a source,
    and goes on within the digit where the limit lies. At the last digit, the
    document there wins if that brings the words closer to ``extra``.
    """
    state = wanted.select("source", "extra", F.lit(0).cast("long").alias("limit"), F.lit(0).cast("long").alias("won"))
    for turn in range(PASSES):
        rest = (PASSES - 1 - turn) * DIGIT
        at = F.shiftright(F.col("lot") - F.col("limit"), rest)
        digits = sized.alias("s").join(state.alias("w"), F.col("s.source").eqNullSafe(F.col("w.source"))).where(
            at.between(0, (1 << DIGIT) - 1)).groupBy("w.source", "extra", "limit", "won", at.alias("at")).agg(
            F.sum("size").alias("words"))
        before = Window.partitionBy("source").orderBy("at")
        digits = digits.withColumn("before", F.col("won") + F.sum("words").over(before) - F.col("words"))
        # The last digit that starts within the wanted words holds the limit.
        own = digits.where("before <= extra").groupBy("source", "extra", "limit").agg(
            F.max(F.struct("at", "before", "words")).alias("_d"))
        state = stored(own.select("source", "extra", (F.col("limit") + F.shiftleft(F.col("_d.at"), rest)).alias("limit"),
                                  F.col("_d.before").alias("won"), F.col("_d.words").alias("words")))
    closer = 2 * (F.col("extra") - F.col("won")) > F.col("words")
    return state.select("source", (F.col("limit") + closer.cast("long")).alias("limit"))


def plan_copies(docs: DataFrame, seed: int = 1, **how) -> DataFrame:
    """Add ``size, source_size, target, copies`` to documents with ``doc_id, text, source``.

    Columns of those names are replaced. A null text has no words; an empty
    table stays empty; repeated rows are drawn alike. What a source gives differs from its
    target by half a document at most, unless rows repeat.
    """
    docs, own = set_aside(docs, "doc_id", "text", "source")
    lot = F.pmod(F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("size")), F.lit(1 << DIGIT * PASSES))
    sized = docs.withColumn("size", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")).withColumn(
        "lot", lot)
    sizes = stored(sized.select("source", "size", "lot"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(1.0))
    targets = stored(source_targets(sizes.select("source", "size"), **how).withColumn("whole", F.floor(rate).cast("int")))
    extra = F.col("target") - F.col("whole") * F.col("source_size")
    limits = winning_lots(sizes, targets.where("source_size > 0").select("source", extra.alias("extra")))
    targets = targets.alias("t").join(limits.alias("l"), F.col("t.source").eqNullSafe(F.col("l.source")), "left").select(
        F.col("t.source").alias("_source"), "source_size", "target", "whole", F.coalesce("limit", F.lit(0)).alias("limit"))
    joined = sized.join(stored(targets), F.col("source").eqNullSafe(F.col("_source")))
    added = ("size", "source_size", "target", "copies")
    return joined.withColumn("copies", F.col("whole") + (F.col("lot") < F.col("limit")).cast("int")).select(
        *[column for name, column in own.items() if name not in added], *added)


def mix_sources(docs: DataFrame, **how) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, with its own columns."""
    docs, own = set_aside(docs, "doc_id", "text", "source")
    planned = plan_copies(docs, **how).where("copies > 0")
    return planned.withColumn("_copy", F.explode(F.sequence(F.lit(1), "copies"))).select(*own.values())


def run_mixing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the mix takes from each document of the corpus."""
    planned = plan_copies(read_table(spark, tables_dir, "documents", "doc_id", "text", "source"))
    return planned.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
