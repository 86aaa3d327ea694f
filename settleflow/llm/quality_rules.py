"""Judge texts by simple rules whose votes are weighed by how reliable they prove.

Every rule looks at one figure of a text and votes for good, for bad, or not at all.
No rule is right alone, and nobody says which texts are good. Expectation
maximisation finds out: texts get a probability to be good from the votes, these
probabilities tell how often each rule votes either way on good and on bad texts, and
so on until nothing changes. The probability then decides, instead of every rule having a veto.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from settleflow.llm.shared import read_table, stored

SPACE = r"\x20\x09-\x0D"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 8
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
STATS = (*COUNTS, "n_lines", "n_signs", "n_capitals", "n_bare", "n_stops")

def _with(value: Column, use) -> Column:
    """``use(value)`` with the value computed once for all its uses."""
    return F.transform(F.array(value), use)[0]


def repeated_words(hashes: str, window: int = WINDOW) -> Column:
    """How many words lie in runs of ``window`` words that occur twice or more, from the array of word hashes."""
    runs = F.when(F.size(hashes) >= window, F.transform(
        F.slice(hashes, F.lit(1), F.size(hashes) - (window - 1)),
        lambda word, i: F.xxhash64(word, *[F.get(hashes, i + k) for k in range(1, window)])))

    def covered(runs: Column) -> Column:
        places = F.array_sort(F.transform(runs, lambda run, i: F.struct(run.alias("run"), i.alias("at"))))
        starts = _with(places, lambda s: F.array_sort(F.transform(
            F.filter(s, lambda x, i: (x["run"] == F.get(s, i - 1)["run"]) | (x["run"] == F.get(s, i + 1)["run"])),
            lambda x: x["at"])))
        # A start covers the words up to the next one, but no more than a run.
        return _with(starts, lambda s: F.aggregate(
            F.transform(s, lambda at, i: F.least(F.get(s, i + 1) - at, F.lit(window))), F.lit(0), add))

    return F.coalesce(_with(runs, lambda r: F.when(F.size(F.array_distinct(r)) < F.size(r), covered(r))), F.lit(0))


def text_figures(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the figures of each ``text`` that the rules judge by; a null text counts as empty."""
    text = F.coalesce("text", F.lit(""))
    words = F.transform(F.regexp_extract_all(text, F.lit(f"[^{SPACE}]+"), F.lit(0)), lambda w: F.xxhash64(w))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACE}]"))
    figures = docs.select("doc_id", text.alias("text")).select("doc_id", "text", words.alias("words"), lines.alias("lines"))
    return figures.select(
        "doc_id", *[c.cast("long").alias(name) for name, c in {
            "n_words": F.size("words"),
            "word_chars": F.length("text") - F.regexp_count("text", F.lit(f"[{SPACE}]")),
            "n_symbols": F.regexp_count("text", F.lit(SYMBOLS)),
            "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
            "n_repeat_words": repeated_words("words"),
            "n_lines": F.size("lines"),
            "n_signs": F.regexp_count("text", F.lit(rf"[^\p{{L}}\p{{M}}{SPACE}]")),
            "n_capitals": F.regexp_count("text", F.lit(r"\p{Lu}")),
            "n_bare": F.regexp_count("text", F.lit(rf"(?<![^{SPACE}])[^\p{{L}}{SPACE}]+(?![^{SPACE}])")),
            "n_stops": F.regexp_count("text", F.lit(r"[.!?…。！？]")),
        }.items()])


def rule_votes() -> dict[str, Column]:
    """By rule, 1 for a good text, -1 for a bad one and 0 for no opinion."""
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))

    def vote(good: Column, bad: Column) -> Column:
        return F.when(bad, -1).when(good, 1).otherwise(0)

    def share(count: str, of: Column) -> Column:
        return F.col(count) / of

    length, stops = F.col("word_chars") / words, words / F.greatest("n_stops", F.lit(1))
    symbols, signs, capitals = share("n_symbols", words), share("n_signs", chars), share("n_capitals", chars)
    repeats, bare = share("n_repeat_words", words), share("n_bare", words)
    copies = share("n_dup_lines", F.greatest("n_lines", F.lit(1)))
    return {
        "enough words": vote(F.col("n_words") >= 50, F.col("n_words") < 20),
        "usual word length": vote(length.between(3, 10), ~length.between(2, 15)),
        "few symbols": vote(symbols < 0.02, symbols > 0.1),
        "mostly letters": vote(signs < 0.1, signs > 0.25),
        "words have letters": vote(bare < 0.05, bare > 0.2),
        "few capitals": vote(capitals < 0.1, capitals > 0.4),
        "own lines": vote(copies == 0, copies > 0.3),
        "own phrases": vote(repeats < 0.05, repeats > 0.2),
        "sentences": vote(stops.between(3, 60), stops > 200),
    }


def learn_rules(votes: DataFrame, names: list[str], rounds: int = 30, change: float = 0.01) -> tuple[float, dict]:
    """The odds that a text is good, and by rule how these odds change with a vote for good and for bad.

    Texts with equal votes are counted together first, so each round reads at most
    3^rules rows. It starts by trusting every vote for bad. A vote never turns the odds
    against its own meaning. A table without rows gives even odds.
    """
    patterns = stored(votes.groupBy(*names).agg(F.count("*").alias("_n")))
    good = F.when(F.least(*names) < 0, 0.1).otherwise(0.9)
    odds, ratios = 1.0, dict.fromkeys(names, (1.0, 1.0))
    for _ in range(rounds):
        shares = patterns.select(*names, (F.col("_n") * good).alias("good"), (F.col("_n") * (1 - good)).alias("bad"))
        sums = shares.agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"), *[
            F.coalesce(F.sum(F.when(F.col(name) == vote, F.col(side))), F.lit(0.0)).alias(f"{name}{vote}{side}")
            for name in names for vote in (1, -1) for side in ("good", "bad")]).first()
        if sums.good is None:
            break
        # One more text on each side for every vote keeps what was never seen possible.
        before, odds = [odds, *sum(ratios.values(), ())], (sums.good + 1) / (sums.bad + 1)
        for name in names:
            up, down = ((sums[f"{name}{vote}good"] + 1) / (sums.good + 3) / ((sums[f"{name}{vote}bad"] + 1) / (sums.bad + 3))
                        for vote in (1, -1))
            ratios[name] = max(up, 1.0), min(down, 1.0)
        good = good_probability(odds, ratios)
        if all(abs(a - b) <= change * a for a, b in zip(before, [odds, *sum(ratios.values(), ())])):
            break
    return odds, ratios


def good_probability(odds: float, ratios: dict[str, tuple[float, float]]) -> Column:
    """The probability that a text is good, from its votes; rules without an opinion don't count."""
    product = F.lit(odds)
    for name, (up, down) in ratios.items():
        product = product * F.when(F.col(name) > 0, up).when(F.col(name) < 0, down).otherwise(1.0)
    return product / (1 + product)


def judge_texts(docs: DataFrame, least_words: int = 20, most_repeats: int = 30) -> DataFrame:
    """Judge rows of ``doc_id, text``: their counts, ``base_failed``, ``quality`` and ``kept``, one row each.

    A text fails outright with under ``least_words`` words, or if over ``most_repeats``
    percent of them lie in runs of eight words that it repeats. Of the others, those are
    kept whose ``quality``, the probability to be good, is one half or more. Null and
    empty texts fail; repeated rows and rows without an id are judged like any other.
    """
    figures = stored(text_figures(docs))
    rules = rule_votes()
    names = {name: f"_vote{i}" for i, name in enumerate(rules)}
    votes = figures.select("*", *[vote.alias(names[rule]) for rule, vote in rules.items()])
    quality = good_probability(*learn_rules(votes, list(names.values())))
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeats * F.col("n_words"))
    return votes.select("doc_id", *COUNTS, failed.alias("base_failed"), quality.alias("quality")).withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= 0.5))


def run_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents the rules keep, and the figures behind that."""
    judged = judge_texts(read_table(spark, tables_dir, "documents", "doc_id", "text"))
    return judged.select("doc_id", *COUNTS, "base_failed", "kept", "quality")
