"""Identify languages with interpolated Kneser-Ney character models.

One model per language predicts each letter from the two before it. The
models share one sorted array of trigram keys with a column of log-probabilities
per language, so a text is scored in all languages by one search. The language
with the lowest cross-entropy per letter wins; a text that fits it much worse
than the texts it was learned from is rejected.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass, replace
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from settleflow.llm.shared import crc32_of_id, read_table, stored, text_slices

BITS = 21  # of a code point; three make a key
SPACE = 32
DISCOUNT = 0.75
FULL_LENGTH = 100  # trigrams; longer texts don't tell more
UNKNOWN = "und"


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


def trigram_keys(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the letter trigrams of lower-cased texts, and where each text's keys begin.

    What lies between letters counts as one space; each text begins and ends with one.
    """
    lower = [f"  {(t or '').lower()} " for t in texts]
    chars = np.frombuffer("".join(lower).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
    begins = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(t) for t in lower], out=begins[1:])
    letter = _letters()[chars]
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    keep[begins[:-1]] = keep[begins[:-1] + 1] = True
    kept = np.where(letter, chars, SPACE)[keep]
    begins = np.concatenate([[0], np.cumsum(keep)])[begins]
    keys = np.zeros(len(kept), np.int64)
    keys[2:] = (kept[:-2] << 2 * BITS) | (kept[1:-1] << BITS) | kept[2:]
    # The first two characters of a text have no trigram of their own.
    own = np.ones(len(kept), bool)
    own[begins[:-1]] = own[begins[:-1] + 1] = False
    return keys[own], begins - 2 * np.arange(len(begins))


def halves(keys: np.ndarray, begins: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """The keys of the first and of the second half of each text, and where each text's begin."""
    counts = np.diff(begins)
    first = np.arange(len(keys)) - np.repeat(begins[:-1], counts) < np.repeat(counts // 2, counts)
    return [(keys[own], np.concatenate([[0], np.cumsum(n)])) for own, n in
            ((first, counts // 2), (~first, counts - counts // 2))]


def count_trigrams(docs: DataFrame) -> DataFrame:
    """Count the trigrams of all ``text`` by ``lang``: ``lang, key, n``, and ``first``, those in first halves of texts."""

    def count(batches):
        held: dict[str, list] = {}

        def merged(parts):
            keys, at = np.unique(np.concatenate([k for k, *_ in parts]), return_inverse=True)
            return keys, *(np.bincount(at, np.concatenate(n)).astype(np.int64) for n in list(zip(*parts))[1:])

        for batch in batches:
            langs = np.array(batch["lang"].to_pylist(), object)
            for a, b in text_slices(batch["text"]):
                texts = batch["text"][a:b].to_pylist()
                for lang in set(langs[a:b]):
                    own = trigram_keys([texts[i] for i in np.flatnonzero(langs[a:b] == lang)])
                    parts = held.setdefault(lang, [])
                    for (keys, _), is_first in zip(halves(*own), (1, 0)):
                        keys, counts = np.unique(keys, return_counts=True)
                        parts.append((keys, counts, counts * is_first))
                    if len(parts) > 50:
                        held[lang] = [merged(parts)]
        for lang, parts in held.items():
            keys, counts, first = merged(parts)
            yield pa.record_batch([pa.array([lang] * len(keys), pa.string()), pa.array(keys), pa.array(counts),
                                   pa.array(first)], names=["lang", "key", "n", "first"])

    counted = docs.select("lang", "text").mapInArrow(count, "lang string, key long, n long, first long")
    return counted.groupBy("lang", "key").agg(F.sum("n").alias("n"), F.sum("first").alias("first"))


@dataclass
class LanguageModel:
    """Log-probabilities by key (rows) and language (columns), and what each language's own texts reach."""

    langs: list[str]
    keys: np.ndarray
    logp: np.ndarray
    contexts: np.ndarray
    backoff: np.ndarray
    pairs: np.ndarray
    pair_logp: np.ndarray
    usual: np.ndarray
    limit: np.ndarray

    def entropies(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy per trigram in each language, and the number of trigrams."""
        keys, begins = trigram_keys(texts)
        counts = np.diff(begins)
        return -self.sums(keys, begins) / np.maximum(counts, 1)[:, None], counts

    def sums(self, keys: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """The log-probability of each text's trigrams in each language."""
        counts = np.diff(begins)
        total = np.zeros((len(counts), len(self.langs)))
        if len(keys) and len(self.keys):
            at, known = _find(self.keys, keys)
            values = self.logp[at]
            if not known.all():
                rare = keys[~known]
                context, seen = _find(self.contexts, rare >> BITS)
                pair, pair_seen = _find(self.pairs, rare & ((1 << 2 * BITS) - 1))
                values[~known] = (np.where(seen[:, None], self.backoff[context], 0)
                                  + np.where(pair_seen[:, None], self.pair_logp[pair], self.pair_logp.min(0)))
            full = counts > 0
            total[full] = np.add.reduceat(values, begins[:-1][full], axis=0, dtype=np.float64)
        return total

    def only(self, lang: str) -> LanguageModel:
        """The model of one language."""
        own = slice(i := self.langs.index(lang), i + 1)
        return replace(self, langs=[lang], logp=self.logp[:, own], backoff=self.backoff[:, own],
                       pair_logp=self.pair_logp[:, own], usual=self.usual[own], limit=self.limit[own])


def _find(sorted_keys: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return at, sorted_keys[at] == keys


def build_model(counts: pd.DataFrame) -> LanguageModel:
    """Interpolated Kneser-Ney models from ``lang, key, n``."""
    langs = sorted(counts["lang"].unique())
    low = (1 << 2 * BITS) - 1
    keys = np.unique(counts["key"].to_numpy(np.int64))
    contexts, pairs = np.unique(keys >> BITS), np.unique(keys & low)
    letters = np.unique(pairs & ((1 << BITS) - 1))
    shape = len(langs)
    logp, backoff = np.zeros((len(keys), shape), np.float32), np.zeros((len(contexts), shape), np.float32)
    pair_logp = np.zeros((len(pairs), shape), np.float32)
    key_context, key_pair = np.searchsorted(contexts, keys >> BITS), np.searchsorted(pairs, keys & low)
    pair_letter = np.searchsorted(letters, pairs & ((1 << BITS) - 1))
    middles, pair_middle = np.unique(pairs >> BITS, return_inverse=True)
    for i, lang in enumerate(langs):
        own = counts[counts["lang"] == lang]
        n = np.zeros(len(keys))
        n[np.searchsorted(keys, own["key"].to_numpy(np.int64))] = own["n"]
        # Lower orders count in how many different contexts a letter or pair stands.
        in_pair = np.bincount(key_pair, n > 0, len(pairs))
        in_letter = np.bincount(pair_letter, in_pair > 0, len(letters))
        single = (np.maximum(in_letter - DISCOUNT, 0) + DISCOUNT * (in_letter > 0).sum() / (len(letters) + 1)) / max(
            in_letter.sum(), 1)
        single = np.maximum(single, 1e-9)
        after = np.bincount(pair_middle, in_pair, len(middles))
        kinds = np.bincount(pair_middle, in_pair > 0, len(middles))
        share = np.where(after > 0, DISCOUNT * kinds / np.maximum(after, 1), 1.0)
        double = np.where(after[pair_middle] > 0, np.maximum(in_pair - DISCOUNT, 0) / np.maximum(after[pair_middle], 1),
                          0) + share[pair_middle] * single[pair_letter]
        total = np.bincount(key_context, n, len(contexts))
        kinds = np.bincount(key_context, n > 0, len(contexts))
        share = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
        triple = np.where(total[key_context] > 0, np.maximum(n - DISCOUNT, 0) / np.maximum(total[key_context], 1),
                          0) + share[key_context] * double[key_pair]
        logp[:, i], backoff[:, i], pair_logp[:, i] = np.log(triple), np.log(share), np.log(double)
    return LanguageModel(langs, keys, logp, contexts, backoff, pairs, pair_logp, np.zeros(shape),
                         np.full(shape, np.inf))


def learn_languages(docs: DataFrame, margin: float = 2.0, rare: float = 0.001) -> LanguageModel:
    """Learn from all rows of ``text, lang`` that have both.

    Every text also tells how far texts of its language deviate: each half of it
    is scored by a model of the other halves, as a new text would be. The limit
    of rejection is ``margin`` times the excess over the language's usual
    cross-entropy that a share of ``rare`` of its texts goes beyond, where short
    texts may deviate more. So a few wrong labels don't lift it. The fewer texts a
    language has to show that share, the more the excess of all languages together
    counts, if that is larger. The driver holds the distinct trigrams of each language, which its
    alphabet bounds.
    """
    known = docs.where("lang is not null and text is not null").select("lang", "text")
    counts = count_trigrams(known).toPandas()
    model = build_model(counts)
    scored = stored(_score_halves(known, counts))
    usual = scored.groupBy("lang").agg((F.sum(F.col("entropy") * F.col("n")) / F.sum("n")).alias("usual"))
    # Tenths are fine enough, and few enough to count by.
    excess = F.ceil((F.col("entropy") - F.col("usual")) * F.sqrt(F.least("n", F.lit(FULL_LENGTH))) * 10) / 10
    levels = scored.join(F.broadcast(usual), "lang").groupBy("lang", "usual", excess.cast("double").alias("excess")).agg(
        F.count("*").alias("texts")).toPandas()
    common = _passed_by(levels, rare)
    for lang, own in levels.groupby("lang"):
        i = model.langs.index(lang)
        weight, excess = 1 / (1 + own["texts"].sum() * rare), _passed_by(own, rare)
        model.usual[i] = own["usual"].iloc[0]
        model.limit[i] = margin * max(excess + weight * max(common - excess, 0), 1.0)
    return model


def _score_halves(docs: DataFrame, counts: pd.DataFrame) -> DataFrame:
    """``lang, entropy, n`` of each text with letters, each half scored by what the other halves of all texts teach."""
    second = counts["n"] - counts["first"]
    by_second, by_first = (build_model(counts.assign(n=n)[n > 0]) for n in (second, counts["first"]))

    def score(batches):
        for batch in batches:
            langs = np.array(batch["lang"].to_pylist(), object)
            for a, b in text_slices(batch["text"]):
                texts = batch["text"][a:b].to_pylist()
                for lang in set(langs[a:b]).intersection(by_first.langs):
                    keys, begins = trigram_keys([texts[i] for i in np.flatnonzero(langs[a:b] == lang)])
                    first, second = halves(keys, begins)
                    total = by_second.only(lang).sums(*first) + by_first.only(lang).sums(*second)
                    n = np.diff(begins)
                    full = n > 0
                    yield pa.record_batch([pa.array([lang] * full.sum(), pa.string()), pa.array(-total[full, 0] / n[full]),
                                           pa.array(n[full])], names=["lang", "entropy", "n"])

    return docs.select("lang", "text").mapInArrow(score, "lang string, entropy double, n long")


def _passed_by(levels: pd.DataFrame, share: float) -> float:
    """The least ``excess`` that at most a ``share`` of the ``texts`` goes beyond; 0 without texts."""
    levels = levels.sort_values("excess")
    beyond = levels["texts"].sum() - levels["texts"].cumsum()
    return float(levels["excess"][beyond <= share * levels["texts"].sum()].min()) if len(levels) else 0.0


def _certainty(n):
    """How much a text of ``n`` trigrams tells, growing with the root of its length up to ``FULL_LENGTH``."""
    return np.sqrt(np.minimum(n, FULL_LENGTH))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred, score, rejected`` to rows with ``text``; columns of those names are replaced.

    ``score`` is the share of the best language, from 0 to 1. A text that is null
    or has no letter gets ``und``, score 0, and is rejected; so is every text if
    the model knows no language.
    """
    rest = [c for c in docs.columns if c.lower() not in ("lang_pred", "score", "rejected")]
    docs = docs.select(*rest)

    def identify(batches):
        for batch in batches:
            found = []
            texts = batch["text"]
            for a, b in text_slices(texts):
                part = texts[a:b].to_pylist()
                entropy, counts = model.entropies(part)
                blank = np.array([not any(map(str.isalpha, t or "")) for t in part]) | (not model.langs)
                if not model.langs:
                    entropy = np.zeros((len(part), 1))
                best = entropy.argmin(1)
                lowest = entropy[np.arange(len(part)), best]
                share = 1 / np.exp((lowest[:, None] - entropy) * np.minimum(counts, 50)[:, None]).sum(1)
                odd = np.zeros(len(part), bool)
                if model.langs:
                    odd = (lowest - model.usual[best]) * _certainty(counts) > model.limit[best]
                found += [(UNKNOWN, 0.0, True) if x else (model.langs[i], float(s), bool(o))
                          for x, i, s, o in zip(blank, best, share, odd)]
            lang, score, rejected = zip(*found) if found else ([], [], [])
            yield pa.record_batch([*batch.columns, pa.array(lang, pa.string()), pa.array(score, pa.float64()),
                                   pa.array(rejected, pa.bool_())],
                                  names=[*batch.schema.names, "lang_pred", "score", "rejected"])

    schema = StructType([*docs.schema]).add("lang_pred", "string").add("score", "double").add("rejected", "boolean")
    return docs.mapInArrow(identify, schema)


def run_language_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    docs = read_table(spark, tables_dir, "documents", "doc_id", "text", "lang")
    held_out = crc32_of_id() % 5 == 0
    model = learn_languages(docs.where(~held_out))
    found = identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score",
                        "rejected")
