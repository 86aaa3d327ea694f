"""Rules for quality, shared conversation prefixes and spelling variants, against plain Python versions."""

import hashlib
import re
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from settleflow.llm import conversation_prefixes, spelling
from settleflow.llm.conversation_prefixes import gather_turns, prefix_tree
from settleflow.llm.mixing import plan_copies
from settleflow.llm.near_duplicates import near_duplicates
from settleflow.llm.quality_rules import COUNTS, judge_texts
from settleflow.llm.repeated_passages import find_repeats
from settleflow.llm.spelling import count_words, group_spellings
from settleflow.llm.words import split_words

WORD = re.compile(r"[^\x20\x09-\x0D]+")


# ----------------------------------------------------------------- hashes of words


def regular(letters: str, n: int = 4096) -> list[str]:
    """The Thue-Morse sequence of two letters, whose sums with powers of an odd base cancel out."""
    return [letters[i.bit_count() % 2] for i in range(n)]


def test_regular_words_and_texts_stay_apart(spark):
    # Made-up texts: one long word each, then many words each.
    texts = ["".join(regular("ab")), "".join(regular("ba")), " ".join(regular("xy")), " ".join(regular("yx"))]
    assert len(set(split_words(pa.array(texts)).whole().tolist())) == 4
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert near_duplicates(docs.where("doc_id < 2")).where("kept").count() == 2
    rows, changed = find_repeats(docs, 3000)  # they share passages of up to 2048 words
    assert not rows.where("copy").count() and not changed.count()


@pytest.mark.parametrize("size", [1, 2, 3, 5, 8, 50])
def test_equal_runs_of_words_have_equal_hashes(size):
    words = list("abracadabra" * 9)
    split = split_words(pa.array([" ".join(words), "", "b r a", " ".join(words[3:])]))
    starts, ends, _ = split.windows(size, shorter=True)
    words = words + list("bra") + words[3:]
    names = [tuple(words[a:b]) for a, b in zip(starts, ends)]
    pairs = set(zip(names, split.runs(starts, ends, size).tolist()))
    assert len(pairs) == len(set(names)) == len({h for _, h in pairs})


# ----------------------------------------------------------------- mixing


def test_sources_come_within_one_document_of_their_targets(spark):
    rows = [(i, "w " * (1 + i * i * 7919 % 997), f"s{i % 9}" if i % 9 else None) for i in range(450)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = plan_copies(docs).groupBy("source").agg(
        F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target"),
        F.max("size").alias("largest"), F.max("copies").alias("most")).collect()
    assert len(found) == 9 and all(abs(r.taken - r.target) <= r.largest / 2 + 1e-6 and r.most <= 2 for r in found)
    assert sorted(map(tuple, plan_copies(docs).collect())) == sorted(map(tuple, plan_copies(docs.repartition(5)).collect()))


# ----------------------------------------------------------------- quality rules


def counted(text):
    words, windows, covered = WORD.findall(text or ""), defaultdict(list), set()
    for i in range(len(words) - 7):
        windows[tuple(words[i:i + 8])].append(i)
    for starts in windows.values():
        if len(starts) > 1:
            covered.update(i + k for i in starts for k in range(8))
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(covered))


def test_rules_tell_good_texts_from_bad_ones(spark):
    good = [(i, " ".join(f"word{chr(97 + (i * k) % 26)}{chr(97 + k % 26)}" + "." * (k % 9 == 8) for k in range(90)))
            for i in range(60)]
    # Made-up junk of several kinds.
    bad = [(100, "BUY NOW!! " * 3 + " ".join(f"OFFER{chr(65 + k)}!!" for k in range(26)) * 3),
           (101, " | ".join(f"menu{chr(97 + k)}" for k in range(26))),
           (102, " ".join(f"te{chr(97 + k)}st###$$$" for k in range(26)) * 2), (103, "again and again " * 40)]
    bad = [(i + 4 * k, text + f" end{k}") for i, text in bad for k in range(5)]
    odd = [(200, None), (201, ""), (202, " \t\n"), (203, "a b c d e f g h " * 2 + "😀 é"), (None, good[0][1]), good[0],
           (204, "line one\nline one\n\n \n\nline one \nx")]
    docs = spark.createDataFrame(good + bad + odd, "doc_id long, text string").withColumn("kept", F.lit("clash"))
    found = judge_texts(docs).collect()
    texts = dict(good + bad + odd)
    assert len(found) == len(good + bad + odd)
    assert all(tuple(r[c] for c in COUNTS) == counted(texts[r.doc_id]) for r in found)
    kept = {r.doc_id for r in found if r.kept}
    assert kept == {i for i, _ in good} | {None}
    assert all(r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words) for r in found)
    assert judge_texts(docs.limit(0)).count() == 0


# ----------------------------------------------------------------- conversations


def plain_tree(talks):
    members = defaultdict(list)
    for conv_id, turns in talks:
        for d in range(len(turns) + 1):
            members[turns[:d]].append((conv_id, len(turns) == d))
    children, leaves, saved = defaultdict(list), {}, {}
    for p in members:
        if p:
            children[p[:-1]].append(p)
    for p in sorted(members, key=len, reverse=True):
        leaves[p] = sum(leaves[c] for c in children[p]) or 1
        saved[p] = (len(members[p]) - 1) * (len(p[-1][1]) if p else 0) + sum(saved[c] for c in children[p])
    return sorted((min(i for i, _ in ids), len(p), min(i for i, _ in members[p[:-1]]) if p else -1, len(ids),
                   len(children[p]), leaves[p], saved[p],
                   hashlib.sha256(",".join(str(i) for i, end in sorted(ids) if end).encode()).hexdigest())
                  for p, ids in members.items())


@pytest.mark.parametrize("block", [3, 1000])
def test_prefixes_match_a_plain_tree(spark, monkeypatch, block):
    monkeypatch.setattr(conversation_prefixes, "BLOCK", block)
    # Made-up chats: many begin alike, some are equal, some go on from others, one has no turn.
    talks = [(i * 40_000, tuple(("user" if k % 2 else "bot", "é😀" * (i * (k + 1) % 3) + "x") for k in range(i % 6)))
             for i in range(60)] + [(7, ()), (-5, (("bot", "x"),)), (8, (("bo", "tx"),))]
    rows = spark.createDataFrame(talks, "conv_id long, turns array<struct<role string, text string>>")
    found = prefix_tree(rows).fillna(-1, "parent_conv_id").collect()
    assert sorted(map(tuple, found)) == plain_tree(talks)
    assert prefix_tree(rows.limit(0)).count() == 0


def test_turns_are_put_in_order(spark):
    rows = [(1, 2, "user", "c"), (1, None, None, "a"), (1, 1, "bot", None), (1, 2, "user", "b"), (None, 1, "user", "x")]
    found = gather_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert [(r.conv_id, [tuple(t) for t in r.turns]) for r in found] == [
        (1, [("", "a"), ("bot", ""), ("user", "b"), ("user", "c")])]


# ----------------------------------------------------------------- spelling


def is_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.mark.parametrize("cell", [8, 4096])
def test_spellings_match_all_pairs(spark, monkeypatch, cell):
    monkeypatch.setattr(spelling, "CELL", cell)
    monkeypatch.setattr(spelling, "LEAF", 50)
    draw = np.random.default_rng(4)
    words = {"".join(draw.choice(list("abcé"), draw.integers(3, 7))): int(draw.integers(1, 400)) for _ in range(300)}
    words |= {"x" * 300: 9, "x" * 301: 900, "x" * 299 + "y": 1}
    near = defaultdict(list)
    for a, b in combinations(words, 2):
        if is_edit(a, b):
            near[a].append(b)
            near[b].append(a)
    forms = {}
    for w, n in words.items():
        best = min(near[w], key=lambda x: (-words[x], x), default=None)
        forms[w] = best if best and words[best] >= 5 * n else None

    def root(w):
        return root(forms[w]) if forms[w] else w
    table = spark.createDataFrame([*words.items(), (None, 5), ("", 5)], "word string, n long")
    found = {tuple(r) for r in group_spellings(table).collect()}
    assert found == {(w, forms[w], root(w), n, len(near[w]), words.get(forms[w])) for w, n in words.items()}
    assert group_spellings(table.limit(0)).count() == 0


def test_words_are_counted_in_whole_texts(spark):
    rows = [(1, "Ärger ÄRGER straße-straße " * 3), (2, "STRASSE x9straße ÿÿÿÿÿÿ"), (3, None), (4, ""), (5, "ж" * 9)]
    found = count_words(spark.createDataFrame(rows, "doc_id long, text string"), 5, 1).collect()
    assert {tuple(r) for r in found} == {("Ärger", 6), ("straße", 7), ("strasse", 1), ("ÿÿÿÿÿÿ", 1)}
