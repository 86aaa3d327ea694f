"""Language models, quality scores, packing, URL rules and vectors on small tables."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from settleflow.llm.language_id import identify_languages, learn_languages
from settleflow.llm.packing import best_fit, pack_documents
from settleflow.llm.quality import learn_quality, score_quality
from settleflow.llm.shared import crc32_of_id, numbered, read_table
from settleflow.llm.url_rules import host_word_rules, judge_urls, site_rules
from settleflow.llm.vector_links import link_vectors
from settleflow.llm.vector_search import search_vectors


@pytest.fixture(scope="module")
def small_dir(tiny_dir):
    return os.path.join(os.path.dirname(tiny_dir), "sf0.01")


def test_languages_are_found_on_held_out_documents(spark, small_dir):
    docs = read_table(spark, small_dir, "documents", "doc_id", "text", "lang")
    held_out = crc32_of_id() % 5 == 0
    found = identify_languages(docs.where(held_out), learn_languages(docs.where(~held_out))).toPandas()
    assert (found["lang"] == found["lang_pred"]).mean() > 0.98
    assert not found["rejected"].any()


def test_language_of_odd_texts(spark):
    rows = [(1, "the cat and the dog " * 5, "en"), (2, "der Hund und die Katze " * 5, "de"), (3, "the", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    odd = spark.createDataFrame([(1, None, 5), (2, "12 !?", 5), (3, "the dog", 5), (4, "", 5), (5, "语" * 5000, 5)],
                                "doc_id long, text string, score int")
    found = {r.doc_id: r for r in identify_languages(odd, learn_languages(docs)).collect()}
    assert [found[i].lang_pred for i in (1, 2, 3, 4)] == ["und", "und", "en", "und"]
    assert found[5].rejected and not found[3].rejected
    assert all(0 <= r.score <= 1 for r in found.values())
    nothing = identify_languages(odd, learn_languages(docs.limit(0))).collect()
    assert {(r.lang_pred, r.rejected) for r in nothing} == {("und", True)}


@pytest.mark.parametrize("known", [1, 5])
def test_new_texts_of_a_rare_language_are_kept(spark, small_dir, known):
    docs = read_table(spark, small_dir, "documents", "doc_id", "text", "lang").where("n_chars > 500")
    rare = docs.where("lang = 'es'").orderBy("doc_id")
    learned = docs.where("lang <> 'es'").union(rare.limit(known))
    # Made-up noise in the letters of the language, and a text in foreign ones.
    draw = random.Random(1)
    noise = [(-1, "".join(draw.choices("abcdefghijklmnopqrstuvwxyzñóíáé ", k=800)), None), (-2, "语言" * 400, None)]
    new = rare.offset(known).union(spark.createDataFrame(noise, docs.schema))
    found = identify_languages(new, learn_languages(learned)).toPandas().set_index("doc_id")
    assert found["rejected"][[-1, -2]].all()
    clean = found.drop([-1, -2])
    assert len(clean) > 50 and (clean["lang_pred"] == "es").mean() > 0.95 and not clean["rejected"].any()


def test_a_language_without_letters_is_not_learned(spark):
    rows = [(1, "the cat and the dog " * 5, "en"), (2, "123", "xx"), (3, "", "yy"), (4, "!?", "yy")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: (r.lang_pred, r.rejected) for r in identify_languages(docs, learn_languages(docs)).collect()}
    assert found == {1: ("en", False), 2: ("und", True), 3: ("und", True), 4: ("und", True)}


def test_quality_ranks_held_out_labels(spark, small_dir):
    docs = read_table(spark, small_dir, "documents", "doc_id", "text")
    labels = read_table(spark, small_dir, "labels", "doc_id", "quality")
    held_out = crc32_of_id() % 3 == 1
    model = learn_quality(docs, labels.where(~held_out))
    found = score_quality(docs, model).join(labels.where(held_out), "doc_id").toPandas()
    good, bad = (found[found["quality"] == q]["score"].to_numpy() for q in (1, 0))
    assert (good[:, None] > bad).mean() > 0.85
    assert ((found["score"] >= 0.5) == found["quality"]).mean() > 0.85


def test_quality_without_labels_is_even(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None), (None, "")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert score_quality(docs, learn_quality(docs, labels)).count() == 3


def plain_best_fit(lengths, window):
    """Piece by piece: each goes to the window with the least room that fits it."""
    rooms = []
    for n in sorted(lengths, reverse=True):
        fitting = [r for r in rooms if r >= n]
        if fitting:
            rooms.remove(min(fitting))
            rooms.append(min(fitting) - n)
        else:
            rooms.append(window - n)
    return sorted(rooms)


@pytest.mark.parametrize("seed", range(8))
def test_grouped_best_fit_equals_piece_by_piece(seed):
    draw = random.Random(seed)
    lengths = [min(64, int(draw.expovariate(0.05)) + 1) for _ in range(draw.choice([0, 1, 30, 700]))]
    counts = {n: lengths.count(n) for n in set(lengths)}
    used = defaultdict(list)
    for run in best_fit(counts, 64):
        for i in range(run["to_piece"] - run["from_piece"]):
            window, place = divmod(i, run["per_window"])
            used[run["sequence"] + window].append((run["room_used"] + place * run["length"], run["length"]))
    for pieces in used.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 64
    assert sorted(64 - sum(n for _, n in p) for p in used.values()) == plain_best_fit(lengths, 64)


def test_packed_pieces_hold_the_documents_tokens(spark):
    folder = os.environ["TOKENIZER_DIR"]
    texts = ["Hello world", None, "", "long text, with 123 numbers " * 40, "é😀 <|endoftext|> x", "a" * 3000, " " * 300]
    rows = list(enumerate(texts)) + [(0, texts[0])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    packed = pack_documents(docs, os.path.join(folder, "byte_bpe_50k.tiktoken"), window=64).toPandas()
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    for doc_id, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        pieces = packed[packed["doc_id"] == doc_id].drop_duplicates("piece").sort_values("piece")
        assert pieces["length"].sum() == len(ids) and (pieces["length"][1:] == 64).all()
        for p in pieces.itertuples():
            assert p.ids_crc32 == zlib.crc32(np.array(ids[p.start:p.start + p.length], "<u4").tobytes())
    assert (packed["doc_id"] == 0).sum() == 2
    for _, pieces in packed.groupby("sequence_id"):
        pieces = pieces.sort_values("offset")
        assert list(pieces["offset"]) == [0, *pieces["length"].cumsum()[:-1]] and pieces["length"].sum() <= 64


def test_rows_are_numbered_in_order(spark):
    rows = numbered(spark.range(1000).selectExpr("id * 7 % 1000 as x"), ["x"], "n").collect()
    assert all(r.x == r.n for r in rows) and len(rows) == 1000


def test_url_rules(spark):
    sites = [("org/", "allow"), ("example.org/en/1", "block"), ("com/de/", "block"), ("whole.net", "block"), (None, "block")]
    words = [("casino", "block"), ("", "block"), (None, "block")]
    rules = site_rules(spark.createDataFrame(sites, "rule string, verdict string")).union(
        host_word_rules(spark.createDataFrame(words, "word string, verdict string")))
    cases = {
        "http://Example.ORG/en/12?x#y": ("example.org", "/en/12", "example.org/en/1", "block"),
        "http://a.example.org/en/2": ("a.example.org", "/en/2", "org/", "allow"),
        "http://badexample.org/en/1": ("badexample.org", "/en/1", "org/", "allow"),
        "https://x.com/de/": ("x.com", "/de/", "com/de/", "block"),
        "https://x.com/DE/": ("x.com", "/DE/", None, "allow"),
        "http://my-casino.net": ("my-casino.net", "", None, "block"),
        "http://casinos.net/casino": ("casinos.net", "/casino", None, "allow"),
        "http://casino.org/": ("casino.org", "/", "org/", "allow"),
        "http://org?/": ("org", "", None, "allow"),
        "http://a.whole.net": ("a.whole.net", "", "whole.net", "block"),
        "http://whole.network/": ("whole.network", "/", None, "allow"),
        "no scheme.org/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    urls = spark.createDataFrame([(u,) for u in [*cases, *cases]], "url string")
    found = {r.url: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(urls, rules).collect()}
    assert found == cases
    assert judge_urls(urls.limit(0), rules).count() == 0
    assert {r.verdict for r in judge_urls(urls, rules.limit(0)).collect()} == {"allow"}


def test_many_url_rules_equal_brute_force(spark, small_dir):
    urls = read_table(spark, small_dir, "pages", "url").distinct()
    # Every third page gives rules for its site, its section and the start of its page number; some hold signs of patterns.
    found = sorted({r.url.split("?")[0].split("#")[0].split("://")[1] for r in urls.collect() if r.url and "://" in r.url})[::3]
    cut = {rule for at in found for rule in (at[:at.find("/") + 1], at[:at.find("/") + 4], at[:at.find("/") + 6])}
    cut |= {"e.ample.org/", "example.(org|com)/", "\\E.*\\Q/", "org/en/["}
    verdicts = {rule: ("allow", "block")[len(rule) % 2] for rule in cut if "/" in rule}
    table = site_rules(spark.createDataFrame(list(verdicts.items()), "rule string, verdict string"))
    judged = judge_urls(urls, table).collect()
    for row in judged:
        fits = []
        for rule in verdicts:
            host, _, path = rule.partition("/")
            if (row.host == host or row.host.endswith("." + host)) and row.path.startswith("/" + path):
                fits.append((-len(rule), rule))
        best = min(fits)[1] if fits else None
        assert (row.rule, row.verdict) == (best, verdicts.get(best, "allow")), row.url
    assert len(judged) == urls.count() and len(verdicts) > 100 and sum(r.rule is not None for r in judged) > 50


@pytest.fixture(scope="module")
def vectors(spark):
    """Random vectors with near copies, two labels, and rows that can't be compared."""
    draw = np.random.default_rng(4)
    values = draw.normal(size=(300, 24))
    values[100:160] = values[0] + 0.08 * draw.normal(size=(60, 24))
    rows = [(i, [float(x) for x in v], i % 2) for i, v in enumerate(values)]
    odd = [(900, None, 1), (901, [0.0] * 24, 1), (902, [float("nan")] * 24, 1), (903, rows[0][1], None), rows[0],
           (904, [None] + [1.0] * 23, 0)]
    return values, spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int").repartition(3)


@pytest.mark.parametrize("tile", [16, 4096])
def test_vector_links_match_all_pairs(vectors, monkeypatch, tile):
    from settleflow.llm import vector_links
    monkeypatch.setattr(vector_links, "TILE", tile)
    values, table = vectors
    units = values / np.linalg.norm(values, axis=1, keepdims=True)
    same = np.arange(300)[:, None] % 2 == np.arange(300) % 2
    linked = (units @ units.T >= 0.98) & same & ~np.eye(300, dtype=bool)
    group = np.arange(300)
    for _ in range(300):
        group = np.minimum(group, np.where(linked, group, 999).min(1))
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in link_vectors(table).collect()}
    assert {i: found[i] for i in range(300)} == {i: (linked[i].sum(), group[i], group[i] == i) for i in range(300)}
    assert all(found[i] == (0, i, True) for i in range(900, 905))


def test_search_finds_the_nearest_vectors(vectors, monkeypatch):
    from settleflow.llm import vector_search
    monkeypatch.setattr(vector_search, "BLOCK", 100)
    values, table = vectors
    found = search_vectors(table, table.where("vec_id % 20 = 0"), nearest=5, pivots=32, prefix=16, least=40).toPandas()
    hits = []
    for query, rows in found.groupby("query_id"):
        rows = rows.sort_values("rank")
        assert list(rows["rank"]) == [1, 2, 3, 4, 5] and query not in set(rows["vec_id"])
        scores = values @ values[query]
        scores[query] = -np.inf
        hits.append(np.isin(np.argsort(-scores)[:5], rows["vec_id"]).mean())
    assert len(hits) == 15 and np.mean(hits) >= 0.9
    assert search_vectors(table.limit(0), table.limit(0)).count() == 0
