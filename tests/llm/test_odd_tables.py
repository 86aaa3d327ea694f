"""Every operator and every stage of the pipeline on empty tables, and on odd rows with clashing columns."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from settleflow.llm.language_id import identify_languages, learn_languages
from settleflow.llm.mixing import mix_sources
from settleflow.llm.near_duplicates import near_duplicates
from settleflow.llm.packing import pack_documents
from settleflow.llm.quality import learn_quality, score_quality
from settleflow.llm.repeated_passages import find_repeats
from settleflow.llm.secret_scan import find_secrets, mask_secrets
from settleflow.llm.vector_links import link_vectors
from settleflow.llm.vector_search import search_vectors

CLASHING = ("id", "band", "bands", "family", "tile", "component_id", "kept", "score", "rejected", "lang_pred", "size",
            "target", "copies", "secrets", "piece", "length", "token", "symbol", "col", "pos", "_source", "_copy", "_key")


def labels(spark):
    return spark.createDataFrame([(1, 1), (2, 0), (7, 1), (7, 1), (8, None), (None, 0)], "doc_id long, quality int")


def pack(docs):
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


OPERATORS = {
    "languages": lambda d: identify_languages(d, learn_languages(d)),
    "quality": lambda d: score_quality(d, learn_quality(d, labels(d.sparkSession))),
    "near duplicates": near_duplicates,
    "repeated passages": lambda d: find_repeats(d)[0],
    "changed passages": lambda d: find_repeats(d)[1],
    "secrets": find_secrets,
    "masks": mask_secrets,
    "mix": mix_sources,
    "packing": pack,
}
ONE_ROW_EACH = ("languages", "quality", "near duplicates", "repeated passages", "secrets", "masks")


@pytest.fixture(scope="module")
def odd(spark):
    """Made-up rows: nulls in every column, no words, no letters, long texts without a space, repeats."""
    rows = [(1, None, "en", "a", None), (2, "", "en", None, 0), (3, " \t\n", None, "a", 3), (4, "123 !?", "de", "b", 6),
            (5, "x" * 60_000, "en", "b", 60_000), (6, "wort " * 60_000, "de", "a", 300_000),
            (7, "some plain words to read here", "en", "a", 29), (7, "some plain words to read here", "en", "a", 29),
            (None, "some plain words to read here", None, None, None), (None, None, None, None, None),
            (8, "\U0001f600 naïve café 你好 \x00 end", "en", "", 20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    return docs.withColumns({c: F.lit("clash") for c in CLASHING})


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_and_empty_documents(odd, name):
    found = OPERATORS[name](odd).collect()
    if name in ONE_ROW_EACH:
        assert sorted(r.doc_id or 0 for r in found) == [0, 0, 1, 2, 3, 4, 5, 6, 7, 7, 8]
    assert OPERATORS[name](odd.limit(0)).count() == 0


@pytest.mark.parametrize("name", ["masks", "mix"])
def test_other_columns_come_back_as_they_were(odd, name):
    changed = OPERATORS[name](odd)
    assert changed.columns == odd.columns
    assert changed.select(*CLASHING).distinct().collect() == [("clash",) * len(CLASHING)]


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES)
def test_odd_and_empty_documents_in_a_stage(spark, odd, name, stage):
    found = stage(spark, odd, "")
    ids = {r.doc_id for r in found.select("doc_id").collect()}
    assert 7 in ids or name == "source mix"
    if name != corpus_pipeline.STAGES[-1][0]:
        assert tuple(found.columns) == corpus_pipeline.COLUMNS
    assert stage(spark, odd.limit(0), "").count() == 0


def test_empty_tables_of_vectors(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert link_vectors(none).count() == 0
    assert search_vectors(none, none).count() == 0
    alone = spark.createDataFrame([(20, [1.0, 2.0], 1)], none.schema)
    assert search_vectors(alone, alone).count() == 0
    assert [tuple(r)[:2] for r in link_vectors(alone).select("vec_id", "n_links").collect()] == [(20, 0)]
