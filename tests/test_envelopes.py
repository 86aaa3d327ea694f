"""Staging envelopes: canonical JSON text that parses back to the document."""

import json

from settleflow.functions.documents import canonical_json, envelope
from settleflow.sources.tables import Sources


def _sorted_everywhere(pairs):
    keys = [k for k, _ in pairs]
    assert keys == sorted(keys)
    return dict(pairs)


def _plain(v):
    if hasattr(v, "asDict"):
        return {k: _plain(x) for k, x in v.asDict().items()}
    if isinstance(v, list):
        return [_plain(x) for x in v]
    if hasattr(v, "isoformat"):
        return v.replace(microsecond=0).isoformat(sep=" ")
    return v


def test_restaurant_envelopes_parse_back_to_the_rows(spark, tiny_dir):
    docs = Sources(spark, tiny_dir)("restaurant_docs")
    rows = docs.collect()
    env = envelope(docs).collect()
    assert len(env) == len(rows)
    by_text = {}
    for e in env:
        assert "\\u04" not in e.object_value
        parsed = json.loads(e.object_value, object_pairs_hook=_sorted_everywhere)
        by_text.setdefault(e.object_id, []).append(parsed)
    for r in rows:
        assert _plain(r) in by_text[r["_id"]]


def test_user_envelopes_write_nulls(spark, tiny_dir):
    docs = Sources(spark, tiny_dir)("user_docs")
    env = envelope(docs.where("login is null")).collect()
    for e in env:
        assert json.loads(e.object_value)["login"] is None
        assert '"login":null' in e.object_value


def test_null_objects_stay_null(spark):
    rows = spark.createDataFrame([("a", None), ("b", ("u",)), ("c", (None,))], "_id string, user struct<id string>")
    texts = [r[0] for r in rows.orderBy("_id").select(canonical_json(rows)).collect()]
    assert texts == ['{"_id":"a","user":null}', '{"_id":"b","user":{"id":"u"}}', '{"_id":"c","user":{"id":null}}']
