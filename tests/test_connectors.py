"""Document exports read with declared schemas. The documents are made up for the test."""

import json
import os
import tempfile

from settleflow.sources.connectors import ORDER_DOC_SCHEMA, read_documents


def test_order_documents_from_json_lines(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    docs = [
        {"_id": "o1", "date": "2022-03-01T10:00:00", "final_status": "CLOSED", "restaurant": {"id": "r1"},
         "user": {"id": "u1"}, "order_items": [{"id": "p1", "name": "Суп", "price": 100.5, "quantity": 2}],
         "update_ts": "2022-03-01T10:05:00.123456"},
        {"_id": "o2", "date": "2022-03-01T11:00:00", "final_status": "OPEN", "restaurant": {"id": "r1"},
         "user": None, "order_items": [], "update_ts": "2022-03-01T11:00:01"},
    ]
    with open(os.path.join(folder, "orders.json"), "w", encoding="utf-8") as fh:
        for d in docs:
            fh.write(json.dumps(d, ensure_ascii=False) + "\n")
        fh.write('{"_id": "o3", "date": \n')
    df = read_documents(spark, folder, ORDER_DOC_SCHEMA)
    all_rows = df.collect()
    rows = {r["_id"]: r for r in all_rows if r["_id"]}
    assert rows["o1"].order_items[0].name == "Суп"
    assert rows["o1"].update_ts.microsecond == 123456
    assert rows["o2"].user is None
    assert sum(1 for r in all_rows if r["_corrupt_record"] is not None) == 1
