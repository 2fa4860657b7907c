"""Delivery validity: the first broken rule wins, in the documented order."""

from pixaudit.operators.feed import quarantine, with_delivery_checks

SCHEMA = ("delivery_id long, source_uri string, site_code string, received_at timestamp, label long, "
          "height long, width long, channels long, dtype string, pixels binary")


def test_rule_order_and_byte_counts(spark):
    # Deliveries made up for the test, one per rule and a valid uint16 one; 7 repeats whole.
    rows = [
        (1, "u1", "s", None, 0, 2, 2, 1, None, None),
        (2, "u2", "s", None, 9, 2, 2, 1, "int64", bytes(4)),
        (3, "u3", "s", None, -1, 2, 2, 1, "uint8", bytes(3)),
        (4, "u4", "s", None, 9, 2, 2, 1, "uint8", bytes(4)),
        (5, "u5", "s", None, None, 2, 2, 1, "uint16", bytes(8)),
        (6, "u6", "s", None, 1, 2, 2, 1, "float32", bytes(16)),
        (7, "u7", "s", None, -1, 1, 1, 1, "uint8", bytes(1)),
        (7, "u7", "s", None, -1, 1, 1, 1, "uint8", bytes(1)),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r["delivery_id"]: r for r in with_delivery_checks(df).collect()}
    assert got[1]["reason"] == "missing_payload" and got[1]["actual_bytes"] is None
    assert got[2]["reason"] == "unknown_dtype" and got[2]["expected_bytes"] is None
    assert got[3]["reason"] == "length_mismatch" and (got[3]["expected_bytes"], got[3]["actual_bytes"]) == (4, 3)
    assert got[4]["reason"] == "bad_label"
    assert got[5]["reason"] is None and got[5]["expected_bytes"] == 8
    assert got[6]["reason"] is None
    q = quarantine(df).collect()
    assert sorted(r["delivery_id"] for r in q) == [1, 2, 3, 4, 7]
