"""Long encodings as one array for each sequence, also with thousands of features."""

from __future__ import annotations

from mirweave.operators.selection import wide_values


def test_gaps_between_many_features_are_zero(spark):
    order = [f"f{i}" for i in range(6000)]
    known = {1: {0: 1.5, 7: None, 5999: 2.0}, 2: {42: 3.0}, 3: dict.fromkeys(range(6000), 1.0), 4: {1: 4.0, 2: 5.0}}
    rows = [(s, f"f{i}", v) for s, values in known.items() for i, v in values.items()]
    rows += [(1, "not in the order", 9.0), (5, "not in the order", 9.0), (2, None, 9.0)]
    found = wide_values(spark.createDataFrame(rows, "seq_id long, feature string, value double"), order).collect()
    assert {r.seq_id: r["values"] for r in found} == {
        s: [values.get(i) or 0.0 for i in range(6000)] for s, values in known.items()}


def test_no_feature_gives_no_row(spark):
    assert not wide_values(spark.createDataFrame([(1, "a", 1.0)], "seq_id long, feature string, value double"), []).count()
