"""The id filter lets all listed ids pass and few others."""

from __future__ import annotations

import pytest

from mirweave.functions.membership import may_be_among


@pytest.mark.parametrize("listed", [0, 1, 5000])
def test_all_listed_ids_and_few_others_pass(spark, listed):
    ids = spark.range(listed).selectExpr("id * 7 - 900 as member")
    passed = {r.id for r in spark.range(-1000, 99_000).filter(may_be_among(ids)("id")).collect()}
    known = {7 * i - 900 for i in range(listed)}
    assert known <= passed
    assert len(passed - known) < 100_000 / 12
