"""The salted join returns exactly the plain join's rows, hot keys included."""

from __future__ import annotations

from tickertape.operators.joins import skew_join


def test_salted_join_equals_plain_join(spark):
    # One hot ticker holds most fact rows; two keys have no dimension row.
    facts = spark.createDataFrame(
        [(i, "HOT" if i % 5 else f"T{i % 7}") for i in range(600)]
        + [(1000, "MISSING"), (1001, None)],
        "list_id long, requested_symbol string",
    )
    dims = spark.createDataFrame(
        [("HOT", 1.5), *[(f"T{i}", float(i)) for i in range(7)]],
        "requested_symbol string, value double",
    )
    for how in ("inner", "left"):
        plain = sorted(map(tuple, facts.join(dims, "requested_symbol", how).collect()), key=str)
        salted = skew_join(
            facts, dims, ["requested_symbol"], ["list_id"], how=how,
            broadcast_rows=0, rows_per_task=50,
        )
        assert sorted(map(tuple, salted.select(*facts.columns[::-1], "value").collect()), key=str) == sorted(
            [(r[0], r[1], r[2]) for r in plain], key=str
        )
        assert salted.count() == len(plain)
