"""Properties of the contingency, ratios and deduplication on generated rows."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pharmasig.operators import disproportion as D
from pharmasig.operators.cleaning import deduplicate

names = st.sampled_from(["A", "B", "C", None])
pairs = st.lists(st.tuples(names, st.sampled_from(["R", "S", "T", None])), min_size=1, max_size=60)


@settings(max_examples=15, deadline=None)
@given(pairs)
def test_cells_sum_to_n_and_match_brute_force(spark, rows):
    serious = spark.createDataFrame(rows, "drug string, reaction string")
    n = len(rows)
    for r in D.contingency(serious, min_cases=1).collect():
        a = sum(1 for d, x in rows if d == r.drug and x == r.reaction)
        b = sum(1 for d, x in rows if d == r.drug) - a
        c = sum(1 for d, x in rows if x == r.reaction) - a
        assert (r.a, r.b, r.c, r.d) == (a, b, c, n - a - b - c)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 500), st.integers(0, 500), st.integers(0, 500), st.integers(0, 500)),
                min_size=1, max_size=20))
def test_bounds_enclose_ratios(spark, cells):
    df = spark.createDataFrame([("D", "R", *c) for c in cells], "drug string, reaction string, a long, b long, "
                                                                 "c long, d long")
    for r in D.with_ratios(df).collect():
        if r.prr is not None:
            assert r.prr_lower <= r.prr * (1 + 1e-12) and r.prr <= r.prr_upper * (1 + 1e-12)
        if r.ror is not None:
            assert r.ror_lower <= r.ror * (1 + 1e-12) and r.ror <= r.ror_upper * (1 + 1e-12)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 40), st.integers(1, 4), names, names), min_size=1, max_size=40))
def test_dedup_idempotent_and_partition_independent(spark, rows):
    df = spark.createDataFrame(rows, "line_no long, report_id long, drug string, reaction string")
    once = deduplicate(df)
    twice = deduplicate(once)
    spread = deduplicate(df.repartition(5))
    key = F.struct("report_id", "drug", "reaction")
    assert once.count() == df.select(key).distinct().count()
    def rows_of(d):
        return sorted(map(tuple, d.collect()), key=repr)

    assert rows_of(once) == rows_of(twice) == rows_of(spread)
