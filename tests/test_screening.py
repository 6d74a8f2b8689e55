"""Shrunken, adjusted and tested ratios, and signal status over time, against plain Python."""

import math
import random
from fractions import Fraction
from math import comb

import numpy as np
import pytest

from pharmasig.functions.gamma import digamma, hypergeometric_tail, log_gamma
from pharmasig.operators import adjusted, discovery, emergence, shrinkage
from pharmasig.operators.disproportion import detect_signals
from pharmasig.operators.trends import quarterly_pairs
from pharmasig.plans import screening
from tests.compare import diff, duck_connection

SCHEMA = "drug string, reaction string, sex string, age double, report_date timestamp_ntz, quarter string"
QUARTERS = ["2019Q4", "2020Q1", "2020Q3", "2021Q2", "2021Q4"]


@pytest.fixture(scope="module")
def reports():
    """Made-up rows: a few pairs reported far too often in some quarters, and nulls in every column."""
    rng = random.Random(8)
    rows = []
    for n in range(4000):
        quarter = rng.choice(QUARTERS)
        drug, reaction = f"D{int(rng.paretovariate(0.7)) % 40}", f"R{int(rng.paretovariate(0.7)) % 30}"
        if n % 9 == 0 and quarter < "2020Q3":
            drug, reaction = f"D{n % 5 + 20}", f"R{n % 5 + 20}"
        if n % 7 == 0 and quarter > "2020Q3":
            drug, reaction = "D21", f"R{n % 30}"
        sex, age = rng.choice(["Male", "Female", "1", None]), rng.choice([3.0, 30.0, 70.0, None])
        rows.append([drug, reaction, sex, age, quarter])
    for n in range(0, 60, 3):
        rows[n][n % 5] = None
    return [tuple(r) for r in rows]


@pytest.fixture(scope="module")
def serious(spark, reports):
    import datetime

    def day(quarter):
        return quarter and datetime.datetime(int(quarter[:4]), 3 * int(quarter[5]), 1)

    return spark.createDataFrame([(*r[:4], day(r[4]), r[4]) for r in reports], SCHEMA).cache()


def counts(reports):
    pairs, drugs, reactions = {}, {}, {}
    for drug, reaction, *_ in reports:
        drugs[drug], reactions[reaction] = drugs.get(drug, 0) + 1, reactions.get(reaction, 0) + 1
        pairs[drug, reaction] = pairs.get((drug, reaction), 0) + 1
    for table in (drugs, reactions):
        table.pop(None, None)
    return pairs, drugs, reactions


def test_gamma_functions():
    x = np.array([1e-3, 0.3, 1.0, 2.5, 7.9, 8.0, 55.0, 1e6])
    assert np.allclose(log_gamma(x), [math.lgamma(v) for v in x], rtol=1e-12, atol=1e-11)
    slope = [(math.lgamma(v * (1 + 1e-5)) - math.lgamma(v * (1 - 1e-5))) / (2e-5 * v) for v in x[:-1]]
    assert np.allclose(digamma(x[:-1]), slope, rtol=1e-6, atol=1e-6)


def test_hypergeometric_tail_is_exact():
    cases = [(k, d, r, n) for d, r, n in ((7, 9, 20), (30, 4, 60), (18, 15, 25), (1, 1, 2)) for k in range(min(d, r) + 1)]
    want = [float(sum(Fraction(comb(r, j) * comb(n - r, d - j), comb(n, d)) for j in range(k, min(d, r) + 1) if d - j <= n - r)) for k, d, r, n in cases]
    assert np.allclose(hypergeometric_tail(*np.array(cases).T), want, rtol=1e-9, atol=1e-12)


def test_prior_fits_the_full_list_of_pairs(serious, reports):
    pairs, drugs, reactions = counts(reports)
    every = [(pairs.get((d, r), 0), drugs[d] * reactions[r] / len(reports)) for d in drugs for r in reactions]
    full = shrinkage.PairBins(*np.array(every, float).T, np.ones(len(every)))
    want = shrinkage.posterior(full.cases, full.expected, shrinkage.fit_prior(full))[0]
    got = {(r.drug, r.reaction): r for r in shrinkage.shrunken_ratios(serious).collect()}
    assert set(got) == {p for p, n in pairs.items() if n >= 3 and None not in p}
    for (d, r), (a, e), mean in zip([(d, r) for d in drugs for r in reactions], every, want):
        if a >= 3:
            row = got[d, r]
            assert row.cases == a and row.expected == pytest.approx(e) and row.ebgm == pytest.approx(mean, rel=2e-3)


def test_quantile_of_the_posterior():
    prior = shrinkage.Prior(0.3, 0.2, 4.0, 4.0, 0.2)
    cases, expected = np.array([3.0, 3.0, 40.0, 500.0]), np.array([0.01, 4.0, 9.0, 450.0])
    _, low = shrinkage.posterior(cases, expected, prior)
    first, _ = shrinkage._first_share(cases, expected, prior)
    for n in range(len(cases)):
        x = np.linspace(1e-9, low[n], 20001)
        part = lambda shape, rate: np.exp((shape - 1) * np.log(x) - rate * x + shape * np.log(rate) - math.lgamma(shape))
        density = first[n] * part(0.3 + cases[n], 0.2 + expected[n]) + (1 - first[n]) * part(4 + cases[n], 4 + expected[n])
        assert np.trapezoid(density, x) == pytest.approx(0.05, abs=0.003)


def test_more_cases_never_lower_the_mean():
    means, _ = shrinkage.posterior(np.arange(3.0, 300), np.full(297, 7.0), shrinkage.Prior(0.1, 0.01, 900.0, 900.0, 0.01))
    assert (np.diff(means) >= 0).all()


def test_false_discovery_equals_the_textbook_procedure(spark, serious, reports):
    pairs, drugs, reactions = counts(reports)
    n = len(reports)

    def tail(a, d, r):
        return float(Fraction(sum(comb(r, j) * comb(n - r, d - j) for j in range(a, min(d, r) + 1)), comb(n, d)))

    p = {(d, r): tail(pairs[d, r], drugs[d], reactions[r]) if (d, r) in pairs else 1.0 for d in drugs for r in reactions}
    ordered = sorted(p, key=p.get)
    q, least = {}, 1.0
    for place in range(len(ordered), 0, -1):
        least = min(least, len(ordered) * p[ordered[place - 1]] / place)
        q[ordered[place - 1]] = least
    got = discovery.false_discovery(serious).collect()
    assert {(r.drug, r.reaction) for r in got} == {x for x, a in pairs.items() if a >= 3 and None not in x}
    for r in got:
        assert r.p_value == pytest.approx(p[r.drug, r.reaction], rel=1e-7, abs=1e-12)
        assert r.q_value == pytest.approx(q[r.drug, r.reaction], rel=1e-6, abs=1e-12)


def test_status_equals_detection_rerun_for_every_quarter(serious):
    flagged = {}
    for quarter in QUARTERS:
        found = detect_signals(serious.filter(serious.quarter <= quarter)).collect()
        flagged[quarter] = {(r.drug, r.reaction) for r in found}
    assert flagged[QUARTERS[0]] - flagged[QUARTERS[-1]]
    by_quarter = quarterly_pairs(serious)
    got = {(r.drug, r.reaction): r for r in emergence.signal_emergence(by_quarter).collect()}
    assert set(got) == set().union(*flagged.values())
    for pair, r in got.items():
        assert r.first_quarter == next(q for q in QUARTERS if pair in flagged[q])
        assert r.still_flagged == (pair in flagged[QUARTERS[-1]])
    rows = emergence.status_at_receipt(serious.select("drug", "reaction", "quarter"), by_quarter).distinct().collect()
    for r in rows:
        since = None
        for q in QUARTERS[: QUARTERS.index(r.quarter)]:
            since = (since or q) if (r.drug, r.reaction) in flagged[q] else None
        assert (r.known_signal, r.signal_since) == (since is not None, since)


def test_one_stratum_leaves_the_ratio_alone(spark, serious):
    from pyspark.sql import functions as F

    alike = serious.withColumns({"sex": F.lit("Male"), "age": F.lit(40.0)})
    rows = adjusted.adjusted_ratios(alike).collect()
    assert rows and all(r.ror_adjusted == pytest.approx(r.ror) for r in rows)


def test_adjustment_undoes_a_mere_difference_in_age(spark):
    # Within each age the drug and the reaction go together no more than chance; over both ages they seem to.
    rows = [("A" if n < (80 if old else 20) else "B", "X" if n % 10 < (8 if old else 2) else "Y", "Male", 70.0 if old else 30.0, None, None) for old in (0, 1) for n in range(100)]
    found = {(r.drug, r.reaction): r for r in adjusted.adjusted_ratios(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found["A", "X"].ror > 3 and found["A", "X"].ror_adjusted == pytest.approx(1.0)


def test_no_serious_rows(spark, serious):
    none = serious.limit(0)
    for job in (shrinkage.shrunken_ratios, discovery.false_discovery, adjusted.adjusted_ratios):
        assert job(none).count() == 0
    assert emergence.signal_emergence(quarterly_pairs(none)).count() == 0
    assert emergence.status_at_receipt(none, quarterly_pairs(none)).count() == 0


@pytest.mark.parametrize("name", ["signal_emergence", "signal_status_at_receipt", "adjusted_signals", "drug_interaction_signals"])
def test_jobs_match_reference_sql(spark, sf001, odd_dir, name):
    for folder in (sf001, odd_dir):
        ok, message = diff(getattr(screening, name)(spark, folder), duck_connection(folder), getattr(screening, f"{name.upper()}_SQL"))
        assert ok, message
