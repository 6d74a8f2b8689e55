"""The backtest against every pair of rows, and against a model fitted apart."""

import math
import random

import pytest
from pyspark.sql import functions as F

from pharmasig.operators.backtest import backtest_by_year, scored_years
from pharmasig.operators.model import SingleClassError, outcome_model

SCHEMA = "year int, drug string, reaction string, sex string, age_group string, is_biologic boolean, is_serious boolean"


def test_measures_equal_all_pairs_of_rows(spark):
    rng = random.Random(2)
    rows = [(year, float(rng.random() < 0.4), float(rng.randrange(1, 4)), rng.choice([-800.0, -1.5, 0.0, 0.25, 2.0, 800.0])) for year in (2023, 2024) for _ in range(60)]
    rows += [(2025, 1.0, 2.0, 0.5)]
    got = {r.year: r for r in scored_years(spark.createDataFrame(rows, "year int, label double, weight double, z double")).collect()}
    for year in (2023, 2024, 2025):
        own = [(label, n, z) for y, label, n, z in rows if y == year]
        total, hits = sum(n for _, n, _ in own), sum(n for label, n, _ in own if label)
        chance = lambda z: 1 / (1 + math.exp(-z)) if z > -700 else 0.0
        lost = lambda label, z: max(-z if label else z, 0) + math.log1p(math.exp(-abs(z)))
        won = sum(n * m * (1.0 if z > x else 0.5 if z == x else 0.0) for a, n, z in own if a for b, m, x in own if not b)
        r = got[year]
        assert (r.reports, r.serious) == (total, hits)
        assert r.mean_predicted == pytest.approx(sum(n * chance(z) for _, n, z in own) / total)
        assert r.log_loss == pytest.approx(sum(n * lost(a, z) for a, n, z in own) / total)
        assert r.auc == (None if hits == total else pytest.approx(won / (hits * (total - hits))))


def made_up_reports():
    """Reports in which one drug and old age go with serious outcomes, in every year alike."""
    rng = random.Random(6)
    rows = []
    for n in range(3000):
        drug, age = rng.choice("ABCD"), rng.choice(["Adult", "Elderly", None])
        chance = 0.2 + 0.5 * (drug == "A") + 0.2 * (age == "Elderly")
        rows.append((rng.choice([2019, 2020, 2023, 2024, None]), drug, rng.choice("XYZ"), rng.choice(["1", "2", None]), age, drug == "D", rng.random() < chance))
    return rows


def test_later_years_do_not_reach_the_fit(spark):
    clean = spark.createDataFrame(made_up_reports(), SCHEMA)
    got = {r.year: r for r in backtest_by_year(clean, 2023).collect()}
    assert set(got) == {2023, 2024} and all(0.6 < r.auc < 0.9 for r in got.values())
    turned = clean.withColumn("is_serious", F.col("is_serious") != (F.coalesce("year", F.lit(0)) >= 2023))
    after = {r.year: r for r in backtest_by_year(turned, 2023).collect()}
    for year, r in got.items():
        assert after[year].mean_predicted == pytest.approx(r.mean_predicted) and after[year].auc == pytest.approx(1 - r.auc)


def test_predictions_are_those_of_the_outcome_model(spark):
    clean = spark.createDataFrame([(2020, *r[1:]) for r in made_up_reports()], SCHEMA)
    later = clean.withColumn("year", F.lit(2024))
    odds = {r.feature: r.coefficient for r in outcome_model(clean).collect()}
    row = backtest_by_year(clean.union(later), 2023).first()
    # The fit's mean prediction is the share of serious rows, up to the penalty on the intercept.
    assert row.mean_predicted == pytest.approx(row.serious / row.reports, abs=2e-3) and odds["drug_A"] > odds["drug_B"]


def test_one_class_and_no_later_year(spark):
    clean = spark.createDataFrame(made_up_reports(), SCHEMA)
    assert backtest_by_year(clean, 2030).count() == 0
    with pytest.raises(SingleClassError):
        backtest_by_year(clean.filter("is_serious"), 2023)
    with pytest.raises(SingleClassError):
        backtest_by_year(clean, 2000)
