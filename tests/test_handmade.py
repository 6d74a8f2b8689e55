"""Hand-made edge cases of the operators, on small tables built here."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from pharmasig.functions.dates import parse_report_date
from pharmasig.functions.labels import age_band_from_code, age_band_from_years, sex_label
from pharmasig.functions.text import normalize_name
from pharmasig.operators import disproportion as D
from pharmasig.operators import explore, review, trends
from pharmasig.operators.cleaning import clean_reports, tag_biologics
from pharmasig.operators.model import feature_vocabulary
from pharmasig.options import MODULE, NOTEBOOK
from pharmasig.sources.tables import MENTIONS_SCHEMA, SAFETY_SCHEMA

# (a, b, c, d) -> prr, prr bounds, ror, ror bounds (4 dp) and priority per preset.
RATIO_CASES = [
    ((10, 90, 20, 880), (4.5, 2.1676, 9.3421), (4.8889, 2.2199, 10.7666), "High", "High"),
    ((9, 91, 20, 880), (4.05, 1.8957, 8.6523), (4.3516, 1.9247, 9.8389), "Medium", "Medium"),
    ((3, 97, 10, 890), (2.7, 0.7555, 9.6488), (2.7526, 0.7448, 10.1724), None, None),
    ((10, 90, 50, 950), (2.0, 1.0471, 3.82), (2.1111, 1.0353, 4.3049), None, None),
    ((30, 70, 100, 900), (3.0, 2.1089, 4.2676), (3.8571, 2.3987, 6.2023), "Medium", "Medium"),
    ((5, 0, 10, 985), (99.5, 53.7033, 184.351), None, None, "Medium"),
    ((5, 95, 0, 900), None, None, None, None),
    ((3004, 6996, 1000, 9000), (3.004, 2.8122, 3.2089), (3.8645, 3.5742, 4.1783), "Medium", "High"),
    ((2004, 7996, 1000, 9000), (2.004, 1.8673, 2.1507), (2.2556, 2.0788, 2.4475), "Low", "Medium"),
]


def _cells(spark):
    rows = [(f"D{i}", "R", *c) for i, (c, *_rest) in enumerate(RATIO_CASES)]
    return spark.createDataFrame(rows, "drug string, reaction string, a long, b long, c long, d long")


def test_unrounded_ratios_and_bounds(spark):
    got = {r.drug: r for r in D.with_ratios(_cells(spark)).collect()}
    for i, (_, prr, ror, _, _) in enumerate(RATIO_CASES):
        r = got[f"D{i}"]
        for expected, cols in ((prr, ("prr", "prr_lower", "prr_upper")), (ror, ("ror", "ror_lower", "ror_upper"))):
            if expected is None:
                assert all(getattr(r, c) is None for c in cols)
            else:
                for e, c in zip(expected, cols):
                    assert round(getattr(r, c), 4) == pytest.approx(e, abs=1e-4)


@pytest.mark.parametrize("p, col", [(NOTEBOOK, 3), (MODULE, 4)])
def test_flags_and_priorities(spark, p, col):
    got = {r.drug: r.priority for r in D.signals_from_cells(_cells(spark), p).collect()}
    expected = {f"D{i}": case[col] for i, case in enumerate(RATIO_CASES) if case[col]}
    assert got == expected


def test_rounding_is_numpy_style(spark):
    df = spark.createDataFrame([(1.015,), (2.5,), (0.125,)], "x double")
    from pharmasig.functions.numeric import round_half_even

    got = [r[0] for r in df.select(round_half_even("x", 2)).collect()]
    assert got == [1.01, 2.5, 0.12]


def test_text_normalisation(spark):
    df = spark.createDataFrame([(" aspirin\t 81 ",), (" nan ",), (" a　b\n",), ("   ",), (None,)], "s string")
    got = [r[0] for r in df.select(normalize_name("s")).collect()]
    assert got == ["ASPIRIN 81", None, "A B", "", None]


def test_date_parsing(spark):
    df = spark.createDataFrame([("20150301",), ("2015-03-01",), ("20150230",), ("not a date",), ("2017-6-5",),
                                ("03/01/2015",), ("",), (None,)], "s string")
    got = [r[0] for r in df.select(parse_report_date("s")).collect()]
    day = dt.datetime(2015, 3, 1)
    assert got == [day, day, None, None, dt.datetime(2017, 6, 5), None, None, None]


def test_age_bands(spark):
    codes = spark.createDataFrame([("1",), ("4.0",), ("7",), ("x",), (None,)], "c string")
    assert [r[0] for r in codes.select(age_band_from_code("c")).collect()] == ["<2", "18-64"] + ["Unknown"] * 3
    years = spark.createDataFrame([(v,) for v in (-1.0, 0.0, 2.0, 2.5, 11.5, 17.5, 85.0, 85.5, None, math.nan)],
                                  "y double")
    assert [r[0] for r in years.select(age_band_from_years("y")).collect()] == [
        "Unknown", "<2", "<2", "2-11", "12-17", "18-64", "65-85", ">85", "Unknown", "Unknown"]


def test_sex_labels(spark):
    df = spark.createDataFrame([("1",), ("Female",), ("1.0",), ("male",), (None,)], "s string")
    assert [r[0] for r in df.select(sex_label("s")).collect()] == ["Male", "Female", "Unknown", "Unknown", "Unknown"]


def _mention(line, report, drug, rxn, fatal=0, lt=0, hosp=0, dis=0, date="2015-03-01", age=30.0):
    return (line, report, date, drug, rxn, fatal, lt, hosp, dis, age, 70.0, "1", "Adult", "m", "US", "ORAL", "1",
            dt.datetime(2020, 1, 1))


def test_outcome_precedence_and_dedup_order(spark):
    rows = [
        _mention(1, 1, "A", "R1", lt=1, hosp=1),  # LT outranks HO
        _mention(2, 1, "A", "R2", dis=1),  # DS alone is serious
        _mention(3, 1, "A", "R3"),  # nothing: OT
        _mention(4, 2, "B", "R", 0),  # first row of the triple: OT
        _mention(5, 2, "B", "R", 1),  # a later serious copy is dropped by deduplication
        _mention(6, 3, "   ", "R"),  # white-space-only drug: kept, as null
        _mention(7, 3, None, "R"),  # null drug: dropped (notebook)
    ]
    raw = spark.createDataFrame(rows, MENTIONS_SCHEMA)
    clean = {r.line_no: r for r in clean_reports(raw, ["ZZZ"], NOTEBOOK).collect()}
    assert (clean[1].outcome, clean[1].is_serious) == ("LT", True)
    assert (clean[2].outcome, clean[2].is_serious) == ("DS", True)
    assert (clean[3].outcome, clean[3].is_serious) == ("OT", False)
    assert 4 in clean and 5 not in clean and clean[4].outcome == "OT"
    assert 6 in clean and clean[6].drug is None
    assert 7 not in clean


def test_module_flags_and_null_keys(spark):
    def rec(line, death):
        return (line, f"R{line}", "20150301", "X", "Y", "1", "1", "US", "m", "ORAL", "ind", None, death,
                "2", None, "2", None)

    raw = spark.createDataFrame([rec(1, "Y"), rec(2, "1.0"), rec(3, "y"), rec(4, "2"), rec(5, " 1 ")], SAFETY_SCHEMA)
    got = {r.line_no: r.outcome for r in clean_reports(raw, [], MODULE).collect()}
    assert got == {1: "DE", 2: "DE", 3: "OT", 4: "OT", 5: "DE"}


def test_biologic_tags_by_preset(spark):
    df = spark.createDataFrame([("RITUXIMAB-ABBS",), ("CETUXIMAB",), (None,)], "drug string")
    core = ["RITUXIMAB"]
    extended = core + ["CETUXIMAB"]
    assert [r.is_biologic for r in tag_biologics(df, core).collect()] == [True, False, False]
    assert [r.is_biologic for r in tag_biologics(df, extended).collect()] == [True, True, False]


def test_module_contingency_counts_null_keys(spark):
    rows = [("X", "R")] * 3 + [("X", "S"), ("Y", "R"), (None, "R"), ("X", None), ("Y", "S")]
    serious = spark.createDataFrame(rows, "drug string, reaction string")
    got = D.contingency(serious).collect()
    assert [(r.drug, r.reaction, r.a, r.b, r.c, r.d) for r in got] == [("X", "R", 3, 2, 2, 1)]


def test_no_candidate_gives_empty_typed_table(spark):
    serious = spark.createDataFrame([("X", "R"), ("Y", "S")], "drug string, reaction string")
    for p in (NOTEBOOK, MODULE):
        out = D.detect_signals(serious, p)
        assert out.count() == 0
        assert out.columns == list(D.signal_columns(p))


def test_outcome_by_age_group_zero_fills(spark):
    df = spark.createDataFrame([(30.0, "DE"), (70.0, "OT")], "age double, outcome string")
    rows = explore.outcome_by_age_group(df).collect()
    assert len(rows) == 14 and sum(1 for r in rows if r.reports == 0) == 12


def test_rolling_average_and_peak(spark):
    ts = spark.createDataFrame(
        [("D", "R", q, c) for q, c in (("2015Q1", 2), ("2015Q2", 6), ("2016Q1", 1), ("2016Q2", 6), ("2017Q4", 3))],
        "drug string, reaction string, quarter string, cases long",
    )
    got = [r.rolling_avg for r in trends.rolling_cases(ts).orderBy("quarter").collect()]
    assert got == pytest.approx([2, 4, 3, 3.75, 4])
    peak = trends.series_peak(ts).first()
    assert (peak.total_cases, peak.peak_cases, peak.peak_quarter) == (18, 6, "2015Q2")
    change = trends.quarter_over_quarter_change(ts).orderBy("quarter").collect()
    assert change[0].change is None and change[1].change == 4 and change[1].previous_quarter == "2015Q1"


def test_feature_names_per_preset(spark):
    clean = spark.createDataFrame([("VIT. B12 (ORAL/IV)", "R", "1", "Adult")] * 2,
                                  "drug string, reaction string, sex string, age_group string")
    nb = {r.feature for r in feature_vocabulary(clean, NOTEBOOK).collect()}
    mod = {r.feature for r in feature_vocabulary(clean, MODULE).collect()}
    assert "drug_VIT._B12_ORAL_IV" in nb
    assert "drug_VIT__B12__ORAL_IV_" in mod


def test_feature_names_given_to_one_value_are_not_given_again(spark):
    drugs = ["A B"] * 3 + ["A-B"] * 2 + ["A B_2"]
    clean = spark.createDataFrame([(d, "R") for d in drugs], "drug string, reaction string")
    names = [r.feature for r in feature_vocabulary(clean, NOTEBOOK).orderBy("position").collect()]
    assert names[3:] == ["drug_A_B", "drug_A_B_2", "drug_A_B_2_2", "rxn_R"]


def test_feature_name_collisions_get_suffixes(spark):
    clean = spark.createDataFrame([("A-B", "R"), ("A-B", "R"), ("A/B", "R")], "drug string, reaction string")
    names = [r.feature for r in feature_vocabulary(clean, NOTEBOOK).orderBy("position").collect()]
    assert names[3:5] == ["drug_A_B", "drug_A_B_2"]


def test_review_filter_hides_null_ror_and_low(spark):
    sig = spark.createDataFrame(
        [("A", "R", 5, 99.5, None, "Medium", False), ("B", "R", 9, 2.0, 2.2, "Low", False),
         ("C", "R", 12, 4.0, 5.0, "High", True)],
        "drug string, reaction string, cases long, prr double, ror double, priority string, is_biologic boolean",
    )
    assert [r.drug for r in review.filter_signals(sig).collect()] == ["C"]
    assert review.filter_signals(sig, priorities=()).count() == 0
    assert review.filter_signals(sig, drugs=["A"], min_ror=0).count() == 1


def test_series_from_quarterly_counts_equals_series_from_rows(spark):
    T = trends
    day = dt.date
    rows = [
        ("A", "X", day(2016, 1, 5)), ("A", "X", day(2016, 2, 5)), ("A", "X", day(2017, 7, 1)),
        ("A", "X", None), ("A", "Y", day(2016, 1, 5)), ("B", "X", None), (None, "X", day(2016, 1, 5)),
        ("B", "Y", day(2018, 12, 31)),
    ]
    serious = spark.createDataFrame(rows, "drug string, reaction string, report_date date")
    tracked = spark.createDataFrame([("A", "X"), ("B", "X"), ("C", "Z")], "drug string, reaction string")
    for p in (NOTEBOOK, MODULE):
        want = sorted(tuple(r) for r in T.signal_timeseries(serious, tracked, p).collect())
        got = sorted(tuple(r) for r in T.series_from_quarterly(T.quarterly_pairs(serious), tracked, p).collect())
        assert got == want, p.name
    # the module keeps undated rows under 'NaT'; the notebook drops them
    module = {(r.drug, r.quarter): r.cases for r in T.series_from_quarterly(T.quarterly_pairs(serious), tracked, MODULE).collect()}
    assert module[("A", "NaT")] == 1 and module[("B", "NaT")] == 1 and module[("A", "2016Q1")] == 2


def test_merge_of_a_batch_equals_a_full_clean_on_both_paths(spark):
    from pharmasig.plans.incremental import merge_clean

    def row(line, report, drug, rxn, fatal, month=1):
        return (line, report, "2016-02-01", drug, rxn, fatal, 0, 0, 0, 40.0, 70.0, "2", "Adult", "m", "US", "ORAL",
                "1", dt.datetime(2020, month, 1))

    # Made-up loads. The second one brings an earlier line of report 1's triple,
    # a copy of report 2's row, an empty drug matching report 3's blank one and
    # a new report; report 4 is not in it.
    first = [row(5, 1, "ALPHA", "RASH", 0), row(6, 2, "BETA", "COUGH", 1), row(7, 3, "  ", "RASH", 1),
             row(8, 4, "GAMMA", "GOUT", 0)]
    second = [row(1, 1, "ALPHA", "RASH", 1, 2), row(6, 2, "BETA", "COUGH", 1, 2), row(10, 3, "", "RASH", 0, 2),
              row(9, 5, "DELTA", "FEVER", 1, 2)]
    raw1 = spark.createDataFrame(first, MENTIONS_SCHEMA)
    raw2 = spark.createDataFrame(second, MENTIONS_SCHEMA)
    stored = clean_reports(raw1, ["ZZZ"], NOTEBOOK)
    want = sorted((tuple(r) for r in clean_reports(raw1.unionByName(raw2), ["ZZZ"], NOTEBOOK).collect()), key=repr)
    for limit in (0, 100):  # 0 forces the whole-table deduplication
        merged = merge_clean(stored, raw2, ["ZZZ"], NOTEBOOK, max_broadcast_reports=limit)
        assert sorted((tuple(r) for r in merged.collect()), key=repr) == want, limit
    kept = {r.report_id: r.line_no for r in merge_clean(stored, raw2, ["ZZZ"], NOTEBOOK).collect()}
    assert kept == {1: 1, 2: 6, 3: 7, 4: 8, 5: 9}
