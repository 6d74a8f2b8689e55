"""Text that only looks like a number or a date."""

import pytest

from pharmasig.functions.dates import parse_report_date
from pharmasig.functions.labels import age_band_from_code
from pharmasig.functions.text import WHITESPACE_CHARS, has_name, normalize_name
from pharmasig.operators.review import dataset_headline
from pharmasig.plans import trends


def test_date_followed_by_a_newline_is_no_date(spark):
    df = spark.createDataFrame([("20150301",), ("20150301\n",), ("2015-3-1\n",)], "t string")
    assert [r.d is not None for r in df.select(parse_report_date("t").alias("d")).collect()] == [True, False, False]


def test_age_code_with_a_letter_is_unknown(spark):
    df = spark.createDataFrame([("4.0",), ("4d",), ("4f",)], "t string")
    bands = [r.b for r in df.select(age_band_from_code("t").alias("b")).collect()]
    assert bands[0] != "Unknown" and bands[1:] == ["Unknown", "Unknown"]


def test_headline_counts_only_numbers(spark):
    rows = [(s, True, "D", "R") for s in ("1", "nan", "Infinity", "1d", "2", None, "Yes")]
    df = spark.createDataFrame(rows, "serious string, is_serious boolean, drug string, reaction string")
    assert dataset_headline(df).first().serious_total == 3


def test_half_a_pair_is_refused(spark, sf001):
    with pytest.raises(ValueError):
        trends.pair_series(spark, sf001, drug="NO SUCH DRUG")


def test_headline_leaves_out_numbers_beyond_a_whole_number_column(spark):
    rows = [("1",), ("99999999999999999999",), ("-1e30",), ("2",)]
    df = spark.createDataFrame(rows, "serious string").selectExpr("serious", "true AS is_serious", "'x' AS drug", "'y' AS reaction")
    assert dataset_headline(df).first().serious_total == 3
    many = spark.createDataFrame([("9e18",)] * 3, "serious string").selectExpr("serious", "true AS is_serious", "'x' AS drug", "'y' AS reaction")
    assert dataset_headline(many).first().serious_total is None


def test_a_name_is_missing_as_submitted_if_it_is_once_normalised(spark):
    texts = [None, "", " ", "nan", "NaN", "\tnan\u00a0", WHITESPACE_CHARS + "nAn" + WHITESPACE_CHARS, "na n", "nan nan", "banana", "\u00f1an", "nan\u200b"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select("t", has_name("t").alias("has"), normalize_name("t").isNotNull().alias("normalised")).collect()
    assert [r.has for r in rows] == [r.normalised for r in rows]
    assert [r.t for r in rows if not r.has] == [None, "nan", "NaN", *texts[5:7]]
