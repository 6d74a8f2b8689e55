"""The load delay profile on rows built here: band edges, undated rows, a non-UTC session."""

import datetime as dt

from pharmasig.operators import explore
from pharmasig.operators.cleaning import prepare_reports
from pharmasig.options import NOTEBOOK
from pharmasig.sources.tables import MENTIONS_SCHEMA

UTC = dt.timezone.utc


def _row(line, receive, load):
    return (line, line, receive, "DRUG", "RASH", 0, 0, 1, 0, 40.0, None, "2", "Adult", "m", "US", "ORAL", "1", load)


ROWS = [
    _row(1, "2020-01-31", dt.datetime(2020, 6, 30, 23, 0, tzinfo=UTC)),   # 5 months: 0-5
    _row(2, "20200101", dt.datetime(2020, 7, 1, 0, 30, tzinfo=UTC)),     # 6 months: 6-11
    _row(3, "2020-01-15", dt.datetime(2020, 12, 31, tzinfo=UTC)),        # 11 months: 6-11
    _row(4, "2020-01-15", dt.datetime(2021, 1, 1, tzinfo=UTC)),          # 12 months: 12-23
    _row(5, "2019-01-02", dt.datetime(2020, 12, 1, tzinfo=UTC)),         # 23 months: 12-23
    _row(6, "2018-12-31", dt.datetime(2020, 12, 1, tzinfo=UTC)),         # 24 months: 24+
    _row(7, "junk", dt.datetime(2020, 12, 1, tzinfo=UTC)),               # unreadable date
    _row(8, None, dt.datetime(2020, 12, 1, tzinfo=UTC)),                 # no date
    _row(9, "2021-03-01", dt.datetime(2021, 1, 5, tzinfo=UTC)),          # loaded before receipt
    _row(9, "2021-03-01", dt.datetime(2021, 1, 5, tzinfo=UTC)),          # its exact re-delivery
]

EXPECTED = {
    ("2020Q2", "0-5"): 1,
    ("2020Q3", "6-11"): 1,
    ("2020Q4", "6-11"): 1,
    ("2021Q1", "12-23"): 1,
    ("2020Q4", "12-23"): 1,
    ("2020Q4", "24+"): 1,
    ("2020Q4", "undated"): 2,
    ("2021Q1", "before receipt"): 2,
}


def _profile(spark):
    raw = spark.createDataFrame(ROWS, MENTIONS_SCHEMA)
    rows = explore.load_delay_profile(prepare_reports(raw, ["ZZZ"], NOTEBOOK)).collect()
    return {(r.load_quarter, r.delay_band): r.rows for r in rows}


def test_bands_and_quarters_are_utc_and_count_every_delivery(spark):
    assert _profile(spark) == EXPECTED
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        # 23:00 UTC on 30 June is already 1 July east of UTC: the bands must not move.
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert _profile(spark) == EXPECTED
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
