"""The streaming pipeline over a landing folder fed in several batches.

The mention rows are made up for the test: a triple whose earliest line
arrives after a later copy, exact re-deliveries split across files, and a
white-space-only drug.
"""

import datetime as dt
import os

from pharmasig.operators.cleaning import clean_reports
from pharmasig.operators.disproportion import pair_table
from pharmasig.options import NOTEBOOK
from pharmasig.sources.tables import MENTIONS_SCHEMA
from pharmasig.streaming.pipeline import PAIR_SCHEMA, QUARTER_SCHEMA, StreamTables, compact_clean, latest_table
from pharmasig.streaming.pipeline import start_mentions_stream


def _row(line, report, drug, rxn, fatal, date="2016-02-01", load_month=1):
    return (line, report, date, drug, rxn, fatal, 0, 0, 0, 40.0, 70.0, "2", "Adult", "m", "US", "ORAL", "1",
            dt.datetime(2020, load_month, 1))


BATCHES = [
    # first file: the serious follow-up (line 12) of a triple arrives first
    [_row(12, 1, "ALPHA", "RASH", 1), _row(20, 2, "BETA", "COUGH", 1), _row(21, 2, "BETA", "FEVER", 0)],
    # second file: the triple's earlier, non-serious first row (line 11) arrives late;
    # line 20 is re-delivered; a new report with a blank drug
    [_row(11, 1, "ALPHA", "RASH", 0, date="20150101", load_month=2), _row(20, 2, "BETA", "COUGH", 1),
     _row(30, 3, "  ", "RASH", 1, load_month=2)],
    # third file: more of the same pair, and an unreadable date
    [_row(40, 4, "ALPHA", "RASH", 1, date="junk", load_month=3), _row(41, 5, "ALPHA", "RASH", 1, load_month=3),
     _row(42, 6, "ALPHA", "RASH", 1, load_month=3), _row(43, 7, "BETA", "RASH", 1, load_month=3)],
]


def _land(spark, folder, i, rows):
    spark.createDataFrame(rows, MENTIONS_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
        os.path.join(folder, f"part{i}"))


def _run(spark, landing, tables):
    q = start_mentions_stream(spark, landing, ["ZZZ"], tables, max_files_per_trigger=1)
    q.awaitTermination()
    assert q.exception() is None


def _expected(spark, rows):
    return clean_reports(spark.createDataFrame(rows, MENTIONS_SCHEMA), ["ZZZ"], NOTEBOOK)


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_stream_equals_batch_run_and_restart_does_not_repeat(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    tables = StreamTables(os.path.join(scratch_dir, "stream"))
    os.makedirs(landing)
    all_rows = []
    for i, rows in enumerate(BATCHES):
        _land(spark, landing, i, [r for r in rows])
        all_rows += rows
        # a stop and restart after every file: the checkpoint resumes the stream
        _run(spark, os.path.join(landing, "*"), tables)
        expected = _expected(spark, all_rows)
        assert _sorted(compact_clean(spark, tables)) == _sorted(expected)
        serious = expected.filter("is_serious")
        want_pairs = {(r.drug, r.reaction): r.n for r in pair_table(serious).collect()}
        got_pairs = {(r.drug, r.reaction): r.n for r in latest_table(spark, tables.pair_counts, PAIR_SCHEMA).collect()}
        assert got_pairs == want_pairs
        want_q = {(r.quarter, r.outcome): r["count"]
                  for r in expected.filter("report_date is not null").groupBy("quarter", "outcome").count().collect()}
        got_q = {(r.quarter, r.outcome): r.n for r in latest_table(spark, tables.quarter_counts, QUARTER_SCHEMA).collect()}
        assert got_q == want_q
    # the late first row made triple (1, ALPHA, RASH) non-serious and moved it to 2015Q1
    final = {r.line_no: r for r in compact_clean(spark, tables).collect()}
    assert 11 in final and 12 not in final and final[11].outcome == "OT"
    # running again with nothing new changes nothing
    before = _sorted(latest_table(spark, tables.pair_counts, PAIR_SCHEMA))
    _run(spark, os.path.join(landing, "*"), tables)
    assert _sorted(latest_table(spark, tables.pair_counts, PAIR_SCHEMA)) == before


def test_signal_changes_follow_the_batch_signal_tables(spark, scratch_dir):
    from pharmasig.operators.disproportion import detect_signals
    from pharmasig.streaming import signal_changes

    # Made-up drops: MU/FEVER turns into a signal in the second drop, and KAPPA/RASH,
    # a signal after the first drop, is diluted away by the third.
    def rows(start, drug, rxn, n, serious=1):
        return [_row(start + i, start + i, drug, rxn, serious) for i in range(n)]

    # Every drug has a second reaction and every reaction a second drug, so no
    # cell is zero and the pairs can be scored.
    drops = [
        rows(100, "KAPPA", "RASH", 12) + rows(120, "KAPPA", "COUGH", 3) + rows(200, "LAMBDA", "COUGH", 30)
        + rows(240, "LAMBDA", "RASH", 3) + rows(300, "MU", "FEVER", 30) + rows(340, "MU", "RASH", 3),
        rows(400, "OMEGA", "GOUT", 12) + rows(420, "OMEGA", "FEVER", 3) + rows(500, "LAMBDA", "FEVER", 6),
        rows(600, "KAPPA", "COUGH", 40) + rows(700, "NU", "RASH", 60) + rows(780, "NU", "COUGH", 3),
    ]
    landing = os.path.join(scratch_dir, "landing")
    tables = StreamTables(os.path.join(scratch_dir, "stream"))
    seen, expected = [], []
    previous = set()
    for i, drop in enumerate(drops):
        _land(spark, landing, i, drop)
        _run(spark, os.path.join(landing, "*"), tables)
        seen += drop
        serious = _expected(spark, seen).filter("is_serious")
        now = {(r.drug, r.reaction) for r in detect_signals(serious, NOTEBOOK).collect()}
        expected += [(i, "entered", *k) for k in now - previous] + [(i, "left", *k) for k in previous - now]
        previous = now
    got = [(r.batch_id, r.change, r.drug, r.reaction) for r in signal_changes(spark, tables.signals).collect()]
    assert sorted(got) == sorted(expected)
    assert any(c == "left" for _, c, _, _ in expected) and any(b > 0 and c == "entered" for b, c, _, _ in expected)
    assert signal_changes(spark, os.path.join(scratch_dir, "nothing")).count() == 0


def test_series_follow_late_and_replaced_rows(spark, scratch_dir):
    from pharmasig.plans.trends import signals_and_series
    from pharmasig.sources.results import SERIES_SCHEMA

    def rows(start, drug, rxn, n, **more):
        return [_row(start + i, start + i, drug, rxn, 1, **more) for i in range(n)]

    # Made-up drops. KAPPA/RASH is tracked from the first on, as is LAMBDA/COUGH. The second moves one of its cases to another
    # quarter and takes two back, by earlier lines that arrive late, and adds a pair. The third makes
    # KAPPA/RASH so common elsewhere that it is no longer tracked.
    first = rows(100, "KAPPA", "RASH", 14) + rows(120, "KAPPA", "COUGH", 3) + rows(200, "LAMBDA", "COUGH", 90) + rows(300, "LAMBDA", "RASH", 3)
    earlier = [_row(10, 100, "KAPPA", "RASH", 1, date="2015-05-05"), _row(11, 101, "KAPPA", "RASH", 0), _row(12, 102, "KAPPA", "RASH", 0, date="20170101")]
    late = rows(400, "OMEGA", "GOUT", 12, date="2014-09-09") + rows(420, "OMEGA", "COUGH", 3) + rows(430, "LAMBDA", "GOUT", 2, date="junk") + first[:5]
    drops = [first, earlier + late, rows(600, "KAPPA", "COUGH", 60) + rows(700, "NU", "RASH", 90)]
    landing = os.path.join(scratch_dir, "landing")
    tables = StreamTables(os.path.join(scratch_dir, "stream"))
    seen, tracked = [], []
    for i, drop in enumerate(drops):
        _land(spark, landing, i, drop)
        _run(spark, os.path.join(landing, "*"), tables)
        seen += drop
        want = signals_and_series(_expected(spark, seen).filter("is_serious"), NOTEBOOK)[1]
        got = latest_table(spark, tables.series, SERIES_SCHEMA)
        assert _sorted(got) == _sorted(want)
        tracked.append({r.drug for r in got.collect()})
    assert "KAPPA" in tracked[0] and "OMEGA" in tracked[1] - tracked[0] and "KAPPA" in tracked[1] - tracked[2]


def test_counting_a_batch_reads_and_moves_only_what_decides(spark, scratch_dir):
    from pharmasig.streaming.pipeline import LOG_SCHEMA, count_changes

    # Made-up rows: the second batch brings an earlier line of report 1's triple and a later one of report 2's.
    first = [_row(12, 1, "ALPHA", "RASH", 1), _row(20, 2, "BETA", "COUGH", 1)]
    second = [_row(11, 1, "ALPHA", "RASH", 0, date="20150101"), _row(21, 2, "BETA", "COUGH", 0), _row(30, 3, " ", "RASH", 1, date="junk")]
    for i, rows in enumerate((first, second)):
        _expected(spark, rows).fillna({"drug": ""}).write.parquet(os.path.join(scratch_dir, f"batch_id={i}"))
    changes = count_changes(spark.read.schema(LOG_SCHEMA).parquet(scratch_dir), 1)
    got = {tuple(r) for r in changes.collect()}
    assert got == {("ALPHA", "RASH", "2015Q1", "OT", 1), ("ALPHA", "RASH", "2016Q1", "DE", -1), (None, "RASH", None, "DE", 1)}
    plan = changes._jdf.queryExecution().executedPlan().toString()
    assert "manufacturer" not in plan and "SortAggregate" not in plan, plan


def test_checkpoint_keeps_progress_but_no_state_of_each_triple(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    tables = StreamTables(os.path.join(scratch_dir, "stream"))
    _land(spark, landing, 0, BATCHES[0])
    _run(spark, os.path.join(landing, "*"), tables)
    assert os.path.isdir(os.path.join(tables.checkpoint, "offsets"))
    assert not os.path.exists(os.path.join(tables.checkpoint, "state"))


def test_rows_without_a_name_never_reach_the_log(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    tables = StreamTables(os.path.join(scratch_dir, "stream"))
    # Made-up rows: names that are null or stand for none, and an empty one, which is kept as blank.
    rows = [_row(1, 1, None, "RASH", 1), _row(2, 2, "ALPHA", "\tNaN ", 1), _row(3, 3, "", "RASH", 1), _row(4, 4, "ALPHA", "RASH", 0)]
    _land(spark, landing, 0, rows)
    query = start_mentions_stream(spark, os.path.join(landing, "*"), ["ZZZ"], tables)
    query.awaitTermination()
    assert sorted(r.line_no for r in spark.read.parquet(tables.changes).collect()) == [3, 4]
    assert _sorted(compact_clean(spark, tables)) == _sorted(_expected(spark, rows))
    plan = query._jsq.explainInternal(False)
    filters = [line for line in plan.splitlines() if "Filter" in line]
    assert filters and not any("translate(" in line for line in filters), plan


def test_a_batch_is_compared_with_earlier_rows_of_its_reports_only(spark, scratch_dir):
    from pharmasig.streaming.pipeline import LOG_SCHEMA, count_changes, rows_to_compare

    # Made-up rows: reports 1 and null come again in the last batch, reports 2 and 3 don't.
    batches = [[_row(12, 1, "ALPHA", "RASH", 1), _row(13, 2, "ALPHA", "RASH", 1), _row(14, None, "BETA", "RASH", 1)],
               [_row(15, 1, "BETA", "RASH", 1), _row(16, 3, "BETA", "RASH", 1)],
               [_row(11, 1, "ALPHA", "RASH", 0), _row(10, None, "BETA", "RASH", 0), _row(17, 4, "ALPHA", "RASH", 1), _row(17, 4, "ALPHA", "RASH", 1)]]
    for i, rows in enumerate(batches):
        _expected(spark, rows).write.parquet(os.path.join(scratch_dir, f"batch_id={i}"))
    log = spark.read.schema(LOG_SCHEMA).parquet(scratch_dir)
    want = _sorted(count_changes(log, 2))
    for few_rows in (True, False):
        rows = rows_to_compare(log, 2, few_rows)
        assert sorted(r.line_no for r in rows.collect()) == [10, 11, 12, 14, 15, 17]
        assert _sorted(count_changes(rows, 2)) == want
    # With more shared reports than allowed the whole log is compared.
    assert rows_to_compare(log, 2, False, few_shared=1).count() == log.count()
