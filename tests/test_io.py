"""Stored tables: CSV round trip with quotes and missing tokens, missing tables."""

import os

from pyspark.sql import types as T

from pharmasig.sources.stored import read_csv, read_table, store, write_table


def test_csv_round_trip_keeps_quotes_and_nulls(spark, scratch_dir):
    path = os.path.join(scratch_dir, "t.csv")
    with open(path, "w") as f:
        f.write('drug,country\n"x ""q"", y",NA\nplain,US\n')
    df = read_csv(spark, path)
    assert sorted(tuple(r) for r in df.collect()) == [('plain', 'US'), ('x "q", y', None)]
    out = os.path.join(scratch_dir, "out")
    write_table(df, out, fmt="csv")
    back = read_csv(spark, out)
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in df.collect())


def test_missing_table_gives_empty_typed_frame(spark, scratch_dir):
    schema = T.StructType([T.StructField("drug", T.StringType()), T.StructField("n", T.LongType())])
    df = read_table(spark, os.path.join(scratch_dir, "absent"), schema, missing_ok=True)
    assert df.count() == 0 and df.schema == schema


def test_skip_empty_and_store(spark, scratch_dir):
    empty = spark.createDataFrame([], "a long")
    assert write_table(empty, os.path.join(scratch_dir, "e"), skip_empty=True) is False
    assert not os.path.exists(os.path.join(scratch_dir, "e"))
    stored = store(spark.createDataFrame([(1,), (2,)], "a long"), os.path.join(scratch_dir, "s"))
    assert sorted(r.a for r in stored.collect()) == [1, 2]


def test_a_held_result_outlives_the_next_run(spark, scratch_dir):
    path = os.path.join(scratch_dir, "held")
    first = store(spark.range(3).toDF("a"), path)
    second = store(spark.range(5).toDF("a"), path)
    assert (first.count(), second.count()) == (3, 5)


def test_workspace_of_a_uri_does_not_follow_the_current_folder(spark, scratch_dir, monkeypatch):
    from pharmasig.sources.workspace import Workspace

    before = Workspace.for_inputs(spark, f"file:{scratch_dir}/in").root
    monkeypatch.chdir(scratch_dir)
    assert Workspace.for_inputs(spark, f"file:{scratch_dir}/in").root == before == Workspace.for_inputs(spark, f"{scratch_dir}/in").root


def test_stored_results_round_trip_and_missing_tables(spark, scratch_dir):
    from pharmasig.sources.results import SIGNAL_SCHEMA, read_results

    assert read_results(spark, os.path.join(scratch_dir, "none"), "series").count() == 0
    empty = read_results(spark, os.path.join(scratch_dir, "none"), "signals", keywords=["MAB"])
    assert empty.count() == 0 and empty.columns == SIGNAL_SCHEMA.names + ["is_biologic"]
    # a signal table written with suffixed bound names and the four cells, as CSV text
    old = spark.createDataFrame(
        [("ABCMAB", "RASH", 12, 5, 7, 9, 900, 3.5, 2.0, 6.1, 4.0, 2.2, 7.3, "High")],
        "drug string, reaction string, cases long, a long, b long, c long, d long, prr double, "
        "prr_lower_95ci double, prr_upper_95ci double, ror double, ror_lower_95ci double, "
        "ror_upper_95ci double, priority string",
    )
    write_table(old, os.path.join(scratch_dir, "old"), fmt="csv")
    got = read_results(spark, os.path.join(scratch_dir, "old"), "signals", fmt="csv", keywords=["MAB"]).collect()
    assert [tuple(r) for r in got] == [("ABCMAB", "RASH", 12, 3.5, 2.0, 6.1, 4.0, 2.2, 7.3, "High", True)]


def test_clean_round_trip_rebuilds_calendar_and_prunes(spark, scratch_dir):
    import datetime as dt

    from pharmasig.sources.results import CLEAN_MENTIONS_SCHEMA, read_clean, read_serious

    row = {f.name: None for f in CLEAN_MENTIONS_SCHEMA.fields}
    row.update(line_no=1, report_id=7, drug="X", reaction="Y", report_date=dt.datetime(2016, 5, 2),
               outcome="HO", is_serious=True, is_biologic=False)
    df = spark.createDataFrame([tuple(row[f.name] for f in CLEAN_MENTIONS_SCHEMA.fields)], CLEAN_MENTIONS_SCHEMA)
    path = os.path.join(scratch_dir, "clean")
    write_table(df.drop("year", "quarter"), path)
    back = read_clean(spark, path).collect()[0]
    assert (back.year, back.quarter, back.drug) == (2016, "2016Q2", "X")
    pruned = read_serious(spark, path, columns=["drug", "reaction", "quarter"])
    assert pruned.columns == ["drug", "reaction", "quarter"]
    assert "ReadSchema: struct<drug:string,reaction:string,report_date:timestamp_ntz>" in \
        pruned._jdf.queryExecution().executedPlan().toString()
    assert read_clean(spark, os.path.join(scratch_dir, "absent")).count() == 0
