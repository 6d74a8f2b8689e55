"""Physical plans of the jobs: no Python evaluation, partitioned windows, pruned scans."""

import os
import re

import pytest

from pharmasig.plans import cleaning, exploration, model, review, signals, trends

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")

JOBS = {
    "clean": lambda s, d: cleaning.clean_view(s, d),
    "clean_module": lambda s, d: cleaning.clean_view(s, d, "module"),
    "signals": lambda s, d: signals.signals_view(s, d),
    "signals_by_year": signals.signals_by_year,
    "combined_signals": signals.combined_signals,
    "pair_ratios": signals.pair_ratios,
    "top_reactions_per_drug": signals.top_reactions_per_drug,
    "series": lambda s, d: trends.series_view(s, d),
    "rolling_cases": trends.rolling_cases,
    "series_peak": trends.series_peak,
    "quarter_over_quarter_change": trends.quarter_over_quarter_change,
    "top_drugs": exploration.top_drugs,
    "outcome_by_age_group": exploration.outcome_by_age_group,
    "approx_distinct_by_quarter": exploration.approx_distinct_by_quarter,
    "drug_top_reactions": review.drug_top_reactions,
    "cleaning_audit": cleaning.cleaning_audit_notebook,
    "followup_flag_changes": cleaning.followup_flag_changes,
    "load_delay_profile": cleaning.load_delay_profile,
    "feature_vocabulary": model.feature_vocabulary_notebook,
    "feature_vocabulary_module": model.feature_vocabulary_module,
    "ordinal_encodings": model.ordinal_encodings,
}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _nodes(df):
    """Every physical plan node, looking inside adaptive plans and subqueries."""
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        yield node
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.inputPlan())
        for seq in (node.children(), node.subqueries()):
            stack.extend(seq.apply(i) for i in range(seq.size()))


def _unpartitioned_windows(df) -> list[str]:
    return [n.toString() for n in _nodes(df) if n.nodeName() == "Window" and n.partitionSpec().isEmpty()]


@pytest.fixture(scope="module")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_python_and_every_window_partitioned(spark, small_dir, name):
    df = JOBS[name](spark, small_dir)
    plan = _plan(df)
    assert not [n for n in PYTHON_NODES if n in plan], plan
    # A window without partition keys would pull all its rows into one task.
    assert not _unpartitioned_windows(df)


def test_the_window_check_sees_an_unpartitioned_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    df = spark.range(10).withColumn("k", F.col("id") % 2)
    assert _unpartitioned_windows(df.withColumn("r", F.row_number().over(Window.orderBy("id"))))
    assert not _unpartitioned_windows(df.withColumn("r", F.row_number().over(Window.partitionBy("k").orderBy("id"))))


def test_top_drugs_reads_only_the_dedup_columns(spark, small_dir):
    plan = _plan(exploration.top_drugs(spark, small_dir))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan) or re.findall(r"ReadSchema: (\S+)", plan)
    assert schemas, plan
    mentions = [s for s in schemas if "suspect_drug" in s]
    assert mentions and all("patient_weight_kg" not in s and "manufacturer" not in s for s in mentions), mentions


def test_null_profile_moves_no_raw_rows(spark, small_dir):
    assert "REPARTITION" not in _plan(cleaning.null_profile(spark, small_dir))


def test_signal_table_job_reads_only_what_signals_need(spark, small_dir):
    plan = _plan(signals.serious_view(spark, small_dir).select("drug", "reaction"))
    schemas = [s for s in re.findall(r"ReadSchema: struct<([^>]*)", plan) if "suspect_drug" in s]
    assert schemas and all("manufacturer" not in s for s in schemas), plan


def test_cells_read_the_stored_pair_table_not_the_rows(spark, small_dir):
    # Candidates, drug totals, reaction totals and N all read the checkpointed
    # pair table, so the raw extract is scanned once, while it is stored.
    df = signals.pair_ratios(spark, small_dir)
    scans = [n for n in _nodes(df) if n.nodeName().startswith("Scan") and "parquet" in n.toString().lower()]
    assert not scans, [n.toString() for n in scans]
    assert df.count() > 0


def test_merge_does_not_shuffle_stored_rows_outside_the_batch(spark, small_dir, scratch_dir):
    from pyspark.sql import functions as F

    from pharmasig.operators.cleaning import clean_reports
    from pharmasig.options import NOTEBOOK
    from pharmasig.plans import incremental
    from pharmasig.plans.inputs import keywords_for, raw_reports

    raw = raw_reports(spark, small_dir, NOTEBOOK)
    keywords = keywords_for(spark, small_dir, NOTEBOOK)
    cut = incremental.utc_instant("2021-01-01 00:00:00")
    path = os.path.join(scratch_dir, "stored")
    clean_reports(raw.filter(F.col("load_ts") < cut), keywords, NOTEBOOK).write.parquet(path)
    merged = incremental.merge_clean(spark.read.parquet(path), raw.filter(~(F.col("load_ts") < cut)), keywords,
                                     NOTEBOOK)
    plan = merged._jdf.queryExecution().sparkPlan().toString()
    # the anti join that passes untouched rows through sits right on the stored scan
    anti = [line for line in plan.splitlines() if "LeftAnti" in line]
    assert anti and all("BroadcastHashJoin" in line for line in anti), plan
    below = plan.split("LeftAnti", 1)[1].splitlines()[1]
    assert "FileScan parquet" in below and "stored" in below, plan


def test_cleaning_sorts_no_row_before_moving_it(spark, small_dir):
    # With many splits, deduplication would otherwise sort each split of the scan whole.
    settings = {"spark.sql.files.maxPartitionBytes": "2k", "spark.sql.files.openCostInBytes": "1"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        moves = [n.toString() for n in _nodes(cleaning.clean_view(spark, small_dir)) if "Exchange" in n.nodeName()]
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert moves and not any("Sort" in m for m in moves), moves


def test_serious_reports_come_from_parts_of_a_bounded_size(spark, small_dir, monkeypatch):
    from pharmasig.plans import inputs

    monkeypatch.setattr(inputs, "PART_BYTES", 1000)
    size = os.path.getsize(os.path.join(small_dir, "report_mentions.parquet"))
    assert cleaning.serious_view(spark, small_dir).rdd.getNumPartitions() >= size // 1000 > 8


def test_followups_are_compared_in_parts_of_a_bounded_size(spark, small_dir, monkeypatch):
    from pharmasig.plans import inputs

    monkeypatch.setattr(inputs, "PART_BYTES", 1000)
    size = os.path.getsize(os.path.join(small_dir, "report_mentions.parquet"))
    plan = _plan(cleaning.followup_flag_changes(spark, small_dir))
    parts = [int(n) for n in re.findall(r"hashpartitioning\(report_id#\d+L?, (\d+)\)", plan)]
    assert parts and min(parts) >= size // 1000 > 8, plan
    assert "hashpartitioning(report_id" in plan and "drug" not in "".join(re.findall(r"hashpartitioning\([^)]*\)", plan))


def test_rows_without_a_name_go_before_names_are_normalised(spark, small_dir):
    filters = [n.condition().toString() for n in _nodes(cleaning.clean_view(spark, small_dir)) if n.nodeName() == "Filter"]
    assert any("suspect_drug" in f for f in filters), filters
    assert not any("translate(" in f for f in filters), filters


def test_merge_of_many_reports_moves_only_keys_and_line_numbers(spark, small_dir, scratch_dir):
    from pyspark.sql import functions as F

    from pharmasig.options import NOTEBOOK
    from pharmasig.plans import incremental
    from pharmasig.plans.inputs import keywords_for, raw_reports

    raw = raw_reports(spark, small_dir, NOTEBOOK)
    late = F.col("load_ts") >= incremental.utc_instant("2021-01-01 00:00:00")
    path = os.path.join(scratch_dir, "stored")
    keywords = keywords_for(spark, small_dir, NOTEBOOK)
    incremental.clean_batch(raw.filter(~late), keywords).write.parquet(path)
    batch = raw.filter(late)
    reports = batch.select("report_id").distinct().count()
    merged = incremental.merge_clean(spark.read.parquet(path), batch, keywords, NOTEBOOK, max_broadcast_reports=reports - 1)
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan and "hashpartitioning" not in plan, plan


def test_merge_finds_the_reports_of_a_batch_once(spark, small_dir, monkeypatch):
    from pharmasig.plans import incremental

    kept, checkpointed = [], incremental.checkpointed
    monkeypatch.setattr(incremental, "checkpointed", lambda df: kept.append(df.columns) or checkpointed(df))
    incremental.append_clean_batch(spark, small_dir)
    assert ["_batch_report"] in kept


@pytest.mark.parametrize("job", [trends.rolling_cases, trends.series_peak, trends.pair_series])
def test_series_read_the_quarterly_counts_not_the_rows(spark, small_dir, job):
    # Detection and the series share one checkpointed (drug, reaction, quarter)
    # table, so the raw extract is scanned once, while that table is built.
    df = job(spark, small_dir)
    scans = [n for n in _nodes(df) if n.nodeName().startswith("Scan") and "parquet" in n.toString().lower()]
    assert not scans, [n.toString() for n in scans]
