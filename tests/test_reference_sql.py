"""Every job with an exact answer against its DuckDB reference SQL."""

import pytest

from pharmasig import streaming
from pharmasig.plans import analysis, cleaning, exploration, incremental, model, review, signals, trends
from tests.compare import diff, duck_connection

CASES = {
    "clean_reports_notebook": (cleaning.clean_reports_notebook, cleaning.CLEAN_REPORTS_NOTEBOOK_SQL),
    "clean_reports_module": (cleaning.clean_reports_module, cleaning.CLEAN_REPORTS_MODULE_SQL),
    "serious_reports_notebook": (cleaning.serious_reports_notebook, cleaning.SERIOUS_REPORTS_NOTEBOOK_SQL),
    "serious_reports_module": (cleaning.serious_reports_module, cleaning.SERIOUS_REPORTS_MODULE_SQL),
    "cleaning_audit_notebook": (cleaning.cleaning_audit_notebook, cleaning.CLEANING_AUDIT_NOTEBOOK_SQL),
    "cleaning_audit_module": (cleaning.cleaning_audit_module, cleaning.CLEANING_AUDIT_MODULE_SQL),
    "null_profile": (cleaning.null_profile, cleaning.NULL_PROFILE_SQL),
    "field_profile": (cleaning.field_profile, cleaning.FIELD_PROFILE_SQL),
    "unparsed_dates": (cleaning.unparsed_dates, cleaning.UNPARSED_DATES_SQL),
    "lost_serious_followups": (cleaning.lost_serious_followups, cleaning.LOST_SERIOUS_FOLLOWUPS_SQL),
    "combined_clean_reports": (cleaning.combined_clean_reports, cleaning.COMBINED_CLEAN_REPORTS_SQL),
    "append_clean_batch": (incremental.append_clean_batch, cleaning.CLEAN_REPORTS_NOTEBOOK_SQL),
    "dataset_summary": (exploration.dataset_summary, exploration.DATASET_SUMMARY_SQL),
    "dataset_summary_serious": (exploration.dataset_summary_serious, exploration.DATASET_SUMMARY_SERIOUS_SQL),
    "top_drugs": (exploration.top_drugs, exploration.TOP_DRUGS_SQL),
    "top_reactions": (exploration.top_reactions, exploration.TOP_REACTIONS_SQL),
    "top_manufacturers": (exploration.top_manufacturers, exploration.TOP_MANUFACTURERS_SQL),
    "top_countries": (exploration.top_countries, exploration.TOP_COUNTRIES_SQL),
    "top_routes": (exploration.top_routes, exploration.TOP_ROUTES_SQL),
    "outcome_distribution": (exploration.outcome_distribution, exploration.OUTCOME_DISTRIBUTION_SQL),
    "outcome_distribution_serious": (
        exploration.outcome_distribution_serious, exploration.OUTCOME_DISTRIBUTION_SERIOUS_SQL),
    "outcome_by_age_group": (exploration.outcome_by_age_group, exploration.OUTCOME_BY_AGE_GROUP_SQL),
    "annual_trend": (exploration.annual_trend, exploration.ANNUAL_TREND_SQL),
    "annual_trend_pivot": (exploration.annual_trend_pivot, exploration.ANNUAL_TREND_PIVOT_SQL),
    "quarterly_trend": (exploration.quarterly_trend, exploration.QUARTERLY_TREND_SQL),
    "outcome_by_drug_class": (exploration.outcome_by_drug_class, exploration.OUTCOME_BY_DRUG_CLASS_SQL),
    "sex_distribution": (exploration.sex_distribution, exploration.SEX_DISTRIBUTION_SQL),
    "outcome_by_sex": (exploration.outcome_by_sex, exploration.OUTCOME_BY_SEX_SQL),
    "detect_signals_notebook": (signals.detect_signals_notebook, signals.DETECT_SIGNALS_NOTEBOOK_SQL),
    "detect_signals_module": (signals.detect_signals_module, signals.DETECT_SIGNALS_MODULE_SQL),
    "pair_counts": (signals.pair_counts, signals.PAIR_COUNTS_SQL),
    "contingency_cells_module": (signals.contingency_cells_module, signals.CONTINGENCY_CELLS_MODULE_SQL),
    "pair_ratios": (signals.pair_ratios, signals.PAIR_RATIOS_SQL),
    "priority_counts": (signals.priority_counts, signals.PRIORITY_COUNTS_SQL),
    "top_signals": (signals.top_signals, signals.TOP_SIGNALS_SQL),
    "signals_by_year": (signals.signals_by_year, signals.SIGNALS_BY_YEAR_SQL),
    "top_reactions_per_drug": (signals.top_reactions_per_drug, signals.TOP_REACTIONS_PER_DRUG_SQL),
    "signal_drugs": (signals.signal_drugs, signals.SIGNAL_DRUGS_SQL),
    "drugs_by_signal_count": (signals.drugs_by_signal_count, signals.DRUGS_BY_SIGNAL_COUNT_SQL),
    "reactions_by_signal_count": (signals.reactions_by_signal_count, signals.REACTIONS_BY_SIGNAL_COUNT_SQL),
    "tracked_signals_notebook": (trends.tracked_signals_notebook, trends.TRACKED_SIGNALS_NOTEBOOK_SQL),
    "tracked_signals_module": (trends.tracked_signals_module, trends.TRACKED_SIGNALS_MODULE_SQL),
    "signal_timeseries_notebook": (trends.signal_timeseries_notebook, trends.SIGNAL_TIMESERIES_NOTEBOOK_SQL),
    "signal_timeseries_module": (trends.signal_timeseries_module, trends.SIGNAL_TIMESERIES_MODULE_SQL),
    "pair_series": (trends.pair_series, trends.PAIR_SERIES_SQL),
    "rolling_cases": (trends.rolling_cases, trends.ROLLING_CASES_SQL),
    "series_peak": (trends.series_peak, trends.SERIES_PEAK_SQL),
    "quarter_over_quarter_change": (trends.quarter_over_quarter_change, trends.QUARTER_OVER_QUARTER_CHANGE_SQL),
    "signals_with_biologic_flag": (review.signals_with_biologic_flag, review.SIGNALS_WITH_BIOLOGIC_FLAG_SQL),
    "signal_table": (review.signal_table, review.SIGNAL_TABLE_SQL),
    "filter_signals": (review.filter_signals, review.FILTER_SIGNALS_SQL),
    "view_metrics": (review.view_metrics, review.VIEW_METRICS_SQL),
    "drug_top_reactions": (review.drug_top_reactions, review.DRUG_TOP_REACTIONS_SQL),
    "ratio_comparison": (review.ratio_comparison, review.RATIO_COMPARISON_SQL),
    "dataset_headline": (review.dataset_headline, review.DATASET_HEADLINE_SQL),
    "signal_headline": (review.signal_headline, review.SIGNAL_HEADLINE_SQL),
    "signals_by_class": (review.signals_by_class, review.SIGNALS_BY_CLASS_SQL),
    "feature_vocabulary_notebook": (model.feature_vocabulary_notebook, model.FEATURE_VOCABULARY_NOTEBOOK_SQL),
    "feature_vocabulary_module": (model.feature_vocabulary_module, model.FEATURE_VOCABULARY_MODULE_SQL),
    "ordinal_encodings": (model.ordinal_encodings, model.ORDINAL_ENCODINGS_SQL),
    "run_analysis_module": (analysis.run_analysis_module, signals.DETECT_SIGNALS_MODULE_SQL),
    "stream_clean_reports": (streaming.stream_clean_reports, cleaning.CLEAN_REPORTS_NOTEBOOK_SQL),
    "stream_serious_pair_counts": (streaming.stream_serious_pair_counts, streaming.STREAM_SERIOUS_PAIR_COUNTS_SQL),
    "stream_outcome_by_quarter": (streaming.stream_outcome_by_quarter, streaming.STREAM_OUTCOME_BY_QUARTER_SQL),
    "stream_signal_detection": (streaming.stream_signal_detection, signals.DETECT_SIGNALS_NOTEBOOK_SQL),
}

# Queries whose result on these tables must not be empty (the comparison
# would otherwise pass on two empty tables).
NON_EMPTY = {"detect_signals_notebook", "detect_signals_module", "signal_timeseries_notebook",
             "signal_timeseries_module", "lost_serious_followups", "unparsed_dates", "signals_by_year"}


@pytest.fixture(scope="module")
def duck_sf001(sf001):
    return duck_connection(sf001)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, duck_sf001, name):
    fn, sql = CASES[name]
    df = fn(spark, sf001)
    ok, message = diff(df, duck_sf001, sql)
    assert ok, message
    if name in NON_EMPTY:
        assert df.count() > 0


@pytest.fixture(scope="module")
def duck_odd(odd_dir):
    return duck_connection(odd_dir)


ODD_CASES = ["clean_reports_notebook", "clean_reports_module", "detect_signals_notebook", "detect_signals_module",
             "unparsed_dates", "null_profile", "field_profile", "lost_serious_followups", "cleaning_audit_notebook",
             "outcome_by_age_group", "dataset_summary", "signals_by_year", "append_clean_batch", "annual_trend_pivot",
             "signal_table", "pair_ratios", "series_peak", "feature_vocabulary_notebook", "feature_vocabulary_module",
             "ordinal_encodings"]


@pytest.mark.parametrize("name", ODD_CASES)
def test_odd_rows_match_reference_sql(spark, odd_dir, duck_odd, name):
    fn, sql = CASES[name]
    ok, message = diff(fn(spark, odd_dir), duck_odd, sql)
    assert ok, message
