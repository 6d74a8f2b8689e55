"""Column expressions shared by the operators (all native Spark functions)."""

from pharmasig.functions.dates import parse_report_date, quarter_label, quarter_or_nat
from pharmasig.functions.labels import (
    AGE_BANDS,
    OUTCOME_LABELS,
    OUTCOME_ORDER,
    age_band_from_code,
    age_band_from_years,
    drug_class,
    outcome_label,
    sex_label,
)
from pharmasig.functions.numeric import nan_to_null, round_half_even
from pharmasig.functions.text import blank_to_null, contains_any, normalize_name

__all__ = [
    "AGE_BANDS",
    "OUTCOME_LABELS",
    "OUTCOME_ORDER",
    "age_band_from_code",
    "age_band_from_years",
    "blank_to_null",
    "contains_any",
    "drug_class",
    "nan_to_null",
    "normalize_name",
    "outcome_label",
    "parse_report_date",
    "quarter_label",
    "quarter_or_nat",
    "round_half_even",
    "sex_label",
]
