"""Code-to-label lookups: outcomes, age bands, sex, drug class."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pharmasig.functions.numeric import number_from_text

# Outcome codes in precedence order, with their display labels.
OUTCOME_ORDER = ("DE", "LT", "HO", "DS", "OT")
OUTCOME_LABELS = {
    "DE": "Death",
    "LT": "Life-threatening",
    "HO": "Hospitalised",
    "DS": "Disabled",
    "OT": "Other",
}
SERIOUS_OUTCOMES = ("DE", "LT", "HO", "DS")

# Age bands in display order; the last one collects everything unknown.
AGE_BANDS = ("<2", "2-11", "12-17", "18-64", "65-85", ">85", "Unknown")

# Regulator age-group codes 1..6 and their bands.
AGE_CODE_BANDS = {1: "<2", 2: "2-11", 3: "12-17", 4: "18-64", 5: "65-85", 6: ">85"}

# Exact sex texts that name a sex; everything else is Unknown.
SEX_LABELS = {"1": "Male", "Male": "Male", "2": "Female", "Female": "Female"}


def _c(col):
    return F.col(col) if isinstance(col, str) else col


def outcome_code(death: Column, life_threat: Column, hospital: Column, disabling: Column) -> Column:
    """First true flag in the order DE, LT, HO, DS; else OT.  Flags are non-null booleans."""
    return (
        F.when(death, "DE")
        .when(life_threat, "LT")
        .when(hospital, "HO")
        .when(disabling, "DS")
        .otherwise("OT")
    )


def outcome_label(col: "Column | str", pass_unknown: bool = True) -> Column:
    """Display label of an outcome code; unknown codes pass through unchanged."""
    c = _c(col)
    expr = None
    for code, label in OUTCOME_LABELS.items():
        expr = (F.when(c == code, label)) if expr is None else expr.when(c == code, label)
    return expr.otherwise(c if pass_unknown else F.lit(None).cast("string"))


def age_band_from_code(col: "Column | str") -> Column:
    """Regulator age-group code read as a number (so '4.0' is 4) to a band."""
    v = number_from_text(_c(col))
    expr = None
    for code, band in AGE_CODE_BANDS.items():
        expr = F.when(v == code, band) if expr is None else expr.when(v == code, band)
    return expr.otherwise("Unknown")


def age_band_from_years(col: "Column | str") -> Column:
    """Right-closed bands (-1,2], (2,11], (11,17], (17,64], (64,85], (85,inf)."""
    v = _c(col)
    return (
        F.when(v.isNull() | F.isnan(v) | (v <= -1), "Unknown")
        .when(v <= 2, "<2")
        .when(v <= 11, "2-11")
        .when(v <= 17, "12-17")
        .when(v <= 64, "18-64")
        .when(v <= 85, "65-85")
        .otherwise(">85")
    )


def sex_label(col: "Column | str") -> Column:
    """Exact-text sex label: '1'/'Male' Male, '2'/'Female' Female, else Unknown."""
    c = _c(col).cast("string")
    return F.when(c.isin("1", "Male"), "Male").when(c.isin("2", "Female"), "Female").otherwise("Unknown")


def drug_class(col: "Column | str") -> Column:
    """'Biologic' for a true biologic flag, else 'Small Molecule'."""
    return F.when(_c(col), "Biologic").otherwise("Small Molecule")
