"""Receipt-date parsing and calendar labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def parse_report_date(col: "Column | str") -> Column:
    """Parse a receipt date into a ``timestamp_ntz`` at midnight, else null.

    Accepted: compact ``yyyyMMdd`` and ``yyyy-M-d`` (one- or two-digit month
    and day) naming a real calendar day.  The text's shape is checked first
    and the parts go to ``try_make_timestamp_ntz``, which is null for days
    that do not exist; this avoids a failing formatter parse per row.
    """
    s = F.col(col) if isinstance(col, str) else col
    compact = s.rlike(r"\A[0-9]{8}\z")
    dashed = s.rlike(r"\A[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z")
    parts = F.split(s, "-")
    year = F.when(compact, F.substring(s, 1, 4)).when(dashed, parts[0]).cast("int")
    month = F.when(compact, F.substring(s, 5, 2)).when(dashed, parts[1]).cast("int")
    day = F.when(compact, F.substring(s, 7, 2)).when(dashed, parts[2]).cast("int")
    zero = F.lit(0)
    return F.try_make_timestamp_ntz(year, month, day, zero, zero, zero)


def quarter_label(col: "Column | str") -> Column:
    """'2015Q1' style label of a date or timestamp; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.concat(F.lpad(F.year(c).cast("string"), 4, "0"), F.lit("Q"), F.quarter(c).cast("string"))


def quarter_or_nat(label: "Column | str") -> Column:
    """A quarter label with missing values grouped under the label 'NaT'."""
    c = F.col(label) if isinstance(label, str) else label
    return F.coalesce(c, F.lit("NaT"))
