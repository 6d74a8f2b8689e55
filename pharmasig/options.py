"""Option presets.

The same operators serve two historical pipelines that disagree on details:
the interactive ``notebook`` flow over the flattened mention extract and the
scripted ``module`` flow over the regulator's field layout.  Each difference is
one field of :class:`Preset`; the two presets are frozen instances.
"""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Preset:
    name: str
    # Which raw layout the cleaning job reads: "mentions" or "safety".
    layout: str
    # Keyword lists of the lookup table that mark a biologic product.
    keyword_lists: tuple[str, ...]
    # Normalise (upper-case, collapse white space) these extra text columns.
    extra_text_columns: tuple[str, ...]
    # Drop rows with a null drug or reaction after deduplication.
    drop_incomplete: bool
    # Turn an empty drug or reaction into null before deduplication (module)
    # or only after the null drop (notebook).
    blank_is_null_before_dedup: bool
    # Pairs with a zero cell are dropped before scoring.
    drop_zero_cells: bool
    # Decimal places of the six ratio columns; rounding before the flag
    # filter (module) or after it (notebook).
    round_digits: int
    round_before_flag: bool
    # A "Low" priority exists (notebook) or every flagged pair is at least
    # Medium (module).
    has_low_priority: bool
    # Keep the four cells a, b, c, d in the signal table.
    keep_cells: bool
    # Order of the tracked pairs: "name" (drug, reaction ascending) or "prr".
    tracked_order: str
    # Label null dates with the quarter "NaT" in the tracked time series
    # (module) or leave those rows out (notebook).
    nat_quarter_in_series: bool
    # Feature naming: "notebook" replaces space, '-', '/' and removes
    # parentheses; "module" replaces every non-word character.
    feature_names: str
    # Count null drug / reaction as the value 'UNKNOWN' when ranking the
    # model's indicator vocabulary.
    unknown_in_vocabulary: bool
    # Penalise the intercept of the outcome model like every other weight.
    penalize_intercept: bool


NOTEBOOK = Preset(
    name="notebook",
    layout="mentions",
    keyword_lists=("core",),
    extra_text_columns=(),
    drop_incomplete=True,
    blank_is_null_before_dedup=False,
    drop_zero_cells=True,
    round_digits=2,
    round_before_flag=False,
    has_low_priority=True,
    keep_cells=False,
    tracked_order="name",
    nat_quarter_in_series=False,
    feature_names="notebook",
    unknown_in_vocabulary=True,
    penalize_intercept=True,
)

MODULE = Preset(
    name="module",
    layout="safety",
    keyword_lists=("core", "extended"),
    extra_text_columns=("country", "manufacturer", "route", "indication"),
    drop_incomplete=False,
    blank_is_null_before_dedup=True,
    drop_zero_cells=False,
    round_digits=4,
    round_before_flag=True,
    has_low_priority=False,
    keep_cells=True,
    tracked_order="prr",
    nat_quarter_in_series=True,
    feature_names="module",
    unknown_in_vocabulary=False,
    penalize_intercept=False,
)

_PRESETS = {"notebook": NOTEBOOK, "module": MODULE}


def preset(p: "Preset | str | None" = None, **overrides) -> Preset:
    """Resolve a preset by name (default ``notebook``), with optional overrides."""
    if p is None:
        p = NOTEBOOK
    elif isinstance(p, str):
        p = _PRESETS[p]
    return replace(p, **overrides) if overrides else p
