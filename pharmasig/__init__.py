"""Adverse-event report analytics on Spark.

The package cleans raw adverse-event mention extracts, profiles them, finds
drug-reaction pairs that are reported disproportionately often (PRR / ROR),
follows those pairs by quarter and fits a logistic model of serious outcomes.
Everything is a ``DataFrame -> DataFrame`` function that composes with
``DataFrame.transform``; jobs in :mod:`pharmasig.plans` and
:mod:`pharmasig.streaming` wire them to storage.
"""

from pharmasig.options import MODULE, NOTEBOOK, Preset, preset

__all__ = ["MODULE", "NOTEBOOK", "Preset", "preset"]
