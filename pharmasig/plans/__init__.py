"""Jobs: each takes a session and the folder holding the input tables.

A job reads ``report_mentions`` / ``safety_reports`` / ``biologic_keywords``
from the data folder, runs the operators and, where it owns a table, writes it
under the shared checkpoint folder (see :mod:`pharmasig.sources.workspace`).
"""
