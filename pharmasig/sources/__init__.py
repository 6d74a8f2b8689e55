"""Readers and writers: raw extracts, lookup tables, stored results."""

from pharmasig.sources.tables import (
    KEYWORD_SCHEMA,
    MENTIONS_SCHEMA,
    SAFETY_SCHEMA,
    biologic_keywords,
    keyword_list,
    read_keywords,
    read_mentions,
    read_safety_reports,
    table_path,
)
from pharmasig.sources.workspace import Workspace

__all__ = [
    "KEYWORD_SCHEMA",
    "MENTIONS_SCHEMA",
    "SAFETY_SCHEMA",
    "Workspace",
    "biologic_keywords",
    "keyword_list",
    "read_keywords",
    "read_mentions",
    "read_safety_reports",
    "table_path",
]
