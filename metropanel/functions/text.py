"""Text clean-up shared by the feed parsers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip(col: Column | str) -> Column:
    """Remove surrounding white space: spaces, tabs, line feeds and carriage returns."""
    col = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(col, r"^\s+|\s+$", "")
