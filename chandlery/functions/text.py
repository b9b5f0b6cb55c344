"""Text clean-up expressions for coded columns such as channel or status."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode white space (tabs included); F.trim only removes spaces.
_EDGE_WS = r"(?U)^\s+|\s+$"


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space, tabs included."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, _EDGE_WS, "")


def code_value(col: Column | str) -> Column:
    """Normalise a coded value: strip surrounding white space and lower-case it."""
    return F.lower(strip_ws(col))


def blank(col: Column | str) -> Column:
    """True when a text value is null or empty after stripping white space."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | (F.length(strip_ws(c)) == 0)
