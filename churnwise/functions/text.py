"""String helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading/trailing white space as Python's str.strip sees it (``trim`` only strips spaces).
_SPACE_CLASS = r"[\s\p{Z}\x{1C}-\x{1F}\x{85}]"
_EDGE_SPACE = rf"^{_SPACE_CLASS}+|{_SPACE_CLASS}+$"


def strip_unicode(col: Column) -> Column:
    """Remove surrounding white space of any kind: tabs, newlines, no-break and other Unicode spaces."""
    return F.regexp_replace(col, _EDGE_SPACE, "")
