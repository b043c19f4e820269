"""Deterministic identifiers.

Row ids are UUID-shaped text derived from an md5 of a natural key, so a retried
job writes the same ids and tests can predict them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def uuid_from_key(*parts: Column | str) -> Column:
    """8-4-4-4-12 hex text from the md5 of the parts joined by a unit separator."""
    cols = [F.coalesce(p if isinstance(p, Column) else F.col(p), F.lit("␀")).cast("string") for p in parts]
    h = F.md5(F.concat_ws("\u001f", *cols))
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.substring(h, 13, 4),
        F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )


HEX32 = r"\A[0-9a-fA-F]{32}\z"


def canonical_uuid(requested: Column) -> Column:
    """Canonical lower-case hyphenated form of a typed account id, or null if invalid.

    Every 'urn:' and 'uuid:' is removed, braces are stripped from both ends and all
    hyphens dropped; what remains must be exactly 32 hex digits.
    """
    bare = F.regexp_replace(F.regexp_replace(requested, "urn:", ""), "uuid:", "")
    bare = F.regexp_replace(bare, r"\A[{}]+|[{}]+\z", "")
    bare = F.regexp_replace(bare, "-", "")
    low = F.lower(bare)
    hyphenated = F.concat_ws(
        "-",
        F.substring(low, 1, 8),
        F.substring(low, 9, 4),
        F.substring(low, 13, 4),
        F.substring(low, 17, 4),
        F.substring(low, 21, 12),
    )
    return F.when(bare.rlike(HEX32), hyphenated)
