"""Document fingerprints as Merkle trees, built from Spark's own functions.

A text is cut into sections (at blank lines), paragraphs (at line ends) and clauses (at
punctuation and after certain letters, so that text of any script, without punctuation or
spaces, has them too).
Every clause has a digest; each node above digests its children. Equal roots mean equal
texts; where roots differ, the digests below show which branches changed.

As text, a fingerprint is the root, then the clause digests of each paragraph: sections
start with ``/``, paragraphs with ``.``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.llm.columnar import texts

# Cuts keep every character: the pieces joined again are the text.
SECTIONS = r"(?<=\n\n)"
PARAGRAPHS = r"(?<=\n)"
# They see UTF-8 bytes as characters: the bytes above 7F end every sixteenth letter of any script.
CLAUSES = "(?<=[.!?,;:|][ \t])|(?<=[dm\x80\x90\xa0\xb0])"

#: Hexadecimal digits of a clause digest in the fingerprint; nodes above use all 16.
DIGITS = 8
ROOT = 32

#: Bytes of text in one range of neighbouring documents.
RANGE_BYTES = 16_000_000


def _digest(x: Column) -> Column:
    return F.lpad(F.lower(F.hex(F.xxhash64(x))), 16, "0")


def tree(text: Column) -> Column:
    """Clause digests by section and paragraph."""
    clauses = lambda p: F.transform(F.split(p, CLAUSES), _digest)
    return F.transform(F.split(F.decode(text.cast("binary"), "ISO-8859-1"), SECTIONS), lambda s: F.transform(F.split(s, PARAGRAPHS), clauses))


def fingerprint(digests: Column) -> Column:
    """The tree as text: root first, then the leaves in order.

    Root and leaves both read ``digests``. Give it a column that already holds the tree: Spark
    works out an expression such as ``tree(text)`` once for each of them.
    """
    paragraph = lambda p: _digest(F.array_join(p, ""))
    section = lambda s: _digest(F.array_join(F.transform(s, paragraph), ""))
    root = F.left(F.sha2(F.array_join(F.transform(digests, section), "").cast("binary"), 256), F.lit(ROOT))
    short = lambda p: F.array_join(F.transform(p, lambda x: F.left(x, F.lit(DIGITS))), "")
    leaves = F.array_join(F.transform(digests, lambda s: F.array_join(F.transform(s, short), ".")), "/")
    return F.concat(root, F.lit("/"), leaves)


def leaves(print_: Column) -> Column:
    """The clause digests of a fingerprint, in order."""
    return F.regexp_extract_all(F.substring(print_, ROOT + 2, 2**31 - 1), F.lit(f"[0-9a-f]{{{DIGITS}}}"), F.lit(0))


def likeness(a: Column, b: Column) -> Column:
    """Share of clauses that two fingerprints have in common (0 to 1); 1 if the roots are equal."""
    left, right = F.array_distinct(leaves(a)), F.array_distinct(leaves(b))
    shared = F.try_divide(2.0 * F.size(F.array_intersect(left, right)), F.size(left) + F.size(right))
    same = F.left(a, F.lit(ROOT)) == F.left(b, F.lit(ROOT))
    # Spark shares repeated expressions, here the leaves, only outside the branches of a condition.
    return F.greatest(F.least(shared, F.lit(1.0)), same.cast("double"))


def changed_clauses(a: Column, b: Column) -> Column:
    """Places (from 0) of the clauses of ``b`` that ``a`` does not have: where the text was edited."""
    known = leaves(a)
    marked = F.transform(leaves(b), lambda x, i: F.when(~F.array_contains(known, x), i))
    return F.array_compact(marked)


def range_of(value: str, bounds: list) -> Column:
    """How many of the ascending ``bounds`` are at or below a value, by binary search."""
    if not bounds:
        return F.lit(0)
    held = F.array(*[F.lit(b) for b in bounds])
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(len(bounds).bit_length()))])
    at = lambda low, step: F.when(F.get(held, low + step - 1) <= F.col(value), low + step).otherwise(low)
    return F.aggregate(steps, F.lit(0), at)


def with_next(docs: DataFrame) -> DataFrame:
    """(doc_id, text, tree_print, next_text, next_print): each document beside the next by ``doc_id``; the first follows the last.

    Neighbours meet by ranges of ``doc_id``, so no task sees more than a range. A range's
    first document also goes to the range before it. Copied rows count once.
    """
    docs = texts(docs)
    ranges = math.ceil((docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / RANGE_BYTES)
    cuts = [i / (ranges + 1) for i in range(1, ranges + 1)]
    found = docs.agg(F.min("doc_id").alias("first"), F.percentile_approx("doc_id", cuts or [0.5], 20 * (ranges + 1)).alias("bounds")).first()
    bounds = sorted({b for b in found.bounds or [] if b > found.first})
    own = F.struct(F.col("range"), F.lit(False).alias("guest"), F.lit(0).alias("lap"))
    guest = lambda to, lap: F.struct(to.alias("range"), F.lit(True).alias("guest"), F.lit(lap).alias("lap"))
    opens = F.get(F.array(*[F.lit(b) for b in bounds or [None]]), F.greatest(F.col("range") - 1, F.lit(0))) == F.col("doc_id")
    seats = F.when(F.col("doc_id") == F.lit(found.first), F.array(own, guest(F.lit(len(bounds)), 1))).when(opens, F.array(own, guest(F.col("range") - 1, 0))).otherwise(F.array(own))
    seated = docs.withColumn("range", range_of("doc_id", bounds)).select("doc_id", "text", F.explode(seats).alias("seat")).select("doc_id", "text", "seat.*")
    here = seated.repartition("range").withColumn("tree", tree(F.col("text"))).withColumn("tree_print", fingerprint(F.col("tree"))).drop("tree")
    row = Window.partitionBy("range").orderBy("lap", "doc_id")
    once = here.withColumn("copy", (F.lag("doc_id").over(row) == F.col("doc_id")) & (F.lag("lap").over(row) == F.col("lap"))).where("copy IS NOT TRUE")
    beside = once.withColumn("next_text", F.lead("text").over(row)).withColumn("next_print", F.lead("tree_print").over(row))
    return beside.where("NOT guest").select("doc_id", "text", "tree_print", "next_text", "next_print")
