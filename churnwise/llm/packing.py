"""Packing documents into padded batches with the least padding.

A batch pads its documents to one length. The histogram of all lengths decides, by
dynamic programming, which bucket lengths waste the fewest padded words; inside each
bucket, batches of a fixed budget are filled in order.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.llm.columnar import stored
from churnwise.llm.mixing import word_count

#: Rows numbered together in one task.
SLOT = 100_000


def best_lengths(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """The bucket lengths (ascending, the last one the longest) with the least total padding.

    ``lengths`` ascend. The best split point moves right with the end of the bucket, so
    each layer is solved by halving: n log n steps instead of n squared.
    """
    n = len(lengths)
    before = np.concatenate([[0], np.cumsum(counts)]).astype(np.float64)
    # Padding differs from padded size only by the corpus size, so padded size is minimised.
    cost = np.concatenate([[0.0], np.full(n, np.inf)])
    choices = []
    for _ in range(min(buckets, n)):
        new, choice = np.full(n + 1, np.inf), np.zeros(n + 1, np.int64)
        new[0] = 0.0
        todo = [(1, n, 0, n - 1)]
        while todo:
            lo, hi, first, last = todo.pop()
            if lo > hi:
                continue
            mid = (lo + hi) // 2
            at = np.arange(first, min(last, mid - 1) + 1)
            total = cost[at] + lengths[mid - 1] * (before[mid] - before[at])
            k = int(np.argmin(total))
            new[mid], choice[mid] = total[k], at[k]
            todo += [(lo, mid - 1, first, int(at[k])), (mid + 1, hi, int(at[k]), last)]
        cost = new
        choices.append(choice)
    ends, at = [], n
    for choice in reversed(choices):
        if at:
            ends.append(int(lengths[at - 1]))
            at = int(choice[at])
    return ends[::-1]


def pack_batches(docs: DataFrame, buckets: int = 16, budget: int = 65_536) -> DataFrame:
    """Deal every row to a padded batch of at most ``budget`` words.

    Returns ``doc_id``, ``n_words``, ``bucket`` (from 0, short to long), ``padded_to`` (the
    batch's length), ``batch`` (numbered inside the bucket) and ``place`` (inside the
    batch). Every batch of a bucket but its last is full. A text longer than the budget is
    a batch of its own, whole. Repeated rows are packed as often as they occur; texts
    without words share the shortest bucket. Only the histogram reaches the driver, one row for
    each distinct length: ``k`` of them take at least ``k * k / 2`` words, so they are few in any corpus.
    """
    sized = stored(docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), word_count().alias("n_words")), "pack-lengths")
    counted = sized.groupBy("n_words").agg(F.count("*").alias("n")).orderBy("n_words").toArrow()
    counts = counted.column("n").to_numpy()
    lengths = best_lengths(counted.column("n_words").to_numpy(), counts, buckets)
    rows = int(counts.sum())
    bucket = F.lit(0)
    for i, length in enumerate(lengths[:-1]):
        bucket = F.when(F.col("n_words") > length, i + 1).otherwise(bucket)
    fits = F.element_at(F.array(*[F.lit(n).cast("long") for n in lengths or [0]]), F.col("bucket") + 1)
    slots = max(1, -(-rows // SLOT))
    dealt = sized.withColumn("bucket", bucket).withColumn("padded_to", fits).withColumn("slot", F.pmod(F.xxhash64("doc_id"), F.lit(slots)))
    # A row's number in its bucket: the rows of earlier slots, then its place in its own slot.
    earlier = Window.partitionBy("bucket").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("bucket", "slot").agg(F.count("*").alias("n")).select("bucket", "slot", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    within = dealt.withColumn("nth", F.row_number().over(Window.partitionBy("bucket", "slot").orderBy("doc_id")) - 1)
    numbered = within.join(starts, ["bucket", "slot"]).withColumn("nth", F.col("nth") + F.col("start"))
    holds = F.greatest(F.lit(1), F.floor(F.lit(budget) / F.greatest("padded_to", F.lit(1))))
    return numbered.select("doc_id", "n_words", "bucket", "padded_to", F.floor(F.col("nth") / holds).alias("batch"), F.pmod("nth", holds).alias("place"))
