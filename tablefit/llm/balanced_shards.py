"""Cut a corpus into shards of near equal size without parting equal texts.

Texts are ordered by hash and fall into ``GROUPS`` consecutive ranges of it.
A range is atomic: equal texts share it, so they end up in one shard. The
smallest feasible shard capacity is found by binary search over the ordered
group sizes, each guess checked greedily, and the shards are cut there. Only
the sizes of the groups, a fixed number of them, reach the Spark driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARDS = 24
GROUPS = 1 << 16
RUNS = 256
ROW_OVERHEAD = 8


def greedy_cuts(ends: np.ndarray, shards: int, capacity: int) -> list[int] | None:
    """Cuts after which each shard holds at most ``capacity``, as full as can be; None if it takes more shards.

    ``ends`` has the running total after each group.
    """
    cuts = [0]
    while cuts[-1] < len(ends):
        before = int(ends[cuts[-1] - 1]) if cuts[-1] else 0
        cut = int(np.searchsorted(ends, before + capacity, "right"))
        if cut == cuts[-1] or len(cuts) > shards:
            return None
        cuts.append(cut)
    return cuts + [len(ends)] * (shards + 1 - len(cuts))


def smallest_capacity(sizes: np.ndarray, shards: int) -> int:
    ends = np.cumsum(sizes)
    low, high = (int(max(sizes.max(), -(-ends[-1] // shards))), int(ends[-1])) if len(sizes) else (0, 0)
    while low < high:
        middle = (low + high) // 2
        if greedy_cuts(ends, shards, middle) is None:
            low = middle + 1
        else:
            high = middle
    return low


def balanced_cuts(sizes: np.ndarray, shards: int) -> np.ndarray:
    """The first group of each shard, and the number of groups at the end.

    No shard exceeds the smallest feasible capacity. Within that, each shard
    takes its even part of what is left, so one huge group does not leave the
    last shards empty.
    """
    capacity = smallest_capacity(sizes, shards)
    ends = np.cumsum(sizes)
    if not len(sizes):
        return np.zeros(shards + 1, int)
    backwards = greedy_cuts(np.cumsum(sizes[::-1]), shards, capacity)
    earliest = [len(sizes) - cut for cut in reversed(backwards)]
    total = np.r_[0, ends]
    cuts = [0]
    for shard in range(1, shards):
        begin = total[cuts[-1]]
        latest = int(np.searchsorted(ends, begin + capacity, "right"))
        goal = begin + (total[-1] - begin) / (shards - shard + 1)
        after = int(np.searchsorted(total, goal))
        nearest = after - (after > 0 and total[after] - goal > goal - total[after - 1])
        cuts.append(int(np.clip(nearest, max(earliest[shard], cuts[-1]), latest)))
    return np.array([*cuts, len(sizes)])


def sharded(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Give every row of ``docs`` a shard and a slot in it, numbered without gaps from 0.

    A row's size is the UTF-8 length of its text plus 8; a null text has none.
    Returns doc_id, size, text_crc32 (of an empty text where it is null),
    shard and slot. An empty table gives no rows.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.pmod(F.xxhash64(text), F.lit(GROUPS)).cast("int").alias("text_group"), F.pmod(F.xxhash64("doc_id"), F.lit(RUNS)).cast("int").alias("run"))
    totals = rows.groupBy("text_group").agg(F.sum("size").alias("size")).orderBy("text_group").toPandas()
    cuts = balanced_cuts(totals["size"].to_numpy(np.int64), shards)
    firsts = [int(totals["text_group"].iloc[cut]) if cut < len(totals) else GROUPS for cut in cuts[1:shards]]
    shard = sum(((F.col("text_group") >= first).cast("int") for first in firsts), F.lit(0))
    placed = rows.select("doc_id", "size", "text_crc32", "run", shard.alias("shard"))
    counts = placed.groupBy("shard", "run").agg(F.count(F.lit(1)).alias("rows"))
    before = counts.select("shard", "run", F.expr("sum(rows) over (partition by shard order by run) - rows").alias("before"))
    slot = F.expr("row_number() over (partition by shard, run order by doc_id, text_crc32, size) - 1")
    return placed.withColumn("slot", slot).join(F.broadcast(before), ["shard", "run"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("slot") + F.col("before")).alias("slot"))


def corpus_shards(spark, data_dir: str) -> DataFrame:
    """All documents in 24 shards of near equal bytes, equal texts together."""
    placed = sharded(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
