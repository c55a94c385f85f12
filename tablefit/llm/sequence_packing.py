"""Pack documents into training sequences of several permitted lengths.

Best fit over bins of variable capacity: the longest pieces go first, each into
the open bin that it fills best. Where none has room, a new bin is opened in
the permitted size whose cost is least for the part that can still be filled.
At the end each bin shrinks to the smallest permitted length for its contents.

Rows are dealt to groups by hash, and each group is packed on its own. A group
holds thousands of pieces, so the packing loses next to nothing by it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CAPACITIES = (2048, 4096, 8192, 16384)
BIN_COST = 256
GROUP_PIECES = 20_000


def best_fit(lengths: np.ndarray, capacities: Sequence[int] = CAPACITIES, bin_cost: int = BIN_COST) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bin of each piece, its offset there, and the capacity of each bin.

    A bin costs its capacity plus ``bin_cost``. No piece may exceed the largest
    capacity.
    """
    sizes = sorted(capacities)
    order = np.argsort(-lengths, kind="stable")
    ascending = lengths[order[::-1]]
    fits_up_to = np.r_[0, np.cumsum(ascending)]
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    filled: list[int] = []
    room_of: list[int] = []
    with_room: dict[int, list[int]] = defaultdict(list)
    rooms = 0
    for place, piece in enumerate(order):
        length = int(lengths[piece])
        left = rooms >> length
        if left:
            room = length + (left & -left).bit_length() - 1
            chosen = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            smaller = len(lengths) - place - 1

            def cost(size: int) -> float:
                rest = size - length
                fill = fits_up_to[min(smaller, np.searchsorted(ascending, rest, "right"))]
                return (size + bin_cost) / (length + min(rest, int(fill)) or 1)

            room = min((size for size in sizes if size >= length), key=cost)
            chosen = len(filled)
            filled.append(0)
            room_of.append(room)
        bins[piece], offsets[piece] = chosen, filled[chosen]
        filled[chosen] += length
        if room > length:
            with_room[room - length].append(chosen)
            rooms |= 1 << (room - length)
    shrunk = np.array(sizes)[np.searchsorted(sizes, filled)] if filled else np.zeros(0, np.int64)
    return bins, offsets, shrunk


def packed_sequences(docs: DataFrame, length: Column | None = None, capacities: Sequence[int] = CAPACITIES, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Place every document in sequences; one row per piece.

    ``length`` counts the tokens of a document. By default these are the UTF-8
    bytes of its text and an end mark, as a byte-level model reads it. A
    document over the largest capacity is cut into full pieces and a rest.
    Returns doc_id, piece (from 0), start and length (in the document),
    sequence (id), offset (in the sequence) and capacity (of the sequence). A
    null text is empty and takes its end mark. An empty table gives no rows.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    most = max(capacities)
    measured = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("doc_id", text).alias("spread"), (F.octet_length(text) + 1 if length is None else length).cast("long").alias("total"))
    pieces = measured.select("doc_id", "spread", "total", F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.ceil(F.col("total") / most), F.lit(1)) - 1)).alias("piece"))
    pieces = pieces.select("doc_id", "spread", "piece", (F.col("piece") * most).alias("start"), F.least(F.lit(most), F.col("total") - F.col("piece") * most).cast("long").alias("length"))
    expected = measured.agg(F.sum(F.greatest(F.ceil(F.col("total") / most), F.lit(1)))).first()[0] or 0
    groups = max(1, -(-expected // group_pieces))

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")])
        bins, offsets, sizes = best_fit(table["length"].to_numpy(), capacities)
        group = table["packing_group"][0].as_py()
        return pa.table({
            "doc_id": table["doc_id"], "piece": table["piece"], "start": table["start"], "length": table["length"],
            "sequence": pa.array(bins * groups + group, pa.int64()), "offset": pa.array(offsets, pa.int64()), "capacity": pa.array(sizes[bins], pa.int64())})

    dealt = pieces.withColumn("packing_group", F.pmod(F.xxhash64("spread", "piece"), F.lit(groups))).drop("spread")
    return dealt.groupBy("packing_group").applyInArrow(pack, "doc_id long, piece long, start long, length long, sequence long, offset long, capacity long")


def corpus_sequences(spark, data_dir: str) -> DataFrame:
    """Every document packed into sequences of 2, 4, 8 or 16 thousand bytes."""
    return packed_sequences(spark.read.parquet(f"{data_dir}/documents.parquet"))
