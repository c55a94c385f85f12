"""Exact neighbour search and distance joins over any number of columns, numbers and text alike.

The distance takes the columns present on both sides: differences of numbers,
and 1 where two texts differ. That is a metric on any fixed set of columns, so
the triangle inequality holds: rows are put into balls around pivot rows, and a
query skips a ball whose pivot is farther away than the ball's radius plus the
distance that the query still has to search.

Balls that lie close together make up a cell, which one task holds. A query is
sent once to each cell with a ball it has to search, so what is shuffled depends
on the number of cells, not of balls. The cell nearest to a query comes first
and tells how far to look in the others.

A row with gaps lies in a ball of rows with the same gaps, whose pivot is read
without those columns. So the bound also holds there. Rows with rare gap
patterns share balls that every query visits.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablefit.functions import number_or_null
from tablefit.session import checkpoint_dir

ROUND_PLACES = 9
# Rows of a cell, and queries sent to it together: an eighth of the table within these limits. Larger balls are cut into parts.
BLOCK_ROWS = 4096
MAX_BLOCK_ROWS = 65536
# Queries and rows whose distances are held in memory at once.
QUERY_STEP, ROW_STEP = 2048, 1024
# Balls are sized for this many rows until the number of pivots reaches its limit.
BALL_ROWS = 64
MAX_PIVOTS = 512
# Rows whose distances to the pivots one task works out: few bytes, but much work.
TASK_ROWS = 16384
# The most frequent gap patterns get balls of their own.
GAP_PATTERNS = 16
POINT = "struct<numbers: array<double>, texts: array<string>>"


def _point(dims: Sequence[str], texts: Sequence[str]) -> Column:
    return F.struct(F.array(*[number_or_null(d).cast("double") for d in dims]).cast("array<double>").alias("numbers"),
                    F.array(*[F.col(t).cast("string") for t in texts]).cast("array<string>").alias("texts"))


def _values(points: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Numbers (NaN where missing) and text codes (-1 where missing) of points, one row each."""
    rows = points.combine_chunks() if isinstance(points, pa.ChunkedArray) else points
    numbers = pc.list_flatten(pc.struct_field(rows, "numbers")).to_numpy(zero_copy_only=False).astype(float)
    codes = pc.list_flatten(pc.struct_field(rows, "texts")).dictionary_encode().indices.fill_null(-1).to_numpy(zero_copy_only=False)
    return numbers.reshape(len(rows), -1 if len(numbers) else 0), codes.reshape(len(rows), -1 if len(codes) else 0)


def _apart(mine: tuple[np.ndarray, np.ndarray], theirs: tuple[np.ndarray, np.ndarray], metric: str, paired: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Distances of every row of ``mine`` to every row of ``theirs``, or only to the row at the same place, and whether the two share a column."""
    total = np.zeros(len(mine[0]) if paired else (len(mine[0]), len(theirs[0])))
    shared = np.zeros(total.shape, bool)
    for a, b in zip(mine[0].T, theirs[0].T):
        plain = np.isfinite(a).all() and np.isfinite(b).all()
        a = a if paired else a[:, None]
        if plain:
            gap = a - b
            total += np.multiply(gap, gap, out=gap) if metric == "l2" else np.abs(gap, out=gap)
            shared[:] = True
            continue
        both = ~np.isnan(a) & ~np.isnan(b)
        with np.errstate(invalid="ignore"):
            gap = np.abs(a - b)
        np.copyto(gap, 0.0, where=np.isnan(gap))
        total += gap * gap if metric == "l2" else gap
        shared |= both
    for a, b in zip(mine[1].T, theirs[1].T):
        a = a if paired else a[:, None]
        both = (a >= 0) & (b >= 0)
        total += both & (a != b)
        shared |= both
    return (np.sqrt(total) if metric == "l2" else total), shared


def _at_least(mine: tuple[np.ndarray, np.ndarray], theirs: tuple[np.ndarray, np.ndarray], metric: str) -> tuple[np.ndarray, np.ndarray]:
    """A lower bound for the distance of every two rows, infinite where they share no column, and how far each query's bounds may be too low.

    Euclidean bounds are squared and come from one matrix product; rounding
    errors are taken off.
    """
    (a, b), width = (mine[0], theirs[0]), mine[0].shape[1]
    if metric != "l2" or not width or np.isinf(a).any() or np.isinf(b).any():
        apart, shared = _apart(mine, theirs, metric)
        return np.where(shared, apart * apart if metric == "l2" else apart, np.inf), np.zeros(len(a))
    there, here = ~np.isnan(a), ~np.isnan(b)
    gaps = not (there.all() and here.all())
    middle = np.nan_to_num(b).mean(axis=0)
    a, b = np.where(there, a - middle, 0.0), np.where(here, b - middle, 0.0)
    error = 1e-15 * (width + 8)
    squares, others = a * a, b * b
    if gaps:
        least = np.hstack([squares * (1 - error), there, -2 * a]) @ np.hstack([here, others * (1 - error), b]).T
    else:
        least = (-2 * a) @ b.T
        least += squares.sum(axis=1)[:, None] * (1 - error)
        least += others.sum(axis=1) * (1 - error)
    shared = there.astype(np.float32) @ here.T.astype(np.float32) > 0 if gaps else None
    for c, d in zip(mine[1].T, theirs[1].T):
        both = (c >= 0)[:, None] & (d >= 0)
        least += both & (c[:, None] != d)
        if gaps:
            shared |= both
    if gaps:
        least[~shared] = np.inf
    return least, 4 * error * (squares.sum(axis=1) + others.sum(axis=1).max(initial=0) + mine[1].shape[1])


def _ball_bounds(apart: np.ndarray, radius: np.ndarray, kinds: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """The least distance of a query to any row of each ball, from its distances to the centres; ``whole`` tells queries without gaps."""
    # Infinite numbers may leave no difference to read: such balls are visited.
    with np.errstate(invalid="ignore"):
        far = apart - radius
    least = np.nan_to_num(far, nan=0.0, posinf=np.inf, neginf=-np.inf)
    for kind in set(kinds[kinds > 0]):
        mine = kinds == kind
        # A row is nearer to its own pivot than to any other, so half the difference is a bound too.
        with np.errstate(invalid="ignore"):
            other = np.nan_to_num(apart[:, mine] - apart[:, mine].min(axis=1, keepdims=True), nan=0.0, posinf=np.inf) / 2
        least[:, mine] = np.where(whole[:, None], np.maximum(least[:, mine], other), least[:, mine])
    return least


def _whole(numbers: np.ndarray, codes: np.ndarray) -> np.ndarray:
    return ~np.isnan(numbers).any(axis=1) & (codes >= 0).all(axis=1)


def _within(reach: np.ndarray) -> np.ndarray:
    """``reach`` with room for rounding errors."""
    return reach * (1 + 1e-9) + 1e-8


def _chain(apart: np.ndarray) -> list[int]:
    """All places, each followed by the nearest one not yet named."""
    order, left = [0], np.ones(len(apart), bool)
    for _ in range(len(apart) - 1):
        left[order[-1]] = False
        order.append(int(np.where(left, np.nan_to_num(apart[order[-1]], posinf=1e300), np.inf).argmin()))
    return order


class _Nearest:
    """The ``k`` nearest rows found so far for each of ``n`` queries; ties go to the earlier place in ``order``."""

    def __init__(self, n: int, k: int, order: np.ndarray):
        self.k, self.order = k, order
        self.distance, self.row = np.full((n, k), np.inf), np.full((n, k), -1)

    def add(self, query: np.ndarray, row: np.ndarray, distance: np.ndarray) -> None:
        who = np.unique(query)
        query = np.concatenate([query, np.repeat(who, self.k)])
        row = np.concatenate([row, self.row[who].ravel()])
        distance = np.concatenate([distance, self.distance[who].ravel()])
        # Free places come after all rows.
        sort = np.lexsort((np.where(row < 0, len(self.order), self.order[row]), np.round(distance, ROUND_PLACES), query))
        query = query[sort]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        best = rank < self.k
        self.distance[query[best], rank[best]] = distance[sort[best]]
        self.row[query[best], rank[best]] = row[sort[best]]


class _Cells:
    """Training rows in cells of balls around pivots. Only the pivots and one line for each ball reach the Spark driver."""

    def __init__(self, known: DataFrame, metric: str, block: int | None):
        n = known.count()
        self.metric, self.block = metric, block or min(MAX_BLOCK_ROWS, max(BLOCK_ROWS, n // 8))
        gaps = F.concat(F.transform("point.numbers", lambda v: v.isNull()), F.transform("point.texts", lambda v: v.isNull()))
        patterns = [r["gaps"] for r in known.groupBy(gaps.alias("gaps")).count().orderBy(F.desc("count"), "gaps").limit(GAP_PATTERNS).collect()]
        wanted = min(MAX_PIVOTS, -(-n // BALL_ROWS))
        chosen = known.orderBy(F.size(F.filter(gaps, lambda g: g)), F.xxhash64("point"), "train_id").limit(wanted).select("point").distinct().toArrow()["point"].to_pylist()
        for p in chosen:
            p["numbers"] = [0.0 if v is None else v for v in p["numbers"]]
            p["texts"] = ["" if v is None else v for v in p["texts"]]
        pivots = pa.array(chosen, known_type())

        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, batch.num_rows, 256):
                    part = batch.slice(start, 256)
                    numbers, codes = _values(pa.concat_arrays([part["point"].cast(pivots.type), pivots]))
                    rows = part.num_rows
                    apart, _ = _apart((numbers[:rows], codes[:rows]), (numbers[rows:], codes[rows:]), metric)
                    yield pa.RecordBatch.from_arrays([*part.columns, pa.array(apart.argmin(axis=1).astype(np.int32)), pa.array(apart.min(axis=1))],
                                                     [*part.schema.names, "pivot", "radius"])

        kind = F.coalesce(F.array_position(F.array(*[F.array(*[F.lit(g) for g in p]) for p in patterns]), gaps), F.lit(0)).cast("int")
        fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in known.schema)
        placed = _dealt(known).mapInArrow(place, f"{fields}, pivot int, radius double").withColumn("kind", kind).checkpoint()
        found = placed.groupBy("kind", "pivot").agg(F.count(F.lit(1)).alias("n"), F.max("radius").alias("radius")).orderBy("kind", "pivot").collect()
        centres = []
        for c in found:
            hidden = patterns[c["kind"] - 1] if c["kind"] else [True] * len(patterns[0])
            p, width = chosen[c["pivot"]], len(chosen[c["pivot"]]["numbers"])
            centres.append({"numbers": [None if h else v for v, h in zip(p["numbers"], hidden)],
                            "texts": [None if h else v for v, h in zip(p["texts"], hidden[width:])]})
        numbers, codes = _values(pa.array(centres, known_type()))
        kinds = np.array([c["kind"] for c in found])
        order = []
        for kind in np.unique(kinds):
            mine = np.flatnonzero(kinds == kind)
            order += mine[_chain(_apart((numbers[mine], codes[mine]), (numbers[mine], codes[mine]), metric)[0])].tolist()
        self.centres = pa.array([centres[i] for i in order], known_type())
        self.kinds, self.radius = kinds[order], np.array([found[i]["radius"] for i in order], float)
        # Balls in a row share a cell while it has room.
        cell, sizes = [], []
        for i in order:
            if not sizes or sizes[-1] + found[i]["n"] > self.block:
                sizes.append(0)
            sizes[-1] += found[i]["n"]
            cell.append(len(sizes) - 1)
        self.cell, self.sizes = np.array(cell), np.array(sizes)
        self.parts = -(-self.sizes // self.block)
        places = [(found[i]["kind"], found[i]["pivot"], ball, cell[ball], int(self.parts[cell[ball]])) for ball, i in enumerate(order)]
        # One line for each ball: at most (GAP_PATTERNS + 1) * MAX_PIVOTS.
        lines = F.broadcast(known.sparkSession.createDataFrame(places, "kind int, pivot int, ball int, cell int, parts int"))
        self.rows = placed.join(lines, ["kind", "pivot"]).select(
            "train_id", "point", "kept", "ball", "cell", F.pmod(F.xxhash64("train_id"), "parts").cast("int").alias("part"))

    def visits(self, asked: DataFrame, k: int | None, searched: int | None = None) -> DataFrame:
        """Cells, by parts, that a query ``(query_id, point, reach)`` has to visit; with ``k``, one near part of at least ``k`` rows instead.

        With ``searched`` the part that a call with this ``k`` names is left out.
        """
        metric, centres, radius, kinds, cell, parts = self.metric, self.centres, self.radius, self.kinds, self.cell, self.parts
        firsts = np.searchsorted(cell, np.arange(len(parts)))
        # Twice as many, as rows are dealt to parts by hash.
        enough = (self.sizes / parts >= 2 * (k or searched or 0))[cell]
        cells, slices = np.repeat(np.arange(len(parts)), parts), np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        starts = np.cumsum(parts) - parts
        listed = pa.list_(pa.struct([("cell", pa.int32()), ("part", pa.int32())]))

        def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, batch.num_rows, 256):
                    piece = batch.slice(start, 256)
                    numbers, codes = _values(pa.concat_arrays([piece["point"].cast(centres.type), centres]))
                    rows = piece.num_rows
                    apart, shared = _apart((numbers[:rows], codes[:rows]), (numbers[rows:], codes[rows:]), metric)
                    near = starts[cell[np.where(enough & shared, apart, np.inf).argmin(axis=1)]]
                    if k:
                        row, block = np.arange(rows), near
                    else:
                        least = _ball_bounds(apart, radius, kinds, _whole(numbers[:rows], codes[:rows]))
                        reach = piece["reach"].to_numpy(zero_copy_only=False)[:, None]
                        hit = np.logical_or.reduceat(least <= _within(reach), firsts, axis=1)[:, cells]
                        if searched:
                            hit[np.arange(rows), near] = False
                        row, block = np.nonzero(hit)
                    ends = pa.array(np.searchsorted(row, np.arange(rows + 1)).astype(np.int32))
                    found = pa.StructArray.from_arrays([pa.array(cells[block].astype(np.int32)), pa.array(slices[block].astype(np.int32))], ["cell", "part"])
                    yield pa.RecordBatch.from_arrays([*piece.columns, pa.ListArray.from_arrays(ends, found).cast(listed)], [*piece.schema.names, "visited"])

        visited = _dealt(asked).mapInArrow(choose, f"query_id {asked.schema['query_id'].dataType.simpleString()}, point {POINT}, reach double, visited array<struct<cell: int, part: int>>")
        return visited.checkpoint().select("query_id", "point", "reach", F.inline("visited"))

    def compare(self, visits: DataFrame, k: int | None) -> DataFrame:
        """The ``k`` nearest rows in each visited part of a cell, or all within reach: ``(query_id, train_id, distance, exact, kept)``.

        With ``k``, ``distance`` is rounded to nine places and ``exact`` is not.
        """
        metric, centres, radius, kinds, names = self.metric, self.centres, self.radius, self.kinds, ["query_id", "train_id", "distance", "exact", "kept"]
        # Many queries may visit one cell: they are dealt to several tasks.
        crowds = F.broadcast(visits.groupBy("cell", "part").agg(F.ceil(F.count(F.lit(1)) / self.block).cast("int").alias("crowds")))
        block = [F.col(c).alias(c) for c in ("cell", "part")]
        asked = visits.join(crowds, ["cell", "part"]).select(
            "query_id", "point", "reach", *block, F.pmod(F.xxhash64("query_id"), "crowds").cast("int").alias("crowd"))
        known = self.rows.join(crowds, ["cell", "part"]).select(
            "train_id", "point", "kept", "ball", *block, F.explode(F.sequence(F.lit(0), F.col("crowds") - 1)).alias("crowd"))

        def near(queries: pa.Table, rows: pa.Table) -> pa.Table:
            rows = rows.sort_by([("ball", "ascending"), ("train_id", "ascending")])
            balls, first = np.unique(rows["ball"].to_numpy(), return_index=True)
            middle = centres.take(pa.array(balls))
            points = pa.chunked_array([*queries["point"].cast(middle.type).chunks, *rows["point"].cast(middle.type).chunks, middle], middle.type)
            numbers, codes = _values(points)
            n, end = queries.num_rows, queries.num_rows + rows.num_rows
            theirs, around = (numbers[n:end], codes[n:end]), (numbers[end:], codes[end:])
            pieces = [(b, at, min(at + ROW_STEP, stop)) for b, (start, stop) in enumerate(zip(first, [*first[1:], rows.num_rows])) for at in range(start, stop, ROW_STEP)]
            order = np.empty(rows.num_rows, int)
            order[pc.sort_indices(rows["train_id"]).to_numpy()] = np.arange(rows.num_rows)
            query, found, exact = [np.zeros(0, int)], [np.zeros(0, int)], [np.zeros(0)]
            for start in range(0, n if rows.num_rows else 0, QUERY_STEP):
                mine = numbers[start:min(n, start + QUERY_STEP)], codes[start:min(n, start + QUERY_STEP)]
                reach = queries["reach"].slice(start, len(mine[0])).to_numpy().copy()
                apart, _ = _apart(mine, around, metric)
                least, closest = _ball_bounds(apart, radius[balls], kinds[balls], _whole(*mine)), apart.argmin(axis=1)
                best = _Nearest(len(mine[0]), k, order) if k else None
                # The closest ball first: it tells how far to look in the others.
                for others in (False, True):
                    for ball, low, high in pieces:
                        who = np.flatnonzero((least[:, ball] <= _within(reach)) & ((closest != ball) == others))
                        if not len(who):
                            continue
                        asking = mine[0][who], mine[1][who]
                        known_here = theirs[0][low:high], theirs[1][low:high]
                        q, t = _candidates(asking, known_here, reach[who], k, metric)
                        d, shared = _apart((asking[0][q], asking[1][q]), (known_here[0][t], known_here[1][t]), metric, paired=True)
                        d = np.where(shared, d, np.inf)
                        if k:
                            best.add(who[q], t + low, d)
                            reach = np.minimum(reach, np.round(best.distance[:, -1], ROUND_PLACES))
                        else:
                            some = shared & (np.round(d, ROUND_PLACES) <= reach[who[q]])
                            query.append(who[q[some]] + start)
                            found.append(t[some] + low)
                            exact.append(d[some])
                if k:
                    row, rank = np.nonzero(best.row >= 0)
                    query.append(row + start)
                    found.append(best.row[row, rank])
                    exact.append(best.distance[row, rank])
            query, found, exact = pa.array(np.concatenate(query)), pa.array(np.concatenate(found)), np.concatenate(exact)
            distance = np.round(exact, ROUND_PLACES) if k else exact
            return pa.table([queries["query_id"].take(query), rows["train_id"].take(found), pa.array(distance), pa.array(exact), rows["kept"].take(found)], names)

        schema = (f"query_id {visits.schema['query_id'].dataType.simpleString()}, train_id {self.rows.schema['train_id'].dataType.simpleString()}, "
                  f"distance double, exact double, kept {self.rows.schema['kept'].dataType.simpleString()}")
        return asked.groupBy("cell", "part", "crowd").cogroup(known.groupBy("cell", "part", "crowd")).applyInArrow(near, schema)


def _candidates(mine: tuple[np.ndarray, np.ndarray], theirs: tuple[np.ndarray, np.ndarray], reach: np.ndarray, k: int | None, metric: str) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of places that hold all rows within ``reach`` of a query, or the ``k`` nearest ones where it is infinite."""
    least, error = _at_least(mine, theirs, metric)
    limit = _within(reach) ** 2 if metric == "l2" else _within(reach)
    open_ended = np.flatnonzero(np.isinf(limit))
    if k and len(open_ended) and least.shape[1] > k:
        kth = np.partition(least[open_ended], k - 1, axis=1)[:, k - 1]
        limit[open_ended] = kth + error[open_ended] + 1e-8 * (1 + np.sqrt(np.abs(kth)))
        # Too few rows share a column with these: the first others fill up.
        short = open_ended[np.isinf(kth)]
        limit[short] = -np.inf
        filled = np.argsort(least[short], axis=1, kind="stable")[:, :k]
        q, t = np.divmod(np.flatnonzero(least <= limit[:, None]), least.shape[1])
        return np.concatenate([q, np.repeat(short, k)]), np.concatenate([t, filled.ravel()])
    return np.divmod(np.flatnonzero(least <= limit[:, None]), least.shape[1])


def _dealt(rows: DataFrame) -> DataFrame:
    """``rows``, already computed, in tasks of equal work."""
    return rows.repartition(max(1, -(-rows.count() // TASK_ROWS)))


def known_type() -> pa.DataType:
    """Arrow type of a point."""
    return pa.struct([("numbers", pa.list_(pa.float64())), ("texts", pa.list_(pa.string()))])


def _known(train: DataFrame, t_id: str, dims: Sequence[str], texts: Sequence[str], keep: Sequence[str]) -> DataFrame:
    return train.select(F.col(t_id).alias("train_id"), _point(dims, texts).alias("point"), F.struct(*(keep or [F.lit(True).alias("found")])).alias("kept"))


def nearest_rows(queries: DataFrame, train: DataFrame, q_id: str, t_id: str, dims: Sequence[str], k: int, *, texts: Sequence[str] = (),
                 metric: str = "l2", keep: Sequence[str] = (), block: int | None = None, rounded: bool = True) -> DataFrame:
    """The ``k`` nearest training rows of each query, ordered by distance (nine places), then id.

    Returns ``(query_id, rank, train_id, distance, *keep)``, the distance as it
    was compared, or in full unless ``rounded``. Rows that share no
    present column with the query come last, with a NULL distance. An empty
    table on either side gives no rows. Copies are searched once: equal queries
    share an answer, and of equal training rows only the ``k`` smallest ids count.
    """
    checkpoint_dir(queries.sparkSession)
    copies = Window.partitionBy("point").orderBy("train_id")
    known = _known(train, t_id, dims, texts, keep).withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k).drop("copy").checkpoint()
    own = queries.select(F.col(q_id).alias("own_id"), _point(dims, texts).alias("point"))
    asked = own.groupBy("point").agg(F.min("own_id").alias("query_id")).select("query_id", "point", F.lit(float("inf")).alias("reach")).checkpoint()
    if known.isEmpty():
        return known.join(own, "point").select(F.col("own_id").alias("query_id"), F.lit(1).alias("rank"), "train_id", F.lit(0.0).alias("distance"), *[f"kept.{c}" for c in keep])
    cells = _Cells(known, metric, block)
    near = cells.compare(cells.visits(asked, k), k).checkpoint()
    if cells.parts.sum() > 1:
        reached = near.where(F.col("distance") < float("inf")).groupBy("query_id").agg(F.count(F.lit(1)).alias("n"), F.max("distance").alias("kth")).where(F.col("n") >= k)
        farther = asked.drop("reach").join(reached, "query_id", "left").select("query_id", "point", F.coalesce("kth", F.lit(float("inf"))).alias("reach"))
        near = near.unionByName(cells.compare(cells.visits(farther, None, searched=k), k))
    order = Window.partitionBy("query_id").orderBy("distance", "train_id")
    answers = near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    askers = own.join(asked.select("query_id", "point"), "point").select("own_id", "query_id")
    return askers.join(answers, "query_id").select(F.col("own_id").alias("query_id"), "rank", "train_id",
                                                   F.when(F.col("distance") < float("inf"), F.col("distance" if rounded else "exact")).alias("distance"), *[f"kept.{c}" for c in keep])


def rows_within(queries: DataFrame, train: DataFrame, q_id: str, t_id: str, dims: Sequence[str], threshold: float, *, texts: Sequence[str] = (),
                metric: str = "l2", block: int = BLOCK_ROWS // 4) -> DataFrame:
    """Every ``(query_id, train_id, distance)`` whose distance, rounded to nine places, is at most ``threshold``.

    Pairs that share no present column are never returned.
    """
    checkpoint_dir(queries.sparkSession)
    known = _known(train, t_id, dims, texts, []).checkpoint()
    asked = queries.select(F.col(q_id).alias("query_id"), _point(dims, texts).alias("point"), F.lit(float(threshold)).alias("reach"))
    if known.isEmpty():
        return asked.join(known, "point").select("query_id", "train_id", F.lit(0.0).alias("distance"))
    cells = _Cells(known, metric, block)
    return cells.compare(cells.visits(asked, None), None).select("query_id", "train_id", "distance")
