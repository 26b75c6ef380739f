"""Exact top-k cosine neighbours without comparing all pairs.

Contracts with identical vectors are collapsed first: they share their
neighbours, and within such a group only the smallest codes can ever be
chosen (ties are broken by code).  The distinct vectors are normalised to
unit length, where ranking by cosine equals ranking by Euclidean distance.

The space is split into cells of about ``cell_bound`` vectors each, with cuts
from a sample of the vectors, so dense regions have small cells.  A vector is
compared with those of its own cell first.  The (k+1)-th best of them bounds how
far away a neighbour can be, so the vector then goes only to the cells within
that distance, which are few however many vectors there are.  Every vector takes
part; the sample only decides where the cells end.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewstat.session import cut_lineage, reuse

# A cell holds about this many different vectors.
CELL_BOUND = 1024
# Cuts are chosen from about this many vectors at most, 16 or more for each cell.
SAMPLE = 1 << 17
# Vectors that are compared with a cell at once.
BLOCK = 256


def _sum(cols):
    total = cols[0]
    for c in cols[1:]:
        total = total + c
    return total


def _cuts(points: np.ndarray, most: int, least: int) -> list[tuple[int, float, int, int]]:
    """(axis, cut, left, right) of each node of a tree over ``points``; leaves have axis -1 and their number as left."""
    nodes: list = [None]
    open_nodes, leaves = [(0, points)], 0
    while open_nodes:
        at, part = open_nodes.pop()
        best = None
        if len(part) > most:
            for axis in np.argsort(part.min(axis=0) - part.max(axis=0), kind="stable"):
                values = np.sort(part[:, axis])
                cut = values[len(values) // 2 - 1]
                below = int(np.searchsorted(values, cut, side="right"))
                if len(values) - below < least:  # many equal values: cut below them
                    below = int(np.searchsorted(values, cut, side="left"))
                if least <= below <= len(values) - least:
                    best = int(axis), float(values[below - 1])
                    break
        if best is None:
            nodes[at] = (-1, 0.0, leaves, leaves)
            leaves += 1
            continue
        nodes[at] = (*best, len(nodes), len(nodes) + 1)
        left = part[:, best[0]] <= best[1]
        open_nodes += [(len(nodes), part[left]), (len(nodes) + 1, part[~left])]
        nodes += [None, None]
    return nodes


def _vectors(table: pa.Table | pa.RecordBatch, vs: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    return np.stack([np.asarray(table.column(v)) for v in vs], axis=1), np.asarray(table.column("norm"))


def _similar(a: np.ndarray, an: np.ndarray, b: np.ndarray, bn: np.ndarray) -> np.ndarray:
    return _sum([np.multiply.outer(a[:, i], b[:, i]) for i in range(a.shape[1])]) / np.multiply.outer(an, bn)


def top_k_cosine(
    vectors: DataFrame, key: str, cols: Sequence[str], k: int = 5, cell_bound: int = CELL_BOUND
) -> DataFrame:
    """(key, rank, neighbour, similarity): the k most similar other keys of each key.

    Similarity is the cosine of the two vectors, dot(a, b) / (|a| |b|); ties go
    to the smaller neighbour key (binary, i.e. code-point, order).  Vectors
    must be non-zero.
    """
    keep = k + 1  # a key may have to skip itself
    vs = [f"v{i}" for i in range(len(cols))]
    base = reuse(
        vectors.select(F.col(key).alias("key"), *[F.col(c).cast("double").alias(v) for c, v in zip(cols, vs)])
    )
    # collapse identical vectors; keep only the smallest keys of each (a
    # partial group limit, so a vector shared by millions of keys stays cheap)
    smallest = Window.partitionBy(*vs).orderBy("key")
    reps = base.withColumn("__p", F.row_number().over(smallest)).where(F.col("__p") <= keep)
    groups = reps.groupBy(*vs).agg(F.array_sort(F.collect_list("key")).alias("reps"))
    norm = F.sqrt(_sum([F.col(v) * F.col(v) for v in vs]))
    # the smallest key of a group names it: unique and the same in every pass
    groups = reuse(groups.withColumn("norm", norm).withColumn("gid", F.element_at("reps", 1)))

    n = groups.count()
    every = max(1, -(-n // min(SAMPLE, 1 + 16 * n // cell_bound)))
    chosen = groups.where(F.pmod(F.xxhash64("gid"), F.lit(every)) == 0) if n > cell_bound else groups.limit(0)
    points, norms = _vectors(chosen.select(*vs, "norm").toArrow(), vs)
    nodes = _cuts(points / norms[:, None], max(16, cell_bound // every), keep)
    axis, cut, left, right = (np.array(x) for x in zip(*nodes))

    kind = vectors.schema[key].dataType.simpleString()
    numbers = ", ".join(f"{v} double" for v in [*vs, "norm"])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, size = _vectors(batch, vs)
            units, at = values / size[:, None], np.zeros(len(size), dtype=np.int64)
            while (inner := np.flatnonzero(axis[at] >= 0)).size:
                node = at[inner]
                at[inner] = np.where(units[inner, axis[node]] <= cut[node], left[node], right[node])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(left[at].astype(np.int32))], [*batch.schema.names, "cell"])

    placed = reuse(groups.select("gid", *vs, "norm", "reps").mapInArrow(place, f"gid {kind}, {numbers}, reps array<{kind}>, cell int"))
    # the corners of each cell's vectors: one row for each cell
    corners = placed.groupBy("cell").agg(*[f(F.col(v) / F.col("norm")) for f in (F.min, F.max) for v in vs]).collect()
    cells = np.array([r[0] for r in corners], dtype=np.int32)
    low, high = np.array([r[1:] for r in corners], dtype=float).reshape(len(cells), 2, len(vs)).transpose(1, 0, 2)

    def visit(table: pa.Table) -> pa.Table:
        """The cells where each vector of a cell can have neighbours."""
        values, size = _vectors(table, vs)
        bound = np.full(len(size), -2.0)
        if len(size) >= keep:
            for a in range(0, len(size), BLOCK):
                found = _similar(values[a : a + BLOCK], size[a : a + BLOCK], values, size)
                bound[a : a + BLOCK] = np.partition(found, len(size) - keep, axis=1)[:, len(size) - keep]
        units, order = values / size[:, None], np.argsort(bound, kind="stable")
        rows, to = [], []
        for a in range(0, len(size), BLOCK):
            part = order[a : a + BLOCK]
            # on the unit sphere a distance of d is a cosine of 1 - d^2 / 2; the margin covers rounding
            gap = np.maximum(0, np.maximum(low - units[part].max(axis=0), units[part].min(axis=0) - high))
            near = np.flatnonzero(1 - (gap**2).sum(axis=1) / 2 >= bound[part].min() - 1e-9)
            gap = np.maximum(0, np.maximum(low[near] - units[part, None], units[part, None] - high[near]))
            i, j = np.nonzero(1 - (gap**2).sum(axis=2) / 2 >= bound[part, None] - 1e-9)
            rows.append(part[i])
            to.append(cells[near[j]])
        rows = np.concatenate(rows)
        moved = table.select(["gid", *vs, "norm"]).take(pa.array(rows))
        return moved.append_column("bound", pa.array(bound[rows])).append_column("cell", pa.array(np.concatenate(to)))

    def search(asked: pa.Table, cell: pa.Table) -> pa.Table:
        """The best of a cell for each vector that comes to it."""
        cell = cell.take(pc.sort_indices(cell.column("gid")))
        (a, an), (b, bn), bound = _vectors(asked, vs), _vectors(cell, vs), np.asarray(asked.column("bound"))
        rows, found, sims = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]
        for at in range(0, len(an), BLOCK):
            sim = _similar(a[at : at + BLOCK], an[at : at + BLOCK], b, bn)
            least = bound[at : at + BLOCK]
            if len(bn) > keep:
                least = np.maximum(least, np.partition(sim, len(bn) - keep, axis=1)[:, len(bn) - keep])
            i, j = np.nonzero(sim >= least[:, None])
            order = np.lexsort((j, -sim[i, j], i))  # equal ones by their smallest key
            i, j = i[order], j[order]
            first = np.arange(len(i)) - np.searchsorted(i, i) < keep
            rows.append(at + i[first])
            found.append(j[first])
            sims.append(sim[i[first], j[first]])
        rows, found = pa.array(np.concatenate(rows)), pa.array(np.concatenate(found))
        return pa.table({"gid": asked.column("gid").take(rows), "sim": np.concatenate(sims), "reps": cell.column("reps").take(found)})

    visits = placed.drop("reps").groupBy("cell").applyInArrow(visit, f"gid {kind}, {numbers}, bound double, cell int")
    best = visits.groupBy("cell").cogroup(placed.groupBy("cell")).applyInArrow(search, f"gid {kind}, sim double, reps array<{kind}>")
    win = Window.partitionBy("gid").orderBy(F.col("sim").desc(), F.col("neighbour"))
    tops = best.select("gid", "sim", F.explode("reps").alias("neighbour")).withColumn("pos", F.row_number().over(win)).where(F.col("pos") <= keep)

    members = base.join(groups.select(*vs, "gid"), vs).select("key", "gid")
    joined = members.join(tops, "gid").where(F.col("neighbour") != F.col("key"))
    win = Window.partitionBy("key").orderBy(F.col("sim").desc(), F.col("neighbour"))
    result = (
        joined.withColumn("rank", F.row_number().over(win))
        .where(F.col("rank") <= k)
        .select(F.col("key").alias(key), F.col("rank").cast("int"), "neighbour", F.col("sim").alias("similarity"))
    )
    # materialise once, then release the intermediate tables kept in memory
    result = cut_lineage(result)
    for df in (base, groups, placed):
        df.unpersist()
    return result
