"""Exact near-duplicate search among embeddings, by a cover tree.

Vectors are scaled to length one, where a cosine bound is a distance bound. The
tree is nested: cells around sampled centres, then nodes whose radii halve from
level to level. Two nodes can hold a link only if their centres are at most the
sum of both covering radii and the link distance apart, so whole pairs of nodes
are skipped, and pairs of tight nodes that lie close enough link as a whole.

Cells are cut into blocks of bounded size. A task compares one pair of blocks
and reports link counts and connected groups, never the links themselves, so
its output grows with the vectors in it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitmart.llm.components import connected_components

BLOCK = 4096
"""Vectors in a block: two blocks are compared in one task."""
DIRECT = 1 << 16
"""Node pairs with at most this many pairs of vectors are compared at once."""
SLACK = 1e-9
TOP_RADIUS = 0.5
"""Radius of the first level of nodes in a block; each further level halves it."""


def cover(vectors: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray]:
    """Greedy cover: the centres' rows, and the number of each vector's centre.

    Every vector lies within ``radius`` of its centre, and centres are farther
    than that from each other.
    """
    reach = 1 - radius**2 / 2
    centres = np.zeros(0, dtype=np.int64)
    owner = np.full(len(vectors), -1)
    for start in range(0, len(vectors), 512):
        chunk = vectors[start : start + 512]
        own = owner[start : start + 512]
        if len(centres):
            near = chunk @ vectors[centres].T
            best = near.argmax(axis=1)
            covered = near[np.arange(len(chunk)), best] >= reach
            own[covered] = best[covered]
        open_rows = np.flatnonzero(own < 0)
        close = chunk[open_rows] @ chunk[open_rows].T >= reach
        new = []
        for i, row in enumerate(open_rows):
            if own[row] < 0:
                own[open_rows[close[i] & (own[open_rows] < 0)]] = len(centres) + len(new)
                own[row] = len(centres) + len(new)
                new.append(start + row)
        centres = np.append(centres, np.array(new, dtype=np.int64))
    return centres, owner


class Node:
    """Some rows of a block, around a centre."""

    def __init__(self, vectors: np.ndarray, rows: np.ndarray, centre: np.ndarray, level: float):
        self.vectors, self.rows, self.centre, self.level = vectors, rows, centre, level
        distances = np.sqrt(np.maximum(0.0, 2 - 2 * (vectors[rows] @ centre))) if len(rows) > 1 else np.zeros(1)
        self.radius = float(distances.max())

    @cached_property
    def children(self) -> list[Node]:
        """Nodes of half the level's radius, together the same rows."""
        level = self.level / 2
        centres, owner = cover(self.vectors[self.rows], level)
        order = np.argsort(owner, kind="stable")
        cuts = np.searchsorted(owner[order], np.arange(1, len(centres)))
        return [
            Node(self.vectors, self.rows[rows], self.vectors[self.rows[c]], level)
            for c, rows in zip(centres, np.split(order, cuts))
        ]


class Links:
    """Link counts and connected groups of the vectors of one or two blocks."""

    def __init__(self, weights: np.ndarray):
        self.weights = weights
        self.counts = np.zeros(len(weights), dtype=np.int64)
        self.group = np.arange(len(weights))

    def add(self, left: np.ndarray, right: np.ndarray, linked: np.ndarray, same: bool) -> None:
        """Record a matrix of links between two lists of rows."""
        self.counts[left] += linked @ self.weights[right]
        if not same:
            self.counts[right] += linked.T @ self.weights[left]
        for i in np.flatnonzero(linked.any(axis=1)):
            groups = np.unique(np.append(self.group[right[linked[i]]], self.group[left[i]]))
            if len(groups) > 1:
                self.group[np.isin(self.group, groups)] = groups[0]


def traverse(first: Node, second: Node, links: Links, shift: int, cosine: float) -> None:
    """Descend both trees and record all links between them. Rows of the second
    tree are ``shift`` further in ``links``; with a shift of 0 both are one tree."""
    far = math.sqrt(2 - 2 * cosine)
    stack = [(first, second)]
    while stack:
        a, b = stack.pop()
        same = a is b
        if same and len(a.rows) == 1:
            continue
        apart = 0.0 if same else math.sqrt(max(0.0, 2 - 2 * float(a.centre @ b.centre)))
        if apart > a.radius + b.radius + far + SLACK:
            continue
        all_link = apart + a.radius + b.radius <= far
        if all_link or len(a.rows) * len(b.rows) <= DIRECT:
            for start in range(0, len(a.rows), 1024):
                rows = a.rows[start : start + 1024]
                linked = a.vectors[rows] @ b.vectors[b.rows].T >= cosine
                if same:
                    linked[np.arange(len(rows)), np.arange(start, start + len(rows))] = False
                links.add(rows, b.rows + shift, linked, same)
            continue
        if same:
            stack += _near_children(a.children, a.children, far, True)
        elif a.radius >= b.radius:
            stack += _near_children(a.children, [b], far, False)
        else:
            stack += _near_children([a], b.children, far, False)


def _near_children(left: list[Node], right: list[Node], far: float, same: bool) -> list[tuple[Node, Node]]:
    """Pairs of nodes within reach of each other, tested in one product."""
    centres = np.array([n.centre for n in left]), np.array([n.centre for n in right])
    radii = np.array([n.radius for n in left]), np.array([n.radius for n in right])
    apart = np.sqrt(np.maximum(0.0, 2 - 2 * (centres[0] @ centres[1].T)))
    near = apart <= radii[0][:, None] + radii[1][None, :] + far + SLACK
    return [(left[i], right[j]) for i, j in zip(*np.nonzero(np.triu(near) if same else near))]


def top_nodes(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First level of a block's tree: (order of the rows, first row and radius
    of each node). In that order, every node starts with its centre."""
    centres, owner = cover(vectors, TOP_RADIUS)
    is_centre = np.zeros(len(vectors), dtype=bool)
    is_centre[centres] = True
    order = np.lexsort((~is_centre, owner))
    starts = np.searchsorted(owner[order], np.arange(len(centres)))
    apart = np.sqrt(np.maximum(0.0, 2 - 2 * np.einsum("ij,ij->i", vectors, vectors[centres[owner]])))
    apart[centres] = 0.0
    return order, starts, np.maximum.reduceat(apart[order], starts)


BLOCK_COLUMNS = ["block", "ids", "copies", "vectors", "starts", "radii"]


class Block:
    """Vectors of one block in the order of their nodes."""

    def __init__(self, row: dict):
        self.name = row["block"]
        self.ids = np.frombuffer(row["ids"], dtype=np.int64)
        self.copies = np.frombuffer(row["copies"], dtype=np.int64)
        self.vectors = np.frombuffer(row["vectors"], dtype=np.float64).reshape(len(self.ids), -1)
        self.starts = np.frombuffer(row["starts"], dtype=np.int64)
        self.radii = np.frombuffer(row["radii"], dtype=np.float64)
        self.ends = np.append(self.starts[1:], len(self.ids))
        self.centres = self.vectors[self.starts].astype(np.float32)
        self.nodes: dict[int, Node] = {}

    def node(self, i: int) -> Node:
        if i not in self.nodes:
            rows = np.arange(self.starts[i], self.ends[i])
            self.nodes[i] = Node(self.vectors, rows, self.vectors[rows[0]], TOP_RADIUS)
        return self.nodes[i]


def compare(a: Block, b: Block, cosine: float) -> pa.RecordBatch:
    """Links inside one block, or between two: ``id``, ``n_links``, ``lowest``.

    Nodes of the first level are tested in single precision, with a margin that
    covers its rounding; whatever is left is computed in double precision.
    """
    blocks = [a] if a is b else [a, b]
    ids = np.concatenate([x.ids for x in blocks])
    links = Links(np.concatenate([x.copies for x in blocks]))
    shift = 0 if a is b else len(a.ids)
    reach = (b.radii + (math.sqrt(2 - 2 * cosine) + 1e-3)).astype(np.float32)
    for start in range(0, len(a.starts), 512):
        part = slice(start, start + 512)
        near = a.centres[part] @ b.centres.T
        widest = a.radii[part].max() + reach
        for i, j in np.argwhere(near >= 1 - widest * widest / 2).tolist():
            i += start
            if a is not b or i < j or (i == j and a.ends[i] - a.starts[i] > 1):
                traverse(a.node(i), b.node(j), links, shift, cosine)
    lowest = np.full(len(ids), np.iinfo(np.int64).max)
    np.minimum.at(lowest, links.group, ids)
    found = np.flatnonzero(links.counts)
    return pa.RecordBatch.from_pydict(
        {"id": ids[found], "n_links": links.counts[found], "lowest": lowest[links.group[found]]}
    )


def unit_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``dim`` and ``unit`` (packed doubles; NULL if the vector is
    NULL, zero or holds NULL or non-finite components)."""

    def scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units, dims = [], []
            for value in batch.column(1):
                v = np.array(value.as_py() or [], dtype=np.float64)
                top = np.abs(v).max() if len(v) else 0.0
                good = np.isfinite(top) and top > 0
                v = v / top if good else v
                units.append((v / np.linalg.norm(v)).tobytes() if good else None)
                dims.append(len(v))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(dims, pa.int32()), pa.array(units, pa.binary())], names=["vec_id", "dim", "unit"]
            )

    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    return rows.mapInArrow(scale, "vec_id long, dim int, unit binary")


def in_cells(distinct: DataFrame, block: int) -> DataFrame:
    """Add the nearest of some sampled centres (``cell``) and the distance to it.

    There is one centre for about ``block`` vectors, up to 1,024 centres.
    """
    n = distinct.count()
    chosen = distinct.orderBy(F.xxhash64("id"), "id").limit(min(1024, -(-n // block)))
    centres = [(r["dim"], np.frombuffer(r["unit"], dtype=np.float64)) for r in chosen.select("dim", "unit").collect()]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims, units = batch.column("dim").to_numpy(), batch.column("unit").to_pylist()
            cell, apart = np.full(len(dims), -1), np.full(len(dims), 2.0)
            for dim in np.unique(dims):
                rows = np.flatnonzero(dims == dim)
                own = [i for i, (d, _) in enumerate(centres) if d == dim]
                if own:
                    near = np.frombuffer(b"".join(units[r] for r in rows)).reshape(-1, dim) @ np.array([centres[i][1] for i in own]).T
                    cell[rows] = np.array(own)[near.argmax(axis=1)]
                    apart[rows] = np.sqrt(np.maximum(0.0, 2 - 2 * near.max(axis=1)))
            yield batch.append_column("cell", pa.array(cell, pa.int64())).append_column("apart", pa.array(apart))

    return distinct.mapInArrow(place, "id long, copies long, dim int, unit binary, cell long, apart double")


def compare_blocks(stored: DataFrame, pairs: DataFrame, cosine: float) -> DataFrame:
    """Links of all ``pairs`` (``block_a``, ``block_b``) of stored blocks, as :func:`compare` gives them.

    Each task reads the blocks that it compares from storage. A shuffle would put
    a copy of a block on disk for every pair it is in.
    """
    near = pairs.groupBy("block_a").agg(F.collect_list("block_b").alias("near"))
    first = stored.join(near, F.col("block") == F.col("block_a")).select(F.struct(*BLOCK_COLUMNS).alias("a"), "near")
    second = stored.select(F.struct(*BLOCK_COLUMNS).alias("b"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a = None
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                if a is None or a.name != row["a"]["block"]:
                    a = Block(row["a"])
                yield compare(a, a if row["b"]["block"] == a.name else Block(row["b"]), cosine)

    return (
        first.join(second.hint("shuffle_replicate_nl"), F.array_contains("near", F.col("b.block")))
        .select("a", "b")
        .mapInArrow(run, "id long, n_links long, lowest long")
    )


def link_vectors(spark: SparkSession, vectors: DataFrame, folder: str, cosine: float = 0.95, block: int = BLOCK) -> DataFrame:
    """Link all vectors whose cosine similarity is at least ``cosine``.

    Returns for each row ``vec_id``, ``n_links`` (other vectors linked to it),
    ``component_id`` (smallest ``vec_id`` reachable by links, itself included)
    and ``kept`` (whether that is its own id). Vectors that are NULL, zero or
    hold NULL or non-finite components link with nothing, as do vectors of
    different lengths and rows without ``vec_id``. Equal vectors are compared
    once. ``folder`` is an unused path on shared storage.
    """
    unit_vectors(vectors).write.parquet(f"{folder}/units")
    units = spark.read.parquet(f"{folder}/units")
    usable = units.where("unit is not null and vec_id is not null")
    distinct = usable.groupBy("dim", "unit").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    in_cells(distinct.select("id", "copies", "dim", "unit"), block).write.parquet(f"{folder}/cells")
    placed = spark.read.parquet(f"{folder}/cells")
    cells = placed.groupBy("dim", "cell").agg(F.count("*").alias("n"), F.max("apart").alias("radius"))

    slices = F.ceil(F.col("n") / block).cast("int")
    blocks = placed.join(cells.select("dim", "cell", "n"), ["dim", "cell"]).withColumn(
        "slice", F.pmod(F.xxhash64("id"), slices)
    )
    blocks = blocks.withColumn("block", F.concat_ws("/", "dim", "cell", "slice"))
    gathered = blocks.groupBy("dim", "cell", "block").agg(F.sort_array(F.collect_list(F.struct("id", "copies", "unit"))).alias("rows"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                rows = row.pop("rows")
                vectors = np.frombuffer(b"".join(r["unit"] for r in rows)).reshape(len(rows), -1)
                order, starts, radii = top_nodes(vectors)
                row["ids"] = np.array([r["id"] for r in rows], dtype=np.int64)[order].tobytes()
                row["copies"] = np.array([r["copies"] for r in rows], dtype=np.int64)[order].tobytes()
                row["vectors"], row["starts"], row["radii"] = vectors[order].tobytes(), starts.tobytes(), radii.tobytes()
                yield pa.RecordBatch.from_pylist([row], pa.schema(
                    [("dim", pa.int32()), ("cell", pa.int64()), ("block", pa.string())]
                    + [(name, pa.binary()) for name in ("ids", "copies", "vectors", "starts", "radii")]
                ))

    packed = "dim int, cell long, block string, ids binary, copies binary, vectors binary, starts binary, radii binary"
    gathered.mapInArrow(pack, packed).write.parquet(f"{folder}/blocks")
    stored = spark.read.parquet(f"{folder}/blocks")

    centre = placed.where("apart < 1e-7").groupBy("dim", "cell").agg(F.min("unit").alias("centre"))
    keys = stored.select("dim", "cell", "block").join(cells, ["dim", "cell"]).join(centre, ["dim", "cell"], "left")
    sides = [keys.select("dim", *[F.col(c).alias(f"{c}_{s}") for c in ("block", "radius", "centre")]) for s in "ab"]
    pairs = sides[0].join(sides[1], "dim").where("block_a <= block_b")
    reach = math.sqrt(2 - 2 * cosine) + SLACK

    @F.arrow_udf("double")
    def distance(first: pa.Array, second: pa.Array) -> pa.Array:
        return pa.array(
            [
                0.0 if a is None or b is None else math.sqrt(max(0.0, 2 - 2 * float(np.frombuffer(a) @ np.frombuffer(b))))
                for a, b in zip(first.to_pylist(), second.to_pylist())
            ],
            pa.float64(),
        )

    pairs = pairs.where(distance("centre_a", "centre_b") <= F.col("radius_a") + F.col("radius_b") + reach)
    found = compare_blocks(stored, pairs, cosine)
    found.write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    components = connected_components(spark, links.select("id", "lowest"), f"{folder}/components")
    counts = links.groupBy("id").agg(F.sum("n_links").alias("linked"))
    sets = distinct.join(counts, "id", "left").join(components, "id", "left")
    sets = sets.select("dim", "unit", "copies", "linked", F.coalesce("component", "id").alias("component"))
    known = F.when(F.col("vec_id").isNotNull(), F.col("component"))
    return (
        units.join(sets, ["dim", "unit"], "left")
        .select(
            "vec_id",
            F.when(known.isNotNull(), F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).otherwise(0).alias("n_links"),
            F.coalesce(known, "vec_id").alias("component_id"),
        )
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )
