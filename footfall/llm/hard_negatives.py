"""Mine hard negatives by inner product with cover trees.

A further entry gives all candidates one norm, so that they lie on a sphere and
a high inner product is a small angle.  A tree node is a candidate with the
largest angle between it and any candidate below; the nodes of the next level
cover half that angle.  Angles obey the triangle inequality, so a node bounds
the scores of all candidates below it from both sides.  A search goes down the
node with the highest bound first, skips nodes whose scores lie outside its
windows or below what it has found, and scores the candidates of the others exactly.

Candidates are dealt to cells round some of them, large cells to several parts,
and each part has a tree.  An anchor goes only to parts that can hold a result.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm.scratch import stage
from footfall.llm.top_k_search import best, exact_scores
from footfall.llm.vectors import finite_vectors, matrix, widest

#: Cells at most; more candidates make more parts of a cell.
CELLS = 256
#: Candidates that a node keeps without further nodes.
FEW = 64
#: Centres tried in a row without a node before the other candidates stay where they are.
TRIES = 16
#: Widens every bound, since angles are rounded.
SLACK = 1e-6
LONG = 2**63 - 1

CANDIDATES = "vec_id long, label long, vector array<double>, cell int, angle double"
WINDOWS = "array<struct<positive_id: long, low: long, high: long>>"
QUERIES = f"vec_id long, label long, vector array<double>, windows {WINDOWS}, part int"
SCORES = "anchor_id long, positive_id long, vec_id long, score long"


def on_sphere(vectors: np.ndarray, norm: float) -> np.ndarray:
    """Vectors with the entry added that gives each the length ``norm``, as points of the unit sphere."""
    rest = np.sqrt((norm**2 - (vectors**2).sum(axis=1)).clip(0))
    return np.column_stack([vectors, rest]) / norm


def angles(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.arccos((points @ centre).clip(-1, 1))


def score_bounds(length: np.ndarray | float, norm: float, angle: np.ndarray | float, radius: np.ndarray | float) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest score with a vector of ``length`` within ``radius`` of a centre at ``angle`` to it."""
    low = np.cos(np.minimum(angle + radius + SLACK, np.pi))
    high = np.cos(np.maximum(angle - radius - SLACK, 0))
    return length * norm * low - 1, length * norm * high + 1


@dataclass
class Node:
    """A centre, the largest angle to a row below it, the rows it keeps itself and further nodes."""

    centre: np.ndarray
    radius: float
    rows: np.ndarray
    nodes: list[Node] = field(default_factory=list)


def cover(points: np.ndarray, rows: np.ndarray, centre: np.ndarray) -> Node:
    """Cover tree over the given rows."""
    away = angles(points[rows], centre)
    node = Node(centre, float(away.max(initial=0)), rows)
    if len(rows) <= FEW or node.radius < SLACK:
        return node
    left, own, tries = rows, [], 0
    while len(left) and tries < TRIES:
        near = angles(points[left], points[left[0]]) <= node.radius / 2
        near[0] = True
        if near.sum() > FEW:
            node.nodes.append(cover(points, left[near], points[left[0]]))
            tries = 0
        else:
            own.append(left[near])
            tries += 1
        left = left[~near]
    node.rows = np.concatenate([*own, left]) if own else left
    return node


class Part:
    """The candidates of a part, ready to be searched."""

    def __init__(self, table: pa.Table, width: int, norm: float, same: bool) -> None:
        self.vectors = np.floor(256 * matrix(table["vector"], width))
        self.ids, self.labels = table["vec_id"].to_numpy(), table["label"].to_numpy()
        self.norm, self.same = norm, same
        points = on_sphere(self.vectors, norm)
        self.root = cover(points, np.arange(len(points)), points[0])

    def search(self, anchor: int, label: int, query: np.ndarray, windows: list[dict], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids and scores of the k best candidates with scores inside each window, ties to the smaller id."""
        length = float(np.sqrt(query @ query))
        across = np.append(query, 0) / max(length, 1)
        found = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in windows]

        def wanted(low: float, high: float) -> bool:
            return any(
                high >= w["low"] and low <= w["high"] and (len(scores) < k or high >= scores[-1]) for w, (_, scores) in zip(windows, found, strict=True)
            )

        def bounds(node: Node) -> tuple[float, float]:
            return score_bounds(length, self.norm, angles(across, node.centre), node.radius)

        low, high = bounds(self.root)
        heap, number = [(-high, 0, low, self.root)], 0
        while heap:
            high, _, low, node = heapq.heappop(heap)
            if not wanted(low, -high):
                continue
            for child in node.nodes:
                low, high = bounds(child)
                number += 1
                heapq.heappush(heap, (-high, number, low, child))
            rows = node.rows[(self.labels[node.rows] == label) == self.same]
            rows = rows[self.ids[rows] != anchor]
            if not len(rows):
                continue
            scores = exact_scores(self.vectors[rows], query)
            for i, w in enumerate(windows):
                inside = (scores >= w["low"]) & (scores <= w["high"])
                ids, top = np.append(found[i][0], self.ids[rows[inside]]), np.append(found[i][1], scores[inside])
                keep = best(ids, top, k)
                found[i] = ids[keep], top[keep]
        return found


def _searcher(width: int, norm: float, same: bool, k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        rows = [np.empty((4, 0), np.int64)]
        if len(queries) and len(candidates):
            part = Part(candidates, width, norm, same)
            asked = np.floor(256 * matrix(queries["vector"], width))
            for anchor, label, query, windows in zip(queries["vec_id"].to_pylist(), queries["label"].to_pylist(), asked, queries["windows"].to_pylist(), strict=True):
                for w, (ids, scores) in zip(windows, part.search(anchor, label, query, windows, k), strict=True):
                    rows.append(np.stack([np.full(len(ids), anchor), np.full(len(ids), w["positive_id"]), ids, scores]))
        return pa.Table.from_arrays([pa.array(c, pa.int64()) for c in np.concatenate(rows, axis=1)], names=["anchor_id", "positive_id", "vec_id", "score"])

    return search


class Cells:
    """Balls round some candidates, and the parts that each is dealt to."""

    def __init__(self, centres: np.ndarray, norm: float) -> None:
        self.width, self.norm = centres.shape[1], norm
        self.centres = on_sphere(centres, norm)

    def deal(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each vector with the cell of its nearest centre and the angle to it."""
        for batch in batches:
            near = on_sphere(np.floor(256 * matrix(batch.column("vector"), self.width)), self.norm) @ self.centres.T
            cell = near.argmax(axis=1) if len(near) else np.empty(0, np.int64)
            angle = np.arccos(near[np.arange(len(near)), cell].clip(-1, 1))
            columns = [*(batch.column(c) for c in ("vec_id", "label", "vector")), pa.array(cell, pa.int32()), pa.array(angle)]
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "label", "vector", "cell", "angle"])

    def measure(self, rows: DataFrame, part_rows: int) -> None:
        """Learn the radius of each cell and how many parts it needs."""
        self.parts, self.radius = np.zeros(len(self.centres), np.int64), np.zeros(len(self.centres))
        for r in rows.groupBy("cell").agg(F.count("*").alias("n"), F.max("angle").alias("angle")).collect():
            self.parts[r["cell"]], self.radius[r["cell"]] = r["n"] // part_rows + 1, r["angle"]
        self.first = np.cumsum(self.parts) - self.parts

    def part(self) -> Column:
        """Part of a dealt row."""
        first, parts = (F.array(*[F.lit(int(x)) for x in xs])[F.col("cell")] for xs in (self.first, self.parts))
        return (first + F.pmod(F.xxhash64("vec_id"), parts)).cast("int")

    def route(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A copy of each query for every part whose scores can lie inside one of its windows."""
        for batch in batches:
            queries = np.floor(256 * matrix(batch.column("vector"), self.width))
            lengths = np.sqrt((queries**2).sum(axis=1))
            away = np.arccos((queries @ self.centres[:, :-1].T / np.maximum(lengths, 1)[:, None]).clip(-1, 1))
            low, high = score_bounds(lengths[:, None], self.norm, away, self.radius)
            windows = batch.column("windows")
            query = np.repeat(np.arange(len(queries)), windows.value_lengths().to_numpy(zero_copy_only=False))
            least, most = (windows.flatten().field(c).to_numpy(zero_copy_only=False)[:, None] for c in ("low", "high"))
            fits = np.zeros(low.shape, bool)
            np.logical_or.at(fits, query, (high[query] >= least) & (low[query] <= most))
            row, cell = np.nonzero(fits)
            each = np.repeat(np.arange(len(row)), self.parts[cell])
            part = self.first[cell[each]] + np.arange(len(each)) - np.searchsorted(each, each)
            copies = batch.take(pa.array(row[each]))
            yield pa.RecordBatch.from_arrays([*copies.columns, pa.array(part, pa.int32())], names=[*copies.schema.names, "part"])


class Index:
    """Labelled vectors dealt to the parts of cells; ``packs`` groups of anchors search them."""

    def __init__(self, rows: DataFrame, part_rows: int, packs: int) -> None:
        width = widest(rows)
        squares = F.aggregate("vector", F.lit(0.0), lambda s, x: s + F.floor(256 * x) * F.floor(256 * x).cast("double"))
        size = rows.agg(F.count("*").alias("n"), F.max(squares).alias("most")).first()
        # Which rows are centres only decides where the cells lie.
        some = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(min(CELLS, size["n"] // part_rows + 1)).select("vector").toArrow()
        self.cells = Cells(np.floor(256 * matrix(some["vector"], width)), max(float(np.sqrt(size["most"])) * (1 + SLACK), 1.0))
        self.rows = stage(rows.mapInArrow(self.cells.deal, CANDIDATES), "cells")
        self.cells.measure(self.rows, part_rows)
        self.packs = packs

    def search(self, queries: DataFrame, same: bool, k: int, at_home: bool = False) -> DataFrame:
        """The k best rows of the query's label, or of others, for each window of each query.

        ``at_home`` searches only the part that the query itself lies in.
        """
        pack = F.pmod(F.xxhash64("vec_id"), F.lit(self.packs)).cast("int").alias("pack")
        columns = ["vec_id", "label", "vector", "windows"]
        part = self.cells.part().alias("part")
        sent = queries.select(*columns, part) if at_home else queries.select(*columns).mapInArrow(self.cells.route, QUERIES)
        own = [F.col(c).alias(c) for c in ("vec_id", "label", "vector")]
        candidates = self.rows.select(*own, part, F.explode(F.sequence(F.lit(0), F.lit(self.packs - 1))).alias("pack"))
        groups = sent.select("*", pack).groupBy("part", "pack").cogroup(candidates.groupBy("part", "pack"))
        found = groups.applyInArrow(_searcher(self.cells.width, self.cells.norm, same, k), SCORES)
        order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def window(positive_id: Column, low: Column, high: Column) -> Column:
    return F.struct(positive_id.alias("positive_id"), low.alias("low"), high.alias("high"))


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 5,
    percent: int = 80,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    part_rows: int = 8192,
    pack_rows: int = 8192,
) -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels that score nearly as high.

    An anchor's positives are its best other rows of the same label.  The
    negatives of a positive score at least ``percent`` of what it scores, and no
    more than it.  A score is the inner product of the components times 256,
    rounded down; ties go to the smaller id.  Columns: anchor_id, positive_id,
    rank (from 1), negative_id, positive_score, negative_score.

    Rows without an id or a label, and vectors that are null or hold a null or
    non-finite component, take no part.  Of rows that share an id only the one with the
    smallest label and vector counts.  Shorter vectors are filled up with 0.
    """
    spark = vectors.sparkSession
    rows = finite_vectors(vectors, vector_col, F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).cast("long").alias("label"), is_anchor.alias("asks"))
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull())
    rows = stage(rows.groupBy("vec_id").agg(F.min(F.struct("label", "vector", "asks")).alias("r")).select("vec_id", "r.*"), "vectors")
    if rows.isEmpty():
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    asked = rows.where("asks").select("vec_id")
    index = Index(rows.drop("asks"), part_rows, asked.count() // pack_rows + 1)
    anchors = index.rows.join(asked, "vec_id", "left_semi")

    # What an anchor finds in its own part tells which other parts can hold better positives.
    none, least = F.lit(-1).cast("long"), F.lit(-LONG).cast("long")
    near = index.search(anchors.withColumn("windows", F.array(window(none, least, F.lit(LONG)))), True, positives, at_home=True)
    known = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.when(F.count("*") == positives, F.min("score")).alias("low"))
    queries = anchors.join(known, "vec_id", "left").withColumn("windows", F.array(window(none, F.coalesce("low", least), F.lit(LONG))))
    best_own = index.search(queries, True, positives)
    best_own = stage(best_own.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")

    score = F.col("positive_score").cast("decimal(20,0)")
    low = F.ceil(score * percent / 100).cast("long")
    wanted = best_own.where(low <= F.col("positive_score")).groupBy(F.col("anchor_id").alias("vec_id"))
    windows = wanted.agg(F.collect_list(window(F.col("positive_id"), low, F.col("positive_score"))).alias("windows"))
    found = index.search(anchors.join(windows, "vec_id"), False, negatives)
    found = found.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
    return found.join(best_own, ["anchor_id", "positive_id"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
