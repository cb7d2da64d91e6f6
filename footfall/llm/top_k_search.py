"""Exact top-k search by inner product, one block of candidates at a time.

Candidates are dealt to ranges, and each range is split into blocks with the
largest and smallest value of every component.  For a query these bound the
score of a whole block.  Blocks are scored in descending order of their bound
until it falls below the k-th best score so far.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 64
SCORES = "query_id long, vec_id long, score long"
#: Sums below it are exact in double precision.
EXACT = 2.0**53
LONG = 2**63 - 1


def scaled(table: pa.Table, width: int) -> np.ndarray:
    """Vectors times 256, rounded down, one row each; missing components of shorter ones are 0."""
    values = [np.floor(256 * np.array(v, np.float64)) for v in table["vector"].to_pylist()]
    out = np.zeros((len(values), width))
    for row, v in zip(out, values, strict=True):
        row[: len(v)] = v
    return out


def exact_scores(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Whole-number inner products; those beyond 64 bits become the nearest number that fits."""
    if (np.abs(vectors) @ np.abs(query)).max(initial=0) < EXACT:
        return (vectors @ query).astype(np.int64)
    whole = [int(x) for x in query]
    sums = [sum(int(a) * b for a, b in zip(v, whole, strict=True)) for v in vectors]
    return np.array([max(-LONG, min(LONG, s)) for s in sums], np.int64)


def best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties to the smaller id."""
    return np.lexsort((ids, -scores))[:k]


def _searcher(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        rows: list[np.ndarray] = []
        if len(queries) and len(candidates):
            width = max(len(v) for t in (queries, candidates) for v in t["vector"].to_pylist())
            asked, vectors = scaled(queries, width), scaled(candidates, width)
            ids = candidates["vec_id"].to_numpy()
            # Alike vectors share a block, which makes its bounds tight.
            order = np.lexsort((ids, np.abs(vectors).argmax(axis=1) if width else ids))
            vectors, ids = vectors[order], ids[order]
            starts = np.arange(0, len(ids), BLOCK)
            high, low = np.maximum.reduceat(vectors, starts), np.minimum.reduceat(vectors, starts)
            bounds = asked.clip(0) @ high.T + asked.clip(None, 0) @ low.T
            for query_id, query, bound in zip(queries["vec_id"].to_numpy(), asked, bounds, strict=True):
                blocks, at, some = np.argsort(-bound, kind="stable"), 0, 1
                top_ids, top = np.empty(0, np.int64), np.empty(0, np.int64)
                # The bounds are rounded; a little slack keeps them above every score.
                while at < len(blocks) and (len(top) < k or bound[blocks[at]] * (1 + 1e-9 * np.sign(bound[blocks[at]])) + 1 >= top[-1]):
                    rows_in = (starts[blocks[at : at + some], None] + np.arange(BLOCK)).ravel()
                    rows_in = rows_in[rows_in < len(ids)]
                    rows_in = rows_in[ids[rows_in] != query_id]
                    top_ids = np.append(top_ids, ids[rows_in])
                    top = np.append(top, exact_scores(vectors[rows_in], query))
                    keep = best(top_ids, top, k)
                    top_ids, top = top_ids[keep], top[keep]
                    at, some = at + some, 2 * some
                rows.append(np.stack([np.full(len(top), query_id), top_ids, top]))
        found = np.concatenate(rows, axis=1) if rows else np.empty((3, 0), np.int64)
        return pa.Table.from_arrays([pa.array(c, pa.int64()) for c in found], names=["query_id", "vec_id", "score"])

    return search


def finite(component: Column) -> Column:
    return component.isNotNull() & ~F.isnan(component) & (F.abs(component) != float("inf"))


def deal(parts: int) -> Column:
    """One of ``parts`` numbers for each vector."""
    return F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")


def every(parts: int) -> Column:
    """A copy of the row for each of ``parts`` numbers."""
    return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))


def top_k(
    vectors: DataFrame,
    is_query: Column,
    k: int = 5,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    range_rows: int = 8192,
    pack_rows: int = 2048,
) -> DataFrame:
    """The k best other vectors for each query: query_id, rank (from 1), vec_id, score.

    ``is_query`` selects the queries among all rows.  The score is the inner
    product of the components times 256, rounded down; ties go to the smaller
    id.  Rows without an id, and vectors that are null or hold a null or
    non-finite component, take no part.  Rows that repeat an id are not
    candidates for each other, and repeated queries are answered once per
    distinct answer.  A task gets up to about ``pack_rows`` queries and
    ``range_rows`` candidates at any size of the table.
    """
    usable = vectors.select(
        F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"), is_query.alias("asks")
    ).where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & F.forall("vector", finite))
    sizes = usable.agg(F.count("*").alias("n"), F.count_if("asks").alias("asked")).first()
    ranges, packs = sizes["n"] // range_rows + 1, sizes["asked"] // pack_rows + 1
    queries = usable.where("asks").select("vec_id", "vector", deal(packs).alias("pack"), every(ranges).alias("range"))
    candidates = usable.select("vec_id", "vector", deal(ranges).alias("range"), every(packs).alias("pack"))
    found = queries.groupBy("pack", "range").cogroup(candidates.groupBy("pack", "range")).applyInArrow(_searcher(k), SCORES)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
