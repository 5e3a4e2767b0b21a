"""Exact top-k inner products with bounds that skip most of the work."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiprisk.llm.common import pieces

SCALE = 1024
_MOST = (1 << 63) - 1


def to_integers(vectors: list) -> tuple[np.ndarray, dict[int, np.ndarray]]:
    """Rows with finite components, by vector length: {length: (row numbers, floor(1024 x))}."""
    by_length: dict[int, list[int]] = {}
    for i, v in enumerate(vectors):
        if v is not None and None not in v:
            by_length.setdefault(len(v), []).append(i)
    out = {}
    for n, rows in by_length.items():
        x = np.floor(np.array([vectors[i] for i in rows], np.float64).reshape(len(rows), n) * SCALE)
        fine = np.isfinite(x).all(axis=1)
        out[n] = np.array(rows, np.int64)[fine], x[fine]
    return out


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Row-wise inner products of whole numbers, exact; beyond 64 bits, the nearest long."""
    if not len(a) or np.einsum("ij,ij->i", np.abs(a), np.abs(b)).max() < 2 ** 52:
        return np.einsum("ij,ij->i", a, b).astype(np.int64)
    exact = [sum(int(p) * int(q) for p, q in zip(x, y)) for x, y in zip(a, b)]
    return np.array([max(-_MOST - 1, min(_MOST, s)) for s in exact], np.int64)


class Searcher:
    """The best k rows so far for a block of queries of one length."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, basis: np.ndarray, k: int, lead: int):
        self.ids, self.queries, self.k, self.basis = ids, queries, k, basis
        self.lead = min(lead, queries.shape[1])
        turned = queries @ basis
        self.head = turned[:, :self.lead]
        self.length = np.linalg.norm(queries, axis=1)
        self.rest = np.linalg.norm(turned[:, self.lead:], axis=1)
        self.found = np.zeros((0, 3), np.int64)  # query, score, id
        self.least = np.full(len(ids), -np.inf)

    def add(self, ids: np.ndarray, vectors: np.ndarray, rows: int = 512) -> None:
        """Search ``vectors`` in blocks from the longest to the shortest.

        |q||v| bounds an inner product, and so does the part along the leading axes plus
        the product of the remaining lengths. Only pairs whose bounds reach the query's
        k-th score are computed.
        """
        length = np.linalg.norm(vectors, axis=1)
        order = np.argsort(-length, kind="stable")
        turned = vectors @ self.basis
        rest = np.linalg.norm(turned[:, self.lead:], axis=1)
        for at in range(0, len(order), rows):
            block = order[at:at + rows]
            slack = 1 + 1e-9 * self.length * length[block[0]]
            open_ = np.flatnonzero(self.length * length[block[0]] + slack >= self.least)
            if not len(open_):
                return  # all that follow are shorter
            bound = self.head[open_] @ turned[block, :self.lead].T + np.outer(self.rest[open_], rest[block])
            q, v = np.nonzero(bound + slack[open_, None] >= self.least[open_, None])
            q, v = open_[q], block[v]
            other = self.ids[q] != ids[v]
            q, v = q[other], v[other]
            for part in range(0, len(q), 1 << 17):
                a, b = q[part:part + (1 << 17)], v[part:part + (1 << 17)]
                self._keep(a, inner_products(self.queries[a], vectors[b]), ids[b])

    def _keep(self, query: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        rows = np.concatenate([self.found, np.stack([query, score, ids], axis=1)])
        rows = rows[np.lexsort((rows[:, 2], -rows[:, 1].astype(object) if (rows[:, 1] == -_MOST - 1).any()
                                else -rows[:, 1], rows[:, 0]))]
        first = np.searchsorted(rows[:, 0], rows[:, 0])
        rank = np.arange(len(rows)) - first
        self.found = rows[rank < self.k]
        full = rows[rank == self.k - 1]
        self.least[full[:, 0]] = full[:, 1]


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 10, block: int = 4096,
                       sample: int = 4096, lead: int = 16) -> DataFrame:
    """The ``k`` rows of ``vectors`` (vec_id, embedding) with the greatest inner product for each query.

    Components x count as floor(1024 x). Equal scores rank by smaller vec_id, and a query's
    own vec_id is no answer. Vectors that are null or hold a null or non-finite component
    take no part; vectors of different lengths are never compared. Other columns are
    ignored, and empty tables give no rows.

    Queries are taken in blocks of about ``block``; each is sent to all tasks, which keep
    their k best rows, and these are ranked per query. The leading axes come from the
    singular vectors of at most ``sample`` rows. They affect only speed.
    Returns (query_id, rank, vec_id, score).
    """
    spark = vectors.sparkSession
    vectors = vectors.where("vec_id is not null").select(F.col("vec_id").cast("long"), "embedding")
    queries = queries.where("vec_id is not null").select(F.col("vec_id").cast("long"), "embedding")
    drawn = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).toArrow()
    bases = {n: np.linalg.svd(x.T @ x)[0] if len(x) else np.eye(n)
             for n, (_, x) in to_integers(drawn["embedding"].to_pylist()).items()}
    blocks = -(-queries.count() // block) or 1
    out = None
    for b in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == b).toArrow()
        ids = rows["vec_id"].to_numpy()
        shared = spark.sparkContext.broadcast({n: (ids[at], x) for n, (at, x) in to_integers(
            rows["embedding"].to_pylist()).items() if len(at)})

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            search = {n: Searcher(q, x, bases.get(n, np.eye(n)), k, lead) for n, (q, x) in shared.value.items()}
            for batch in pieces(batches, 8192):
                own = batch.column(0).to_numpy()
                for n, (at, x) in to_integers(batch.column(1).to_pylist()).items():
                    if n in search and len(at):
                        search[n].add(own[at], x)
            for s in search.values():
                yield pa.RecordBatch.from_arrays([pa.array(s.ids[s.found[:, 0]]), pa.array(s.found[:, 2]),
                                                  pa.array(s.found[:, 1])], ["query_id", "vec_id", "score"])

        part = vectors.mapInArrow(run, "query_id long, vec_id long, score long")
        out = part if out is None else out.unionByName(part)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return out.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
