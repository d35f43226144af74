"""Exact top-k search by inner product with vector-approximation files.

The vectors are spread over blocks.  Within a block each component is stored as
one of 16 cells.  A scan of the cells bounds every inner product from above;
exact vectors are then read in the order of their bounds, until the k-th best
score found is better than every bound that is left.  The best of all blocks
are the result, so it is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

K = 5
SCALE = 256
QUERY_STEP = 50
CELLS = 16
BLOCK_ROWS = 8192
QUERY_ROWS = 2048


def scaled_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                   scale: int = SCALE) -> DataFrame:
    """Rows (id, vector) with each component x as floor(scale * x).

    Rows without an id, null vectors and vectors with null or non-finite
    components are left out.  A repeated id counts once, with its smallest vector.
    """
    whole = F.col(vector_column).cast("array<double>")
    finite = F.forall(whole, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.where(F.col(id_column).isNotNull() & whole.isNotNull() & finite)
            .select(F.col(id_column).cast("long").alias("id"),
                    F.transform(whole, lambda x: F.floor(x * scale)).alias("vector"))
            .groupBy("id").agg(F.min("vector").alias("vector")))


def search_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                 k: int) -> Iterator[tuple[int, int, int]]:
    """(query id, id, score) of each query's k best among the vectors of one block, without itself."""
    low, high = vectors.min(axis=0).astype(float), vectors.max(axis=0).astype(float)
    width = np.maximum((high - low) / CELLS, 1e-9)
    cells = np.minimum(((vectors - low) / width), CELLS - 1).astype(np.uint8)
    floor = low + cells * width
    positive = np.maximum(queries, 0).astype(float)
    bounds = positive @ (floor + width).T + (queries - positive) @ floor.T
    bounds += np.abs(bounds) * 1e-9 + 1                    # more than any rounding above
    for row, (query_id, query) in enumerate(zip(query_ids, queries)):
        order = np.argsort(-bounds[row], kind="stable")
        order = order[ids[order] != query_id]
        best: list[tuple[int, int]] = []
        begin, step = 0, 4 * k
        while begin < len(order) and (len(best) < k or -best[k - 1][0] <= bounds[row, order[begin]]):
            read = order[begin:begin + step]
            scores = vectors[read] @ query
            best = sorted([*best, *zip((-scores).tolist(), ids[read].tolist())])[:k]
            begin, step = begin + step, 2 * step
        yield from ((int(query_id), found, -score) for score, found in best)


def top_k(vectors: DataFrame, queries: DataFrame, k: int = K) -> DataFrame:
    """Rows (query_id, rank, id, score): the k vectors with the largest inner product for each query.

    Both inputs hold (id, vector) with whole-number components.  Ties go to the
    smaller id; a query is not its own result; only vectors of a query's length
    are compared.  Each block of queries meets each block of vectors once.
    """
    blocks, asks = (max(1, -(-rows.count() // most)) for rows, most in ((vectors, BLOCK_ROWS), (queries, QUERY_ROWS)))
    spread = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    size = F.size("vector").alias("size")
    stored = vectors.select("id", "vector", size, spread(blocks).alias("block"), every(asks).alias("ask"))
    asked = queries.select("id", "vector", size, spread(asks).alias("ask"), every(blocks).alias("block"))

    def matrix(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        rows = rows.combine_chunks()
        flat = rows["vector"].combine_chunks().flatten().to_numpy()
        return rows["id"].to_numpy(), flat.reshape(rows.num_rows, -1)

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = (list(search_block(*matrix(left), *matrix(right), k))
                 if left.num_rows and right.num_rows and left["size"][0].as_py() else [])
        return pa.table({name: pa.array([x[at] for x in found], pa.int64())
                         for at, name in enumerate(("query_id", "id", "score"))})

    near = (stored.groupBy("block", "ask", "size").cogroup(asked.groupBy("block", "ask", "size"))
            .applyInArrow(search, "query_id long, id long, score long"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))


def run_nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    vectors = scaled_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
    found = top_k(vectors, vectors.where(F.col("id") % QUERY_STEP == 0))
    return found.withColumnRenamed("id", "vec_id")
