"""Exact search for the vectors with the largest integer inner product, over an index by pivot and distance.

Every vector is keyed by its nearest pivot and its distance to it.  The index
keeps vectors in that order, cut into annuli of bounded size.  A query takes
the annuli by the best inner product that the triangle inequality allows them,
and stops at the first that cannot reach its current last place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonecast.llm.scratch import stored

#: Vectors that serve as pivots, picked by hash from the whole table.
PIVOTS = 64
ANNULUS_ROWS = 256
#: Vectors in an index slot and in a block of queries.
SLOT_ROWS = 32_768
BLOCK_QUERIES = 512


def integer_vectors(vectors: DataFrame, id_column: str, vector_column: str, scale: int) -> DataFrame:
    """``id`` and ``vector`` as floor(scale * x); vectors that are null, empty or hold a null or non-finite number are left out."""
    x = F.col(vector_column)
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v.cast("double")) < float("inf")))
    whole = F.transform(x, lambda v: F.floor(F.lit(float(scale)) * v.cast("double")).cast("long"))
    return vectors.where(F.col(id_column).isNotNull() & (F.size(x) > 0) & finite).select(F.col(id_column).cast("long").alias("id"), whole.alias("vector"))


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1)


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products: by floating point where every partial sum fits its 53 bits, else by integers."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64) if largest < 2**53 else a @ b.T


def build_index(points: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Index slots of one vector length: ``slot``, and the packed ``ids``, ``vectors``, and ``annuli`` (pivot, first row, least and largest distance, largest norm)."""

    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column(1)).astype(np.float64)
                square = (x**2).sum(1)[:, None] + (pivots**2).sum(1) - 2 * x @ pivots.T
                nearest = square.argmin(1)
                distance = np.sqrt(((x - pivots[nearest]) ** 2).sum(1))
                yield pa.RecordBatch.from_arrays([pa.array(nearest.astype(np.int32)), pa.array(distance), *batch.columns], ["pivot", "distance", "id", "vector"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, SLOT_ROWS):
                pivot, distance, ids, vectors = batch.slice(low, SLOT_ROWS).columns
                pivot, distance, x = pivot.to_numpy(), distance.to_numpy(), _matrix(vectors)
                new = np.flatnonzero(np.r_[True, np.diff(pivot) != 0])
                start = np.concatenate([np.arange(a, b, ANNULUS_ROWS) for a, b in zip(new, np.r_[new[1:], len(pivot)])])
                norm = np.sqrt((x.astype(np.float64) ** 2).sum(1))
                annuli = np.stack([pivot[start], start, np.minimum.reduceat(distance, start), np.maximum.reduceat(distance, start), np.maximum.reduceat(norm, start)], 1)
                yield pa.RecordBatch.from_arrays([pa.array([v.tobytes()]) for v in (ids.to_numpy(), x, annuli)], ["ids", "vectors", "annuli"])

    keyed = points.mapInArrow(key, "pivot int, distance double, id long, vector array<long>")
    return keyed.repartitionByRange("pivot", "distance", "id").sortWithinPartitions("pivot", "distance", "id").mapInArrow(pack, "ids binary, vectors binary, annuli binary")


def _search(width: int, pivots: np.ndarray, k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, vectors = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["vectors"], np.int64).reshape(-1, width)
                annuli = np.frombuffer(row["annuli"], np.float64).reshape(-1, 5)
                query_ids, queries = np.array(row["query_ids"]), np.array(row["queries"], np.int64).reshape(-1, width)
                start = annuli[:, 1].astype(np.int64)
                stop = np.r_[start[1:], len(ids)]
                norm = np.sqrt((queries.astype(np.float64) ** 2).sum(1))[:, None]
                to_pivot = np.sqrt(((queries[:, None].astype(np.float64) - pivots[None]) ** 2).sum(2))[:, annuli[:, 0].astype(np.int64)]
                nearest = np.maximum(0, np.maximum(to_pivot - annuli[:, 3], annuli[:, 2] - to_pivot))
                # |q - x|^2 = |q|^2 + |x|^2 - 2 qx bounds qx by the distance, and so does |q||x|.
                bound = np.minimum((norm**2 + annuli[:, 4] ** 2 - nearest**2) / 2, norm * annuli[:, 4]) * (1 + 1e-9) + 1
                out = []
                for i, query in enumerate(query_ids.tolist()):
                    best, names = np.zeros(0, np.int64), np.zeros(0, np.int64)
                    order, done, take = np.argsort(-bound[i]), 0, 4
                    while done < len(order) and (len(best) < k or bound[i, order[done]] >= best[-1]):
                        rows = np.concatenate([np.arange(start[a], stop[a]) for a in order[done : done + take]])
                        done, take = done + take, take * 2
                        rows = rows[ids[rows] != query]
                        best, names = np.r_[best, _product(queries[i : i + 1], vectors[rows])[0]], np.r_[names, ids[rows]]
                        first = np.lexsort([names, -best])[:k]
                        best, names = best[first], names[first]
                    out.append((np.full(len(best), query), names, best))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*out)], ["query_id", "vec_id", "score"])

    return search


def largest_products(vectors: DataFrame, queries: DataFrame, k: int = 10, id_column: str = "vec_id", vector_column: str = "embedding", scale: int = 1024) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query, ties to the smaller id, never the query's own id.

    Vectors of different lengths are not compared.  Queries go to every index
    slot in blocks; each slot returns its best, and the best of those remain.
    """
    points = stored(integer_vectors(vectors, id_column, vector_column, scale), "vectors")
    asked = integer_vectors(queries, id_column, vector_column, scale)
    results = []
    for (width,) in points.select(F.size("vector")).distinct().collect():
        own = points.where(F.size("vector") == width)
        pivots = np.array([r.vector for r in own.orderBy(F.xxhash64("id"), "id").limit(PIVOTS).select("vector").collect()], np.float64)
        index = stored(build_index(own, pivots).withColumn("slot", F.monotonically_increasing_id()), "index")
        numbered = asked.where(F.size("vector") == width).withColumn("part", F.spark_partition_id()).withColumn("block", F.floor(F.monotonically_increasing_id() % (1 << 33) / BLOCK_QUERIES))
        blocks = numbered.groupBy("part", "block").agg(F.collect_list(F.struct("id", "vector")).alias("q")).select(F.col("q.id").alias("query_ids"), F.flatten("q.vector").alias("queries"))
        slots = [r.slot for r in index.select("slot").collect()]
        everywhere = blocks.withColumn("slot", F.explode(F.array(*map(F.lit, slots)).cast("array<long>"))) if slots else blocks.withColumn("slot", F.lit(-1).cast("long"))
        results.append(everywhere.join(index, "slot").select("ids", "vectors", "annuli", "query_ids", "queries").mapInArrow(_search(width, pivots, k), "query_id long, vec_id long, score long"))
    if not results:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    every = results[0]
    for more in results[1:]:
        every = every.unionByName(more)
    ranked = every.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def run_nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten largest inner products of every hundredth vector with all others."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return largest_products(vectors, vectors.where(F.col("vec_id") % 100 == 0))
