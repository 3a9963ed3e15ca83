"""Exact top-k search by inner product: score everything, locate each k-th score by histograms, then filter.

Vectors are packed into blocks and every block of queries meets every block of candidates as one matrix product.  A
block passes on its k best scores for each query, since no other can be among the k best of all.  Histograms of what
the blocks pass on are refined until each query's k-th score is known; lower scores go, and ties are broken by id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from sluice.session import materialize

QUERY_BLOCK, CANDIDATE_BLOCK = 2048, 8192
BINS = 256


def _packed(rows: DataFrame, size: int) -> DataFrame:
    """Vectors (id, vector) in blocks of about ``size``: block, ids, width and the values in a row."""
    blocks = max(1, -(-rows.count() // size))

    def pack(batches):
        ids, vectors, part = [], [], None
        for batch in batches:
            part = batch.column("block")[0].as_py() if batch.num_rows else part
            ids += batch.column("id").to_pylist()
            vectors += [v.values.to_numpy() for v in batch.column("vector")]
        if ids:
            width = max(map(len, vectors))
            values = np.zeros((len(ids), width))
            for row, vector in zip(values, vectors):
                row[:len(vector)] = vector
            order = np.argsort(ids, kind="stable")
            yield pa.RecordBatch.from_pydict({"block": pa.array([part], pa.int32()), "ids": [np.array(ids)[order]], "width": pa.array([width], pa.int32()),
                                              "values": [values[order].ravel()]})

    block = F.pmod(F.xxhash64("id", "vector"), F.lit(blocks)).cast("int").alias("block")
    return rows.select(block, "id", "vector").repartitionById(blocks, "block").mapInArrow(
        pack, "block int, ids array<long>, width int, values array<double>")


def best_of_block(queries: np.ndarray, candidates: np.ndarray, own: np.ndarray, ids: np.ndarray, k: int):
    """Row of the query, candidate id and score of each query's k best; ``ids`` are sorted, so that ties fall to the
    smaller one."""
    n, limit = len(ids), float(np.abs(queries).max(initial=0)) * float(np.abs(candidates).max(initial=0)) * queries.shape[1]
    bits = max(1, n.bit_length())
    if limit * 2 ** bits < 2 ** 62 and limit < 2 ** 53:
        ranked = ((queries @ candidates.T).astype(np.int64) << bits) + np.arange(n - 1, -1, -1)
        ranked[own[:, None] == ids] = np.iinfo(np.int64).min
        if n > k:
            ranked = np.partition(ranked, n - k, axis=1)[:, n - k:]
        row, column = np.nonzero(ranked > np.iinfo(np.int64).min)
        value = ranked[row, column]
        return row, ids[n - 1 - (value & ((1 << bits) - 1))], value >> bits
    scores = queries.astype(np.int64) @ candidates.astype(np.int64).T  # too large for doubles
    order = np.argsort(np.where(own[:, None] == ids, np.iinfo(np.int64).max, -scores), axis=1, kind="stable")[:, :k]
    row, column = np.repeat(np.arange(len(own)), order.shape[1]), order.ravel()
    other = own[row] != ids[column]
    return row[other], ids[column[other]], scores[row[other], column[other]]


def top_products(vectors: DataFrame, asked: Column, k: int, key: str = "vec_id", vector: str = "embedding", scale: float = 64.0) -> DataFrame:
    """For each row that ``asked`` selects, the k rows with the highest inner products: query_id, rank, vec_id, score.

    Components count as floor(scale * x), so scores are whole; they have to fit a long.  Vectors that are null or hold
    a null, NaN or infinity take no part, nor do null keys; a shorter vector is filled up with zeros.  Rows with the
    key of the query are no candidates for it, and a repeated query row is asked once.
    """
    x = F.col(f"`{vector}`").cast("array<double>")
    good = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = vectors.filter(F.col(f"`{key}`").isNotNull() & good)
    shaped = lambda part: part.select(F.col(f"`{key}`").cast("long").alias("id"), F.transform(x, lambda v: F.floor(v * scale).cast("double")).alias("vector"))
    queries = _packed(shaped(rows.filter(asked)).dropDuplicates(["id"]), QUERY_BLOCK)
    candidates = _packed(shaped(rows), CANDIDATE_BLOCK)
    parts = queries.agg(F.max("block")).first()[0]
    if parts is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")

    def score(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                get = lambda name: batch.column(name)[row].values.to_numpy()
                own, ids = get("query_ids"), get("ids")
                widths = batch.column("query_width")[row].as_py(), batch.column("width")[row].as_py()
                width = max(widths)
                a, b = (np.pad(get(name).reshape(-1, w) if w else np.zeros((len(i), 0)), ((0, 0), (0, width - w)))
                        for name, w, i in zip(("query_values", "values"), widths, (own, ids)))
                at, found, value = best_of_block(a, b, own, ids, k)
                yield pa.RecordBatch.from_pydict({"query_id": own[at], "vec_id": found, "score": value})

    # Every candidate block goes to every block of queries: an equal join on the number of the query block.
    met = candidates.withColumn("query_block", F.explode(F.sequence(F.lit(0), F.lit(parts)))).join(
        queries.select(F.col("block").alias("query_block"), F.col("ids").alias("query_ids"), F.col("width").alias("query_width"),
                       F.col("values").alias("query_values")), "query_block")
    scores = materialize(met.drop("block", "query_block").mapInArrow(score, "query_id long, vec_id long, score long"))
    return _cut(scores, k)


def _cut(scores: DataFrame, k: int) -> DataFrame:
    """The k highest scores of each query, by histograms that narrow down the k-th one."""
    low, high = scores.agg(F.min("score"), F.max("score")).first()
    width = 1
    while low is not None and width * BINS <= high - low:
        width *= BINS
    state = scores.select("query_id").distinct().withColumns({"least": F.lit(low or 0).cast("long"), "above": F.lit(0).cast("long")})
    down = Window.partitionBy("query_id").orderBy(F.desc("bin"))
    span = None
    while True:
        inside = scores.join(state, "query_id").filter(F.col("score") >= F.col("least"))
        if span:
            inside = inside.filter(F.col("score") < F.col("least") + span)
        bins = inside.groupBy("query_id", "least", "above", F.floor((F.col("score") - F.col("least")) / width).alias("bin")).count()
        running = bins.withColumns({"upto": F.col("above") + F.sum("count").over(down), "last": F.lead("bin").over(down).isNull()})
        state = running.filter((F.col("upto") >= k) | F.col("last")).groupBy("query_id").agg(F.max_by(
            F.struct((F.col("least") + F.col("bin") * width).alias("least"), (F.col("upto") - F.col("count")).alias("above")), "bin").alias("at")).select(
            "query_id", "at.*")
        if width == 1:
            break
        span, width = width, width // BINS
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return scores.join(state, "query_id").filter("score >= least").select("query_id", rank.alias("rank"), "vec_id", "score").filter(F.col("rank") <= k)


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every twentieth vector."""
    return top_products(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 20 == 0, 20)
