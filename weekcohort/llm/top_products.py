"""Exact search for the vectors with the highest inner products, by buckets of length.

Vectors are grouped by their length, longest first. A query first meets some of
the longest ones, and the lowest of its best products there is its bar: a bucket
whose longest vector can't reach the bar with any direction is skipped, with all
buckets after it. In a bucket that is left, the bar divided by both lengths is
the least cosine that counts. If it is high, the query's largest coordinates bound
those of a match, which rules out most vectors; if it is low, only length does.
Products are computed in full for what remains, so nothing is missed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekcohort.llm.shared import ship_package, stored

#: Most ranges of length. Their bounds and counts are all that the driver sees of the vectors.
BUCKETS = 64
#: Vectors of a bucket, and queries, that meet at once.
BUCKET_ROWS = 8192
QUERY_ROWS = 2048
#: Local cosine from which coordinates rule out more than they cost.
COORDINATES_FROM = 0.8
#: Coordinates of a query that are compared before the full product.
FOCUS = 6
#: Bars are lowered by this share, far more than rounding can amount to.
SLACK = 1e-9

_RESULT = "query_id long, vec_id long, score double"


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks()
    return values.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(values), -1)


def _near_in_coordinates(query: np.ndarray, cosine: float, units: np.ndarray) -> np.ndarray:
    """Rows of ``units`` that can have this cosine with the unit vector ``query``, judged by its largest coordinates."""
    rows = np.arange(len(units))
    for at in np.argsort(-np.abs(query))[:FOCUS]:
        reach = np.sqrt(max(0.0, 1 - query[at] ** 2) * max(0.0, 1 - cosine**2)) + SLACK
        rows = rows[np.abs(units[rows, at] - query[at] * cosine) <= reach]
    return rows


def best_of_bucket(
    query_ids: np.ndarray, queries: np.ndarray, bars: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """For each query its ``k`` highest products with ``vectors``, at least its bar, as ids and scores; ties to smaller ids."""
    lengths, sizes = np.linalg.norm(vectors, axis=1), np.linalg.norm(queries, axis=1)
    order = np.argsort(-lengths, kind="stable")
    ids, vectors, lengths = ids[order], vectors[order], lengths[order]
    bars = bars - np.abs(bars) * SLACK
    with np.errstate(divide="ignore", invalid="ignore"):
        cosines = np.nan_to_num(bars / (sizes * lengths[0]), nan=-1.0, posinf=2.0, neginf=-1.0)
        shortest = np.nan_to_num(bars / sizes, nan=0.0, posinf=np.inf, neginf=0.0) * (1 - SLACK)
    by_coordinates = cosines >= COORDINATES_FROM
    found = []

    def keep(query: int, rows: np.ndarray | slice, scores: np.ndarray) -> None:
        good = (scores >= bars[query]) & (ids[rows] != query_ids[query])
        near, scores = ids[rows][good], scores[good]
        if len(scores) > k:
            enough = scores >= np.partition(scores, -k)[-k]
            near, scores = near[enough], scores[enough]
        best = np.lexsort((near, -scores))[:k]
        found.append((int(query_ids[query]), near[best], scores[best]))

    if by_coordinates.any():
        units = vectors / np.where(lengths > 0, lengths, 1)[:, None]
        for query in np.flatnonzero(by_coordinates & (cosines <= 1 + SLACK)):
            rows = _near_in_coordinates(queries[query] / sizes[query], min(cosines[query], 1.0), units)
            keep(query, rows, vectors[rows] @ queries[query])
    by_length = np.flatnonzero(~by_coordinates)
    for some in np.array_split(by_length, len(by_length) // 256 + 1):
        if len(some):
            stop = np.searchsorted(-lengths, -shortest[some].min(), "right")
            for query, scores in zip(some, queries[some] @ vectors[:stop].T, strict=True):
                keep(query, slice(stop), scores)
    return found


def _meet(queries: DataFrame, vectors: DataFrame, keys: list[str], k: int) -> DataFrame:
    """``best_of_bucket`` for the queries and vectors that share ``keys``."""

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if len(left) and len(right):
            found = best_of_bucket(
                left["id"].to_numpy(), _matrix(left["vector"]), left["bar"].to_numpy(), right["id"].to_numpy(), _matrix(right["vector"]), k
            )
        columns = (
            np.repeat(np.array([f[0] for f in found], np.int64), [len(f[1]) for f in found]),
            np.concatenate([np.empty(0, np.int64), *[f[1] for f in found]]),
            np.concatenate([np.empty(0), *[f[2] for f in found]]),
        )
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))

    return queries.groupBy(*keys).cogroup(vectors.groupBy(*keys)).applyInArrow(run, _RESULT)


def _part(parts: Column) -> Column:
    return F.pmod(F.xxhash64("id"), parts).cast("int")


def _pairs(first: Column, last: Column, parts: Column) -> Column:
    """``(level, part)`` for all levels from ``first`` to ``last`` and all parts that each is cut into."""
    levels = F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<int>"))

    def of_level(level: Column) -> Column:
        numbers = F.when(parts[level] > 0, F.sequence(F.lit(0), parts[level] - 1)).otherwise(F.array().cast("array<int>"))
        return F.transform(numbers, lambda part: F.struct(level.alias("level"), part.alias("part")))

    return F.flatten(F.transform(levels, of_level))


def _counts(rows: DataFrame, level: str, levels: int, rows_each: int) -> Column:
    """Into how many parts each of a few levels is to be cut."""
    counts = dict(rows.groupBy(level).count().collect())
    return F.array(*[F.lit(-(-counts.get(i, 0) // rows_each)) for i in range(levels)])


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: for each row of ``queries`` the ``k`` rows of ``vectors`` with the highest inner products.

    Both tables have an id and a vector. Rows with a query's own id are no
    match for it; ties go to the smaller id; with fewer than ``k`` others, all
    are returned. Products are sums in double precision, so those of integers
    are exact up to 2**53. Vectors that are null, empty, or hold null or
    non-finite components, and rows without an id, take no part. Vectors of
    different dimensions don't meet. Of queries with the same id, the one with
    the lowest components counts; repeated rows of ``vectors`` each take a
    place. Empty tables give no rows. Other columns are not read.
    """
    ship_package(vectors.sparkSession)

    def usable(rows: DataFrame) -> DataFrame:
        vector = F.col(vector_col)
        finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf")))
        found = rows.where(finite & (F.size(vector) > 0) & F.col(id_col).isNotNull())
        found = found.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"), F.size(vector).alias("size"))
        squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
        return found.withColumn("length", F.sqrt(squares))

    base = stored(usable(vectors), "vectors-by-length")
    rows = base.count()
    buckets = min(BUCKETS, rows // BUCKET_ROWS + 1)
    cuts = [i / buckets for i in range(1, buckets)]
    bounds = sorted(set(base.agg(F.percentile_approx("length", cuts or [1.0], 10_000)).first()[0] or []), reverse=True) if cuts else []
    # Bucket 0 has the longest vectors; a bucket's vectors are no longer than the bound before it.
    base = base.withColumn("level", F.size(F.filter(F.array(*map(F.lit, bounds)), lambda bound: F.col("length") <= bound)) if bounds else F.lit(0))
    longest = dict(base.groupBy("level").agg(F.max("length")).collect())
    parts = _counts(base, "level", len(bounds) + 1, BUCKET_ROWS)
    base = base.withColumn("part", _part(parts[F.col("level")]))

    asked = usable(queries).groupBy("id").agg(F.min(F.struct("vector", "size", "length")).alias("q")).select("id", "q.*")
    asked = stored(asked, "queries")
    blocks = F.lit(asked.count() // QUERY_ROWS + 1)
    start = (F.col("level") == min(longest, default=0)) & (F.col("part") == 0)
    first = stored(
        _meet(
            asked.withColumn("bar", F.lit(float("-inf"))).withColumn("block", _part(blocks)),
            base.where(start).withColumn("block", F.explode(F.sequence(F.lit(0), blocks - 1))),
            ["size", "block"],
            k,
        ),
        "first-products",
    )
    bars = first.groupBy(F.col("query_id").alias("id")).agg(F.when(F.count("*") >= k, F.min("score")).alias("bar"))
    reach = F.array(*[F.lit(float(longest.get(i, 0.0))) for i in range(len(bounds) + 1)])
    enough = F.size(F.filter(reach, lambda length: length * F.col("length") >= F.col("bar") * (1 - SLACK)))
    last = F.when(F.col("bar") > 0, F.greatest(enough - 1, F.lit(0))).otherwise(len(bounds)).cast("int")
    barred = stored(
        asked.join(bars, "id", "left").withColumn("bar", F.coalesce("bar", F.lit(float("-inf")))).withColumn("last", last), "queries-with-bars"
    )
    query_parts = _counts(barred, "last", len(bounds) + 1, QUERY_ROWS)
    sent = barred.withColumn("block", _part(query_parts[F.col("last")])).select(
        "id", "vector", "size", "bar", "last", "block", F.explode(_pairs(F.lit(0), F.col("last"), parts)).alias("meet")
    )
    met = base.where(~start).select("id", "vector", "size", "level", "part", F.explode(_pairs(F.col("level"), F.lit(len(bounds)), query_parts)).alias("meet"))
    rest = _meet(
        sent.select("id", "vector", "size", "bar", "last", "block", F.col("meet.level").alias("level"), F.col("meet.part").alias("part")),
        met.select("id", "vector", "size", "level", "part", F.col("meet.level").alias("last"), F.col("meet.part").alias("block")),
        ["size", "level", "part", "last", "block"],
        k,
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return first.unionByName(rest).withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
