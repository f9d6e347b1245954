"""Near-duplicate embeddings by random-hyperplane hashing.

A vector's signature in a table is the sign pattern of its products with random
hyperplanes. Vectors that share a label and a signature in any table are compared
by exact cosine. Buckets are compared in blocks of bounded size, as matrix
products, and what leaves a block is a count for each vector and a few edges
that keep groups connected, not a row for each pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weekcohort.llm.components import connected_components
from weekcohort.llm.shared import ship_package, stored

MIN_COSINE = 0.98
#: Chance of a pair just at the threshold to share no signature.
MISSED = 1e-4
#: Vectors of a bucket that are compared with each other at once.
BLOCK_ROWS = 1024
SEED = 9


def tables_needed(bits: int, cosine: float = MIN_COSINE, missed: float = MISSED) -> int:
    """Tables of ``bits`` hyperplanes that find a pair of this cosine but for the chance ``missed``."""
    same = (1 - np.arccos(cosine) / np.pi) ** bits
    return int(np.ceil(np.log(missed) / np.log1p(-same)))


def signatures(vectors: np.ndarray, bits: int, tables: int) -> np.ndarray:
    """Row by row, the signature in each table."""
    planes = np.random.default_rng(SEED).standard_normal((vectors.shape[1], tables * bits))
    signs = (vectors @ planes > 0).reshape(len(vectors), tables, bits)
    return signs @ (1 << np.arange(bits, dtype=np.int64))


def _groups_within(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the lowest row it is connected to."""
    low = np.arange(len(linked))
    reach = linked | np.eye(len(linked), dtype=bool)
    while True:
        new = np.where(reach, low, len(low)).min(axis=1)
        new = new[new]
        if (new == low).all():
            return low
        low = new


def compare_block(ids: np.ndarray, copies: np.ndarray, sides: np.ndarray, units: np.ndarray, marks: np.ndarray, table: int, cosine: float) -> list[tuple]:
    """``node, partner, links`` for the links inside one block or between two blocks of a bucket.

    ``marks`` has all signatures: a pair that shares an earlier one was counted in that table.
    """
    linked = units @ units.T >= cosine
    np.fill_diagonal(linked, False)
    if sides.any() and not sides.all():
        linked &= sides[:, None] != sides[None, :]
    a, b = np.nonzero(np.triu(linked))
    fresh = ~(marks[a, :table] == marks[b, :table]).any(axis=1) if table else np.ones(len(a), bool)
    counts = np.bincount(a[fresh], copies[b[fresh]], len(ids)) + np.bincount(b[fresh], copies[a[fresh]], len(ids))
    low = _groups_within(linked)
    return [(int(ids[i]), int(ids[low[i]]), int(counts[i])) for i in np.flatnonzero((counts > 0) | (low != np.arange(len(ids))))]


def _compare_buckets(members: DataFrame, cosine: float) -> DataFrame:
    """Run ``compare_block`` on every bucket's blocks; rows of one comparison must follow each other in a partition."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[tuple] = []
        key, out = None, []

        def finish() -> None:
            if len(kept) > 1:
                ids, copies, sides, vectors, marks = (np.array(c) for c in zip(*kept, strict=True))
                units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
                out.extend(compare_block(ids, copies, sides, units, marks, key[1], cosine))
            kept.clear()

        def flush() -> pa.RecordBatch:
            columns = zip(*out, strict=True) if out else ((), (), ())
            made = pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["node", "partner", "links"])
            out.clear()
            return made

        for batch in batches:
            meets, tables, *rest = (column.to_pylist() for column in batch.columns)
            for now, row in zip(zip(meets, tables, strict=True), zip(*rest, strict=True), strict=True):
                if now != key:
                    finish()
                    key = now
                kept.append(row)
            yield flush()
        finish()
        yield flush()

    ship_package(members.sparkSession)
    return members.mapInArrow(run, "node long, partner long, links long")


def near_duplicate_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    cosine: float = MIN_COSINE,
    bits: int | None = None,
) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for each row of ``vectors``.

    Two vectors with the same label are linked if their cosine, in double
    precision, is at least ``cosine`` and hashing finds the pair; pairs at the
    threshold are missed with a chance of ``MISSED``. ``bits`` grows by one with each doubling of the
    table unless given, so that buckets of unrelated vectors stay small. Equal
    vectors are compared once and count each other. Vectors that are null, of
    zero length, or hold null or non-finite components, rows without a label,
    and rows without an id have no links and are their own component; so are
    all rows of an empty table, which gives none. Ids should be unique. Other columns
    are not read.
    """
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    rows = stored(
        vectors.select(
            F.col(id_col).cast("long").alias("vec_id"),
            F.col(label_col).alias("label"),
            F.when(finite & F.col(label_col).isNotNull() & F.col(id_col).isNotNull(), vector).alias("vector"),
        ),
        "vectors",
    )
    usable = rows.where("vector IS NOT NULL")
    distinct = stored(
        usable.groupBy("label", "vector").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")), "distinct-vectors"
    )
    bits = bits or max(8, int(np.ceil(np.log2(distinct.count() + 1))))
    tables = tables_needed(bits, cosine)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(1).to_pylist()
            marks: list = [None] * len(values)
            for size in {len(v) for v in values}:
                at = [i for i, v in enumerate(values) if len(v) == size]
                for i, found in zip(at, signatures(np.array([values[i] for i in at]), bits, tables).tolist(), strict=True):
                    marks[i] = found
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(marks, pa.list_(pa.int64()))], ["node", "marks"])

    ship_package(vectors.sparkSession)
    marked = stored(distinct.select("node", "vector").mapInArrow(sign, "node long, marks array<long>"), "signatures")
    known = distinct.join(marked, "node").withColumn("size", F.size("vector"))
    known = stored(known, "signed-vectors")
    bucket = ["label", "size", "table", "mark"]
    placed = known.select("node", "label", "size", F.posexplode("marks").alias("table", "mark"))
    shared = placed.groupBy(*bucket).agg(F.count("*").alias("rows")).where("rows > 1")
    blocks = F.ceil(F.col("rows") / BLOCK_ROWS).cast("int")
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    meeting = (
        placed.join(shared, bucket)
        .withColumn("blocks", blocks)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            "node",
            "table",
            F.xxhash64(*bucket, F.least("own", "other"), F.greatest("own", "other")).alias("meet"),
            (F.col("own") > F.col("other")).alias("side"),
        )
    )
    members = (
        meeting.join(known, "node")
        .select("meet", "table", "node", "copies", "side", "vector", "marks")
        .repartition("meet", "table")
        .sortWithinPartitions("meet", "table")
    )
    links = stored(_compare_buckets(members, cosine), "vector-links")
    groups = connected_components(links.select(F.col("node").alias("a"), F.col("partner").alias("b")))
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    summary = (
        distinct.join(counts, "node", "left")
        .join(groups, "node", "left")
        .select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id"))
    )
    return (
        rows.join(summary, ["label", "vector"], "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )
