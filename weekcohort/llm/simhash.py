"""Near-duplicate documents by SimHash fingerprints.

A fingerprint is a 64-bit majority vote over the hashes of a document's word
shingles. Fingerprints that differ in at most two bits are linked. Candidates
come from pigeonring filtering: of three segments in a ring, two differing bits
leave one segment equal and the chain of it and its successor with at most one
difference. Only fingerprints that share such a chain are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekcohort.llm.components import connected_components
from weekcohort.llm.shared import ship_package, stored

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42
#: Lowest bit and width of the three segments.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: Chains shared by more fingerprints than this are linked without listing pairs.
PAIRED_UP_TO = 32

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of one text; zero if it has no words."""
    words = (text or "").encode("utf-8", "replace").translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1])).tolist()
    ends = (ends[shingle_words - 1 :] - 1).tolist() or [len(joined)]
    votes, digest = np.zeros(64, np.int64), xxhash.xxh64_intdigest
    for i in range(0, len(ends), _HASHES_AT_ONCE):
        part = [digest(joined[s:e], SEED) for s, e in zip(starts[i:], ends[i : i + _HASHES_AT_ONCE], strict=False)]
        bits = np.unpackbits(np.array(part, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(ends), bitorder="little").view("<u8")[0])


def fingerprints(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """``doc_id, bits`` with the fingerprint as a signed 64-bit integer."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], "<u8").view("<i8")
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.int64())], ["doc_id", "bits"])

    ship_package(docs.sparkSession)
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), text_col).mapInArrow(run, "doc_id long, bits long")


def _segment(i: int) -> Column:
    low, width = SEGMENTS[i % 3]
    return F.shiftrightunsigned("bits", low).bitwiseAND(F.lit((1 << width) - 1))


def _one_more(key: Column, width: int) -> Column:
    """``key`` with each unset bit of its lowest ``width`` set in turn."""
    ones = F.array(*[F.lit(1 << bit).cast("long") for bit in range(width)])
    return F.transform(F.filter(ones, lambda one: key.bitwiseAND(one) == 0), lambda one: key.bitwiseOR(one))


def _chains(flipped: bool) -> Column:
    """Keys of the three chains that start at each segment; with ``flipped`` also those one set bit away.

    Of two chains that differ in one bit, exactly one reaches the other by setting a bit.
    """
    keys = []
    for i in range(3):
        width = SEGMENTS[(i + 1) % 3][1]
        key = F.shiftleft(_segment(i), width).bitwiseOR(_segment(i + 1)).bitwiseOR(F.lit(i << 61).cast("long"))
        keys.append(F.array(key))
        if flipped:
            keys.append(_one_more(key, width))
    return F.concat(*keys)


def _close(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= MAX_DISTANCE


def near_links(prints: DataFrame) -> DataFrame:
    """Links ``a, b`` between distinct fingerprints (``node, bits``) at most two bits apart.

    The links connect exactly the fingerprints that such pairs connect. A
    chain shared by many fingerprints would give a pair for each two of them;
    instead each of its fingerprints is spread over the 64 values one bit away
    and tied to the smallest node that meets it there. Two fingerprints meet
    if and only if they are at most two bits apart, so nothing is lost.

    Each fingerprint gives dozens of probes, which Spark's size estimate doesn't
    see. The merge hint keeps it from broadcasting them, which would fill the
    driver's memory.
    """
    indexed = stored(prints.select("node", "bits", F.explode(_chains(flipped=False)).alias("chain")), "chains")
    sharing = indexed.groupBy("chain").agg(F.count("*").alias("sharing"))
    many = stored(sharing.where(F.col("sharing") > PAIRED_UP_TO).select("chain"), "common-chains")
    probes = prints.select("node", "bits", F.explode(_chains(flipped=True)).alias("chain"))
    few = indexed.join(many, "chain", "left_anti").select("chain", F.col("node").alias("b"), F.col("bits").alias("other"))
    links = (
        probes.join(few.hint("merge"), "chain").where((F.col("node") != F.col("b")) & _close("bits", "other")).select(F.col("node").alias("a"), "b")
    )
    if many.isEmpty():
        return links
    flips = F.array(F.lit(0).cast("long"), *[F.shiftleft(F.lit(1).cast("long"), b) for b in range(64)])
    met = (
        probes.join(many, "chain", "left_semi")
        .select("node", "bits")
        .distinct()
        .select("node", F.explode(F.transform(flips, lambda flip: F.col("bits").bitwiseXOR(flip))).alias("middle"))
        .select(F.col("node").alias("a"), F.min("node").over(Window.partitionBy("middle")).alias("b"))
        .where("a != b")
    )
    return links.unionByName(met)


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for each row of ``docs``.

    ``component_id`` is the smallest id that links of at most two differing
    bits reach, the document's own included. Null and empty texts have
    fingerprint zero and are linked like others. Rows without an id get the
    component of their fingerprint, or null if only such rows have it. An
    empty table gives no rows. Other columns are not read.
    """
    prints = stored(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    distinct = stored(prints.groupBy("bits").agg(F.min("doc_id").alias("node")), "distinct-fingerprints")
    groups = connected_components(near_links(distinct.where("node IS NOT NULL")))
    named = distinct.join(groups, "node", "left").select("bits", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near duplicates, all columns as they were.

    The document with the smallest id stays. Rows that repeat an id are
    treated alike, and rows without one stay.
    """
    gone = near_duplicates(docs, id_col, text_col).where("doc_id != component_id").select(F.col("doc_id").alias(id_col))
    return docs.join(gone.distinct(), id_col, "left_anti").select(*docs.columns)
