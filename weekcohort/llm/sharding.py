"""Assignment of records to weighted shards by rendezvous hashing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekcohort.llm.shared import with_start


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard, from 0, whose score for ``key`` is the highest.

    Each shard's score depends only on the key, the shard and its weight.
    Adding a shard therefore moves records only into it, about its share of the
    weights, and removing one moves only its own. A null key is a key like any other.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a weight above zero")
    scores = []
    for shard, weight in enumerate(weights):
        # 52 hash bits as a number strictly between 0 and 1
        draw = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 12).cast("double") + 0.5) / float(1 << 52)
        scores.append(F.struct((F.log(draw) / float(weight)).alias("score"), F.lit(shard).alias("shard")))
    return (F.greatest(*scores) if len(scores) > 1 else scores[0])["shard"]


def shard_records(
    docs: DataFrame, weights: Sequence[float], id_col: str = "doc_id", text_col: str = "text", added: float = 1.0
) -> DataFrame:
    """A row for each row of ``docs`` with its shard and its place there.

    ``shard`` depends on the id and the weights alone; ``grown_shard`` is the
    shard after one more, of weight ``added``, joins. ``slot`` numbers a
    shard's rows from 0 without gaps. ``size`` is the text's UTF-8 bytes and one
    more for its end, ``text_crc32`` the checksum of those bytes; a null text has
    no bytes. Rows with equal ids share a shard. An empty table gives no rows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    key = F.col(id_col).cast("long")
    placed = docs.select(
        key.alias("doc_id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        rendezvous_shard(key, weights).alias("shard"),
        rendezvous_shard(key, [*weights, added]).alias("grown_shard"),
    )
    return with_start(placed, "shard", ["doc_id", "text_crc32", "size"], F.lit(1), "slot")
