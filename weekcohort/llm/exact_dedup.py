"""Exact deduplication by naming text blocks with integers.

Texts are cut into blocks of a fixed size. Equal blocks get the same integer
name, by sorting; then neighbouring names are paired and each distinct pair is
named in turn, until one name stands for the whole document. Names come from
comparing values, never from trusting a hash, so two documents share an
identity only if their texts are equal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekcohort.llm.shared import lower_ascii, stored, unused_name

#: Characters in a block. Most documents fit into one.
BLOCK_CHARS = 16384
#: Values are sorted inside this many hash groups, so no sort spans the corpus.
NAME_GROUPS = 1 << 20
#: A block is common when it is more than one in this many; so there are fewer common blocks than this.
COMMON_ONE_IN = 1000


def _name(*values: str) -> Column:
    """An integer for each distinct value: its rank inside its hash group, with the group in the low digits."""
    group = F.pmod(F.xxhash64(*values), F.lit(NAME_GROUPS))
    rank = F.dense_rank().over(Window.partitionBy(group).orderBy(*values))
    return rank.cast("long") * NAME_GROUPS + group


def _blocks(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    text = lower_ascii(F.col(text_col))
    pieces = F.when(
        F.char_length("_text") > BLOCK_CHARS, F.regexp_extract_all("_text", F.lit(f"(?s).{{1,{BLOCK_CHARS}}}+"), F.lit(0))
    ).otherwise(F.array("_text"))
    return (
        docs.select(F.col(id_col).alias("doc_id"), text.alias("_text"))
        .select("doc_id", F.sha2("_text", 256).alias("text_sha256"), pieces.alias("_pieces"))
        .select("doc_id", "text_sha256", F.size("_pieces").alias("blocks"), F.posexplode("_pieces").alias("at", "block"))
    )


def _common_blocks(blocks: DataFrame) -> DataFrame:
    """Names of the common blocks; fewer than ``COMMON_ONE_IN`` rows but for hash collisions.

    They are found by counting hashes, with partial sums before the shuffle,
    and get negative names, which the other blocks never have.
    """
    counts = blocks.groupBy(F.xxhash64("block").alias("hash")).agg(F.count("*").alias("n"))
    total = counts.agg(F.sum("n").alias("total"))
    often = counts.join(F.broadcast(total), F.col("n") * COMMON_ONE_IN > F.col("total")).where("n > 1").select("hash")
    found = (
        blocks.withColumn("hash", F.xxhash64("block")).join(F.broadcast(often), "hash", "left_semi").select("block").distinct()
    )
    return found.select("block", (-_name("block")).alias("common_name"))


def _named_blocks(blocks: DataFrame) -> DataFrame:
    """Blocks with their integer names in place of their text.

    Common blocks take their names from a small broadcast table and are spread
    over the hash groups for the sort, so that a text which makes up a third of
    the corpus does not meet in one task. Only here does text cross the network, once.
    """
    common = stored(_common_blocks(blocks), "common-blocks")
    known = blocks.join(F.broadcast(common), "block", "left").select(
        "doc_id",
        "text_sha256",
        "blocks",
        "at",
        "common_name",
        F.when(F.col("common_name").isNull(), F.col("block")).alias("block"),
        F.when(F.col("common_name").isNull(), F.xxhash64("block")).otherwise(F.xxhash64("doc_id", "at")).alias("spread"),
    )
    group = F.pmod("spread", F.lit(NAME_GROUPS))
    rank = F.dense_rank().over(Window.partitionBy(group).orderBy("block"))
    return known.select(
        "doc_id",
        "text_sha256",
        "blocks",
        "at",
        F.coalesce("common_name", rank.cast("long") * NAME_GROUPS + group).alias("name"),
    )


def _paired(names: DataFrame) -> DataFrame:
    """One round: neighbours become pairs and every distinct pair gets a name."""
    pairs = names.groupBy("doc_id", "text_sha256", "blocks", F.floor(F.col("at") / 2).cast("int").alias("at")).agg(
        F.max(F.when(F.col("at") % 2 == 0, F.col("name"))).alias("left_name"),
        F.coalesce(F.max(F.when(F.col("at") % 2 == 1, F.col("name"))), F.lit(0)).alias("right_name"),
    )
    known = pairs.select("left_name", "right_name").distinct()
    known = known.select("left_name", "right_name", _name("left_name", "right_name").alias("name"))
    return pairs.join(known, ["left_name", "right_name"]).select("doc_id", "text_sha256", "blocks", "at", "name")


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Which documents have equal texts, and which one of them stays.

    Texts are equal when they are identical after lower-casing A-Z; a null
    text is an empty one. Of equal texts the one with the largest id stays; a
    null id is the smallest. Rows that repeat both id and text are one
    document. Returns ``doc_id, keep_id, group_size, kept, text_sha256``, a row
    per document; an empty table gives no rows. Other columns are not read.
    """
    level = stored(_named_blocks(_blocks(docs, id_col, text_col)), "block-names")
    whole = level.where("blocks = 1").select("doc_id", "text_sha256", "blocks", "name").distinct()
    longest = level.agg(F.max("blocks")).first()[0] or 0
    level, width = level.where("blocks > 1"), 1
    while width < longest:
        level, width = stored(_paired(level), "pair-names"), width * 2
        done = (F.col("blocks") <= width) & (F.col("blocks") > width // 2)
        whole = whole.unionByName(level.where(done).select("doc_id", "text_sha256", "blocks", "name"))
        level = level.where(F.col("blocks") > width)
    # Stored, so that the join shuffles both sides anew and can split the rows of a very common text.
    groups = stored(whole.groupBy("blocks", "name").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")), "text-groups")
    return whole.join(groups, ["blocks", "name"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row for each distinct text, all columns as they were."""
    name = unused_name(docs, "text_key")
    key = F.struct(F.col(id_col).alias("id"), F.sha2(lower_ascii(F.col(text_col)), 256).alias("text"))
    kept = duplicate_groups(docs, id_col, text_col).where("kept")
    kept = kept.select(F.struct(F.col("doc_id").alias("id"), F.col("text_sha256").alias("text")).alias(name))
    return docs.withColumn(name, key).join(kept, name, "left_semi").dropDuplicates([name]).drop(name)
