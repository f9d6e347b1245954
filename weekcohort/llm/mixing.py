"""Mixing of sources to target weights.

Each source's documents are laid end to end and cut into blocks of a fixed
number of words. A source's share of the mix is a number of slots. Every slot
draws its output shard at random, so the sources' counts in the shards are
multinomial while each source's total is exact. A slot takes the block that a
pseudorandom permutation of the source's block numbers gives it, and documents
get their places by joining on source and block number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekcohort.llm.shared import stored, unused_name, with_start

BLOCK_WORDS = 256
#: Slots in an output shard, on average.
SHARD_SLOTS = 65536
#: Slots that one task makes.
SLOTS_AT_ONCE = 1 << 16
#: A word is used at most so many times.
MOST_REPEATS = 3
ROUNDS = 12
SEED = 20
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words of a text, which ASCII white space parts; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """Targets of all sources, from ``source, source_size``.

    Sources in code point order, null last, weigh 1, 2, 3 and so on in turn and
    share the sum of all sizes by weight. None gets more than ``MOST_REPEATS``
    times its size; what that leaves over goes to the others by weight. Sorted
    by how soon they reach that bound, the sources at it come first, so one
    pass finds the level at which the rest share. There is a row for each
    source, and only these rows meet in one task.
    """
    ranked = sizes.withColumn(
        "source_no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())).cast("long")
    ).withColumn("weight", ((F.col("source_no") - 1) % 3 + 1).cast("double"))
    most = F.col("source_size").cast("double") * MOST_REPEATS
    soonest = Window.orderBy(most / F.col("weight"), "source_no")
    everything = Window.partitionBy()
    level = (
        F.sum("source_size").over(everything)
        - F.coalesce(F.sum(most).over(soonest.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    ) / F.sum("weight").over(soonest.rowsBetween(0, Window.unboundedFollowing))
    full = ranked.withColumn("level", level).withColumn("full", most <= F.col("level") * F.col("weight"))
    shared = F.max(F.when(~F.col("full"), F.col("level"))).over(everything)
    return full.select(
        "source", "source_no", "source_size", F.when(F.col("full"), most).otherwise(shared * F.col("weight")).alias("target")
    )


def permuted(number: Column, size: Column, *key: Column) -> Column:
    """A pseudorandom permutation of 0 to ``size`` - 1 that ``key`` selects, applied to ``number``.

    In each round a number and its mirror image about a random point change
    places or not, as a hash of the larger of the two decides.
    """

    def swap_or_not(at: Column, turn: Column) -> Column:
        point = F.pmod(F.xxhash64(*key, turn, F.lit("point")), size)
        other = F.pmod(point - at + size, size)
        return F.when(F.xxhash64(*key, turn, F.greatest(at, other)).bitwiseAND(F.lit(1)) == 1, other).otherwise(at)

    return F.aggregate(F.array(*[F.lit(i) for i in range(ROUNDS)]), number, swap_or_not)


def mixed_slots(targets: DataFrame) -> DataFrame:
    """``source_no, block, words, in_pass, shard, slot``: which block each slot of the mix takes, and how many of its words.

    A source is used in full passes and then in part. Each pass goes through the
    full blocks in an order of its own and ends with the shorter last block; the
    last slot takes only the words that are missing to the target.
    """
    words = F.round("target").cast("long")
    full, rest = F.floor(F.col("source_size") / BLOCK_WORDS), F.col("source_size") % BLOCK_WORDS
    passes = (
        targets.where("source_size > 0")
        .select("source_no", "source_size", words.alias("wanted"), full.alias("full"), rest.alias("rest"))
        .withColumn("in_pass", F.explode(F.sequence(F.lit(0), F.lit(MOST_REPEATS - 1))))
        .withColumn("wanted", F.least(F.col("wanted") - F.col("in_pass") * F.col("source_size"), "source_size"))
        .where("wanted > 0")
        .withColumn("slots", F.ceil(F.col("wanted") / BLOCK_WORDS))
    )
    total = F.sum("slots").over(Window.partitionBy())
    dealt = (
        passes.withColumn("shards", F.ceil(total / SHARD_SLOTS))
        .withColumn("first", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slots") - 1, F.lit(SLOTS_AT_ONCE).cast("long"))))
    )
    # A row each for many slots; without a number of partitions, Spark would put such few rows into one task.
    dealt = dealt.repartition(max(1, dealt.count())).withColumn(
        "slot", F.explode(F.sequence("first", F.least("slots", F.col("first") + SLOTS_AT_ONCE) - 1))
    )
    which = [F.lit(SEED), F.col("source_no"), F.col("in_pass")]
    return dealt.select(
        "source_no",
        F.when(F.col("slot") < F.col("full"), permuted(F.col("slot"), F.greatest("full", F.lit(1)), *which))
        .otherwise(F.col("full"))
        .alias("block"),
        F.least(F.lit(BLOCK_WORDS), F.col("wanted") - F.col("slot") * BLOCK_WORDS).cast("long").alias("words"),
        "in_pass",
        F.pmod(F.xxhash64(*which, "slot", F.lit("shard")), F.col("shards")).alias("shard"),
        (F.col("in_pass") * (F.col("full") + 1) + F.col("slot")).alias("slot"),
    )


def placed_documents(docs: DataFrame, id_col: str, text_col: str, source_col: str) -> tuple[DataFrame, DataFrame]:
    """Each document with its size and its place in its source, and the targets of the sources."""
    sized = stored(
        docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size")),
        "document-sizes",
    )
    targets = stored(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size"))), "source-targets")
    known = sized.join(targets, sized["source"].eqNullSafe(targets["source"])).drop(sized["source"])
    return with_start(known, "source_no", ["doc_id", "size"], F.col("size"), "at"), targets


def mixed_parts(placed: DataFrame, targets: DataFrame) -> DataFrame:
    """The parts of documents in the mix: ``doc_id, in_pass, first, words, shard, slot``, words counted from 0 in the document."""
    end = F.col("at") + F.col("size")
    blocks = placed.where("size > 0").select(
        "doc_id",
        "source_no",
        "at",
        "size",
        F.explode(F.sequence(F.floor(F.col("at") / BLOCK_WORDS), F.floor((end - 1) / BLOCK_WORDS))).alias("block"),
    )
    start = F.col("block") * BLOCK_WORDS
    first, last = F.greatest("at", start), F.least(F.col("at") + F.col("size"), start + F.col("words"))
    # The slots come from a row for each source, so Spark takes them for few; they grow with the corpus.
    return (
        blocks.join(mixed_slots(targets).hint("merge"), ["source_no", "block"])
        .select("doc_id", "in_pass", (first - F.col("at")).alias("first"), (last - first).alias("words"), "shard", "slot")
        .where("words > 0")
    )


def mix_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """What the mix takes of each document, and where it goes: ``doc_id, size, source_size, target, taken, parts``.

    Sizes are in words; ``target`` is the document's source's share and
    ``taken`` counts repeats. ``parts`` is an array of ``shard, slot, first, words``,
    sorted: the output shard and the slot, numbered in the document's source,
    that take ``words`` words of the document from ``first`` on. The mix is the same in every run. A null source is
    a source of its own, null and empty texts have size 0 and nothing of them is
    taken. Ids should be unique: rows that repeat one count each other's words
    as taken. An empty table gives no rows. Other columns are not read.
    """
    placed, targets = placed_documents(docs, id_col, text_col, source_col)
    placed = stored(placed, "placed-documents")
    part = F.struct("shard", "slot", "first", "words")
    taken = mixed_parts(placed, targets).groupBy("doc_id").agg(F.sum("words").alias("taken"), F.sort_array(F.collect_list(part)).alias("parts"))
    return placed.join(taken.withColumnRenamed("doc_id", "_id"), F.col("doc_id").eqNullSafe(F.col("_id")), "left").select(
        "doc_id",
        "size",
        "source_size",
        "target",
        F.coalesce("taken", F.lit(0).cast("long")).alias("taken"),
        F.coalesce("parts", F.array().cast(taken.schema["parts"].dataType)).alias("parts"),
    )


def joined(parts: Column) -> Column:
    """The runs of ``parts``, an array of ``in_pass, first, words`` in order: parts that follow one another in a pass are one."""

    def follows(part: Column, before: Column) -> Column:
        same = (before["in_pass"] == part["in_pass"]) & (before["first"] + before["words"] == part["first"])
        return F.coalesce(same, F.lit(False))

    starts = F.filter(parts, lambda part, i: ~follows(part, F.get(parts, i - 1)))
    ends = F.filter(parts, lambda part, i: ~follows(F.get(parts, i + 1), part))
    return F.zip_with(
        starts, ends, lambda start, end: F.struct(start["first"].alias("first"), (end["first"] + end["words"] - start["first"]).alias("words"))
    )


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mix itself: a row for each run of words that a pass takes of a document, with all columns of ``docs``.

    A text is cut only where the pass leaves words out, not between blocks that
    are both taken. It keeps the white space that follows each of its words; all
    other columns are as they were. A document that its source repeats
    comes up to ``MOST_REPEATS`` times, one that the share leaves out not at all.
    """
    placed, targets = placed_documents(docs, id_col, text_col, source_col)
    mix_id, mix_parts, mix_text = (unused_name(docs, stem) for stem in ("mix_id", "mix_parts", "mix_text"))
    parts = mixed_parts(placed, targets).select(F.col("doc_id").alias(mix_id), "in_pass", "first", "words")
    own = parts.groupBy(mix_id).agg(F.sort_array(F.collect_list(F.struct("in_pass", "first", "words"))).alias(mix_parts))
    words_with_space = F.regexp_extract_all(text_col, F.lit(r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*+"), F.lit(0))

    def part_texts(words: Column) -> Column:
        def text_of(part: Column) -> Column:
            some = F.slice(words, (part["first"] + 1).cast("int"), part["words"].cast("int"))
            return F.when((part["first"] == 0) & (part["words"] == F.size(words)), F.col(text_col)).otherwise(F.array_join(some, ""))

        return F.transform(joined(F.col(mix_parts)), text_of)

    # As a variable of the outer function, a text's words are found once, not for each of its parts.
    texts = F.flatten(F.transform(F.array(words_with_space), part_texts))
    return (
        docs.join(own, F.col(id_col).eqNullSafe(F.col(mix_id)))
        .withColumn(mix_text, F.explode(texts))
        .select(*[F.col(mix_text).alias(c) if c == text_col else F.col(c) for c in docs.columns])
    )
