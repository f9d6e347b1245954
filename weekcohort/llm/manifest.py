"""A Merkle manifest of a dataset: one digest for all of it, and a proof for each row.

Rows are leaves of a tree for each source, in order of their ids; the trees' tops
are leaves of one more tree. Levels are built several at a time: every group of
neighbouring nodes is hashed up to its common ancestor, and only that is stored.
Proofs are read from the top down. The nodes in between are made again from the
stored ones below them, give their siblings to each leaf, and are dropped. All
that is ever sorted or shuffled is digests; texts are hashed where they are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekcohort.llm.shared import stored

FAN_OUT = 3
#: Levels from one stored one to the next; a group has ``FAN_OUT`` to this power nodes.
LEVELS_APART = 4
_GROUP = FAN_OUT**LEVELS_APART


def digest(*parts: Column) -> Column:
    """Lowercase hex SHA-256 of the parts one after the other."""
    return F.sha2(F.concat(*parts), 256)


def encoded(value: Column) -> Column:
    """A value so that no other list of values gives the same text: its length in bytes and itself, or ``-`` for null."""
    value = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))


def leaf(*values: Column) -> Column:
    """Digest of a row with these values."""
    return digest(*[encoded(v) for v in values])


def refolded(start: Column, path: Column) -> Column:
    """The root that a leaf with digest ``start`` gives with the siblings of ``path``."""
    return F.aggregate(path, start, lambda node, level: digest(level["before"], node, level["after"]))


def _numbered(rows: DataFrame, order: list[str | Column]) -> DataFrame:
    """``rows`` with the place ``at`` of each in its ``tree`` and the tree's ``height``.

    Rows are sorted over ranges of tree and order together, so a large tree
    spreads over many tasks, and each range only has to know how many rows of
    its first tree lie before it.
    """
    ordered = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ordered = stored(ordered.withColumn("part", F.spark_partition_id()).withColumn("row", F.monotonically_increasing_id()), "manifest-leaves")
    whole = Window.partitionBy("tree")
    ranges = ordered.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("rows")).select(
        "tree",
        "part",
        (F.sum("rows").over(whole.orderBy("part")) - F.col("rows") - F.col("first")).alias("shift"),
        F.sum("rows").over(whole).alias("size"),
    )
    powers = F.array(*[F.lit(FAN_OUT**k) for k in range(39)])
    height = F.size(F.filter(powers, lambda power: power < F.col("size")))
    return ordered.join(ranges, ["tree", "part"]).withColumn("at", F.col("row") + F.col("shift")).withColumn("height", height).drop("part", "row", "shift", "size")


def _next_level(nodes: Column) -> Column:
    runs = F.sequence(F.lit(1), F.size(nodes), F.lit(FAN_OUT))
    return F.transform(runs, lambda first: digest(F.array_join(F.slice(nodes, first, FAN_OUT), "")))


def _grouped(nodes: DataFrame, level: int, columns: list[str]) -> DataFrame:
    """Neighbouring nodes of ``level`` as arrays ``level_0``, with the levels above them up to the next stored one."""
    groups = nodes.groupBy("tree", F.floor(F.col("at") / _GROUP).alias("group"), "height").agg(
        F.array_sort(F.collect_list(F.struct("at", *columns))).alias("nodes")
    )
    groups = groups.withColumn("level_0", F.col("nodes.node")).withColumn("levels", F.greatest(F.least(F.col("height") - level, F.lit(LEVELS_APART)), F.lit(0)))
    for k in range(LEVELS_APART):
        below = F.col(f"level_{k}")
        groups = groups.withColumn(f"level_{k + 1}", F.when(F.col("levels") > k, _next_level(below)).otherwise(below))
    return groups


def _siblings(place: Column, k: int) -> Column:
    """What stands before and after the ancestor, ``k`` levels up, of the node at ``place`` of its group."""
    nodes, own = F.col(f"level_{k}"), F.floor(place / FAN_OUT**k).cast("int")
    before = F.pmod(own, F.lit(FAN_OUT))
    return F.struct(
        F.array_join(F.slice(nodes, own - before + 1, before), "").alias("before"),
        F.array_join(F.slice(nodes, own + 2, FAN_OUT - 1 - before), "").alias("after"),
    )


def _forest(rows: DataFrame, order: list[str | Column]) -> tuple[list[DataFrame], DataFrame]:
    """Stored levels of each ``tree`` over ``rows`` (with digests ``node``), and the trees' tops."""
    levels = [_numbered(rows, order)]
    highest = levels[0].agg(F.max("height")).first()[0] or 0
    for level in range(0, max(highest, 1), LEVELS_APART):
        tops = _grouped(levels[-1], level, ["node"]).select("tree", F.col("group").alias("at"), "height", F.col(f"level_{LEVELS_APART}")[0].alias("node"))
        levels.append(stored(tops, "manifest-level"))
    return levels[:-1], levels[-1].select("tree", "node")


def _paths(levels: list[DataFrame], above: DataFrame, columns: list[str]) -> DataFrame:
    """The siblings on the way up from every leaf, level by level; ``above`` has those beyond the top of each ``tree``."""
    paths = above.withColumn("group", F.lit(0).cast("long"))
    for number in reversed(range(len(levels))):
        kept = ["node", *columns] if number == 0 else ["node"]
        groups = _grouped(levels[number], number * LEVELS_APART, kept).join(paths, ["tree", "group"])
        place = F.pmod("at", F.lit(_GROUP))
        own = F.slice(F.array(*[_siblings(place, k) for k in range(LEVELS_APART)]), 1, F.col("levels"))
        single = groups.select("*", F.inline("nodes")).withColumn("path", F.concat(own, "path"))
        rest = [c for c in above.columns if c not in ("tree", "path")]
        if number == 0:
            return single.select(*kept, *rest, "path")
        paths = single.select("tree", F.col("at").alias("group"), *rest, "path")
    raise ValueError("a tree has at least one level")


def inclusion_proofs(rows: DataFrame, source_col: str, id_col: str, leaf_col: str) -> DataFrame:
    """``rows`` with ``subroot``, ``root`` and ``path``, the proof that each belongs to the dataset.

    ``leaf_col`` holds the rows' digests (see ``leaf``). Leaves of a source are
    ordered by id, null first, and rows with the same id by their digest; sources
    by their bytes, null first. Every ``FAN_OUT`` neighbours give one node of the next level, the
    last ones fewer, until one is left, the source's ``subroot``; these give the
    ``root`` in the same way. ``path`` has, for each level from the leaf to the root, the digests
    ``before`` and ``after`` the node among its neighbours (see ``refolded``). Repeated
    rows are leaves of their own. An empty table gives no rows. All columns are kept; they should be
    small, as they are sorted and grouped with the digests.
    """
    columns = {f"value_{i}": name for i, name in enumerate(rows.columns)}
    leaves = rows.select(*[F.col(f"`{name}`").alias(own) for own, name in columns.items()])
    place = {name: own for own, name in columns.items()}
    source, key, node = place[source_col], place[id_col], place[leaf_col]
    # Stored first: sorting looks at the rows twice, and their digests may come from long texts.
    leaves = stored(leaves.withColumn("tree", encoded(F.col(source))).withColumn("node", F.col(node)), "manifest-rows")
    levels, tops = _forest(leaves, [key, "node"])
    names = leaves.select("tree", F.col(source).alias("name")).distinct()
    sources = tops.join(names, "tree").select(F.lit("").alias("tree"), F.col("tree").alias("source_tree"), "name", "node")
    top_levels, top = _forest(sources, ["name"])
    none = F.array().cast("array<struct<before: string, after: string>>")
    above = _paths(top_levels, top.select("tree", F.col("node").alias("root"), none.alias("path")), ["source_tree"])
    above = stored(above.select(F.col("source_tree").alias("tree"), F.col("node").alias("subroot"), "root", "path"), "manifest-sources")
    proofs = _paths(levels, above, list(columns))
    return proofs.select(*[F.col(own).alias(name) for own, name in columns.items()], "subroot", "root", "path")
