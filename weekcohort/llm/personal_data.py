"""Personal data in texts: emails, IP addresses, card and phone numbers, and what stands where they stand.

Plain patterns find the sure cases. These seeds and the last word and the
last two words before them form a graph of lexical patterns and instances, which
is scored in turns: a pattern is trusted as far as the instances it precedes are
known to be of a kind, and an instance as far as its patterns are trusted. Identifiers in a form that the plain
patterns miss are added where trusted patterns precede them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekcohort.llm.shared import stored

#: The kinds in the order in which spans are listed. A match starts after the one before or where no
#: earlier character could belong to it, so that long runs are read once.
SEEDS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?:\G|(?<![0-9]))[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Forms an identifier may take that the seeds miss: written-out emails, and numbers in groups.
LOOSE = (
    r"(?<![A-Za-z0-9._-])[A-Za-z0-9][A-Za-z0-9._-]{0,63} ?[(\[]at[)\]] ?[A-Za-z0-9-]{1,63}(?: ?(?:[(\[]dot[)\]]|\.) ?[A-Za-z0-9-]{1,63}){1,5}"
    r"|(?<![A-Za-z0-9.@+-])\(?[0-9]{2,6}\)?(?:[ .-][0-9]{2,6}){2,6}(?![A-Za-z0-9@])"
)
#: Stands for the match before in the words that lead to the next one.
MATCH = "\ufffc"
ROUNDS = 3
#: Least trust in a pattern and in an instance for a new span. A pattern needs at least nine known instances.
TRUST = 0.9
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"


def _hits(kind: str, pattern: str) -> Column:
    """All matches of a pattern in ``_text``, each with the length of the gap before it and the text that leads to it."""
    gaps, found = F.split("_text", pattern, -1), F.regexp_extract_all("_text", F.lit(pattern), F.lit(0))
    rows = F.transform(
        found,
        lambda value, i: F.struct(
            F.lit(kind).alias("kind"),
            i.alias("no"),
            F.char_length(F.get(gaps, i)).alias("gap"),
            F.substring(F.concat(F.when(i > 0, MATCH).otherwise(""), F.substring(F.get(gaps, i), -64, 64)), -64, 64).alias("before"),
            value.alias("value"),
        ),
    )
    likely = F.contains("_text", F.lit("@")) if kind == "email" else F.contains("_text", F.lit("+")) if kind == "phone" else F.lit(True)
    return F.when(likely, rows).otherwise(F.array().cast("array<struct<kind:string,no:int,gap:int,before:string,value:string>>"))


def _valid() -> Column:
    """Whether a match passes its kind's check."""
    digits = F.regexp_replace("value", "[^0-9]", "")
    doubled = F.transform(
        F.split(F.reverse(digits), ""),
        lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(F.floor(d.cast("int") / 5) + d.cast("int") * 2 % 10),
    )
    luhn = F.aggregate(doubled, F.lit(0).cast("long"), lambda a, d: a + d) % 10 == 0
    return (
        F.when(F.col("kind") == "ip", F.col("value").rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"))
        .when(F.col("kind") == "phone", F.char_length(digits).between(8, 15))
        .when(F.col("kind") == "card", F.when(F.char_length(digits).between(16, 19), luhn).otherwise(F.lit(False)))
        .otherwise(F.lit(True))
    )


def _matches(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """A row for each match in a text, and one without a match for each text that has none."""
    kinds = [*SEEDS.items(), ("loose", LOOSE)]
    text = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("_text")
    )
    hits = text.select("row", "doc_id", F.explode_outer(F.concat(*[_hits(*kind) for kind in kinds])).alias("hit"))
    return hits.select("row", "doc_id", "hit.*")


def _spans(matches: DataFrame) -> DataFrame:
    """Valid matches with their places in the text; loose ones only where they touch no other."""
    upto = Window.partitionBy("row", "kind").orderBy("no").rowsBetween(Window.unboundedPreceding, 0)
    size = F.char_length("value")
    patterns = [F.lower(F.regexp_extract("before", rf"({words})\s*$", 1)) for words in (r"\S+", r"\S+\s+\S+")]
    placed = matches.where("kind IS NOT NULL").withColumn("end", F.sum(F.col("gap") + size).over(upto)).withColumn("start", F.col("end") - size)
    seed = F.col("kind") != "loose"
    by_place = Window.partitionBy("row").orderBy("start", "end")
    return (
        placed.where(_valid())
        .withColumn("_before", F.max(F.when(seed, F.col("end"))).over(by_place.rowsBetween(Window.unboundedPreceding, -1)))
        .withColumn("_after", F.min(F.when(seed, F.col("start"))).over(by_place.rowsBetween(1, Window.unboundedFollowing)))
        .where(seed | ((F.coalesce("_before", F.lit(-1)) <= F.col("start")) & (F.coalesce("_after", F.col("end")) >= F.col("end"))))
        .select("row", "doc_id", "kind", "start", "end", "value", F.array_remove(F.array(*patterns), "").alias("patterns"))
    )


def _discovered(spans: DataFrame) -> DataFrame:
    """Spans of loose form whose patterns and instances earn enough trust, with the kind they are trusted as."""
    preceded = spans.withColumn("pattern", F.explode("patterns")).drop("patterns")
    loose = preceded.where("kind = 'loose'")
    edges = stored(
        preceded.join(loose.select("pattern").distinct(), "pattern", "left_semi").select("pattern", "kind", "value").distinct(),
        "pattern-instances",
    )
    sizes = edges.groupBy("pattern").agg(F.count_distinct("value").alias("instances"))
    seeds = edges.where("kind != 'loose'").select("value", "kind", F.lit(1.0).alias("score")).distinct()
    pairs, unknown, scores = edges.select("pattern", "value").distinct(), edges.where("kind = 'loose'").select("pattern", "value"), seeds
    for _ in range(ROUNDS):
        trust = (
            pairs.join(scores, "value")
            .groupBy("pattern", "kind")
            .agg(F.sum("score").alias("known"))
            .join(sizes, "pattern")
            .select("pattern", "kind", (F.col("known") / (F.col("instances") + 1)).alias("trust"))
        )
        trust = stored(trust, "pattern-trust")
        doubt = F.exp(F.sum(F.log1p(-F.col("trust"))))
        grown = unknown.join(trust, "pattern").groupBy("value", "kind").agg((1 - doubt).alias("score"))
        scores = stored(seeds.unionByName(grown), "instance-scores")
    sure = trust.where(F.col("trust") >= TRUST).groupBy("pattern").agg(F.max(F.struct("trust", F.col("kind").alias("as_kind"))).alias("best"))
    return (
        loose.join(sure.select("pattern", "best.*"), "pattern")
        .join(scores.where(F.col("score") >= TRUST).withColumnRenamed("kind", "as_kind"), ["value", "as_kind"], "left_semi")
        .groupBy("row", "start", "end")
        .agg(F.max_by("as_kind", F.struct("trust", "as_kind")).alias("kind"))
        .select("row", "kind", "start", "end", F.lit(True).alias("added"))
    )


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, spans`` for each row of ``docs``.

    ``spans`` is an array of ``kind_no, kind, start, end, added``, sorted by kind
    as ``SEEDS`` lists them and then by place. Places count code points, ``end``
    is the first one after the span, and ``added`` marks spans that trusted
    patterns added. Null and empty texts have no spans; repeated rows each get
    theirs; an empty table gives no rows. Other columns are not read.
    """
    matches = stored(_matches(docs, id_col, text_col), "personal-matches")
    spans = stored(_spans(matches), "personal-spans")
    seeds = spans.where("kind != 'loose'").select("row", "kind", "start", "end", F.lit(False).alias("added"))
    number = F.array_position(F.array(*map(F.lit, SEEDS)), F.col("kind")).cast("int").alias("kind_no")
    found = (
        seeds.unionByName(_discovered(spans))
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(F.struct(number, "kind", "start", "end", "added"))).alias("spans"))
    )
    rows = matches.select("row", "doc_id").distinct()
    return rows.join(found, "row", "left").select("doc_id", F.coalesce("spans", F.array().cast(found.schema["spans"].dataType)).alias("spans"))
