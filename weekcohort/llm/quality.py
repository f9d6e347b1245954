"""A quality filter by the perplexity of a Kneser-Ney language model.

The model counts four characters at a time in all trusted text and smooths by
interpolated modified Kneser-Ney. It is a table with a row for each n-gram and
grows with the corpus, so no task ever holds it whole: documents are cut into
blocks of bounded size where they lie, each block's distinct n-grams are joined with the table,
and the block's documents are scored from the rows found. A document passes if
its perplexity lies inside the range that trusted documents of its language span,
between two quantiles.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekcohort.llm.shared import ship_package, small_batches, stored
from weekcohort.sources import store

ORDER = 4
#: Most text in a block, or a single longer one. A block is scored in one go.
BLOCK_BYTES = 1 << 23
#: One in this many trusted texts is kept out of the model, to learn how it judges unseen text.
HELD_OUT_ONE_IN = 10
#: Quantiles of trusted perplexity between which documents pass.
LOWEST, HIGHEST = 0.0005, 0.9995
#: How far beyond a bound a whole text may be, as a logarithm of its probability; a rare word can't reject a short text.
LEEWAY = 30.0


def ngrams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct n-grams as rows of code points, which one ends at each character, and the texts' lengths.

    Before each text stand line ends, so every character has a full context.
    """
    texts = [t or "" for t in texts]
    pad = "\n" * (ORDER - 1)
    chars = np.frombuffer("".join(pad + t for t in texts).encode("utf-32-le", "replace"), "<u4").astype(np.int32)
    chars[chars == 0] = 0xFFFD
    sizes = np.array([len(t) for t in texts], np.int64)
    at = np.arange(sizes.sum(), dtype=np.int32) + np.repeat(np.arange(1, len(texts) + 1, dtype=np.int32) * (ORDER - 1), sizes)
    # 21 bits hold a code point, so the n-gram is numbered in two halves that fit into 63 bits each.
    halves = pd.factorize(_joined(chars, at, range(ORDER - 1, 1, -1)))[0]
    halves <<= 32
    halves |= pd.factorize(_joined(chars, at, (1, 0)))[0]
    which, distinct = pd.factorize(halves)
    example = np.zeros(len(distinct), np.int64)
    example[which[::-1]] = at[::-1]
    return np.stack([chars[example - back] for back in range(ORDER - 1, -1, -1)], axis=1), which, sizes


def _joined(chars: np.ndarray, at: np.ndarray, backs: range | tuple[int, ...]) -> np.ndarray:
    """The characters so far back from each place, as one number."""
    code = np.zeros(len(at), np.int64)
    for back in backs:
        code <<= 21
        code |= chars[at - back]
    return code


def _strings(rows: np.ndarray) -> np.ndarray:
    """Rows of code points as strings."""
    if rows.shape[1] == 0:
        return np.full(len(rows), "", object)
    return np.ascontiguousarray(rows, "<u4").view(f"<U{rows.shape[1]}").ravel().astype(object)


def _discounted(counts: DataFrame) -> Column:
    """What modified Kneser-Ney takes off a count ``n``, from how many n-grams occur once to four times."""
    n1, n2, n3, n4 = (max(1, x or 0) for x in counts.agg(*[F.count_if(F.col("n") == k) for k in (1, 2, 3, 4)]).first())
    y = n1 / (n1 + 2 * n2)
    one, two, more = (min(max(k - (k + 1) * y * b / a, 0.05), k - 0.05) for k, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4)))
    return F.when(F.col("n") == 1, one).when(F.col("n") == 2, two).otherwise(more)


def language_model(counts: DataFrame) -> DataFrame:
    """``gram, log_p, log_rest`` from ``gram, n``, the counts of n-grams of the full length.

    ``log_p`` is the probability of an n-gram's last character after the others;
    ``log_rest`` what a context leaves to characters that never followed it, to
    be shared as after the context's end. The empty n-gram stands for an unknown
    character. Shorter n-grams count the different characters that come before.
    """
    levels = [counts]
    for _ in range(ORDER - 1):
        shorter = levels[-1].groupBy(F.expr("substring(gram, 2)").alias("gram")).agg(F.count("*").alias("n"))
        levels.append(stored(shorter, "ngram-counts"))
    alphabet = levels[-1].count() + 1
    lower = counts.sparkSession.range(1).select(F.lit("").alias("suffix"), F.lit(1.0 / alphabet).alias("lower"))
    parts = []
    for size, level in enumerate(reversed(levels), 1):
        # A context is followed by no more different characters than there are.
        context = Window.partitionBy("context")
        taken = level.withColumn("context", F.substring("gram", 1, size - 1)).withColumn("off", _discounted(level))
        smoothed = taken.select(
            "gram",
            "context",
            F.expr("substring(gram, 2)").alias("suffix"),
            ((F.col("n") - F.col("off")) / F.sum("n").over(context)).alias("own"),
            (F.sum("off").over(context) / F.sum("n").over(context)).alias("rest"),
        )
        found = stored(
            smoothed.join(lower, "suffix").select("gram", "context", "rest", (F.col("own") + F.col("rest") * F.col("lower")).alias("p")),
            "ngram-probabilities",
        )
        nothing = F.lit(None).cast("double")
        parts.append(found.select("gram", F.log("p").alias("log_p"), nothing.alias("log_rest")))
        parts.append(found.groupBy(F.col("context").alias("gram")).agg(nothing.alias("log_p"), F.log(F.max("rest")).alias("log_rest")))
        lower = found.select(F.col("gram").alias("suffix"), F.col("p").alias("lower"))
    unknown = counts.sparkSession.range(1).select(F.lit("").alias("gram"), F.lit(-float(np.log(alphabet))).alias("log_p"), nothing.alias("log_rest"))
    return reduce(DataFrame.unionByName, parts, unknown).groupBy("gram").agg(F.max("log_p").alias("log_p"), F.max("log_rest").alias("log_rest"))


def log_probabilities(grams: np.ndarray, model: pd.DataFrame) -> np.ndarray:
    """Of each n-gram's last character, from the rows of the model (indexed by ``gram``) that concern it."""
    total, left = np.zeros(len(grams)), np.arange(len(grams))
    for cut in range(ORDER + 1):
        found = model["log_p"].reindex(_strings(grams[left, cut:])).to_numpy(float)
        known = ~np.isnan(found)
        total[left[known]] += found[known]
        left = left[~known]
        if len(left) == 0:
            break
        total[left] += np.nan_to_num(model["log_rest"].reindex(_strings(grams[left, cut:-1])).to_numpy(float))
    return total


def _in_blocks(docs: DataFrame) -> str:
    """Name of a stored table of ``docs`` and the number of their ``block``, in which each block lies in one bucket.

    Blocks are cut where texts are read, and both passes over a block read it from its bucket, so texts never cross the network.
    """

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, count = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            for part in small_batches(batch, batch.schema.get_field_index("text"), BLOCK_BYTES):
                yield part.add_column(0, "block", pa.array(np.full(len(part), task + count)))
                count += 1

    spark, path = docs.sparkSession, store.new_run_dir(docs.sparkSession, "text-blocks")
    table = f"text_blocks_{path[-12:]}"
    blocks = docs.mapInArrow(number, "block long, doc_id long, lang string, text string, held_out boolean")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks.write.bucketBy(buckets, "block").option("path", path).option("compression", "zstd").saveAsTable(table)
    return table


def _texts(docs: pa.Table) -> list[str | None]:
    return docs["text"].to_pylist()


def _block_ngrams(docs: pa.Table, trusted: pa.Table) -> pa.Table:
    """All n-grams that scoring a block may look up, and how often its trusted documents have those of full length."""
    grams, which, sizes = ngrams(_texts(docs))
    learned = pc.is_in(docs["doc_id"], value_set=trusted["doc_id"]).to_numpy() & ~docs["held_out"].to_numpy()
    counts = np.bincount(which, np.repeat(learned, sizes), len(grams)).astype(np.int64)
    shorter = [pd.unique(_strings(grams[:, cut:end])) for end in (ORDER, ORDER - 1) for cut in range(end == ORDER, end + 1)]
    names = pd.unique(np.concatenate(shorter)) if len(grams) else np.array([], object)
    gram = np.concatenate([_strings(grams), names])
    block = np.full(len(gram), docs["block"][0].as_py() if len(docs) else 0)
    return pa.table({"block": pa.array(block, pa.int64()), "gram": pa.array(gram, pa.string()), "n": np.append(counts, np.zeros(len(names), np.int64))})


def _block_perplexities(docs: pa.Table, model: pa.Table) -> pa.Table:
    grams, which, sizes = ngrams(_texts(docs))
    scores = log_probabilities(grams, model.select(["gram", "log_p", "log_rest"]).to_pandas().set_index("gram"))
    ends, sums = np.cumsum(sizes), scores[which]
    np.cumsum(sums, out=sums)
    before, until = (np.where(at > 0, np.take(sums, at - 1, mode="clip") if len(sums) else 0.0, 0.0) for at in (ends - sizes, ends))
    values = np.exp((before - until) / np.maximum(sizes, 1))
    found = docs.select(["doc_id", "lang", "held_out"]).append_column("chars", pa.array(sizes))
    return found.append_column("perplexity", pa.array(values, mask=sizes == 0))


def perplexities(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """``doc_id, lang, held_out, chars, perplexity`` by the character, for ``doc_id, lang, text``; null for texts that are null or empty.

    The model learns from documents whose ids are in ``trusted``, but for those ``held_out``.
    """
    ship_package(docs.sparkSession)
    held_out = (F.pmod(F.xxhash64("text"), F.lit(HELD_OUT_ONE_IN)) == 0).alias("held_out")
    table = _in_blocks(docs.select("doc_id", "lang", "text", held_out))
    blocks = docs.sparkSession.table(table).groupBy("block")
    known = docs.sparkSession.table(table).select(F.col("block").alias("block"), F.col("doc_id").alias("doc_id")).join(trusted, "doc_id", "left_semi").groupBy("block")
    wanted = stored(blocks.cogroup(known).applyInArrow(_block_ngrams, "block long, gram string, n long"), "block-ngrams")
    counts = stored(wanted.where("n > 0").groupBy("gram").agg(F.sum("n").alias("n")), "ngram-counts")
    model = language_model(counts).select("gram", F.col("log_p").cast("float"), F.col("log_rest").cast("float"))
    found = wanted.select("block", "gram").join(model, "gram")
    return blocks.cogroup(found.groupBy("block")).applyInArrow(
        _block_perplexities, "doc_id long, lang string, held_out boolean, chars long, perplexity double"
    )


def judge_quality(
    docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """``doc_id, lang, perplexity, lowest, highest, accepted`` for each row of ``docs``.

    ``trusted`` has the ids (``doc_id``) of the documents whose text is known to
    be good. The bounds are quantiles over the trusted documents of a language:
    the lower one over all, the upper one over those that the model has not seen,
    as it finds the others too easy. Short texts may be further out (``LEEWAY``). A null language is one of its own, and a
    language without such documents takes the bounds over all languages. Null and
    empty texts are rejected. A bound that no trusted document sets rejects
    nothing. Repeated rows are judged alike; an empty table gives no rows. Other
    columns are not read.
    """
    good = trusted.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id")).distinct()
    text = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    judged = stored(perplexities(text, good), "perplexities")
    known = judged.join(good, "doc_id", "left_semi")
    low = F.percentile_approx("perplexity", LOWEST, 10_000)
    high = F.percentile_approx(F.when(F.col("held_out"), F.col("perplexity")), HIGHEST, 10_000)
    by_language = known.groupBy(F.col("lang").alias("_lang")).agg(low.alias("_low"), high.alias("_high"))
    overall = known.agg(low.alias("_all_low"), high.alias("_all_high"))
    beyond = F.greatest(F.log(F.col("perplexity") / F.col("highest")), F.log(F.col("lowest") / F.col("perplexity")))
    inside = F.col("perplexity").isNotNull() & (F.coalesce(beyond * F.col("chars"), F.lit(0.0)) <= LEEWAY)
    return (
        judged.join(F.broadcast(overall))
        .join(by_language, F.col("lang").eqNullSafe(F.col("_lang")), "left")
        .select("doc_id", "lang", "chars", "perplexity", F.coalesce("_low", "_all_low").alias("lowest"), F.coalesce("_high", "_all_high").alias("highest"))
        .select("doc_id", "lang", "perplexity", "lowest", "highest", inside.alias("accepted"))
    )


def drop_rejected(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``docs`` without the documents that are rejected, all columns as they were. Rows without an id stay."""
    gone = judge_quality(docs, trusted, id_col, text_col, lang_col).where("NOT accepted").select(F.col("doc_id").alias(id_col))
    return docs.join(gone.where(F.col(id_col).isNotNull()).distinct(), id_col, "left_anti").select(*docs.columns)
