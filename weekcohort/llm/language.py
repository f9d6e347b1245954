"""Language identification in two steps: the family first, then the language within it.

Texts are described by hashed character trigrams. Linear support vector
machines, one for each pair of families and one for each pair of languages in a
family, are trained by Spark on a bounded sample of labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekcohort.llm.shared import ship_package, small_batches, stored

#: Language codes of each family. A language that is in none is a family of its own.
FAMILIES = {
    "germanic": ("de", "en", "nl", "sv", "da", "no", "is"),
    "romance": ("es", "fr", "it", "pt", "ro", "ca"),
    "slavic": ("ru", "uk", "pl", "cs", "bg", "sk", "sr", "hr"),
}
FEATURES = 4096
#: Documents of each language that the models are trained on, about; a smaller language gives all.
SAMPLE_PER_LANGUAGE = 1500


def family(language: str) -> str:
    return next((name for name, codes in FAMILIES.items() if language in codes), language)


def trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed trigrams of all texts one after the other, and the bounds of the texts.

    Letters are lower-cased, everything else counts as a space, and each text is set between two spaces.
    """
    joined = "  ".join(["", *texts, ""]).lower().encode("utf-32-le", "replace")
    chars = np.frombuffer(joined, "<u4").astype(np.uint32)
    plain = np.array([ord(c) if (c := chr(i)).isalpha() else 32 for i in range(0x3000)], np.uint32)
    chars = np.where(chars < 0x3000, plain[np.minimum(chars, 0x2FFF)], chars)
    mixed = chars[:-2] * np.uint32(0x9E3779B1) + chars[1:-1] * np.uint32(0x85EBCA6B) + chars[2:] * np.uint32(0xC2B2AE35)
    bounds = np.cumsum([0, *[len(t.lower()) + 2 for t in texts]])
    return ((mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x27D4EB2F) >> np.uint32(20)).astype(np.int64) % FEATURES, bounds


def features(docs: DataFrame, label: str) -> DataFrame:
    """``label, features`` with the root of each trigram's share, as a vector of length one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1).to_pylist():
                grams, _ = trigrams([text])
                rows.append(np.sqrt(np.bincount(grams, minlength=FEATURES) / len(grams)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(pa.float64()))], ["lang", "values"])

    ship_package(docs.sparkSession)
    found = docs.select(label, "text").mapInArrow(run, "lang string, values array<double>")
    return found.select("lang", array_to_vector("values").alias("features"))


def _has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


class LanguageModel:
    """Weights of the trained machines, by the pair of classes that each tells apart."""

    def __init__(self, languages: list[str], machines: dict[tuple[str, str], np.ndarray]):
        self.languages, self.machines = languages, machines

    @classmethod
    def train(cls, docs: DataFrame) -> LanguageModel:
        """Fit on ``text, lang``, on about ``SAMPLE_PER_LANGUAGE`` documents of each language, picked by hash."""
        known = docs.where(F.col("lang").isNotNull() & _has_letter(F.col("text")))
        share = known.groupBy("lang").agg((F.lit(float(SAMPLE_PER_LANGUAGE)) / F.count("*")).alias("_share"))
        drawn = F.pmod(F.xxhash64("text"), F.lit(1 << 40)) / float(1 << 40)
        sample = known.join(F.broadcast(share), "lang").where(drawn < F.col("_share")).select("lang", "text").distinct()
        rows = stored(features(sample, "lang"), "language-features")
        languages = sorted(r[0] for r in rows.select("lang").distinct().collect())
        families = sorted({family(x) for x in languages})
        tasks = [(a, b, [x for x in languages if family(x) == a], [x for x in languages if family(x) == b]) for a, b in combinations(families, 2)]
        tasks += [(a, b, [a], [b]) for a, b in combinations(languages, 2) if family(a) == family(b)]
        rows = rows.coalesce(4).persist()
        machines = {}
        for a, b, first, second in tasks:
            pair = rows.where(F.col("lang").isin(first + second)).withColumn("label", F.col("lang").isin(first).cast("double"))
            fitted = LinearSVC(regParam=1e-4, maxIter=25, standardization=False).fit(pair)
            machines[a, b] = np.append(fitted.coefficients.toArray(), fitted.intercept)
        rows.unpersist()
        return cls(languages, machines)

    def _vote(self, classes: list[str], margins: dict[tuple[str, str], np.ndarray], rows: int) -> tuple[np.ndarray, np.ndarray]:
        """The class with the most votes, then the largest margins, and how sure its closest duel was."""
        if len(classes) == 1:
            return np.zeros(rows, np.int64), np.ones(rows)
        votes, least = np.zeros((rows, len(classes))), np.full((rows, len(classes)), np.inf)
        for i, j in combinations(range(len(classes)), 2):
            margin = margins[classes[i], classes[j]]
            for k, won in ((i, margin), (j, -margin)):
                votes[:, k] += (won > 0) + 0.25 * np.tanh(won) / len(classes)
                least[:, k] = np.minimum(least[:, k], won)
        best = votes.argmax(axis=1)
        return best, 1 / (1 + np.exp(-2 * least[np.arange(rows), best]))

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """The language of each text and a score from 0 to 1."""
        grams, bounds = trigrams(texts)
        rows = np.repeat(np.arange(len(texts)), np.diff(bounds))
        keys, counts = np.unique(rows * FEATURES + grams[: len(rows)], return_counts=True)
        owner, gram = keys // FEATURES, keys % FEATURES
        value = np.sqrt(counts / np.diff(bounds)[owner])
        margins = {
            pair: np.bincount(owner, value * weights[gram], len(texts)) + weights[-1] for pair, weights in self.machines.items()
        }
        families = sorted({family(x) for x in self.languages})
        group, sure = self._vote(families, margins, len(texts))
        names, score = np.full(len(texts), "und", object), np.zeros(len(texts))
        for i, name in enumerate(families):
            within = [x for x in self.languages if family(x) == name]
            best, duel = self._vote(within, margins, len(texts))
            here = group == i
            names[here], score[here] = np.array(within, object)[best[here]], (sure * duel)[here]
        return names.tolist(), score


def predict_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, lang_pred, score`` for each row of ``docs``, from its whole text alone.

    Texts that are null or have no letter get ``und`` and score 0, and so do all
    texts if the model has seen no language. Repeated rows are predicted alike; an
    empty table gives no rows. Other columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in small_batches(whole, 1, 1 << 21)):
            names: list = ["und"] * batch.num_rows
            scores = np.zeros(batch.num_rows)
            at = np.flatnonzero(batch.column(2).to_numpy(zero_copy_only=False)) if model.languages else []
            if len(at):
                found, scores[at] = model.predict(batch.column(1).take(pa.array(at)).to_pylist())
                for i, name in zip(at.tolist(), found, strict=True):
                    names[i] = name
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names), pa.array(scores)], ["doc_id", "lang_pred", "score"])

    ship_package(docs.sparkSession)
    return docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"), _has_letter(F.col(text_col)).alias("letters")
    ).mapInArrow(run, "doc_id long, lang_pred string, score double")
