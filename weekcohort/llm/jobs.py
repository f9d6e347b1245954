"""Runnable jobs over the tables ``documents``, ``labels`` and ``embeddings`` of a folder.

Each takes the session and the folder, applies one operator to a whole table and
returns its full result. Tokenizer files lie in the folder that the environment
variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcohort.llm import (
    embedding_dedup,
    exact_dedup,
    language,
    manifest,
    mixing,
    packing,
    personal_data,
    quality,
    repetitions,
    sharding,
    simhash,
    token_counts,
    top_products,
)

SHARDS = 8


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def trusted_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents labelled as good."""
    return _table(spark, root, "labels").where("quality = 1").select("doc_id")


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of equal documents and which one stays."""
    return exact_dedup.duplicate_groups(_table(spark, root, "documents"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document as training sequences of power-of-two lengths; ids as a checksum."""
    pieces = packing.pack(_table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """What a mix of all sources by weight takes of each document, and the output shards and slots of its parts."""
    listed = F.transform("parts", lambda p: F.concat_ws(":", p["shard"], p["slot"], p["first"], p["words"]))
    return mixing.mix_report(_table(spark, root, "documents")).withColumn("parts", F.array_join(listed, ","))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of personal data in each document; the counts and the checksum are of the plain patterns' spans."""
    found = personal_data.find_personal_data(_table(spark, root, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(spans: Column, kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    plain = F.filter("spans", lambda s: ~s["added"])
    counts = [count(plain, kind) for kind in personal_data.SEEDS]
    return found.select("doc_id", *counts, F.sha2(listed(plain), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def simhash_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents and their groups of near duplicates."""
    return simhash.near_duplicates(_table(spark, root, "documents"))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of each document."""
    return token_counts.count_tokens(_table(spark, root, "documents"), tokenizer_file("piece_bpe_32k.model"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Perplexity of each document under a model of trusted text, and whether it passes."""
    return quality.judge_quality(_table(spark, root, "documents"), trusted_documents(spark, root))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard and place of each document, decided by its id and the number of shards."""
    placed = sharding.shard_records(_table(spark, root, "documents"), [1.0] * SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def embedding_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups of near-duplicate vectors with equal labels."""
    return embedding_dedup.near_duplicate_vectors(_table(spark, root, "embeddings"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted languages; a fifth of the documents, by a checksum of the id, is held out from training."""
    docs = _table(spark, root, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(True))
    model = language.LanguageModel.train(docs.where(~held_out).select("text", "lang"))
    return language.predict_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def best_embedding_products(spark: SparkSession, root: str) -> DataFrame:
    """The ten embeddings with the highest inner products for every hundredth one, components rounded down to 1/1024."""

    def scaled(x: Column) -> Column:
        x = x.cast("double")
        return F.when(~F.isnan(x) & (F.abs(x) < float("inf")), F.floor(x * 1024))

    vectors = _table(spark, root, "embeddings").select("vec_id", F.transform("embedding", scaled).alias("embedding"))
    found = top_products.top_products(vectors, vectors.where(F.col("vec_id") % 100 == 0))
    return found.withColumn("score", F.col("score").cast("long"))


def run_report(docs: DataFrame) -> DataFrame:
    """How much of each of ``docs`` (``doc_id``, ``text``) repeats at once: its runs, the longest one, and checksums of all and of the text without them."""
    found = repetitions.collapse_runs(docs)
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("length"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("longest.start").alias("start"),
        (-F.col("longest.length")).alias("length"),
        F.col("longest.period").alias("period"),
        F.floor(-F.col("longest.length") * 1000 / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def manifest_check(docs: DataFrame, text_now: str) -> DataFrame:
    """The manifest of ``docs``, and whether each document with the text of column ``text_now`` still belongs to it."""
    values = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    leaves = docs.select("doc_id", "source", manifest.leaf(*values, F.col("text")).alias("leaf"), manifest.leaf(*values, F.col(text_now)).alias("leaf_now"))
    proofs = manifest.inclusion_proofs(leaves, "source", "doc_id", "leaf")
    siblings = F.array_join(F.transform("path", lambda level: F.concat(level["before"], level["after"])), "")
    checked = proofs.withColumn("folded_root", manifest.refolded(F.col("leaf_now"), F.col("path")))
    return checked.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")
    )
