"""A training corpus from raw documents: quality, duplicates, mixture and packing, stage by stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weekcohort.llm import exact_dedup, mixing, packing, quality, simhash
from weekcohort.llm.jobs import tokenizer_file, trusted_documents
from weekcohort.llm.shared import stored


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose perplexity is out of the range of trusted text in their language."""
    return quality.drop_rejected(docs, trusted_documents(spark, sf_dir))


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each distinct text."""
    return exact_dedup.drop_duplicates(docs)


def keep_dissimilar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw the sources to their target weights; documents may repeat or be cut."""
    return mixing.mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the mix and cut it into sequences of power-of-two lengths."""
    return packing.pack(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", keep_distinct),
    ("simhash near-dedup", keep_dissimilar),
    ("mixing sources", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``sf_dir``, each to the stored result of the one before."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = stored(stage(spark, docs, sf_dir), f"corpus-stage-{number}")
    return docs
