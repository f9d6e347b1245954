"""Corpus jobs on a whole table with nulls and odd rows, against plain Python, and the stages that build a corpus."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from weekcohort.llm import jobs, mixing, packing
from weekcohort.llm.shared import lower_ascii, stored
from weekcohort.sources import store


@pytest.fixture(scope="module")
def root(data_dir):
    return str(data_dir / "odd")


@pytest.fixture(scope="module")
def texts(spark, root):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect()}


def test_packed_pieces_hold_every_id_once(spark, root, texts):
    tokenizer, pieces = Tokenizer.from_file(jobs.tokenizer_file("word_bpe_49k.json")), defaultdict(list)
    for row in jobs.packed_sequences(spark, root).collect():
        pieces[row.doc_id].append(row)
    assert pieces.keys() == texts.keys()
    for doc_id, text in texts.items():
        ids, at = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"), 0
        for row in sorted(pieces[doc_id], key=lambda r: r.start):
            assert (row.start, row.doc_tokens, row.offset) == (at, len(ids), 0)
            assert row.ids_crc32 == zlib.crc32(ids[at : at + row.length].tobytes())
            at += row.length
        assert at == len(ids)


def _luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda v: all(int(p) <= 255 for p in v.split("."))),
    "card": (r"[0-9]([ -]?[0-9])+", lambda v: 16 <= len(re.sub(r"\D", "", v)) <= 19 and _luhn(re.sub(r"\D", "", v))),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda v: 8 <= len(re.sub(r"\D", "", v)) <= 15),
}


def test_plain_personal_data_is_all_found(spark, root, texts):
    found = {r.doc_id: r for r in jobs.personal_data_spans(spark, root).collect()}
    assert found.keys() == texts.keys()
    for doc_id, text in texts.items():
        spans = [(k, m.start(), m.end()) for k, (pattern, valid) in PLAIN.items() for m in re.finditer(pattern, text) if valid(m[0])]
        row = found[doc_id]
        assert [row[f"n_{k}"] for k in PLAIN] == [sum(s[0] == k for s in spans) for k in PLAIN]
        listed = ["{}:{}:{}".format(*s) for s in spans]
        assert row.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest() and set(listed) <= set(row.spans.split(",") if listed else [])


def test_shards_hold_every_document(spark, root, texts):
    rows, slots = jobs.document_shards(spark, root).collect(), defaultdict(set)
    assert {r.doc_id: (r.size, r.text_crc32) for r in rows} == {d: (len(t.encode()) + 1, zlib.crc32(t.encode())) for d, t in texts.items()}
    for row in rows:
        slots[row.shard].add(row.slot)
        assert row.grown_shard in (row.shard, jobs.SHARDS)
    assert all(held == set(range(len(held))) for held in slots.values()) and sum(map(len, slots.values())) == len(rows)


def test_corpus_stages(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet")
    columns, good = docs.columns, jobs.trusted_documents(spark, root)
    for _, stage in corpus_pipeline.STAGES[:3]:
        kept = stored(stage(spark, docs, root), "test-stage")
        assert kept.columns == columns and not kept.isEmpty() and kept.exceptAll(docs).isEmpty()
        docs, before = kept, docs
        if stage is corpus_pipeline.keep_good:
            # a text that is null or empty is no good one, whatever its label says
            lost = before.where("text != ''").join(good, "doc_id").join(kept, "doc_id", "left_anti")
            assert lost.isEmpty(), lost.select("doc_id", "lang", F.substring("text", 1, 200)).collect()
        if stage is corpus_pipeline.keep_distinct:
            assert kept.count() == before.select(lower_ascii(F.col("text"))).distinct().count()
    extra = docs.withColumn("mix_id", F.lit(1)).withColumn("text_key", F.lit(2))
    assert mixing.mix(extra).columns == extra.columns
    mixed = stored(corpus_pipeline.mix_sources(spark, docs, root), "test-stage")
    assert mixed.columns == columns and mixed.join(docs, "doc_id", "left_anti").isEmpty()
    packed = corpus_pipeline.pack_sequences(spark, mixed, root)
    path = store.new_run_dir(spark, "test-buckets")
    packing.write_buckets(packed, path)
    buckets = spark.read.parquet(path)
    assert buckets.where(F.octet_length("ids") != 4 * F.col("length")).isEmpty()
    assert buckets.agg(F.sum("length")).first()[0] == packed.where("start = 0").agg(F.sum("doc_tokens")).first()[0]
    assert buckets.where("length = 64").count() == packed.where("length = 64").count() == spark.read.parquet(f"{path}/length=64").count()
