"""Corpus operators on small rows that each test builds, against brute force or an exact round trip."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from weekcohort.llm import (
    components,
    embedding_dedup,
    exact_dedup,
    language,
    mixing,
    packing,
    personal_data,
    quality,
    sharding,
    simhash,
    token_counts,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, name string, kept string, row int"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def odd_texts() -> list[str | None]:
    """Made-up texts: null, empty, repeated, very long, and with unusual characters."""
    draw = random.Random(3)
    words = ["The", "house", "of", "É", "straße", "日本", "🙂", "x", "it's", "12"]
    made = [" ".join(draw.choice(words) for _ in range(draw.randrange(1, 40))) for _ in range(30)]
    long = " ".join(draw.choice(words) for _ in range(12_000))
    return [None, "", "", " ", "a  b", "\ttab\nline ", "ABC def", "abc DEF", "É", "é", *made, *made[:7], long, long + "!", long.upper(), "y" * 40_000]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd documents with extra columns whose names operators also use inside."""
    rows = [(i, t, None if i % 5 == 0 else "en", None if i % 7 == 0 else f"s{i % 3}", None, "n", "k", 1) for i, t in enumerate(odd_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df) -> dict:
    return {r["doc_id"]: r for r in df.collect()}


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_exact_duplicates(docs, no_docs):
    found = by_id(exact_dedup.duplicate_groups(docs))
    texts = {i: (t or "").translate(LOWER) for i, t in enumerate(odd_texts())}
    sizes, last = Counter(texts.values()), {t: i for i, t in texts.items()}
    assert len(found) == len(texts)
    for i, text in texts.items():
        row = found[i]
        assert (row.keep_id, row.group_size, row.kept) == (last[text], sizes[text], last[text] == i)
        assert row.text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    kept = exact_dedup.drop_duplicates(docs.unionByName(docs))
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(last.values())
    assert exact_dedup.duplicate_groups(no_docs).count() == 0


def test_packing_gives_back_all_ids(docs, no_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, pieces = Tokenizer.from_file(path), packing.pack(docs, path, longest=256).collect()
    assert len({p.sequence_id for p in pieces}) == len(pieces)
    for i, text in enumerate(odd_texts()):
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        ids = np.frombuffer(b"".join(bytes(p.ids) for p in own), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert all(p.length.bit_count() == 1 and p.length <= 256 and p.doc_tokens == len(ids) for p in own)
        assert [p.start for p in own] == np.cumsum([0, *[p.length for p in own]])[:-1].tolist()
    assert packing.pack(no_docs, path).count() == 0


def test_words_are_tokenized_once_whatever_their_case_and_marks():
    words = packing.WordIds(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokenizer, asked = words.tokenizer, Counter()

    class Counting:
        def encode_batch_fast(self, texts, **options):
            asked.update(texts)
            return tokenizer.encode_batch_fast(texts, **options)

    words.tokenizer = Counting()
    for text in ["Houses, houses. HOUSES", "houses! (houses) Été? été"]:
        ids, _ = words.encode(pa.array([text]), 2)
        assert ids.tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
    assert asked["houses"] == asked["été"] == 1 and set(asked.values()) == {1}
    assert not {"Houses,", "houses.", "HOUSES", "houses!", "Été?"} & asked.keys()


@pytest.mark.parametrize("cut", [True, False])
def test_ids_of_words_with_any_letter_or_mark(cut, monkeypatch):
    monkeypatch.setattr(packing, "REMEMBERED_PARTS", 500)
    words = packing.WordIds(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    assert words.cuts_words
    words.cuts_words = cut
    signs = [chr(c) for c in [*range(0x21, 0x250), 0x301, 0x307, 0x30C, 0x3A3, 0x1E9E, 0x212A, 0x2019]]
    texts = [f"{c} a{c} {c}b A{c}. x{c}'s {c}{c}, J{c}" for c in signs]
    # Made-up texts that hold special tokens, whole and in part.
    texts += ["a<|endoftext|>. <|ENDOFTEXT|> b|> c.<|endoftext|>", "it's. they'll! 'tis rock'n'roll ab'S", "", " . ", "a\u00a0b. c\u2003D"]
    for part in (texts[:300], texts[300:], texts):
        ids, bounds = words.encode(pa.array(part), 2)
        for text, low, high in zip(part, bounds, bounds[1:], strict=False):
            assert ids[low:high].tolist() == [*words.tokenizer.encode(text, add_special_tokens=False).ids, 2], text


def test_token_counts_equal_the_tokenizer(docs, no_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model, found = SentencePieceProcessor(model_file=path), by_id(token_counts.count_tokens(docs, path))
    for i, text in enumerate(odd_texts()):
        assert found[i].n_tokens == len(model.encode(text or "")), repr((text or "")[:40])
        assert found[i].n_bytes == len((text or "").encode())
    assert token_counts.count_tokens(no_docs, path).count() == 0


def test_mix_reaches_targets(docs, no_docs):
    found = mixing.mix_report(docs).toPandas()
    assert found["size"].sum() == sum(len(words(t)) for t in odd_texts())
    for (size, target), rows in found.groupby(["source_size", "target"]):
        assert abs(rows.taken.sum() - target) < 1 and target <= 3 * size
    assert (found.taken <= 3 * found["size"]).all() and abs(found.groupby("source_size").target.first().sum() - found["size"].sum()) < 1
    parts = mixing.mix(docs)
    taken = Counter()
    for row in parts.collect():
        taken[row.doc_id] += len(words(row.text))
    assert parts.columns == docs.columns
    assert all(taken[r.doc_id] == r.taken for r in found.itertuples())
    assert mixing.mix_report(no_docs).count() == 0 and mixing.mix(no_docs).count() == 0


def test_mix_cuts_texts_only_where_it_leaves_words_out(spark):
    texts = [" ".join(f"w{i}_{k}" for k in range(size)) for i, size in enumerate([700, 100, 300, 1000, 5])]
    rows = [(i, t, "small") for i, t in enumerate(texts)] + [(9, " ".join(f"v{k}" for k in range(6000)), "used in part")]
    mixed = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    report = by_id(mixing.mix_report(spark.createDataFrame(rows, "doc_id long, text string, source string")))
    whole = Counter(r.text for r in mixed if r.source == "small")
    passes = report[0].target // report[0].source_size
    assert passes >= 1 and all(whole[t] >= passes for t in texts)
    runs = sorted((int(own[0][1:]), len(own)) for own in (r.text.split() for r in mixed if r.doc_id == 9))
    assert sum(n for _, n in runs) == report[9].taken < 6000
    assert all(first + n < after for (first, n), (after, _) in zip(runs, runs[1:]))


def test_mix_deals_every_slot_to_one_shard(docs, monkeypatch):
    monkeypatch.setattr(mixing, "SHARD_SLOTS", 16)
    sources, shards, sizes = {r.doc_id: r.source for r in docs.collect()}, {}, Counter()
    for row in mixing.mix_report(docs).collect():
        assert sum(p.words for p in row.parts) == row.taken
        for part in row.parts:
            slot = sources[row.doc_id], part.slot
            assert 0 <= part.first < part.first + part.words <= row.size and shards.setdefault(slot, part.shard) == part.shard
            sizes[slot] += part.words
    assert max(sizes.values()) == mixing.BLOCK_WORDS
    assert set(shards.values()) == set(range(-(-len(shards) // 16)))


def test_permutation_is_one_to_one(spark):
    image = mixing.permuted(F.col("id"), F.lit(1000).cast("long"), F.lit(5))
    assert spark.range(1000).select(image).distinct().count() == 1000


def test_targets_share_what_full_sources_leave(spark):
    sizes = spark.createDataFrame([("a", 1000), ("b", 10), ("c", 10), (None, 500)], "source string, source_size long")
    found = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert found["b"] == found["c"] == 30 and found["a"] == found[None] == pytest.approx(730)


def luhn(digits: str) -> bool:
    return sum(int(c) if i % 2 == 0 else int(c) // 5 + int(c) * 2 % 10 for i, c in enumerate(digits[::-1])) % 10 == 0


def plain_spans(text: str) -> list[tuple]:
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    valid = {
        "email": lambda v, d: True,
        "ip": lambda v, d: all(int(x) <= 255 for x in v.split(".")),
        "card": lambda v, d: 16 <= len(d) <= 19 and luhn(d),
        "phone": lambda v, d: 8 <= len(d) <= 15,
    }
    return [(k, m.start(), m.end()) for k, p in patterns.items() for m in re.finditer(p, text) if valid[k](m[0], re.sub("[^0-9]", "", m[0]))]


def test_personal_data(spark, no_docs):
    # all names, addresses and numbers are made up for this test
    texts = [
        "a@b.c_d@e.f.g x", "1.2.3.4.5.6.7.8", "1.2.3.400 001.2.3.4", "+1 (555) 555-5555--", "a.a@b a@b..c@d.e", None, "",
        "4111 1111 1111 1111 4111-1111-1111-1111", "🙂 x@y.zz 4111111111111111", "a" * 2000 + "@", "x@" + "a." * 2000 + "b", "1." * 2000,
    ]
    texts += [f"hello there call me +1 (555) 555-{1000 + i} ok" for i in range(15)] + ["well call me 555 123 4567 ok", "we sold 555 123 4567 of them"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = by_id(personal_data.find_personal_data(rows))
    for i, text in enumerate(texts):
        assert [(s.kind, s.start, s.end) for s in found[i].spans if not s.added] == plain_spans(text or "")
    added = [(i, s.kind, texts[i][s.start : s.end]) for i, r in found.items() for s in r.spans if s.added]
    assert added == [(len(texts) - 2, "phone", "555 123 4567")]
    assert personal_data.find_personal_data(no_docs).count() == 0


def test_personal_data_in_lists_and_labelled_fields(spark):
    # all numbers are made up for this test
    days = "monday tuesday wednesday thursday friday saturday sunday today tomorrow yesterday later soon".split()
    fields = [f"open {day}. Phone: +1 (555) 555-{1000 + i}" for i, day in enumerate(days)] + ["open never. Phone: 555 123 4567"]
    contacts = "\n".join([*(f"Tel: +1 (555) 555-{2000 + i}" for i in range(12)), "Tel: 555 123 4568"])
    pairs = "\n".join([*(f"{day} / +1 (555) 555-{3000 + i}" for i, day in enumerate(days)), "sold / 555 123 4569", "sold 555 123 4570"])
    rows = spark.createDataFrame(list(enumerate([*fields, contacts, pairs])), "doc_id long, text string")
    found = by_id(personal_data.find_personal_data(rows))
    texts = [*fields, contacts, pairs]
    added = [(s.kind, texts[i][s.start : s.end]) for i in sorted(found) for s in found[i].spans if s.added]
    assert added == [("phone", "555 123 4567"), ("phone", "555 123 4568"), ("phone", "555 123 4569")]


def test_context_of_a_match_names_the_match_before(spark):
    text = spark.createDataFrame([("call 1.2.3.4 or 5.6.7.8",)], "_text string")
    hits = text.select(personal_data._hits("ip", personal_data.SEEDS["ip"]).alias("hits")).first().hits
    assert [(h.gap, h.before) for h in hits] == [(5, "call "), (4, personal_data.MATCH + " or ")]


def least_reachable(linked: np.ndarray) -> list[int]:
    left, found = set(range(len(linked))), [0] * len(linked)
    while left:
        first, todo = min(left), [min(left)]
        while todo:
            at = todo.pop()
            if at in left:
                left.remove(at)
                found[at] = first
                todo += np.flatnonzero(linked[at]).tolist()
    return found


@pytest.mark.parametrize("paired_up_to", [32, 2])
def test_links_of_fingerprints(spark, monkeypatch, paired_up_to):
    monkeypatch.setattr(simhash, "PAIRED_UP_TO", paired_up_to)
    draw, values = random.Random(1), set()
    for _ in range(40):
        at = draw.getrandbits(64)
        for _ in range(12):
            values.add(at)
            for bit in draw.sample(range(64), draw.choice((1, 2, 3))):
                at ^= 1 << bit
    bits = np.array(sorted(values), np.uint64)
    prints = spark.createDataFrame([(i, int(b)) for i, b in enumerate(bits.view(np.int64))], "node long, bits long")
    groups = components.connected_components(simhash.near_links(prints)).collect()
    found = list(range(len(bits)))
    for row in groups:
        found[row.node] = row.component
    assert found == least_reachable(np.bitwise_count(bits[:, None] ^ bits[None, :]) <= 2)


def test_simhash_fingerprints(docs, no_docs):
    found = by_id(simhash.near_duplicates(docs))
    for i, text in enumerate(odd_texts()):
        own = words((text or "").translate(LOWER))
        shingles = [" ".join(own[k : k + 3]) for k in range(len(own) - 2)] or ([" ".join(own)] if own else [])
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        bits = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))
        assert found[i].fingerprint == f"{bits:016x}"
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len({r.component_id for r in found.values()})
    assert simhash.near_duplicates(no_docs).count() == 0


def test_shards_grow_only_into_the_new_one(docs, no_docs):
    found = sharding.shard_records(docs.withColumn("doc_id", F.when(F.col("doc_id") != 3, F.col("doc_id"))), [1.0, 1.0, 2.0]).toPandas()
    assert ((found.grown_shard == found["shard"]) | (found.grown_shard == 3)).all()
    for _, rows in found.groupby("shard"):
        assert sorted(rows.slot) == list(range(len(rows)))
    assert sharding.shard_records(no_docs, [1.0]).count() == 0


def test_embedding_links(spark):
    draw = np.random.default_rng(2)
    centres = np.repeat(draw.standard_normal((30, 16)), 12, axis=0)
    vectors = (centres + draw.standard_normal(centres.shape) * draw.choice([0, 0.03, 0.12], (len(centres), 1))).tolist()
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)]
    odd = [None, [0.0] * 16, [1.0, None], [float("nan")] * 16, []]
    rows += [(len(rows) + i, v, 1) for i, v in enumerate(odd)] + [(len(rows) + 5, vectors[0], None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = sorted(embedding_dedup.near_duplicate_vectors(table).collect())
    units = np.array(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    linked = np.zeros((len(rows), len(rows)), bool)
    linked[: len(units), : len(units)] = (units @ units.T >= 0.98) & (np.arange(len(units))[:, None] % 2 == np.arange(len(units)) % 2)
    np.fill_diagonal(linked, False)
    assert sum(r.n_links for r in found) >= 0.99 * linked.sum() and all(r.n_links <= linked[r.vec_id].sum() for r in found)
    assert np.mean([r.component_id == c for r, c in zip(found, least_reachable(linked), strict=True)]) > 0.98
    assert embedding_dedup.near_duplicate_vectors(table.limit(0)).count() == 0


def test_quality_rejects_junk(spark, no_docs):
    draw = random.Random(4)
    syllables = ["ka", "lo", "mi", "re", "tu", "sen", "dor"]
    good = [" ".join("".join(draw.choices(syllables, k=2)) for _ in range(400)) + "." for _ in range(300)]
    junk = ["".join(chr(draw.randrange(33, 126)) for _ in range(300)) for _ in range(10)]  # random characters
    texts = [*good, *junk, None, ""]
    rows = spark.createDataFrame([(i, t, "xx") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    trusted = spark.range(150).select(F.col("id").alias("doc_id"))
    found = by_id(quality.judge_quality(rows, trusted))
    assert np.mean([found[i].accepted for i in range(300)]) > 0.95
    assert not any(found[i].accepted for i in range(300, len(texts)))
    assert quality.drop_rejected(rows, trusted).columns == rows.columns
    assert quality.judge_quality(no_docs, trusted).count() == 0


def test_model_probabilities_sum_to_one(spark):
    draw = random.Random(6)
    text = "".join(draw.choices("ab cé🙂", [9, 5, 4, 3, 2, 1], k=600))
    padded = "\n" * (quality.ORDER - 1) + text
    counts = Counter(padded[i : i + quality.ORDER] for i in range(len(text)))
    model = quality.language_model(spark.createDataFrame(list(counts.items()), "gram string, n long")).toPandas().set_index("gram")
    alphabet = [*sorted(set(text)), "?"]  # the last stands for every character that the model does not know
    for context in ["\n\n\n\n", "abab", "a🙂é ", "zzzz", "zzza", text[50:54]]:
        grams = np.array([[ord(c) for c in context[1 - quality.ORDER :] + end] for end in alphabet])
        assert np.exp(quality.log_probabilities(grams, model)).sum() == pytest.approx(1)


def test_ngrams_of_texts():
    texts = ["abcabcabc", None, "", "é🙂", "x"]
    grams, which, sizes = quality.ngrams(texts)
    found = ["".join(map(chr, grams[i])) for i in which]
    padded = ["\n" * (quality.ORDER - 1) + (t or "") for t in texts]
    assert found == [t[i : i + quality.ORDER] for t in padded for i in range(len(t) - quality.ORDER + 1)]
    assert sizes.tolist() == [9, 0, 0, 2, 1] and len(grams) == len(set(found))


def test_languages_of_held_out_texts(spark, no_docs):
    # made-up words with the endings of each language
    endings = {"en": ["ing", "the", "tion"], "de": ["ung", "der", "sch"], "fr": ["eux", "les", "ment"], "es": ["ción", "los", "ado"]}
    draw = random.Random(5)
    rows = [(i, " ".join(draw.choice("bdglmp") + draw.choice(endings[lang]) for _ in range(30)), lang) for i, lang in enumerate(list(endings) * 60)]
    table = spark.createDataFrame([*rows, (900, None, "en"), (901, "12 !", "en")], "doc_id long, text string, lang string")
    model = language.LanguageModel.train(table.where("doc_id < 160"))
    found = by_id(language.predict_languages(table, model))
    assert np.mean([found[i].lang_pred == lang for i, _, lang in rows[160:]]) > 0.95
    assert found[900].lang_pred == found[901].lang_pred == "und" and all(0 <= r.score <= 1 for r in found.values())
    assert language.predict_languages(no_docs, language.LanguageModel.train(no_docs)).count() == 0
