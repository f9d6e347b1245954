"""Runs of repeated words against a search over all periods."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from weekcohort.llm import jobs, repetitions

SCHEMA = "doc_id long, text string, runs int, collapsed string"


def all_runs(words: list, repeats: int = 4, shortest: int = 6) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // repeats + 1):
        same = [a == b for a, b in zip(words, words[period:])] + [False]
        start = None
        for i, equal in enumerate(same):
            if equal and start is None:
                start = i
            elif not equal and start is not None:
                if i + period - start >= max(repeats * period, shortest):
                    found.setdefault((start, i + period - start), period)
                start = None
    return sorted((s, n, p) for (s, n), p in found.items())


def repeating(draw: random.Random, size: int, alphabet: int) -> list[int]:
    words = [draw.randrange(alphabet) for _ in range(size)]
    start = draw.randrange(size + 1)
    period = 1 + (size - start) // draw.choice((3, 4, 5, 9))
    return [words[i] if i < start else words[start + (i - start) % period] for i in range(size)]


def test_runs_equal_those_of_every_period():
    draw = random.Random(1)
    for _ in range(400):
        repeats, shortest = draw.choice((2, 3, 4, 5)), draw.choice((1, 6))
        texts = [repeating(draw, draw.choice((0, 1, 5, 30, 90)), draw.choice((1, 2, 3, 20))) for _ in range(draw.randrange(6))]
        words = np.array([w for t in texts for w in t], np.int64)
        found = repetitions.find_runs(words, np.array([len(t) for t in texts], np.int64), repeats, shortest)
        wanted = [(i, *run) for i, t in enumerate(texts) for run in sorted(all_runs(t, repeats, shortest), key=lambda r: (r[0], r[2]))]
        assert [tuple(row) for row in found.tolist()] == wanted


def test_equal_fingerprints_of_other_words_make_no_run():
    # the Thue-Morse word and its complement have equal fingerprints from 1024 words on
    bits = np.array([i.bit_count() % 2 for i in range(1 << 13)], np.int64)
    assert len(repetitions.find_runs(bits, np.array([len(bits)]), 4, 6)) == 0


def test_report_of_odd_texts(spark):
    draw = random.Random(2)
    texts = [None, "", " \t\n", "a", "ha " * 5, "ha " * 6, "\x0bno  no\tno\nno no no yes", "é " * 7 + "🙂", "tick tock " * 30_000]
    texts += [" ".join(f"w{w}" for w in repeating(draw, 200, 30)) for _ in range(30)]
    rows = [(i, t, 1, "kept") for i, t in enumerate(texts)] + [(4, texts[4], 1, None)]
    found = jobs.run_report(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(rows)
    for row in found:
        words = (texts[row.doc_id] or "").split()
        runs = [(0, 60_000, 2)] if len(words) == 60_000 else all_runs(words)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        start, length, period = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None, None, None))
        assert (row.n_runs, row.start, row.length, row.period) == (len(runs), start, length, period)
        assert row.exponent_milli == (1000 * length // period if runs else None)
        listed = "".join(f"{s},{n},{p}\n" for s, n, p in sorted(runs, key=lambda r: (r[0], r[2])))
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        assert [row.runs_sha256, row.collapsed_sha256] == [hashlib.sha256(t.encode()).hexdigest() for t in (listed, kept)]
    assert jobs.run_report(spark.createDataFrame([], SCHEMA)).count() == 0
