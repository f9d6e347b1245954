"""Runs of repeated words in texts, caught as the words arrive.

A run is a stretch in which words a fixed distance apart, its period, are equal
and which no neighbouring word extends. Every power-of-two block of words is
given a catcher when it is complete: the block's fingerprint. Each word that
follows closes a suffix as long as the block; where it equals a catcher as far
back as periods of that size reach, the two are neighbouring halves of a square
or part of them. Squares of one period that overlap are merged into a run. A
word is compared with one or two catchers of each size, so the work grows with
the length of a text times its logarithm.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekcohort.llm.shared import ship_package, small_batches

MIN_REPEATS = 4
MIN_WORDS = 6

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


class _Fingerprints:
    """Fingerprints of any stretch of ``words``, from one pass over them; equal stretches have equal ones."""

    def __init__(self, words: np.ndarray):
        codes = words.astype(np.uint64) + np.uint64(1)
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            codes = (codes ^ (codes >> np.uint64(shift))) * np.uint64(factor)
        powers = np.cumprod(np.full(len(words), _BASE, np.uint64))
        self._back = np.cumprod(np.full(len(words) + 1, _INVERSE, np.uint64))
        self._sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(codes * powers)))

    def windows(self, size: int, stop: int) -> np.ndarray:
        """Of the stretches of ``size`` words that start before ``stop``."""
        return (self._sums[size : size + stop] - self._sums[:stop]) * self._back[:stop]

    def _same(self, a: np.ndarray, b: np.ndarray, size: np.ndarray) -> np.ndarray:
        return (self._sums[a + size] - self._sums[a]) * self._back[a] == (self._sums[b + size] - self._sums[b]) * self._back[b]

    def agreement(self, a: np.ndarray, b: np.ndarray, most: np.ndarray, before: bool) -> np.ndarray:
        """How many words, ``most`` at the most, are equal from ``a`` and ``b`` on, or right before them."""
        low, high = np.zeros(len(a), np.int64), most.astype(np.int64)
        while (low < high).any():
            half = (low + high + 1) // 2
            back = half if before else 0
            same = self._same(a - back, b - back, half)
            low, high = np.where(same, half, low), np.where(same, high, half - 1)
        return low


def _caught(prints: _Fingerprints, stop: int, shortest: int, block: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks met again at a distance from ``shortest`` to less than twice that, and the distances.

    Of neighbouring blocks met at one distance, only the first is returned.
    """
    rows = stop // block
    suffixes = prints.windows(block, rows * block).reshape(rows, block)
    for back in range(shortest // block, 2 * shortest // block):
        if back >= rows:
            break
        at, offset = np.nonzero(suffixes[back:] == suffixes[:-back, :1])
        distance = back * block + offset
        order = np.lexsort((at, distance))
        at, distance = at[order], distance[order]
        first = np.ones(len(at), bool)
        first[1:] = (np.diff(at) != 1) | (np.diff(distance) != 0)
        yield at[first] * block, distance[first]


def _checked(words: np.ndarray, start: int, length: int, period: int, inside: int) -> tuple[int, int, int]:
    """The run around ``inside`` by the words themselves; fingerprints may be equal by chance and make it too long."""
    end = start + length
    other = start + np.flatnonzero(words[start : end - period] != words[start + period : end])
    start = int(other[other < inside].max(initial=start - 1)) + 1
    end = int(other[other >= inside].min(initial=end - period)) + period
    return start, end - start, period


def find_runs(words: np.ndarray, sizes: np.ndarray, min_repeats: int = MIN_REPEATS, min_words: int = MIN_WORDS) -> np.ndarray:
    """Rows ``text, start, length, period`` of all runs, ordered, for texts laid end to end as word numbers.

    A run's length is at least ``min_repeats`` (two or more) times its smallest period and at least ``min_words``.
    """
    # Longest texts first, so that long periods are only looked for in a prefix; a word of its own ends each text.
    order = np.argsort(-sizes, kind="stable")
    ends = np.cumsum(sizes[order] + 1)
    starts = ends - sizes[order] - 1
    origin = (np.cumsum(sizes) - sizes)[order]
    laid = np.full(ends[-1] if len(ends) else 0, -1, np.int64)
    text_of = np.repeat(np.arange(len(sizes)), sizes[order] + 1)
    inside = np.ones(len(laid), bool)
    inside[ends - 1] = False
    at = np.flatnonzero(inside)
    laid[at] = words[at - starts[text_of[at]] + origin[text_of[at]]]
    laid[ends - 1] = (words.max() if len(words) else 0) + 1 + np.arange(len(ends))
    prints = _Fingerprints(laid)
    found, shortest = [np.empty((0, 4), np.int64)], 1
    while True:
        long_enough = np.count_nonzero(sizes >= max(min_repeats * shortest, min_words))
        if long_enough == 0:
            break
        stop = ends[long_enough - 1]
        # A run holds its period's distance over (repeats - 1) periods, which is room for a whole aligned block.
        block = min(shortest, 1 << (((min_repeats - 1) * shortest + 1) // 2).bit_length() - 1)
        for a, period in _caught(prints, stop - block + 1, shortest, block):
            one_text = text_of[a] == text_of[a + period]
            a, period = a[one_text], period[one_text]
            b = a + period
            left = prints.agreement(a, b, a - starts[text_of[a]], before=True)
            right = prints.agreement(a, b, ends[text_of[b]] - b, before=False)
            length = left + right + period
            run = (length >= min_repeats * period) & (length >= min_words)
            found.append(np.stack((a - left, length, period, a), axis=1)[run])
        shortest *= 2
    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    runs = runs[np.concatenate((np.ones(min(len(runs), 1), bool), (np.diff(runs[:, :2], axis=0) != 0).any(axis=1)))]
    runs = np.array([run for run in (_checked(laid, *run) for run in runs.tolist()) if run[1] >= max(min_repeats * run[2], min_words)])
    runs = runs.reshape(-1, 3).astype(np.int64)
    text = text_of[runs[:, 0]]
    result = np.column_stack((order[text], runs[:, 0] - starts[text], runs[:, 1:]))
    return result[np.lexsort((result[:, 3], result[:, 1], result[:, 0]))]


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_repeats: int = MIN_REPEATS, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc_id, runs, collapsed`` for each row of ``docs``.

    Words are separated by ASCII white space and numbered from 0. ``runs`` lists
    ``start, length, period`` of every run whose length is at least
    ``min_repeats`` times its smallest period and at least ``min_words``, by
    start, then period. ``collapsed`` is the text with each run cut to its first
    period, words joined by one space. Null and empty texts have no words and
    give an empty text. Each row stands alone, so repeated rows are treated
    alike; an empty table gives no rows. Other columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in small_batches(batch, 1):
                yield pa.RecordBatch.from_arrays([part.column(0), *_collapsed(part.column(1), min_repeats, min_words)], ["doc_id", "runs", "collapsed"])

    ship_package(docs.sparkSession)
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), text_col).mapInArrow(
        run, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    )


def _collapsed(texts: pa.Array, min_repeats: int, min_words: int) -> tuple[pa.Array, pa.Array]:
    """Runs and collapsed texts."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words, cuts = lists.flatten(), np.concatenate(([0], np.cumsum(pc.list_value_length(lists))))
    real = pc.not_equal(words, "").to_numpy(zero_copy_only=False)
    words, bounds = words.filter(pa.array(real)), np.concatenate(([0], np.cumsum(real)))[cuts]
    numbers = words.dictionary_encode().indices.to_numpy().astype(np.int64)
    runs = find_runs(numbers, np.diff(bounds), min_repeats, min_words)
    dropped = np.zeros(len(words) + 1, np.int64)
    first = bounds[runs[:, 0]] + runs[:, 1]
    np.add.at(dropped, first + runs[:, 3], 1)
    np.add.at(dropped, first + runs[:, 2], -1)
    kept = np.cumsum(dropped)[:-1] == 0
    ends = np.concatenate(([0], np.cumsum(kept)))[bounds]
    left = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), words.filter(pa.array(kept)))
    listed = pa.StructArray.from_arrays([pa.array(runs[:, k]) for k in (1, 2, 3)], ["start", "length", "period"])
    counts = np.bincount(runs[:, 0], minlength=len(texts))
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(counts))), pa.int32()), listed), pc.binary_join(left, " ")
