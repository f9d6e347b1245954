"""Token counts by a finite-state transducer compiled from a tokenizer's pieces.

The transducer reads characters and emits, on each transition, by how much the
token count changes. Its states are made as texts need them and then kept, so a
character costs one lookup. Texts are cut into chunks before spaces, which no
piece reaches across: there the state map of a chunk sends every state to the
same one and adds a fixed count, and composing the maps of a whole batch is one
prefix sum.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from weekcohort.llm.shared import ship_package, small_batches, split_words

SPACE = "▁"
#: States and chunk counts kept by a Python worker before it starts afresh.
MOST_STATES = 400_000
MOST_CHUNKS = 1_000_000


class _State(dict):
    """Transitions by character: (change of the count, next state). Missing ones are made on first use.

    ``pending`` is the longest end of the text that a piece may still extend.
    ``ends`` has, for each position from its start to here, the last piece of
    the text up to there and that text's count relative to the count here.
    """

    __slots__ = ("ends", "owner", "pending")

    def __missing__(self, char: str) -> tuple[int, _State]:
        self[char] = step = self.owner.step(self, char)
        return step


class PieceTransducer:
    """Counts the tokens that byte-pair merging of a sentencepiece model gives."""

    _loaded: dict[str, PieceTransducer] = {}

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        special = (model.is_control, model.is_unknown, model.is_byte, model.is_unused)
        self.rank = {model.id_to_piece(i): -model.get_score(i) for i in range(model.get_piece_size()) if not any(f(i) for f in special)}
        if any(SPACE in piece.lstrip(SPACE) for piece in self.rank):
            raise ValueError("pieces that reach across a space aren't supported")
        self.prefixes = {piece[:n] for piece in self.rank for n in range(1, len(piece))}
        self.fits = lru_cache(1 << 20)(self._fits)
        self.whole = lru_cache(1 << 17)(self._made_whole)
        self.chunks: dict[str, int] = {}
        self._reset()

    @classmethod
    def load(cls, path: str) -> PieceTransducer:
        """The instance of this process, kept between tasks."""
        if path not in cls._loaded:
            cls._loaded[path] = cls(path)
        return cls._loaded[path]

    def _reset(self) -> None:
        self.states: dict[tuple, _State] = {}
        self.start = self._state("", ((None, 0),))

    def _state(self, pending: str, ends: tuple) -> _State:
        state = self.states.get((pending, ends))
        if state is None:
            state = self.states[pending, ends] = _State()
            state.owner, state.pending, state.ends = self, pending, ends
        return state

    def _merged(self, text: str) -> list[str]:
        parts = list(text)
        while len(parts) > 1:
            ranks = [self.rank.get(a + b, np.inf) for a, b in zip(parts, parts[1:], strict=False)]
            best = min(ranks)
            if best == np.inf:
                break
            i = ranks.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _fits(self, piece: str, following: str) -> bool:
        """Whether merging leaves the two pieces side by side as they are."""
        return self._merged(piece + following) == [piece, following]

    def step(self, state: _State, char: str) -> tuple[int, _State]:
        text, ends = state.pending + char, state.ends
        last, count = char, None
        for i in range(len(text)):
            piece, (before, relative) = text[i:], ends[i]
            if piece in self.rank and (before is None or before not in self.rank or self.fits(before, piece)) and self.whole(piece):
                last, count = piece, relative + 1
                break
        if count is None:  # unknown characters become their bytes
            count = ends[-1][1] + len(char.encode("utf-8", "replace"))
        keep = next((i for i in range(len(text)) if text[i:] in self.prefixes), len(text))
        kept = (*((p, c - count) for p, c in ends[keep:]), (last, 0))
        return count, self._state(text[keep:], kept)

    def _made_whole(self, piece: str) -> bool:
        """Whether merging makes the piece from its own characters."""
        return self._merged(piece) == [piece]

    def count(self, chunk: str) -> int:
        """Tokens of a chunk, in which spaces are written as the model writes them."""
        state, total = self.start, 0
        for char in chunk:
            change, state = state[char]
            total += change
        return total

    def counts(self, chunks: list[str]) -> np.ndarray:
        if len(self.chunks) > MOST_CHUNKS:
            self.chunks.clear()
        if len(self.states) > MOST_STATES:
            self._reset()
        known = self.chunks
        for chunk in chunks:
            if chunk not in known:
                known[chunk] = self.count(chunk)
        return np.array([known[c] for c in chunks], np.int64)

    def token_counts(self, texts: pa.Array) -> np.ndarray:
        """Tokens of each text; the model puts a space before a text that isn't empty."""
        words, index, bounds = split_words(texts, lambda a: pc.split_pattern(pc.replace_substring(a, SPACE, " "), " "))
        totals = self.counts([SPACE + w for w in words])[index]
        if "" in words:
            totals = self._join_spaces(words, index, bounds, totals)
        return np.diff(np.concatenate(([0], np.cumsum(totals)))[bounds])

    def _join_spaces(self, words: list[str], index: np.ndarray, bounds: np.ndarray, totals: np.ndarray) -> np.ndarray:
        """Counts where several spaces meet: they belong to the chunk of the word that follows them."""
        empty, totals = index == words.index(""), totals.copy()
        totals[empty] = 0
        first = np.zeros(len(index) + 1, bool)
        first[bounds] = True
        at = np.flatnonzero(empty & (first[:-1] | ~np.concatenate(([False], empty[:-1]))))
        for i in at.tolist():
            end = i
            while end < len(index) and empty[end] and (end == i or not first[end]):
                end += 1
            spaces = SPACE * (end - i)
            if end < len(index) and not first[end]:
                totals[end] = self.counts([spaces + SPACE + words[index[end]]])[0]
            elif not (first[i] and end == i + 1):  # the text ends in spaces; a lone empty word is an empty text
                totals[i] = self.counts([spaces])[0]
        return totals


def count_tokens(docs: DataFrame, model: str, limit: int = 4096, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for each row of ``docs``.

    ``model`` is the path of a sentencepiece byte-pair model that the executors
    can read, one that leaves texts as they are but for spaces. No token is
    added for a text's begin or end. Null and empty texts have no tokens; an
    empty table gives no rows. Other columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = PieceTransducer.load(model)
        for batch in (part for whole in batches for part in small_batches(whole, 1)):
            size = pc.cast(pc.fill_null(pc.binary_length(batch.column(1)), 0), pa.int64())
            tokens = pa.array(transducer.token_counts(batch.column(1)), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), size, tokens], ["doc_id", "n_bytes", "n_tokens"])

    ship_package(docs.sparkSession)
    counted = docs.select(F.col(id_col).cast("long").alias("doc_id"), text_col).mapInArrow(
        run, "doc_id long, n_bytes long, n_tokens long"
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
