"""Packing of tokenized documents into training sequences without padding.

Each document is cut into pieces whose lengths are powers of two, as in the
binary form of its length: full-length pieces first, then one piece for each
set bit of what is left. Every piece is a sequence of its own and batches are
drawn from sequences of equal length, so no sequence crosses documents and
none is padded. ``write_buckets`` stores the sequences by length for such batches.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from weekcohort.llm.shared import ship_package, small_batches

#: Parts of words, and their bytes, that a Python worker remembers from one task to the next.
REMEMBERED_PARTS = 1_000_000
REMEMBERED_BYTES = 1 << 26
#: Latin letters and the marks after them, without the marks that special tokens are written with.
LETTERS_AND_MARKS = r"^(?P<letters>[A-Za-zÀ-ÖØ-öø-įı-ſ]+)(?P<marks>[!-/:;=?@\[-`{}~]*)$"
#: A pre-tokenizer's pattern that takes letters and marks apart.
LETTERS_APART = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def ignores_case_and_marks(tokenizer: Tokenizer) -> bool:
    """Whether letters get the same ids in either case and whatever marks follow them."""
    made = json.loads(tokenizer.to_str())
    normalizers = (made["normalizer"] or {}).get("normalizers", [])
    splits = (made["pre_tokenizer"] or {}).get("pretokenizers", [])
    return (
        [n["type"] for n in normalizers] == ["NFC", "Replace", "Lowercase"]
        and (normalizers[1]["pattern"], normalizers[1]["content"]) == ({"Regex": r"\s+"}, " ")
        and [s["type"] for s in splits] == ["Split", "ByteLevel"]
        and (splits[0]["pattern"], splits[0]["behavior"], splits[0]["invert"]) == ({"Regex": LETTERS_APART}, "Removed", True)
        and not (splits[1]["add_prefix_space"] or splits[1]["use_regex"] or made["post_processor"])
        and all(set(t["content"]) & set("<|>") for t in made["added_tokens"])
    )


def _joined(ids: np.ndarray, bounds: np.ndarray, index: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lists numbered ``index``, of those that ``bounds`` cuts ``ids`` into, end to end, and their new bounds."""
    sizes = np.diff(bounds)[index]
    ends = np.concatenate(([0], np.cumsum(sizes)))
    return ids[np.repeat(bounds[index] - ends[:-1], sizes) + np.arange(ends[-1])], ends


class WordIds:
    """Token ids of texts for a tokenizer that never joins characters across white space.

    Ids are remembered by word. Where the tokenizer allows it, letters are looked
    up in lower case and without the marks after them, so that a word isn't
    tokenized again at each start or end of a sentence.
    """

    _loaded: dict[str, WordIds] = {}

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.cuts_words = ignores_case_and_marks(self.tokenizer)
        self._forget()

    @classmethod
    def load(cls, path: str) -> WordIds:
        """The instance of this process, kept between tasks."""
        if path not in cls._loaded:
            cls._loaded[path] = cls(path)
        return cls._loaded[path]

    def _forget(self) -> None:
        self.known, self.ids, self.bounds = pa.array([], pa.string()), np.array([], "<u4"), np.zeros(1, np.int64)

    def _learn(self, parts: pa.Array) -> None:
        ids, sizes = [self.ids], [np.diff(self.bounds)]
        for i in range(0, len(parts), 10_000):
            some = self.tokenizer.encode_batch_fast(parts[i : i + 10_000].to_pylist(), add_special_tokens=False)
            lists = [e.ids for e in some]
            ids.append(np.fromiter(chain.from_iterable(lists), "<u4"))
            sizes.append(np.fromiter(map(len, lists), np.int64))
        self.known, self.ids = pa.concat_arrays([self.known, parts]), np.concatenate(ids)
        self.bounds = np.concatenate(([0], np.cumsum(np.concatenate(sizes))))

    def _places(self, parts: pa.Array) -> np.ndarray:
        """Where each of the parts is among the known ones, after learning those that are new."""
        parts = parts.dictionary_encode()
        found = pc.index_in(parts.dictionary, value_set=self.known)
        new, places = found.is_null().to_numpy(zero_copy_only=False), found.fill_null(0).to_numpy().copy()
        places[new] = len(self.known) + np.arange(new.sum())
        self._learn(parts.dictionary.filter(found.is_null()))
        return places[parts.indices.to_numpy()]

    def _of_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words end to end, and the bounds of the words."""
        if len(self.known) > REMEMBERED_PARTS or self.known.nbytes > REMEMBERED_BYTES:
            self._forget()
        if not self.cuts_words:
            places = self._places(words)
            return _joined(self.ids, self.bounds, places)
        cut = pc.extract_regex(words, LETTERS_AND_MARKS)
        letters = pc.coalesce(pc.utf8_lower(pc.struct_field(cut, "letters")), words)
        places = self._places(pa.concat_arrays([letters, pc.fill_null(pc.struct_field(cut, "marks"), "")]))
        ids, bounds = _joined(self.ids, self.bounds, places.reshape(2, -1).T.ravel())
        return ids, bounds[::2]

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after the other, each text's followed by ``end_id``, and the bounds of the texts."""
        lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        words = lists.flatten().dictionary_encode()
        ids, ends = _joined(*self._of_words(words.dictionary.cast(pa.string())), words.indices.to_numpy())
        cuts = ends[np.concatenate(([0], np.cumsum(pc.list_value_length(lists))))]
        return np.insert(ids, cuts[1:], end_id).astype("<u4"), cuts + np.arange(len(cuts))


def piece_lengths(length: int, longest: int) -> list[int]:
    """``length`` as pieces of ``longest`` and then falling powers of two."""
    rest = length % longest
    return [longest] * (length // longest) + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def pack(
    docs: DataFrame, tokenizer: str, longest: int = 4096, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """A row for each piece: ``doc_id, start, length, ids, doc_tokens, sequence_id, offset``.

    ``tokenizer`` is the path of a tokenizer file that the executors can read;
    it must drop white space. ``longest`` is a power of two. ``ids`` holds the
    piece's ids as little-endian unsigned 32-bit integers, ``start`` counts the
    document's ids before it, ``doc_tokens`` all its ids with the closing
    ``end_id``. A piece fills its sequence: ``offset`` is 0, and ``length`` names
    the bucket of equal lengths. Null and empty texts give one piece with only the
    end id; repeated rows are packed one by one; an empty table gives no rows.
    Other columns are not read.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("the longest sequence must be a power of two")
    schema = pa.schema(
        [("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64())]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordIds.load(tokenizer)
        for batch in (part for whole in batches for part in small_batches(whole, 1)):
            ids, bounds = words.encode(batch.column(1), end_id)
            data, rows = ids.tobytes(), []
            for doc_id, low, high in zip(batch.column(0).to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                at = low
                for n in piece_lengths(high - low, longest):
                    rows.append((doc_id, at - low, n, data[at * 4 : (at + n) * 4], high - low))
                    at += n
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)

    ship_package(docs.sparkSession)
    pieces = docs.select(F.col(id_col).cast("long").alias("doc_id"), text_col).mapInArrow(
        run, "doc_id long, start long, length long, ids binary, doc_tokens long"
    )
    return pieces.withColumn("sequence_id", F.monotonically_increasing_id()).withColumn("offset", F.lit(0).cast("long"))


def write_buckets(pieces: DataFrame, path: str) -> None:
    """Store packed sequences in a folder for each length, ``<path>/length=<n>``, from which batches of equal length are read.

    Tasks are sized by what a length holds: short ones share a task, and the
    longest, which has most of the tokens, is split over many.
    """
    pieces.hint("rebalance", "length").write.partitionBy("length").parquet(path)
