"""Packing documents into training sequences of a fixed token capacity.

The plan is made on the histogram of piece lengths, which has at most ``capacity``
entries however large the corpus is.  Starting from the longest pieces, an index of
single, pair and triple length sums finds combinations that fill a gap exactly, and each
combination is used as often as the available counts allow.  What has no exact complement
is placed by best fit, longest first.  Pieces then find their place from their rank among
the pieces of equal length.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from beatwise.llm.staging import staged, table

CAPACITY = 4096
END_ID = 1
TOKENIZER = "word_bpe_49k.json"
#: Bytes of distinct words whose ids a Python worker remembers before it starts anew.
MEMO_BYTES = 4_000_000
#: Put between words that are encoded together; always a token of its own.
MARK = "\x7f"
#: Texts with these are encoded whole: the mark, characters at which only ``str.split`` splits, the
#: one letter whose lower case depends on its neighbours, and the start of special tokens.
WHOLE = (MARK, "\x1c", "\x1d", "\x1e", "\x1f", "\u03a3", "<|")
#: Characters of texts whose words are looked up together, and words per call of the tokenizer.
GROUP_CHARS, WORDS = 1_000_000, 20


class WordIds:
    """Token ids of texts, remembered per word.

    The vocabulary is in lower case and its words never span white space, so a text's ids are
    those of its white-space separated words in lower case, joined.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already.
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        (self.mark,) = self.tokenizer.encode(MARK, add_special_tokens=False).ids
        self._forget()

    def _forget(self) -> None:
        """Known words, as Arrow text because a dict takes ten times the memory, and their ids in a row."""
        self.known = pa.array([], pa.large_string())
        self.ids = np.empty(0, "<u4")
        self.sizes = np.empty(0, np.int32)

    def _find(self, words: pa.Array) -> np.ndarray:
        """Places of distinct words among the known ones, after learning those that are new."""
        places = pc.fill_null(pc.index_in(words, value_set=self.known), -1).to_numpy().copy()
        new = places < 0
        if new.any() and self.known.nbytes > MEMO_BYTES:
            self._forget()
            new[:] = True
        places[new] = len(self.known) + np.arange(new.sum())
        missing = words.filter(pa.array(new))
        found = self._tokenize(missing.to_pylist())
        self.known = pa.concat_arrays([self.known, missing])
        self.ids = np.append(self.ids, np.frombuffer(b"".join(found), "<u4"))
        self.sizes = np.append(self.sizes, np.array([len(ids) // 4 for ids in found], np.int32))
        return places

    def _tokenize(self, words: list[str]) -> list[bytes]:
        """Ids of each word."""
        found, mixed = [b""] * len(words), []
        for place, word in enumerate(words):
            if word.isascii() and word.isalpha():
                # The tokenizer would pass such a word to its model as it is.
                ids = [token.id for token in self.tokenizer.model.tokenize(word)]
                found[place] = struct.pack(f"<{len(ids)}I", *ids)
            else:
                mixed.append(place)
        for at in range(0, len(mixed), 50 * WORDS):
            groups = [mixed[i : i + WORDS] for i in range(at, min(at + 50 * WORDS, len(mixed)), WORDS)]
            lines = [f" {MARK} ".join(words[place] for place in group) for group in groups]
            for group, coded in zip(groups, self.tokenizer.encode_batch_fast(lines, add_special_tokens=False)):
                ids = np.array(coded.ids, "<u4")
                ends, ids, start = 4 * np.flatnonzero(ids == self.mark), ids.tobytes(), 0
                for place, end in zip(group, [*ends.tolist(), len(ids)]):
                    found[place] = ids[start:end]
                    start = end + 4
        return found

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """Little-endian unsigned 32-bit ids of each text."""
        group, chars = [], 0
        for text in texts:
            group.append(text)
            chars += len(text)
            if chars >= GROUP_CHARS:
                yield from self._encode_group(group)
                group, chars = [], 0
        yield from self._encode_group(group)

    def _encode_group(self, group: list[str]) -> Iterator[bytes]:
        whole = [any(mark in text for mark in WHOLE) for text in group]
        lower = pa.array(["" if odd else text.lower() for odd, text in zip(whole, group)], pa.large_string())
        words = pc.utf8_split_whitespace(lower)
        coded = words.flatten().dictionary_encode()
        codes = self._find(coded.dictionary)[coded.indices.to_numpy()]
        length = self.sizes[codes]
        ends = np.append(np.int32(0), length.cumsum(dtype=np.int32))
        starts = self.sizes.cumsum(dtype=np.int32) - self.sizes
        ids = self.ids[np.repeat(starts[codes] - ends[:-1], length) + np.arange(ends[-1], dtype=np.int32)]
        cuts = ends[words.offsets.to_numpy()]
        for odd, text, start, end in zip(whole, group, cuts, cuts[1:]):
            if odd:
                yield np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
            else:
                yield ids[start:end].tobytes()


@cache
def _encoder(path: str) -> WordIds:
    """One encoder per Python worker, so its memory serves all tasks of the worker."""
    return WordIds(path)


def token_pieces(docs: DataFrame, capacity: int = CAPACITY, tokenizer: str | None = None) -> DataFrame:
    """Token ids of every document, cut into pieces of at most ``capacity`` ids.

    Null and empty texts consist of the end id alone.  Besides its place in the document
    and the checksum of its ids, a piece gets ``task`` and ``nth``: it is the ``nth`` piece of its
    length in that task.  ``tokenizer`` is the vocabulary file; by default it is looked up
    in the folder that TOKENIZER_DIR names on the executor.
    """
    end = np.array([END_ID], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
        encoder = _encoder(path)
        task, seen = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            rows = []
            texts = (text.as_py() or "" for text in batch.column(1))
            for row, ids in enumerate(encoder.encode(texts)):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    length = len(part) // 4
                    rows.append((row, piece, at // 4, length, zlib.crc32(part), task, seen[length]))
                    seen[length] += 1
            columns = np.array(rows, np.int64).reshape(-1, 7).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(columns[0])), pa.array(columns[1].astype(np.int32)), *map(pa.array, columns[2:])],
                ["doc_id", "piece", "start", "length", "ids_crc32", "task", "nth"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, task long, nth long"
    )


def _pair(free: np.ndarray, total: int) -> tuple[int, int] | None:
    """The available pair of lengths with this sum whose longer part is longest."""
    short = np.arange(1, total // 2 + 1)
    ok = (free[short] > 0) & (free[total - short] > 0)
    if total % 2 == 0 and len(ok):
        ok[-1] = free[total // 2] > 1
    hit = int(ok.argmax()) if ok.any() else -1
    return None if hit < 0 else (total - hit - 1, hit + 1)


def _pair_sums(free: np.ndarray) -> np.ndarray:
    """For every total, whether two available lengths add up to it."""
    lengths = np.flatnonzero(free)
    held = sum(1 << int(x) for x in lengths)
    sums = 0
    for x in lengths:
        sums |= held << int(x)
    bits = np.frombuffer(sums.to_bytes(2 * len(free) // 8 + 1, "little"), np.uint8)
    return np.unpackbits(bits, bitorder="little")[: len(free)].astype(bool)


class ComplementIndex:
    """Finds one, two or three available lengths that add up to a gap exactly."""

    def __init__(self, free: np.ndarray):
        self.free = free
        self.sums = _pair_sums(free)

    def find(self, gap: int) -> tuple[int, ...] | None:
        free = self.free
        if gap == 0:
            return ()
        if free[gap]:
            return (gap,)
        if found := _pair(free, gap):
            return found
        for _ in range(2):
            # The pair sums may be out of date: used-up lengths only ever remove some.
            longest_first = np.flatnonzero((free[1:gap] > 0) & self.sums[gap - 1 : 0 : -1])[::-1] + 1
            for x in map(int, longest_first[:8]):
                free[x] -= 1
                found = _pair(free, gap - x)
                free[x] += 1
                if found:
                    return (x, *found)
            if not len(longest_first):
                return None
            self.sums = _pair_sums(free)
        for x in map(int, longest_first):
            free[x] -= 1
            found = _pair(free, gap - x)
            free[x] += 1
            if found:
                return (x, *found)
        return None


def plan_sequences(histogram: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, dict[int, int]]]:
    """Sequences as (how many, {piece length: pieces in each}), using up the histogram."""
    free = np.zeros(capacity + 1, np.int64)
    for length, n in histogram.items():
        free[length] = n
    index, plans, left = ComplementIndex(free), [], {}
    for length in range(capacity, 0, -1):
        while free[length]:
            free[length] -= 1
            found = index.find(capacity - length)
            free[length] += 1
            if found is None:
                left[length], free[length] = int(free[length]), 0
                break
            need = Counter((length, *found))
            times = min(int(free[x]) // n for x, n in need.items())
            for x, n in need.items():
                free[x] -= times * n
            plans.append((times, dict(need)))
    return plans + _best_fit(left, capacity)


def _best_fit(histogram: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """Best-fit decreasing, over groups of sequences with equal content."""
    open_: dict[int, list[tuple[int, dict[int, int]]]] = {}
    filled = np.zeros(capacity + 1, bool)

    def put(gap: int, times: int, content: dict[int, int]) -> None:
        if times:
            open_.setdefault(gap, []).append((times, content))
            filled[gap] = True

    for length in sorted(histogram, reverse=True):
        n = histogram[length]
        while n and filled[length:].any():
            gap = length + int(filled[length:].argmax())
            times, content = open_[gap].pop()
            filled[gap] = bool(open_[gap])
            each = min(gap // length, n)
            used = min(times, n // each)
            put(gap, times - used, content)
            put(gap - each * length, used, content | {length: content.get(length, 0) + each})
            n -= used * each
        each = capacity // length
        put(capacity - each * length, n // each, {length: each})
        put(capacity - n % each * length, int(n % each > 0), {length: n % each})
    return [group for groups in open_.values() for group in groups]


def pack_documents(docs: DataFrame, capacity: int = CAPACITY, tokenizer: str | None = None) -> DataFrame:
    """Place every document of (``doc_id``, ``text``) in sequences of ``capacity`` tokens.

    Returns one row per piece: its place in the document (``piece``, ``start``, ``length``),
    the checksum of its ids, and its place in a sequence (``sequence_id``, ``offset``).
    Only documents longer than a sequence are cut.  Null texts count as empty, repeated
    rows are packed each on their own, other columns are ignored, and an empty table gives
    no rows.
    """
    pieces = staged(token_pieces(docs, capacity, tokenizer), "pieces")
    counts = staged(pieces.groupBy("task", "length").count(), "piece-counts")
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}

    slots, used, sequence = [], Counter(), 0
    for times, content in plan_sequences(histogram, capacity):
        offset = 0
        for length, each in content.items():
            slots.append((length, used[length], sequence, each, offset))
            used[length] += times * each
            offset += length * each
        sequence += times
    slots = np.array(sorted(slots), np.int64).reshape(-1, 5)
    keys = (slots[:, 0] << 48) + slots[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            _, first, start, each, offset = slots[np.searchsorted(keys, (length << 48) + rank, "right") - 1].T
            row, nth = np.divmod(rank - first, each)
            kept = batch.columns[:-1]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(start + row), pa.array(offset + nth * length)],
                [*batch.schema.names[:-1], "sequence_id", "offset"],
            )

    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("task", "length", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(before, ["task", "length"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("nth")).alias("rank")
    )
    schema = T.StructType([f for f in ranked.schema if f.name != "rank"]).add("sequence_id", "long").add("offset", "long")
    return ranked.mapInArrow(place, schema)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents of ``folder`` into 4096-token sequences."""
    return pack_documents(table(spark, folder, "documents"))
