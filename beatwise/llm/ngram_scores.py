"""Scores of texts under a bigram model held in a compact trie.

Texts are encoded once, in blocks.  Each block sends its distinct words and word pairs to
shards by hash.  A shard adds up the training counts, builds its part of the trie and
answers every block's questions, so a common word costs one entry per block, not one per
use.  The trie's levels are Elias-Fano sequences: words, the monotone pointers from a word
to its successors, and the successors with quantised probabilities.  They are read through a
memory map, and a pair is found by searching among the successors of its first word.

A pair's probability is smoothed with the word's own:
``(count(v w) + WEIGHT p(w)) / (count(v) + WEIGHT)``.
"""

from __future__ import annotations

import tempfile
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatwise.llm.language_id import held_out
from beatwise.llm.near_dedup import split_words
from beatwise.llm.staging import staged, table

#: Weight of the single-word probability, in occurrences.
WEIGHT = 500.0
#: Tokens in a block, and bytes of text per shard.
BLOCK_TOKENS, SHARD_BYTES = 2_000_000, 16_000_000
#: Steps of the quantised logarithms, per power of ten.
STEPS = 4096
WORDS, PAIRS = 0, 1


class EliasFano:
    """A sorted sequence of integers: low parts as they are, high parts as counted bits."""

    def __init__(self, values: np.ndarray):
        room = int(values[-1]) // max(len(values), 1) if len(values) else 0
        self.bits = next(b for b in (8, 16, 32) if room < 1 << b or b == 32)
        high = (values >> np.uint64(self.bits)).astype(np.int64)
        unary = np.zeros(len(values) + (int(high[-1]) if len(values) else 0) + 2, np.uint8)
        unary[high + np.arange(len(values))] = 1
        self.length = len(unary)
        self.low = _mapped(values.astype(f"u{self.bits // 8}"))
        self.high = _mapped(np.packbits(unary))
        zeros = np.flatnonzero(np.unpackbits(self.high, count=self.length) == 0)
        self.starts = np.concatenate([[0], zeros - np.arange(len(zeros))])

    def search(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of the first element that is not smaller, and whether it is equal."""
        bucket = np.minimum(wanted >> np.uint64(self.bits), np.uint64(len(self.starts) - 2)).astype(np.int64)
        within = (wanted >> np.uint64(self.bits)) == bucket.astype(np.uint64)
        at, end = self.starts[bucket], self.starts[bucket + 1]
        low = wanted.astype(self.low.dtype)
        at = np.where(within, at, end)
        high = end.copy()
        while len(going := np.flatnonzero(at < high)):
            middle = (at[going] + high[going]) // 2
            less = self.low[middle] < low[going]
            at[going[less]] = middle[less] + 1
            high[going[~less]] = middle[~less]
        hit = at < end
        hit[hit] = self.low[at[hit]] == low[hit]
        return at, hit

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        high = np.searchsorted(self.starts, at, "right") - 1
        return (high.astype(np.uint64) << np.uint64(self.bits)) + self.low[at]


def _mapped(values: np.ndarray) -> np.ndarray:
    """The array, read through a memory map of a file that is gone once it is closed."""
    if not len(values):
        return values
    with tempfile.TemporaryFile() as file:
        values.tofile(file)
        file.flush()
        return np.memmap(file, values.dtype, "r")


class PairTrie:
    """Successors of each word, with their quantised counts."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        first, second = keys >> np.uint64(32), keys & np.uint64(0xFFFFFFFF)
        words, starts = np.unique(first, return_index=True)
        self.words = EliasFano(words)
        self.pointers = EliasFano(np.append(starts, len(keys)).astype(np.uint64))
        # Successors count on from those of the word before, which keeps the level sorted.
        last = second[np.append(starts[1:], len(keys)) - 1] if len(keys) else second
        self.base = np.concatenate([[0], np.cumsum(last + np.uint64(1))]).astype(np.uint64)
        self.successors = EliasFano(second + np.repeat(self.base[:-1], np.diff(np.append(starts, len(keys)))))
        self.levels = _mapped((1 + np.round(np.log10(counts) * STEPS)).astype(np.uint16))

    def lookup(self, keys: np.ndarray) -> np.ndarray:
        """Quantised level of each pair; 0 for pairs never seen."""
        out = np.zeros(len(keys), np.uint16)
        word, known = self.words.search(keys >> np.uint64(32))
        asked = np.flatnonzero(known)
        word = word[asked]
        at, hit = self.successors.search((keys[asked] & np.uint64(0xFFFFFFFF)) + self.base[word])
        # A hit beyond the word's own range belongs to the next word.
        hit &= at < self.pointers[word + 1].astype(np.int64)
        out[asked[hit]] = self.levels[at[hit]]
        return out


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as word numbers, with each word's hash; every text ends in word 0."""
    task, number, kind = TaskContext.get().partitionId(), 0, None
    names = ["block", "doc_ids", "held_out", "lengths", "codes", "hashes"]

    def flush() -> pa.RecordBatch:
        hashes = np.append(np.uint64(0), pd.util.hash_array(np.array(list(known)[1:], object), categorize=False))
        columns = [[(task << 32) + number], [ids], [held], [list(map(len, codes))], [np.concatenate(codes).tobytes()], [hashes.tobytes()]]
        kinds = [pa.int64(), pa.list_(kind), pa.list_(pa.bool_()), pa.list_(pa.int64()), pa.binary(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    def fresh() -> tuple[defaultdict, list, list, list, int]:
        found: defaultdict = defaultdict()
        found.default_factory = found.__len__
        found[None] = 0
        return found, [], [], [], 0

    known, ids, held, codes, tokens = fresh()
    for batch in batches:
        kind = batch.column(0).type
        for doc_id, out, text in zip(*batch.columns):
            codes.append(np.array([known[w] for w in split_words(text.as_py())] + [0], np.int32))
            ids.append(doc_id.as_py())
            held.append(out.as_py())
            tokens += len(codes[-1])
            if tokens >= BLOCK_TOKENS:
                yield flush()
                number += 1
                known, ids, held, codes, tokens = fresh()
    if ids:
        yield flush()


def pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Half of the first word's hash, then 32 bits mixed from both whole hashes.

    Words that agree in the first half share a list of successors, but not the successors' own keys.
    """
    mixed = (first * np.uint64(0xBF58476D1CE4E5B9)) ^ second
    mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
    return (first & np.uint64(0xFFFFFFFF00000000)) | (mixed >> np.uint64(32))


class Block:
    """A block's distinct words and pairs, in the order in which shards get them."""

    def __init__(self, row: dict, shards: int):
        self.codes = np.frombuffer(row["codes"], np.int32)
        self.lengths = np.array(row["lengths"])
        self.trained = np.repeat(~np.array(row["held_out"], bool), self.lengths)
        self.hashes = np.frombuffer(row["hashes"], np.uint64)
        before = np.concatenate([[0], self.codes[:-1]]).astype(np.int64)
        pairs, self.pair = np.unique(before * len(self.hashes) + self.codes, return_inverse=True)
        first, second = np.divmod(pairs, len(self.hashes))
        self.keys = {WORDS: self.hashes, PAIRS: pair_keys(self.hashes[first], self.hashes[second])}
        self.parts = {}
        for level, keys in self.keys.items():
            shard = ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)) % np.uint64(shards)
            order = np.argsort(shard, kind="stable")
            self.parts[level] = order, np.searchsorted(shard[order], np.arange(shards + 1, dtype=np.uint64))

    def used(self, level: int) -> np.ndarray:
        """How often training texts use each word or pair."""
        which = self.codes if level == WORDS else self.pair
        return np.bincount(which[self.trained], minlength=len(self.keys[level]))


def _score(block: Block, answers: pa.Table, tokens: int, distinct: int) -> list[np.ndarray]:
    found = {WORDS: np.zeros(len(block.keys[WORDS]), np.int64), PAIRS: np.zeros(len(block.keys[PAIRS]), np.uint16)}
    for level, shard, values in zip(*(answers.column(c).to_pylist() for c in ("level", "shard", "answers"))):
        order, starts = block.parts[level]
        found[level][order[starts[shard] : starts[shard + 1]]] = np.frombuffer(values, found[level].dtype)
    count = found[WORDS][block.codes]
    single = (count + 1) / (tokens + distinct + 1)
    context = np.concatenate([found[WORDS][:1], count[:-1]])
    levels = found[PAIRS][block.pair]
    pair = np.where(levels > 0, 10 ** ((levels.astype(float) - 1) / STEPS), 0)
    smoothed = np.log10((pair + WEIGHT * single) / (context + WEIGHT))
    starts = np.cumsum(block.lengths) - block.lengths
    return [np.add.reduceat(x, starts) for x in ((count > 0).astype(np.int64), np.log10(single), smoothed)]


def score_texts(docs: DataFrame) -> DataFrame:
    """Score documents with a model trained on those whose ``held_out`` is false.

    Tokens are the words, with A-Z in lower case, and one end.  ``base_score`` is the log10
    probability under single-word counts, ``score`` the one under the bigram model.  Null
    texts count as empty and consist of the end alone; repeated rows count and are scored each
    on their own.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // SHARD_BYTES))
    schema = f"block long, doc_ids array<{kind}>, held_out array<boolean>, lengths array<long>, codes binary, hashes binary"
    blocks = staged(docs.select("doc_id", "held_out", "text").mapInArrow(_blocks, schema), "blocks")

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["shard", "block", "level", "keys", "counts"]
        for batch in batches:
            for row in batch.to_pylist():
                block = Block(row, shards)
                for level, (order, starts) in block.parts.items():
                    keys, counts = block.keys[level][order], block.used(level)[order]
                    cuts = [slice(a, b) for a, b in zip(starts, starts[1:])]
                    columns = [range(shards), [row["block"]] * shards, [level] * shards, [keys[c].tobytes() for c in cuts], [counts[c].astype(np.uint32).tobytes() for c in cuts]]
                    kinds = [pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.binary()]
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    def answer(questions: pa.Table) -> pa.Table:
        parts, distinct = [], 0
        for level in (WORDS, PAIRS):
            rows = questions.filter(pa.compute.equal(questions.column("level"), level))
            asked = [np.frombuffer(x.as_py(), np.uint64) for x in rows.column("keys")]
            counts = np.concatenate([np.frombuffer(x.as_py(), np.uint32) for x in rows.column("counts")])
            every = np.concatenate(asked)
            keys, which = np.unique(every, return_inverse=True)
            totals = np.bincount(which, counts, len(keys)).astype(np.int64)
            if level == WORDS:
                distinct, values = int((totals > 0).sum()), totals[which]
            else:
                values = PairTrie(keys[totals > 0], totals[totals > 0]).lookup(every)
            cuts = np.cumsum([len(x) for x in asked])[:-1]
            parts.append(rows.select(["shard", "block", "level"]).append_column("answers", pa.array([x.tobytes() for x in np.split(values, cuts)], pa.binary())))
        found = pa.concat_tables(parts)
        return found.append_column("distinct", pa.array([distinct] * len(found), pa.int64()))

    questions = blocks.mapInArrow(ask, "shard int, block long, level int, keys binary, counts binary")
    answers = staged(
        questions.groupBy("shard").applyInArrow(answer, "shard int, block long, level int, answers binary, distinct long"), "answers"
    )
    distinct = answers.groupBy("shard").agg(F.max("distinct").alias("n")).agg(F.sum("n")).first()[0] or 0
    trained = F.aggregate(F.arrays_zip("held_out", "lengths"), F.lit(0).cast("long"), lambda s, x: s + F.when(x["held_out"], 0).otherwise(x["lengths"]))
    tokens = blocks.agg(F.sum(trained)).first()[0] or 0

    def score(block: pa.Table, answers: pa.Table) -> pa.Table:
        row = block.to_pylist()[0]
        known, base, smoothed = _score(Block(row, shards), answers, tokens, distinct)
        columns = [pa.array(row["doc_ids"], block.schema.field("doc_ids").type.value_type), row["held_out"], row["lengths"], known, [tokens] * len(known), base, smoothed]
        return pa.table([pa.array(c) for c in columns], ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    schema = f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return blocks.groupBy("block").cogroup(answers.drop("distinct").groupBy("block")).applyInArrow(score, schema)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents of ``folder``; a seventh of them is held out of training."""
    return score_texts(table(spark, folder, "documents").withColumn("held_out", held_out(2, 7)))
