"""Language identification in two steps: the family first, then the language within it.

Linear support vector machines over letter trigrams decide both steps.  One machine per
family separates it from the others; within a family, one machine per pair of languages
casts a vote, so closely related languages are told apart by what differs between them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatwise.llm.staging import table

#: Language families by ISO 639-1 code; a language that is not listed is its own family.
FAMILIES = {
    "germanic": ("da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
}
UNKNOWN = "und"
#: Labelled documents per language that the machines are trained on.
SAMPLE = 400
#: Groups of input partitions in which the sample's ids are drawn first.
PARTITION_GROUPS = 64
FEATURES = 4096


def family_of(language: str) -> str:
    return next((family for family, members in FAMILIES.items() if language in members), language)


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def features(text: str) -> np.ndarray:
    """Frequencies of the text's byte trigrams, hashed, damped and scaled to length one."""
    raw = np.frombuffer(f"  {text.lower()} ".encode("utf-8", "replace"), np.uint8).astype(np.uint32)
    codes = raw[:-2] * np.uint32(0x9E3779B1) + raw[1:-1] * np.uint32(0x85EBCA77) + raw[2:] * np.uint32(0xC2B2AE3D)
    counts = np.sqrt(np.bincount(codes >> np.uint32(20), minlength=FEATURES)).astype(np.float32)
    return np.append(counts / np.linalg.norm(counts), np.float32(1))


def train_machine(x: np.ndarray, positive: np.ndarray, cost: float = 10.0, passes: int = 20) -> np.ndarray:
    """Weights of a linear machine with squared hinge loss, by dual coordinate descent."""
    sign, diagonal = np.where(positive, 1.0, -1.0), 1 / (2 * cost)
    scale, alpha, w = (x * x).sum(1) + diagonal, np.zeros(len(x)), np.zeros(x.shape[1])
    order = np.random.default_rng(0)
    for _ in range(passes):
        for i in order.permutation(len(x)):
            step = max(alpha[i] - (sign[i] * (x[i] @ w) - 1 + diagonal * alpha[i]) / scale[i], 0) - alpha[i]
            alpha[i] += step
            w += step * sign[i] * x[i]
    return w


class LanguageModel:
    """The trained machines; ``predict`` needs nothing but a text."""

    def __init__(self, x: np.ndarray, languages: list[str]):
        labels = np.array(languages, object)
        families = np.array([family_of(y) for y in languages], object)
        self.families = sorted(set(families))
        self.members = {f: sorted(set(labels[families == f])) for f in self.families}
        self.first = np.array([train_machine(x, families == f) for f in self.families if len(self.families) > 1])
        self.second = {
            (a, b): train_machine(x[(pair := (labels == a) | (labels == b))], labels[pair] == a)
            for members in self.members.values()
            for a, b in combinations(members, 2)
        }

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and how sure it is, from 0 to 1."""
        if not self.families or not has_letter(text):
            return UNKNOWN, 0.0
        x, sure, family = features(text), 1.0, self.families[0]
        if len(self.families) > 1:
            votes = 1 / (1 + np.exp(-4 * (self.first @ x)))
            family, sure = self.families[int(votes.argmax())], float(votes.max())
        members = self.members[family]
        won = dict.fromkeys(members, 0.0)
        for a, b in combinations(members, 2):
            vote = float(1 / (1 + np.exp(-4 * (self.second[a, b] @ x))))
            won[a] += vote
            won[b] += 1 - vote
        best = max(members, key=won.get)
        return best, sure * (won[best] / (len(members) - 1) if len(members) > 1 else 1.0)


def train_languages(docs: DataFrame, per_language: int = SAMPLE) -> LanguageModel:
    """Train on at most ``per_language`` documents of each value of ``lang``, drawn by id.

    Executors turn texts into features; the driver gets only those of the sample.  Ids are
    first drawn within groups of input partitions, so no task ranks a whole language.
    """
    def drawn(rows: DataFrame, *groups: str) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*groups).orderBy(F.xxhash64("doc_id"), "doc_id"))
        return rows.withColumn("rank", rank).where(F.col("rank") <= per_language).drop("rank")

    labelled = docs.where("lang is not null and text is not null")
    parts = labelled.select("doc_id", "lang", (F.spark_partition_id() % PARTITION_GROUPS).alias("part"))
    chosen = drawn(drawn(parts, "lang", "part"), "lang")
    sample = labelled.join(F.broadcast(chosen.select("doc_id").distinct()), "doc_id", "left_semi")

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [features(x.as_py()).tobytes() for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.binary())], ["lang", "x"])

    rows = sample.select("lang", "text").mapInArrow(vectors, "lang string, x binary").collect()
    rows.sort(key=lambda r: (r["lang"], bytes(r["x"])))
    x = np.array([np.frombuffer(r["x"], np.float32) for r in rows]).reshape(len(rows), FEATURES + 1)
    return LanguageModel(x, [r["lang"] for r in rows])


def predict_languages(texts: Column, model: LanguageModel, spark: SparkSession) -> Column:
    """Language (``lang_pred``) and ``score`` of each text, read from the whole of it.

    Texts that are null, empty or without any letter get ``und`` with score 0.  Only the text goes to
    Python and only the language comes back.  The function is declared as not deterministic, so that a filter
    on the language doesn't predict it a second time.
    """
    found = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang_pred string, score double>")
    def predict(texts: pa.Array) -> pa.Array:
        rows = [found.value.predict(x.as_py()) for x in texts]
        return pa.StructArray.from_arrays([pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.float64())], ["lang_pred", "score"])

    return predict.asNondeterministic()(texts)


def name_languages(docs: DataFrame) -> DataFrame:
    """Drop documents without a recognisable language, and name the language of those that don't state it.

    A text that is null, empty or without letters has none.  Documents whose ``lang`` is null, empty or
    ``und`` get the language that those with a ``lang`` suggest; a stated one stays as it is.  Where no
    document states any, letters suffice and ``lang`` stays.  Repeated rows are treated alike, and all
    columns are kept.
    """
    unstated = F.coalesce(F.trim("lang"), F.lit("")).isin("", UNKNOWN)
    model = train_languages(docs.where(~unstated))
    if not model.families:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = predict_languages(F.col("text"), model, docs.sparkSession)
    whole = docs.select(F.struct("*").alias("doc"), unstated.alias("unstated"), found.alias("found"))
    lang = F.when(F.col("unstated"), F.col("found.lang_pred")).otherwise(F.col("doc.lang"))
    return whole.where(F.col("found.lang_pred") != UNKNOWN).select(
        *[lang.alias(c) if c == "lang" else F.col("doc").getField(c).alias(c) for c in docs.columns]
    )


def held_out(remainder: int, folds: int):
    """Whether a document belongs to the fold that training leaves out."""
    key = F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")
    return F.crc32(key) % folds == remainder


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document of ``folder``; a third of the documents is held out."""
    docs = table(spark, folder, "documents").withColumn("held_out", held_out(1, 3))
    model = train_languages(docs.where(~F.col("held_out")))
    found = docs.select("doc_id", "held_out", predict_languages(F.col("text"), model, spark).alias("found"))
    return found.select("doc_id", "held_out", "found.*")
