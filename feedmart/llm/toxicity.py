"""Toxic documents by compression distance.

Two zstandard dictionaries are trained, one on toxic and one on ordinary text.
A window that compresses better with the toxic one speaks for toxicity; the
difference is calibrated to a probability.

Everyday words say nothing about toxicity and would drown the difference, so
they are left out first. A stem that toxic texts use several times as often as
ordinary ones stays in, however common it is, and counts as toxic language
where an ordinary text quotes it. Stems are written as fixed random codes, so
that a dictionary saves a whole code or nothing, and similar spellings don't
blur the lengths.

Training uses a bounded sample of labelled documents; every document is scored
as a whole.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedmart.llm.work import table

#: Labelled documents of each class used for training, and the longest text among them.
TRAINING_ROWS = {1: 4000, 0: 8000}
TRAINING_CHARS = 20_000

#: A stem is an everyday one if it occurs in this share of the ordinary texts, and in this many of them.
EVERYDAY_SHARE, EVERYDAY_TEXTS = 0.002, 5
#: A stem leans to toxic language if it occurs in so many times the share of toxic texts.
LEANING = 4.0

#: Lengths at which a word is cut to a stem.
STEM_BYTES = (4, 6, 8)
CODE_BYTES = 16
WINDOW_STEMS = 12
DICTIONARY_BYTES = 8192
#: What a trained dictionary holds besides text.
HEADER_BYTES = 600

#: Lower-cases A-Z and blanks ASCII characters other than letters.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


def words(text: str) -> list[bytes]:
    return [word[:STEM_BYTES[-1]] for word in text.encode("utf-8", "surrogatepass").translate(LETTERS).split()]


def stem_counts(texts: list[str]) -> Counter:
    """In how many of ``texts`` each stem occurs."""
    return Counter(stem for text in texts for stem in {word[:size] for word in words(text) for size in STEM_BYTES})


def everyday_stems(ordinary: list[str], toxic: list[str]) -> tuple[frozenset[bytes], frozenset[bytes]]:
    """The stems that are common among ``ordinary`` texts, and those that lean to ``toxic`` ones."""
    plain, hurt = stem_counts(ordinary), stem_counts(toxic)
    least = max(EVERYDAY_TEXTS, EVERYDAY_SHARE * len(ordinary))
    leaning = frozenset(stem for stem, n in hurt.items()
                        if n > 1 and n * len(ordinary) >= LEANING * len(toxic) * plain[stem])
    return frozenset(stem for stem, n in plain.items() if n >= least) - leaning, leaning


def rare_stems(text: str, everyday: frozenset[bytes]) -> list[bytes]:
    """The beginnings of words that no everyday word has."""
    return [stem for word in words(text) if word not in everyday
            for stem in dict.fromkeys(word[:size] for size in STEM_BYTES) if stem not in everyday]


def trained(texts: list[list[bytes]]) -> bytes:
    """A dictionary of the stems that recur among ``texts``, from zstandard's trainer."""
    documents = Counter(stem for text in texts for stem in set(text))
    samples = [b"".join(xxhash.xxh128_digest(stem) for stem in text if documents[stem] > 1) for text in texts]
    samples = [s for s in samples if s]
    if not samples:
        return b""
    # The trainer wants far more sample text than dictionary; repeating all samples keeps their proportions.
    size = min(DICTIONARY_BYTES, HEADER_BYTES + CODE_BYTES * sum(n > 1 for n in documents.values()))
    repeats = 1 + 16 * size // sum(map(len, samples))
    return zstandard.train_dictionary(size, samples * repeats, k=CODE_BYTES, d=8).as_bytes()


@dataclass(frozen=True)
class ToxicityModel:
    """What scoring needs; a few hundred KB, sent to every executor."""
    everyday: frozenset[bytes]
    ordinary: bytes
    toxic: bytes
    slope: float = 0.0
    offset: float = -20.0

    def distances(self, texts: list[str]) -> np.ndarray:
        """Per text, the most bytes that the toxic dictionary saves on a window."""
        level = zstandard.ZstdCompressionParameters.from_level(3, write_content_size=0, write_checksum=0, write_dict_id=0)
        ordinary, toxic = (zstandard.ZstdCompressor(compression_params=level, dict_data=zstandard.ZstdCompressionDict(
            data, dict_type=zstandard.DICT_TYPE_RAWCONTENT)) if data else zstandard.ZstdCompressor(compression_params=level)
            for data in (self.ordinary, self.toxic))
        found = np.zeros(len(texts))
        for i, text in enumerate(texts):
            rare = [xxhash.xxh128_digest(stem) for stem in rare_stems(text, self.everyday)]
            windows = [b"".join(rare[at:at + WINDOW_STEMS]) for at in range(0, len(rare), WINDOW_STEMS)]
            found[i] = max((len(ordinary.compress(w)) - len(toxic.compress(w)) for w in windows), default=0)
        return found

    def scores(self, texts: list[str]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.distances(texts) + self.offset, -30, 30)))


def calibrated(distances: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve through labelled distances."""
    slope, offset, scale = 0.0, 0.0, max(1.0, float(np.abs(distances).max(initial=0)))
    x = np.stack([distances / scale, np.ones(len(distances))], axis=1)
    weights = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ weights))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2), x.T @ (labels - p) - 1e-2 * weights)
        weights += np.clip(step, -5, 5)
    slope, offset = weights
    return float(slope / scale), float(offset)


def fit(toxic: list[str], ordinary: list[str]) -> ToxicityModel:
    """Dictionaries from three quarters of the texts, calibration from the last."""
    if not toxic or not ordinary:
        return ToxicityModel(frozenset(), b"", b"")
    hurt, plain = math.ceil(len(toxic) * 0.75), math.ceil(len(ordinary) * 0.75)
    everyday, leaning = everyday_stems(ordinary[:plain * 2 // 3], toxic[:hurt])
    usual = [[stem for stem in rare_stems(text, everyday) if stem not in leaning] for text in ordinary[plain * 2 // 3:plain]]
    model = ToxicityModel(everyday, trained(usual), trained([rare_stems(text, everyday) for text in toxic[:hurt]]))
    held = toxic[hurt:] + ordinary[plain:]
    labels = np.array([1.0] * len(toxic[hurt:]) + [0.0] * len(ordinary[plain:]))
    return ToxicityModel(everyday, model.ordinary, model.toxic, *calibrated(model.distances(held), labels))


def train(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model from at most ``TRAINING_ROWS`` documents of each class in ``labels`` (``doc_id``, ``toxic``)."""
    texts = {}
    for toxic, rows in TRAINING_ROWS.items():
        chosen = (labels.where((F.col("toxic") == toxic) & F.col("doc_id").isNotNull()).select("doc_id").distinct()
                  .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
        found = (docs.where(F.length("text") <= TRAINING_CHARS).select("doc_id", "text")
                 .join(F.broadcast(chosen), "doc_id").groupBy("doc_id").agg(F.min("text").alias("text")).collect())
        texts[toxic] = [r["text"] for r in sorted(found, key=lambda r: xxhash.xxh64_intdigest(str(r["doc_id"])))]
    return fit(texts[1], texts[0])


def held_out(doc_id: Column) -> Column:
    """One document in five, by its id, is never trained on."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5 == 0


def toxicity_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Probability of toxicity for every row of ``docs`` (``doc_id``, ``text``).

    NULL and empty texts are scored like texts without rare words. Without
    labelled documents of both classes every score is close to 0. Repeated
    rows are scored once each; other columns are ignored.
    """
    model = docs.sparkSession.sparkContext.broadcast(train(docs, labels.where(~held_out(F.col("doc_id")))))

    @F.pandas_udf(T.DoubleType())
    def score(text: pd.Series) -> pd.Series:
        return pd.Series(model.value.scores(["" if pd.isna(t) else t for t in text]))

    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                        score.asNondeterministic()(F.col("text").cast("string")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the ``labels`` table."""
    return toxicity_report(table(spark, folder, "documents"), table(spark, folder, "labels"))
