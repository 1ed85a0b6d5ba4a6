"""Language identification by interpolated Kneser-Ney models of characters."""

from __future__ import annotations

import functools
import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closecast.llm.tables import corpus_table, map_texts, without

#: Documents of each language that the models learn from, about.
SAMPLE = 400

#: Characters in the longest sequence that is counted.
ORDER = 4

#: What Kneser-Ney takes from each count and gives to shorter sequences.
DISCOUNT = 0.75

STEP = np.uint64(0x9E3779B97F4A7C15)


@functools.cache
def _letters() -> np.ndarray:
    """Each code point's lower-case letter, 0 where it is none."""
    table = np.zeros(sys.maxunicode + 1, dtype=np.uint32)
    for c in range(sys.maxunicode + 1):
        if (s := chr(c)).isalpha():
            table[c] = ord(s.lower()[0])
    return table


def characters(text: str) -> np.ndarray:
    """The text's letters in lower case, with a 0 before, after and between words."""
    codes = _letters()[np.frombuffer(text.encode("utf-32-le", "replace"), dtype="<u4")]
    codes = np.concatenate([[0], codes, [0]]).astype(np.uint64)
    return codes[np.concatenate([[True], (codes[1:] != 0) | (codes[:-1] != 0)])]


def sequences(codes: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of `length` characters."""
    n = len(codes) - length + 1
    total = np.zeros(max(n, 0), dtype=np.uint64)
    for i in range(length):
        if n > 0:
            total = (total + codes[i : i + n] + np.uint64(1)) * STEP
            total ^= total >> np.uint64(32)
    return total


@dataclass
class Models:
    """Character models of all languages over shared, sorted arrays of sequence hashes.

    `logs[k]` has the log probability of the last character of each sequence of
    k + 1, by language; `rest[k]` the log share that falls to shorter sequences
    after it.  `limits` has the cross-entropy and its spread that own texts show.
    """

    languages: list[str]
    hashes: list[np.ndarray]
    logs: list[np.ndarray]
    rest: list[np.ndarray]
    limits: np.ndarray | None = None

    def score(self, codes: np.ndarray) -> tuple[np.ndarray, int]:
        """Mean log probability of a character in each language, and the number of characters."""
        total, n = np.zeros(len(self.languages)), len(codes) - ORDER + 1
        if n < 1:
            codes, n = np.concatenate([np.zeros(ORDER - 1, np.uint64), codes]), len(codes)
        at = np.arange(n)
        for k in range(ORDER - 1, -1, -1):
            seen = sequences(codes, k + 1)[at + ORDER - 1 - k]
            row = np.minimum(np.searchsorted(self.hashes[k], seen), len(self.hashes[k]) - 1)
            hit = self.hashes[k][row] == seen
            total += self.logs[k][row[hit]].sum(axis=0)
            at = at[~hit]
            if not len(at):
                return total / n, n
            if k:
                before = sequences(codes, k)[at + ORDER - 1 - k]
                row = np.minimum(np.searchsorted(self.hashes[k - 1], before), len(self.hashes[k - 1]) - 1)
                total += self.rest[k - 1][row[self.hashes[k - 1][row] == before]].sum(axis=0)
        # Characters that no language has shown.
        return (total - len(at) * np.log(sys.maxunicode)) / n, n

    def identify(self, text: str | None, tolerance: float = 15.0) -> tuple[str, float, bool]:
        """(language, score from 0 to 1, rejected); `und` without a letter.

        A text is rejected if its cross-entropy in the best language exceeds what
        that language's own texts show by more than `tolerance` spreads.
        """
        codes = characters(text or "")
        if not self.languages or not codes.any():
            return "und", 0.0, True
        mean, n = self.score(codes)
        best = int(mean.argmax())
        usual, spread = self.limits[best]
        return self.languages[best], float(1 / np.exp((mean - mean[best]) * min(n, 50)).sum()), bool(-mean[best] > usual + tolerance * spread * (1 + 12 / np.sqrt(n)))


def train(rows: list[tuple[str, str]]) -> Models:
    """Models from (language, text) rows: four texts of five are counted, the fifth calibrates rejection."""
    languages = sorted({lang for lang, _ in rows})
    if not languages:
        return Models([], [], [], [], np.empty((0, 2)))
    texts: dict[str, list[np.ndarray]] = {lang: [] for lang in languages}
    for lang, text in rows:
        texts[lang].append(characters(text))
    counted = {lang: [t for i, t in enumerate(own) if i % 5 or len(own) < 10] for lang, own in texts.items()}
    streams = [np.concatenate(counted[lang]) for lang in languages]
    width = len(languages)

    # Distinct sequences of all languages, where each first stands, and how often each language has it.
    hashes, counts, context, suffix = [], [], [], []
    for k in range(ORDER):
        own = [sequences(s, k + 1) for s in streams]
        keys, first = np.unique(np.concatenate(own), return_index=True)
        n = np.zeros((len(keys), width))
        for j, h in enumerate(own):
            np.add.at(n[:, j], np.searchsorted(keys, h), 1)
        hashes.append(keys)
        counts.append(n)
        for kept, shorter in ((context, 0), (suffix, 1)):
            kept.append(np.concatenate([np.append(sequences(s, k), np.uint64(0))[shorter : shorter + max(len(s) - k, 0)] for s in streams])[first] if k else None)
    logs, rest = [], []
    below = np.full((1, width), 1e-6)
    for k in range(ORDER):
        n = counts[k]
        if k < ORDER - 1:
            # A shorter sequence counts once for each character seen before it.
            n = np.zeros_like(n)
            np.add.at(n, np.searchsorted(hashes[k], suffix[k + 1]), counts[k + 1] > 0)
        group = np.searchsorted(hashes[k - 1], context[k]) if k else np.zeros(len(n), int)
        totals, kinds = (np.zeros((len(hashes[k - 1]) if k else 1, width)) for _ in range(2))
        np.add.at(totals, group, n)
        np.add.at(kinds, group, n > 0)
        share = np.where(totals > 0, DISCOUNT * kinds / np.maximum(totals, 1), 1.0)
        lower = below[np.searchsorted(hashes[k - 1], suffix[k])] if k else below
        below = np.maximum(n - DISCOUNT, 0) / np.maximum(totals, 1)[group] + share[group] * lower
        logs.append(np.log(below))
        if k:
            rest.append(np.log(share))
    models = Models(languages, hashes, logs, rest)
    limits = []
    for j, lang in enumerate(languages):
        tried = np.array([-models.score(t)[0][j] for i, t in enumerate(texts[lang]) if t.any() and (i % 5 == 0 or len(texts[lang]) < 10)] or [3.0])
        limits.append((np.median(tried), max(np.quantile(np.abs(tried - np.median(tried)), 0.9), 0.05)))
    models.limits = np.array(limits)
    return models


def held_out() -> Column:
    """Whether a document is kept from training: one id in three."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def learn_languages(docs: DataFrame, sample: int = SAMPLE) -> Models:
    """Models from about `sample` documents of each language, chosen by a hash of their id.

    `docs` has doc_id, text and lang; rows without a text or language don't count.
    """
    known = docs.where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return train([])
    share = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, sample / n))))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)
    return train([(r["lang"], r["text"]) for r in chosen.select("doc_id", "lang", "text").orderBy("doc_id", "lang", "text").collect()])


def identify_languages(docs: DataFrame, models: Models) -> DataFrame:
    """(doc_id, lang_pred, score, rejected) for every row; `und` for texts that are null or have no letter."""
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def start():
        return lambda ids, texts: ((i, *shared.value.identify(t)) for i, t in zip(ids, texts))

    schema = pa.schema([("doc_id", pa.int64()), ("lang_pred", pa.string()), ("score", pa.float64()), ("rejected", pa.bool_())])
    return map_texts(docs.withColumn("doc_id", F.col("doc_id").cast("long")), start, schema)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document, with whether its id was kept from training."""
    docs = corpus_table(spark, base_dir, "documents")
    found = identify_languages(docs, learn_languages(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that fit none of the languages that the documents are labelled with."""
    found = identify_languages(docs, learn_languages(docs.where(~held_out())))
    return without(docs, found.where("rejected"))
