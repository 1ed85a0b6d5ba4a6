"""Importance resampling against a plain version that builds every run of words."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib

import numpy as np
import pytest

from closecast.llm import resampling

ODD = [None, "", " \n", "x", "Ünï ÀB 中文`x`A1", "@[x]{Y}~\x7f\x00 z", "w" * 70_000, "b " * 3000, "to be or not to be that is the question of all the ones asked here today by us"]


def plain(texts: dict[int, str | None], target: list[str | None], percent: int = 25) -> dict[int, tuple]:
    def buckets(text):
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
        runs = words + [f"{a} {b}" for a, b in zip(words, words[1:])]
        return len(words), [zlib.crc32(r.encode()) % 10000 for r in runs]

    s, t = [0] * 10000, [0] * 10000
    for counts, group in ((s, texts.values()), (t, target)):
        for text in group:
            for b in buckets(text)[1]:
                counts[b] += 1
    gain = [math.floor(1000 * math.log((b + 1) * (sum(s) + 10000) / ((a + 1) * (sum(t) + 10000)))) for a, b in zip(s, t)]
    out, able = {}, []
    for i, text in texts.items():
        n, own = buckets(text)
        weight = math.floor(sum(gain[b] for b in own) / len(own)) if own else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out[i] = (len(own), weight, score)
        able += [(-score, i)] * (n >= 20)
    ranks = {i: k + 1 for k, (_, i) in enumerate(sorted(able)[: percent * len(able) // 100])}
    return {i: (*row, ranks.get(i)) for i, row in out.items()}


def test_matches_plain_version(spark, documents):
    words = ["red", "blue", "Fish", "ñandú", "42", "sea", "a", "of"]
    made = [" ".join(random.Random(i).choices(words, k=i % 60)) for i in range(150)]
    rows = list(enumerate([*ODD, *made, *made[40:45]]))
    target = [*made[50:55], None, ""]
    docs = documents([(i, t, "x") for i, t in rows], ", runs string").repartition(5)
    items = spark.createDataFrame([(t,) for t in target], "text string")
    got = {r.doc_id: tuple(r)[1:] for r in resampling.resample(docs, items).collect()}
    assert got == plain(dict(rows), target)


def test_texts_longer_than_a_block_are_scanned_whole(monkeypatch):
    texts = ["one two  three", None, "four " * 50, "five"]
    want = [w.tolist() for w in resampling.word_crcs(texts)]
    monkeypatch.setattr(resampling, "BLOCK", 7)
    assert [w.tolist() for w in resampling.word_crcs(texts)] == want and [len(w) for w in want] == [3, 0, 50, 1]


@pytest.mark.parametrize("length", [0, 1, 7, 64, 100_001])
def test_joined_crc(length):
    second = bytes(range(97, 123)) * (length // 26) + b"z" * (length % 26)
    got = resampling.joined_crc(np.array([zlib.crc32(b"first")], np.uint32), np.array([zlib.crc32(second)], np.uint32), np.array([length]))
    assert got[0] == zlib.crc32(b"first" + second)


def test_empty_tables(spark, documents):
    items = spark.createDataFrame([], "text string")
    assert resampling.resample(documents([]), items).count() == 0
    assert [tuple(r) for r in resampling.resample(documents([(1, "few words")]), items).collect()][0][:2] == (1, 3)
