"""Ranked search against a plain version that scores every document for every item."""

from __future__ import annotations

import math
import random
import re

import pytest

from closecast.llm import search

WORDS = [*"abcdefghijklmnop", "Ünï", "中文", "x1", "THE", "the"]


def plain(docs: list[tuple], items: list[tuple], most: int) -> list[tuple]:
    terms = lambda text: [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
    held = [(i, terms(t)) for i, t in docs]
    n_docs, total = sum(bool(w) for _, w in held), sum(len(w) for _, w in held)
    out = []
    for item, text in items:
        scores = []
        for i, words in held:
            score, m = 0, 25 + 75 * len(words) * n_docs // max(total, 1)
            for t in terms(text):
                if tf := words.count(t):
                    df = sum(t in w for _, w in held)
                    score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) * (10**9 * tf // (1000 * tf + 8 * m))
            if score > 0:
                scores.append((-score, i))
        out += [(item, k + 1, i, -s) for k, (s, i) in enumerate(sorted(scores)[:most])]
    return sorted(out, key=str)


@pytest.mark.parametrize("block", [1, 8_000_000])
def test_matches_plain_version(spark, documents, block):
    rng = random.Random(3)
    text = lambda n: " ,".join(rng.choices(WORDS, weights=[1.3**-k for k in range(len(WORDS))], k=n))
    docs = [(i, text(rng.randrange(40))) for i in range(80)]
    docs += [(100 + i, docs[7][1]) for i in range(15)] + [(200, None), (201, ""), (202, "a " * 20_000), (203, "...")]
    items = [(0, text(9)), (1, "the THE the"), (2, None), (3, ""), (4, "unseen"), (5, "a"), (6, text(30))]
    frame = documents([(i, t, 1) for i, t in docs], ", score int").repartition(4)
    got = search.search(frame, spark.createDataFrame([*items, items[0]], "item_id long, text string"), 10, block)
    assert sorted(map(tuple, got.collect()), key=str) == plain(docs, items, 10)


def test_documents_without_id_and_empty_tables(spark, documents):
    items = spark.createDataFrame([(1, "word")], "item_id long, text string")
    got = search.search(documents([(None, "word"), (5, "word and more"), (6, "other")]), items).collect()
    assert [(r.rank, r.doc_id) for r in got] == [(1, 5)]
    assert search.search(documents([]), items).count() == 0
    assert search.search(documents([(5, "word")]), items.limit(0)).count() == 0
