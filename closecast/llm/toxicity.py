"""Toxicity scores: misspelled terms caught by an automaton, weighed by what stands around them."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closecast.llm.language import held_out
from closecast.llm.tables import Remembered, corpus_table, map_texts

WORD = re.compile(r"[^\W_]+")

#: Labelled documents of each class that the model learns from, about.
SAMPLE = 2000

#: Words on each side of a term that decide whether it is quoted.
WINDOW = 8

#: Words that report what someone else said.
REPORTS = frozenset("said says wrote writes called calls quoted quote word term dijo escribió dit écrit sagte schrieb".split())

#: A mark that opens or closes a quotation; apostrophes inside words do neither.
MARK = re.compile(r"""(?<!\w)(?P<opens>["'“”„‘’«»](?=\w)|«\s)|(?<=[\w.,!?])(?:["'“”‘’«»]|\s»)(?!\w)""")
#: Characters on each side of a term in which the marks around it are looked for.
REACH = 60


def between_marks(text: str, start: int, end: int) -> bool:
    """Whether the nearest mark before a span opens a quotation and the nearest one after it closes one."""
    before = [m for m in MARK.finditer(text, max(0, start - REACH), end) if m.start() < start]
    after = next((m for m in MARK.finditer(text, end, end + REACH)), None)
    return bool(before and before[-1]["opens"] and after and not after["opens"])


class FuzzyLexicon:
    """Finds the lexicon terms within one edit of a word: a letter more, less or another, or two neighbours swapped.

    The terms form a trie.  Its nodes, each with the number of edits spent, are
    the states of a Levenshtein automaton; sets of them are followed together,
    and each step is worked out when it first occurs.  In the middle of a swap a
    state has the letter that must come next in place of the number.  Most words
    leave all terms behind after a few letters.  Terms of fewer than `shortest`
    letters match as they are, and so do stems, which end in *.
    """

    def __init__(self, terms: list[str], shortest: int = 5):
        self.children: list[dict[str, int]] = [{}]
        self.term: list[str | None] = [None]
        self.stem: list[str | None] = [None]
        for term in terms:
            node = 0
            for letter in term.rstrip("*"):
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.term.append(None)
                    self.stem.append(None)
                node = self.children[node][letter]
            (self.stem if term[-1] == "*" else self.term)[node] = term
        self.shortest = shortest
        self.start = (self._closed({(0, 0)}), None)
        self.steps = Remembered(self._advance, 200_000)

    def _closed(self, states: set[tuple[int, int | str]]) -> frozenset:
        """With the states that leaving out one letter of a term reaches."""
        return frozenset(states | {(child, 1) for node, edits in states if edits == 0 for child in self.children[node].values()})

    def _advance(self, reached: tuple[tuple[frozenset, str | None], str]) -> tuple[frozenset, str | None]:
        """The states after one more letter, with the stem that they complete."""
        (states, _), letter = reached
        after = self._step(states, letter)
        return after, self._stem(after)

    def _step(self, states: frozenset, letter: str) -> frozenset:
        after = set()
        for node, edits in states:
            if isinstance(edits, str):
                if letter == edits:
                    after.add((node, 1))
                continue
            if letter in self.children[node]:
                after.add((self.children[node][letter], edits))
            if not edits:
                after.add((node, 1))
                after.update((child, 1) for child in self.children[node].values())
                after.update((self.children[child][letter], first) for first, child in self.children[node].items() if letter in self.children[child])
        return self._closed(after)

    def match(self, word: str) -> tuple[str, int] | None:
        """(term, edits) of the closest term, the first in order of equals; a stem goes before."""
        states, found = self.start, None
        for letter in word:
            states = self.steps[states, letter]
            if states[1] or not states[0]:
                found = states[1] and (0, states[1])
                break
        else:
            reached = ((edits, self.term[node]) for node, edits in states[0] if self.term[node] and edits in (0, 1))
            found = min(((e, t) for e, t in reached if not e or len(t) >= self.shortest), default=None)
        return found and (found[1], found[0])

    def _stem(self, states: frozenset) -> str | None:
        return min((t for node, edits in states if edits == 0 and (t := self.stem[node])), default=None)


@dataclass
class ToxicityModel:
    """Lexicon terms, common words that only look like them, and the weights of a logistic score."""

    terms: list[str]
    harmless: frozenset[str]
    weights: np.ndarray = field(default_factory=lambda: np.zeros(5))

    def matcher(self) -> Remembered:
        """(term, edits) by word; () where no term is near."""
        lexicon, harmless = FuzzyLexicon(self.terms), self.harmless.difference(self.terms)
        return Remembered(lambda word: () if word in harmless else lexicon.match(word) or ())


def features(text: str, lexicon: Remembered) -> np.ndarray:
    """(1, terms, misspelled terms, quoted terms, terms for each word), each damped."""
    text = text.lower()
    words = WORD.findall(text)
    hits = [(i, m[1]) for i, m in enumerate(map(lexicon.__getitem__, words)) if m]
    if not hits:
        return np.array([1.0, 0, 0, 0, 0])
    spans = [m.span() for m in WORD.finditer(text)]
    counts = [0.0, 0.0, 0.0]
    for i, edits in hits:
        near = words[max(0, i - WINDOW) : i + WINDOW + 1]
        quoted = not REPORTS.isdisjoint(near) and between_marks(text, *spans[i])
        counts[2 if quoted else min(edits, 1)] += 1
    return np.array([1.0, *np.log1p(counts), min(1.0, 20 * sum(counts[:2]) / len(words))])


def choose_terms(rows: list[tuple[int, str]], fewest: int = 5, odds: float = 20) -> tuple[list[str], frozenset[str]]:
    """Words and stems that mark label 1, and words that other texts use repeatedly.

    A term stands in at least `fewest` places in texts of label 1 and is `odds`
    times likelier there than elsewhere.  Places count by the word before, so
    that copies of a text count once.  A stem, of four letters or more, stands
    for the words that begin with it where it marks more places than any of them.
    Words that mark label 1 stay terms beside their stem, so that their
    misspellings are found too.
    """
    seen, total = [Counter(), Counter()], Counter()
    places: list[set[tuple[str, str]]] = [set(), set()]
    for y, t in rows:
        words = WORD.findall(t.lower())
        places[y].update(zip(["", *words], words))
    for y in (0, 1):
        total[y] = len(places[y])
        for _, w in places[y]:
            seen[y].update([w, *(w[:n] + "*" for n in range(4, min(len(w), 12)))])
    common = Counter(w for _, w in places[0])
    marks = {w: n for w, n in seen[1].items() if n >= fewest and len(w) >= 3 and n / total[1] >= odds * (seen[0][w] + 0.5) / max(total[0], 1)}
    terms: set[str] = set()
    for w in sorted(marks, key=lambda w: (-marks[w], len(w), w)):
        stem = w.rstrip("*")
        covered = any(stem[:n] + "*" in terms for n in range(4, len(stem) + 1))
        # The stem of one word alone says no more than the word.
        single = w[-1] == "*" and any(v.startswith(stem) and marks[v] >= 0.9 * marks[w] for v in marks if v[-1] != "*")
        if not covered and not single:
            terms.add(w)
    inflected = {w for w in marks if w[-1] != "*" and any(w[:n] + "*" in terms for n in range(4, len(w) + 1))}
    return sorted(terms | inflected), frozenset(w for w, n in common.items() if n >= 2)


def train(rows: list[tuple[int, str]]) -> ToxicityModel:
    """A model from (label, text) rows.

    Misspellings count as half a term at least, however few of them the rows
    hold, and quoted terms never count for toxicity.
    """
    rows = [(y, t) for y, t in rows if t]
    model = ToxicityModel(*choose_terms(rows))
    lexicon = model.matcher()
    x = np.array([features(t, lexicon) for _, t in rows]).reshape(-1, 5)
    y = np.array([y for y, _ in rows], dtype=float)
    weights = np.zeros(5)
    ridge = np.diag([0.01, 0.1, 0.1, 0.1, 0.1])
    for _ in range(30 if len(rows) else 0):
        p = 1 / (1 + np.exp(-x @ weights))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ weights)
        weights += np.clip(step, -2, 2)
    weights[2], weights[3] = max(weights[2], weights[1] / 2), min(weights[3], 0.0)
    model.weights = weights
    return model


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """A model from about `sample` labelled documents of each class, chosen by a hash of their id.

    `docs` has doc_id and text, `labels` doc_id and toxic (0 or 1); null labels don't count.
    """
    known = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    share = F.when(F.col("toxic") == 1, min(1.0, sample / sizes.get(1, 1))).otherwise(min(1.0, sample / sizes.get(0, 1)))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    # At most about twice `sample` ids, so the texts are picked where they are read.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", "text", "doc_id").collect()
    return train([(r["toxic"], r["text"]) for r in sorted(rows, key=lambda r: (r["doc_id"], r["toxic"], r["text"] or ""))])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score) from 0 to 1 for every row, higher where label 1 is likelier; null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        weights, lexicon = shared.value.weights, shared.value.matcher()

        def work(ids: list, texts: list) -> Iterator[tuple]:
            for i, text in zip(ids, texts):
                yield i, float(1 / (1 + np.exp(-features(text or "", lexicon) @ weights)))

        return work

    return map_texts(docs.withColumn("doc_id", F.col("doc_id").cast("long")), start, pa.schema([("doc_id", pa.int64()), ("score", pa.float64())]))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of every document, with whether its id was kept from training."""
    docs, labels = corpus_table(spark, base_dir, "documents"), corpus_table(spark, base_dir, "labels")
    found = score_toxicity(docs, learn_toxicity(docs, labels.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
