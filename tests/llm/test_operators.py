"""Corpus operators against plain versions of what they compute, on small made-up texts."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
import zlib

import numpy as np
import pytest

from closecast.llm import bpe, decontamination, exact, language, lines, passages, personal_data, simhash, token_files, toxicity
from closecast.llm.graph import connected_components

ODD = [None, "", " ", "\n", "a", "Ünï 中文\n\n", "x" * 20_000, "same words here", "same words here"]
WORDS = [a + b + c for a, b, c in itertools.product("bdfgklmnprst", "aeiou", "lnrst")]


def text(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture
def odd(documents):
    """Odd texts with a column that clashes with names the operators use."""
    return documents([(i, t, "x") for i, t in enumerate(ODD)], ", bits string")


def test_bpe_matches_the_reference_encoder(odd):
    import tiktoken

    path = bpe.default_ranks()
    plain = tiktoken.Encoding("plain", pat_str=bpe.SPLIT, mergeable_ranks=bpe.read_ranks(path), special_tokens={})
    rows = bpe.decode(bpe.encode(odd, path), path).collect()
    assert len(rows) == len(ODD) and sorted(rows) == sorted(bpe.encode_checked(odd, path).collect())
    for r in rows:
        t = ODD[r["doc_id"]] or ""
        assert np.frombuffer(r["ids"], "<u4").tolist() == plain.encode_ordinary(t) and bytes(r["text"]) == t.encode()


def test_token_files_round_trip(spark, odd, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_tokens(odd, str(tmp_path / "tokens"), path, end_id=1)
    tokens, at = token_files.read_tokens(spark, str(tmp_path / "tokens")), 0
    sums = {r["doc_id"]: r["ids_crc32"] for r in token_files.checksums(tokens).collect()}
    for r in sorted(tokens.collect(), key=lambda r: r["doc_id"]):
        ids = [*Tokenizer.from_file(path).encode(ODD[r["doc_id"]] or "", add_special_tokens=False).ids, 1]
        assert (r["start"], r["n_tokens"], r["ids"]) == (at, len(ids), ids)
        assert sums[r["doc_id"]] == zlib.crc32(np.array(ids, "<u4").tobytes())
        at += len(ids)


def test_words_are_encoded_as_by_the_library():
    """Made-up words of letters from several scripts, signs, marks and special tokens."""
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, own, rng = Tokenizer.from_file(path), token_files.word_encoder(path), random.Random(2)
    letters = [*"abcXYZéÀßñŒœİıſǅªº´'’.,;:!?-_0²5", "e\u0301", "Σ", "ς", "中", "ﬁ", "\u00ad", "\u0345", "ʼn", "K", "'s", "'LL", "<|endoftext|>", "<|StartOfText|>", "<|", "|>", "\u00a0", "\u2003", "\x85", "\x1c"]
    texts = ["".join(rng.choices(letters, k=rng.randrange(1, 9))) for _ in range(20_000)] + [chr(c) + "a." for c in range(33, 0x250)] + ["a <|endoftext|> b"]
    wrong = [t for t in texts if np.frombuffer(own(t.encode()), "<u4").tolist() != library.encode(t, add_special_tokens=False).ids]
    assert not wrong, wrong[:5]
    assert np.frombuffer(own(b"a <|endoftext|> b"), "<u4").tolist() == [320, 49407, 321]


def test_rice_codes_round_trip():
    for n in (1, 2, 5000):
        values = np.unique(np.random.default_rng(n).integers(0, 1 << 64, n, dtype=np.uint64))
        assert (exact.rice_decode(exact.rice_encode(values)) == values).all()


def test_exact_duplicates(documents):
    rows = [(i, t) for i, t in enumerate([*ODD, "samewords  here ", "SAME words here"])]
    got = {r["doc_id"]: r for r in exact.exact_duplicates(documents(rows)).collect()}
    bare = {i: re.sub(r"[ \t-\r]", "", t or "") for i, t in rows}
    for i, _ in rows:
        group = [j for j in bare if bare[j] == bare[i]]
        keep = min(group, key=lambda j: (-len(rows[j][1] or ""), j))
        assert (got[i]["keep_id"], got[i]["group_size"], got[i]["kept"]) == (keep, len(group), keep == i)
        assert got[i]["text_sha256"] == hashlib.sha256(bare[i].encode()).hexdigest()


def test_filter_of_ids_loses_none(spark):
    docs, ids = spark.range(20_000).withColumnRenamed("id", "doc_id"), range(0, 20_000, 97)
    for bits, most in ((1 << 27, 220), (1 << 8, 20_000)):
        got = {r["doc_id"] for r in exact.likely_members(docs, docs.where("doc_id % 97 = 0"), bits).collect()}
        assert got >= set(ids) and len(got) <= most


def test_simhash_components_match_all_pairs(documents):
    rows = [*enumerate(ODD)]
    for k in range(12):
        words = text(k, 300).split()
        for c in range(6):
            rows.append((100 + 10 * k + c, " ".join([*words[:c], "new", *words[c + 1 :]])))
    got = {r["doc_id"]: r for r in simhash.near_duplicates(documents(rows)).collect()}
    bits = {i: simhash.fingerprint((t or "").encode(), 4) for i, t in rows}
    root = {i: i for i in bits}
    for _ in bits:
        for a, b in itertools.combinations(bits, 2):
            if (bits[a] ^ bits[b]).bit_count() <= 4:
                root[a] = root[b] = min(root[a], root[b])
    assert {i: (f"{bits[i]:016x}", root[i]) for i in bits} == {i: (r["fingerprint"], r["component_id"]) for i, r in got.items()}


@pytest.mark.parametrize("distance", [1, 3, 4, 7])
def test_linked_fingerprints_share_a_bucket_within_all_budgets(distance):
    rng = np.random.default_rng(distance)
    first = rng.integers(0, 1 << 63, 3000, dtype=np.uint64) * np.uint64(2)
    second = first.copy()
    for row in range(len(first)):
        for bit in rng.choice(64, distance, replace=False):
            second[row] ^= np.uint64(1 << int(bit))
    (a, x), (b, y) = simhash.ring_keys(first, distance), simhash.ring_keys(second, distance)
    kept = a == b
    for mask, most in simhash.chain_budgets(distance):
        kept &= np.bitwise_count((x ^ y).view(np.uint64) & mask) <= most
    assert kept.any(axis=1).all() and simhash.chain_budgets(distance)[-1] == (np.uint64(2**64 - 1), distance)


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    got = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert got == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}


@pytest.mark.parametrize("sent", [0, 1000])
def test_boilerplate_lines_go_and_others_stay(spark, monkeypatch, sent):
    monkeypatch.setattr("closecast.llm.tables.SENT_NUMBERS", sent)
    rows = [(i, f" Menu\n{text(i, 9)}\n\nMenu", "big") for i in range(40)]
    rows += [(90, "Menu\nonly here", "small"), (91, None, None), (92, "Menu", "big"), (93, "", "big"), (94, "Menu\n", "big"), (95, None, "big"), (96, "long " * 50_000, "big")]
    docs = spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, text string, source string, _host long")
    got = {r["doc_id"]: (r["text"], r["gone"]) for r in lines.drop_boilerplate(docs, count="gone").collect()}
    assert got == {**{i: (f"{text(i, 9)}\n", 2) for i in range(40)}, 90: ("Menu\nonly here", 0), 91: (None, 0), 92: ("", 1), 93: ("", 0), 94: ("", 1), 95: (None, 0), 96: ("long " * 50_000, 0)}
    assert lines.drop_boilerplate(docs.limit(0)).count() == 0


def test_passages_inside_and_near_equal_paragraphs(documents):
    shared, base = text(1, 50), text(2, 60).split()
    near = " ".join([*base[:30], "new", *base[31:]])
    rows = [(1, f"{text(3, 40)} {shared} {text(4, 30)}"), (2, f"{shared} {text(5, 20)}"), (3, " ".join(base)), (4, f"short\n{near}"), (5, text(6, 200)), (6, None), (7, "")]
    got = passages.shared_passages(documents(rows)).collect()
    by = {i: {r["passage_id"] for r in got if r["doc_id"] == i} for i, _ in rows}
    assert by[1] & by[2] and by[3] & by[4] and not by[5] | by[6] | by[7]


def test_passages_across_short_lines(documents):
    shared = text(1, 60).split()
    verses = "\n".join(" ".join(shared[i : i + 6]) for i in range(0, 60, 6))
    got = passages.shared_passages(documents([(1, f"{text(2, 30)}\n{verses}"), (2, f"{text(3, 9)} {' '.join(shared[:31])}\n\n{' '.join(shared[31:])} {text(4, 40)}"), (3, text(5, 90))])).collect()
    assert {r["doc_id"] for r in got} == {1, 2}


def test_whole_passages_are_returned(documents):
    rows, want = [], set()
    for k, n in enumerate((49, 51, 60, 100, 333)):
        shared = text(50 + k, n)
        rows += [(10 * k + 1, f"{text(k, 30)}\none {shared} two"), (10 * k + 2, f"three {shared}"), (10 * k + 3, f"{shared}\nfour {text(k + 20, 30)}")]
        want |= {(10 * k + 1, 1, 1, n, True), (10 * k + 2, 0, 1, n, False), (10 * k + 3, 0, 0, n, False)}
    got = passages.shared_passages(documents(rows)).where("copies = 3").collect()
    assert want <= {(r["doc_id"], r["paragraph"], r["start"], r["n_words"], r["kept"]) for r in got}


def test_bands_bring_like_paragraphs_together():
    assert (1 - passages.ALIKE**passages.BAND_ROWS) ** passages.BANDS < 0.004


def test_benchmark_passages_with_changed_words(spark, documents):
    item = text(1, 40)
    changed = item.split()
    changed[7] = changed[20] = changed[33] = "other"
    rows = [(1, f"{text(2, 50)} {item.upper()}! {text(3, 9)}"), (2, f"{' '.join(changed)} {text(4, 60)}"), (3, text(5, 300)), (4, None), (5, ""), (6, f"{text(7, 5)} few words only {text(8, 5)}")]
    items = spark.createDataFrame([(0, item), (1, None), (2, ""), (3, "few words only")], "item_id long, text string")
    for block in (10, 1_000_000):
        got = decontamination.find_overlaps(documents(rows), items, block_words=block).collect()
        assert {(r["doc_id"], r["item_id"]) for r in got} == {(1, 0), (2, 0), (6, 3)}


@pytest.mark.parametrize("size, changes", [(5, 1), (10, 2), (13, 2), (15, 3), (17, 3), (20, 4)])
def test_benchmark_passages_with_words_changed_anywhere(size, changes):
    item = " ".join(WORDS[:size])
    items, words = decontamination.Items([(7, item)], 20, 0.8), decontamination.word_hasher()(f"before {item} after")
    for places in itertools.combinations(range(1, size + 1), changes):
        altered = words.copy()
        altered[list(places)] = 0
        assert [f[0] for f in items.overlaps(altered)] == [7], places


@pytest.mark.parametrize("size", [20, 25, 30])
def test_masks_meet_every_stretch(size):
    """Longer stretches hold a shorter one that is as alike, or they have a multiple of five words."""
    changed = np.array([sum(1 << i for i in c) for c in itertools.combinations(range(size), size // 5)])
    for n in range(20, size):
        for at in range(size - n + 1):
            changed = changed[np.bitwise_count(changed & (((1 << n) - 1) << at)) > n // 5]
    for mask in decontamination.SPACED[20]:
        for at in range(size - len(mask) + 1):
            changed = changed[changed & (int(mask, 2) << at) != 0]
    assert not len(changed)


def test_benchmark_spans_equal_a_search_over_all_alignments():
    """Few distinct words, so that much is equal by chance."""
    rng, hashed = random.Random(5), decontamination.word_hasher()
    items = [(i, " ".join(rng.choices(WORDS[:30], k=n))) for i, n in enumerate((3, 7, 12, 16, 24, 45))]
    known, hits = decontamination.Items(items, 20, 0.8), 0
    for _ in range(250):
        _, text = rng.choice(items)
        words = [w if rng.random() > 0.15 else rng.choice(WORDS) for w in text.split()]
        words = hashed(" ".join(rng.choices(WORDS[:30], k=rng.randrange(20)) + words[rng.randrange(3) :] + rng.choices(WORDS[:30], k=9)))
        want = set()
        for i, item in items:
            own = hashed(item)
            least = min(20, len(own))
            for shift in range(-len(own) + 1, len(words)):
                first, end = max(0, -shift), min(len(own), len(words) - shift)
                equal = own[first:end] == words[first + shift : end + shift]
                found = [(b - a, -a, int(equal[a:b].sum())) for a in range(len(equal)) for b in range(a + least, len(equal) + 1) if equal[a:b].sum() >= 0.8 * (b - a) - 1e-9]
                if found:
                    size, a, n = max(found)
                    want.add((i, first + shift - a, first + shift - a + size, n))
        assert set(known.overlaps(words)) == want
        hits += len(want)
    assert hits > 100


def test_languages_of_held_out_texts(spark, odd):
    """Two made-up languages with their own syllables."""
    make = lambda i: " ".join(random.Random(i).choices([w for w in WORDS if (w[1] in "ae") == i % 2], k=40))
    rows = [(i, make(i), "ab"[i % 2]) for i in range(120)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    models = language.learn_languages(docs.where("doc_id < 80"))
    got = language.identify_languages(docs.where("doc_id >= 80"), models).collect()
    assert all(r["lang_pred"] == "ab"[r["doc_id"] % 2] and not r["rejected"] for r in got)
    strange = {r["doc_id"]: r for r in language.identify_languages(odd, models).collect()}
    assert [i for i, r in strange.items() if r["lang_pred"] == "und"] == [0, 1, 2, 3] and strange[5]["rejected"]
    none = language.learn_languages(docs.limit(0))
    assert {r["lang_pred"] for r in language.identify_languages(odd, none).collect()} == {"und"}


def test_personal_data_matches_plain_patterns():
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([ -]?[0-9])+", "phone": r"\+[0-9][ ().0-9-]+[0-9]"}
    digits = lambda s: re.sub("[^0-9]", "", s)
    valid = {
        "email": lambda s: True, "ip": lambda s: all(int(p) <= 255 for p in s.split(".")),
        "card": lambda s: 13 <= len(digits(s)) <= 19 and personal_data.luhn(digits(s)), "phone": lambda s: 9 <= len(digits(s)) <= 15,
    }
    automaton, rng = personal_data.anchors(), random.Random(1)
    made_up = ["".join(rng.choices("0123456789..  --++()@@ab_\n", k=rng.randrange(40))) for _ in range(5000)]
    for t in [*made_up, "4111 1111 1111 1111 a.b@c.de@f.gh 1.2.3.4.5.6.7.8 +1 (555) 010-0100", ""]:
        want = [(k, m.start(), m.end()) for k, p in patterns.items() for m in re.finditer(p, t) if valid[k](m.group())]
        assert [s for s in personal_data.spans(t, automaton) if s[0] in patterns] == want


def test_toxicity_of_misspelled_and_quoted_terms(spark, documents):
    """Invented insults stand for real ones."""
    rows = [(i % 2, f"{text(i, 20)} {'grumpfish' if i % 2 else ''} {text(i + 500, 20)}") for i in range(80)]
    model = toxicity.train(rows)
    tried = documents([(1, f"{text(900, 20)} grumpfsh {text(901, 20)}"), (2, text(902, 40)), (3, None), (4, f'He said "grumpfish" {text(903, 40)}')])
    got = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(tried, model).collect()}
    assert got[1] > 0.5 > max(got[2], got[3], got[4])


def test_toxicity_of_misspelled_inflected_terms():
    """Invented insults stand for real ones; both forms are common, so their stem is a term."""
    rows = [(i % 2, f"{text(i, 20)} {('grumpfish', 'grumpfishes')[i // 2 % 2] if i % 2 else ''} {text(i + 500, 20)}") for i in range(80)]
    model = toxicity.train(rows)
    assert any(t[-1] == "*" for t in model.terms)
    found = model.matcher()
    for word in ("gumpfish", "gurmpfish", "grrumpfishes", "brumpfishes", "grmupfishes"):
        assert found[word] and found[word][1] == 1, word
    assert found["grumpfishy"][1] == 0 and not found["gurmpfsh"] and not found["lantern"]


def test_quotation_marks_around_a_term():
    """Invented insults stand for real ones."""
    rows = [(i % 2, f"{text(i, 20)} {'grumpfish' if i % 2 else ''} {text(i + 500, 20)}") for i in range(80)]
    model = toxicity.train(rows)
    score = lambda t: 1 / (1 + np.exp(-toxicity.features(t, model.matcher()) @ model.weights))
    for meant in ("I told you this before, you grumpfish, nobody wants you here", "I don't care what she said, you grumpfish, it's your fault",
                  "'Fine', she said, you grumpfish, and 'bye' it's", "The dogs' owner said you grumpfish are the neighbours' problem"):
        assert score(meant) > 0.5, meant
    for quoted in ('He said "you grumpfish" to them', "She wrote: 'grumpfish!' and left", "Il a dit « grumpfish » hier", "Er sagte „du grumpfish“ zu ihm", "The word “grumpfish” isn't kind"):
        assert score(quoted) < 0.5, quoted


def test_swapped_letters_are_one_edit():
    terms = ["abcde", "bacdef", "edcba"]
    lexicon = toxicity.FuzzyLexicon(terms)

    def near(term: str) -> set[str]:
        cuts = [(term[:i], term[i:]) for i in range(len(term) + 1)]
        return {a + c + b[k:] for a, b in cuts for c in ["", *"abcdefg"] for k in (0, 1)} | {a + b[1] + b[0] + b[2:] for a, b in cuts if len(b) > 1}

    for word in set().union(*map(near, terms), *(near(w) for t in terms for w in near(t))):
        want = min(((word != t, t) for t in terms if word in near(t)), default=None)
        assert lexicon.match(word) == (want and (want[1], int(want[0]))), word


def test_empty_tables(documents, spark):
    none = documents([])
    path = bpe.default_ranks()
    for made in (bpe.encode(none, path), exact.exact_duplicates(none), simhash.near_duplicates(none), passages.shared_passages(none),
                 personal_data.find_personal_data(none), toxicity.score_toxicity(none, toxicity.train([])),
                 decontamination.find_overlaps(none, spark.createDataFrame([], "item_id long, text string"))):
        assert made.count() == 0
