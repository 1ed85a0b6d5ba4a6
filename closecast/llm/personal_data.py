"""Personal data in texts: anchors found by one automaton, expanded and checked around each."""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closecast.llm.tables import corpus_table, map_texts

#: Kinds of spans, in the order in which results list them.
KINDS = ("email", "ip", "card", "phone", "account", "login", "address")

#: Words that announce an account number.
ACCOUNT_CUES = ("iban", "account no", "account number", "acct", "konto", "cuenta", "compte")
SCHEMES = ("http://", "https://", "ftp://", "ssh://")
#: Last words of a street's name.
STREET_CUES = (" street", " avenue", " road", " boulevard", " lane")

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DIGITS = frozenset("0123456789")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
ACCOUNT = re.compile(r"[ :.#]{1,4}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?|[0-9](?:[ -]?[0-9]){7,17})(?![A-Za-z0-9])")
LOGIN = re.compile(r"[^\s/@:]+:[^\s/@]+(?=@)")
HOUSE = re.compile(r"(?<![A-Za-z0-9])[0-9]{1,5}[A-Za-z]?(?: [A-Z][a-z]+){1,3}$")


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of payment card numbers."""
    twice = [2 * int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in twice)) % 10 == 0


def valid_account(text: str) -> bool:
    """Plain numbers as they are; international ones by their remainder of 97."""
    text = text.replace(" ", "").replace("-", "")
    return text.isdigit() or (15 <= len(text) <= 34 and int("".join(str(int(c, 36)) for c in text[4:] + text[:4])) % 97 == 1)


def anchors() -> ahocorasick.Automaton:
    """The automaton of all signs and cues around which personal data stands."""
    found = ahocorasick.Automaton()
    for kind, cues in (("email", "@"), ("phone", "+"), ("digit", "0123456789"), ("account", ACCOUNT_CUES), ("login", SCHEMES), ("address", STREET_CUES)):
        for cue in cues:
            found.add_word(cue, (kind, len(cue)))
    found.make_automaton()
    return found


def lower_ascii(text: str) -> str:
    """The text with A-Z in lower case, every sign at its place."""
    return text.translate(LOWER)


LOWER = {c: c + 32 for c in range(65, 91)}


def spans(text: str, automaton: ahocorasick.Automaton) -> list[tuple[str, int, int]]:
    """(kind, start, end) of personal data, by kind and start; spans of one kind don't overlap.

    Each parser starts at its anchor, no earlier than the end of the last match
    of its kind, whether that match was valid or not.
    """
    found: dict[str, list[tuple[str, int, int]]] = {k: [] for k in KINDS}
    done = dict.fromkeys(KINDS, 0)

    def take(kind: str, start: int, end: int, valid: bool) -> None:
        done[kind] = end
        if valid:
            found[kind].append((kind, start, end))

    for last, (kind, length) in automaton.iter(lower_ascii(text)):
        at = last + 1 - length
        if kind == "digit":
            if at >= done["card"]:
                m = CARD.match(text, at)
                if m:
                    digits = re.sub("[ -]", "", m.group())
                    take("card", at, m.end(), 13 <= len(digits) <= 19 and luhn(digits))
                else:
                    done["card"] = at + 1
            if at >= done["ip"] and text[last + 1 : last + 2] == ".":
                start = at
                while start > done["ip"] and text[start - 1] in DIGITS:
                    start -= 1
                if m := IP.match(text, start):
                    take("ip", start, m.end(), all(int(p[-4:]) <= 255 and not p[:-4].strip("0") for p in m.group().split(".")))
        elif kind == "email":
            start = at
            while start > done["email"] and text[start - 1] in LOCAL:
                start -= 1
            if start < at and (m := DOMAIN.match(text, at + 1)):
                take("email", start, m.end(), True)
        elif kind == "phone":
            if at >= done["phone"] and (m := PHONE.match(text, at)):
                take("phone", at, m.end(), 9 <= sum(c in DIGITS for c in m.group()) <= 15)
        elif kind == "account":
            if (m := ACCOUNT.match(text, last + 1)) and m.start(1) >= done["account"]:
                take("account", m.start(1), m.end(1), valid_account(m.group(1)))
        elif kind == "login":
            if m := LOGIN.match(text, last + 1):
                take("login", m.start(), m.end(), True)
        elif m := HOUSE.search(text, max(done["address"], at - 60), at):
            take("address", m.start(), last + 1, not text[last + 1 : last + 2].isalnum())
    return [s for k in KINDS for s in found[k]]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, kinds, starts, ends) with the spans of every row, in code points, ends exclusive.

    Null and empty texts have none; repeated rows are searched each.
    """

    def start():
        automaton = anchors()

        def work(ids: list, texts: list) -> Iterator[tuple]:
            for i, text in zip(ids, texts):
                got = spans(text or "", automaton)
                yield i, [s[0] for s in got], [s[1] for s in got], [s[2] for s in got]

        return work

    schema = pa.schema([("doc_id", pa.int64()), ("kinds", pa.list_(pa.string())), ("starts", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64()))])
    return map_texts(docs.withColumn("doc_id", F.col("doc_id").cast("long")), start, schema)


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of e-mail and network addresses, card and phone numbers of every document, and all spans found."""
    base = KINDS[:4]
    found = find_personal_data(corpus_table(spark, base_dir, "documents"))
    named = F.transform(F.arrays_zip("kinds", "starts", "ends"), lambda s: F.concat_ws(":", s["kinds"], s["starts"], s["ends"]))
    # The base kinds come first.
    first = F.slice("named", 1, F.size(F.filter("kinds", lambda k: k.isin(*base))))
    return found.withColumn("named", named).select(
        "doc_id",
        *((F.size("kinds") - F.size(F.array_remove("kinds", kind))).cast("long").alias(f"n_{kind}") for kind in base),
        F.sha2(F.array_join(first, ","), 256).alias("base_sha256"),
        F.array_join("named", ",").alias("spans"),
    )
