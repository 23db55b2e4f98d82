"""Personal data found by anchors that local parsers expand.

One Aho-Corasick automaton runs over a text and stops at anchors only: at-signs,
plus signs, digits, dots before digits, address schemes and words that announce
an identifier or a secret. At each anchor a small parser finds where the value begins and
ends and checks it. All offsets count code points; ends are exclusive.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Kinds in the order in which spans that start together are listed. The first
# four are found by their form alone.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "login", "account", "secret")
# Words that announce the number of an account or a person.
CUES = ("account", "acct", "iban", "passport", "ssn", "tax id", "customer id", "user id", "member id")

# Names to which secrets are assigned.
SECRET_CUES = ("token", "secret", "password", "passwd", "api key", "api_key", "api-key", "apikey", "access key", "access_key")

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DIGITS = frozenset("0123456789")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# user:password@host of a web address
LOGIN = re.compile(r"://[^\s/@:]+:[^\s/@]+@[A-Za-z0-9.-]+")
# What may stand between a cue and its value; Norwegian IBANs begin with "NO", too.
ANNOUNCED = re.compile(r"(?:\s?(?!no[0-9]{2}(?: ?[0-9]){11}(?![0-9]))(?:number|no\.?|nr\.?))?\s?[:#=]?\s?(?=[A-Za-z0-9])",
                       re.IGNORECASE)
# A space or hyphen continues a number only before a group that holds digits.
ACCOUNT = re.compile(r"[A-Za-z]{0,4}[0-9](?:(?:[ -](?=[A-Za-z]*[0-9]))?[A-Za-z0-9]){5,33}(?![A-Za-z0-9])")
# A secret is assigned to its name, and long enough for letters and digits mixed at random.
ASSIGNED = re.compile(r"""["']?\s{0,3}[:=]\s{0,3}["']?(?=[A-Za-z_./+-]*[0-9])(?=[0-9_./+-]*[A-Za-z])([A-Za-z0-9_./+-]{16,}={0,2})""")
KEY_BLOCK = re.compile(r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]{0,16384}-----END [A-Z ]{0,30}PRIVATE KEY-----)?")
SSN = re.compile(r"(?!000|666|9)[0-9]{3}([ -]?)(?!00)[0-9]{2}\1(?!0000)[0-9]{4}(?![A-Za-z0-9])")
IBAN = re.compile(r"[A-Za-z]{2}[0-9]{2}(?: ?[A-Za-z0-9]){11,30}")
# Characters of an IBAN by country.
IBAN_SIZES = {country: size for size, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}.items() for country in countries.split()}


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number holds."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def iban_end(text: str, start: int) -> int | None:
    """Where the IBAN at ``start`` ends, if one with valid check digits stands there."""
    if not (m := IBAN.match(text, start)) or not (size := IBAN_SIZES.get(m[0][:2].upper())):
        return None
    places = [i for i in range(start, m.end()) if text[i] != " "][:size]
    value = "".join(text[i] for i in places)
    end = places[-1] + 1
    if len(value) < size or text[end:end + 1].isalnum() or int("".join(str(int(c, 36)) for c in value[4:] + value[:4])) % 97 != 1:
        return None
    return end


def account_end(text: str, start: int, cue: str) -> int | None:
    """Where the identifier at ``start`` ends that ``cue`` announces, if it has a valid form."""
    if cue == "ssn":
        return m.end() if (m := SSN.match(text, start)) else None
    if (end := iban_end(text, start)) or cue == "iban":
        return end
    m = ACCOUNT.match(text, start)
    return m.end() if m and sum(c in DIGITS for c in m[0]) >= 6 else None


@lru_cache(1)
def anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for digit in "0123456789":
        found.add_word(digit, ("card", 1))
        found.add_word("." + digit, ("ip", 2))
    for word, kind in (("@", "email"), ("+", "phone"), ("://", "login")):
        found.add_word(word, (kind, len(word)))
    for cue in CUES:
        found.add_word(cue, ("account", len(cue)))
    for cue in ("-----begin ", *SECRET_CUES):
        found.add_word(cue, ("secret", len(cue)))
    found.make_automaton()
    return found


def spans(text: str | None) -> list[tuple[int, str, int]]:
    """(start, kind, end) of all personal data in a text, in order.

    Values of one kind do not overlap: a search for the next one begins where
    the last one ended, also if its check failed.
    """
    text = text or ""
    after = dict.fromkeys(KINDS, 0)
    found = []

    def take(kind: str, start: int, end: int, good: bool = True) -> None:
        after[kind] = end
        if good:
            found.append((start, kind, end))

    lower = text.lower()
    if len(lower) != len(text):  # one letter has a longer lower case, which would shift what follows
        lower = text.replace("\u0130", "i").lower()
    for last, (kind, length) in anchors().iter(lower):
        at = last - length + 1
        if at < after[kind]:
            continue
        if kind == "card":
            if m := CARD.match(text, at):
                digits = re.sub("[ -]", "", m[0])
                take(kind, at, m.end(), 14 <= len(digits) <= 19 and luhn(digits))
        elif kind == "ip":
            start = at
            while start > after[kind] and text[start - 1] in DIGITS:
                start -= 1
            if start < at and (m := ADDRESS.match(text, start)):
                take(kind, start, m.end(), all(len(p.lstrip("0")) < 4 and int(p) <= 255 for p in m[0].split(".")))
        elif kind == "email":
            start = at
            while start > after[kind] and text[start - 1] in LOCAL:
                start -= 1
            if start < at and (m := DOMAIN.match(text, at)):
                take(kind, start, m.end())
        elif kind == "phone":
            if m := PHONE.match(text, at):
                take(kind, at, m.end(), 10 <= sum(c in DIGITS for c in m[0]) <= 15)
        elif kind == "login":
            if m := LOGIN.match(text, at):
                take(kind, at + 3, m.end())
        elif kind == "secret":
            if m := KEY_BLOCK.match(text, at):
                take(kind, at, m.end())
            elif m := ASSIGNED.match(text, last + 1):
                take(kind, m.start(1), m.end(1))
        elif (at == 0 or not text[at - 1].isalnum()) and (m := ANNOUNCED.match(text, last + 1)):
            if end := account_end(text, m.end(), lower[at:last + 1]):
                take(kind, m.end(), end)
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[1]), s[2]))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """doc_id and ``spans``, an array of (kind, start, end), for every document.

    Null and empty texts have no spans. Repeated rows give repeated results.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [[{"kind": k, "start": a, "end": b} for a, k, b in spans(t.as_py())] for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, kind)], ["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, spans array<struct<kind: string, start: int, end: int>>")


def listed(found: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def of_kind(found: Column, *kinds: str) -> Column:
    return F.filter(found, lambda s: s["kind"].isin(*kinds))
