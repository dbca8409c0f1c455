"""Find personal data in texts: patterns propose, checksums and context decide."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from .spans import SPANS, overlap_test, span_rows

# Kinds found by form alone; the last two also need a checksum or context.
FORMS = ("email", "ip", "card", "phone")
KINDS = (*FORMS, "iban", "account")

LOCAL = "".join(map(chr, (*range(48, 58), *range(65, 91), *range(97, 123)))) + "._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
IBAN = re.compile(r"(?<![A-Z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
# Characters of an account number by country (ISO 13616).
IBAN_SIZES = {
    country: size
    for size, countries in {
        15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
        22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
        25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
        29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
    }.items()
    for country in countries.split()
}

# Words near a span that raise its score.
CONTEXT = {
    "iban": ("iban", "bank", "account", "konto", "compte", "cuenta"),
    "account": ("account", "card", "ssn", "passport", "phone", "tel", "call", "konto", "compte", "cuenta"),
}
# They stand alone or in the plural, not inside other words.
CONTEXT_WORD = {
    kind: re.compile(rf"(?<![^\W\d_])(?:{'|'.join(words)})s?(?![^\W\d_])", re.IGNORECASE) for kind, words in CONTEXT.items()
}
NEAR = 40  # characters before and after a span
BASE_SCORE = {"iban": 0.8, "account": 0.3}
CONTEXT_SCORE = 0.3
LEAST_SCORE = 0.6


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def mod97(iban: str) -> bool:
    """Whether the check digits of an account number (ISO 13616) are right."""
    moved = iban[4:] + iban[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Each ``@`` with a domain behind it, with the longest local part that
    does not reach into an earlier address.  Works backwards from the ``@``,
    so that long runs without one cost nothing."""
    free = 0
    at = text.find("@")
    while at >= 0:
        domain = DOMAIN.match(text, at)
        before = text[free:at]
        start = free + len(before.rstrip(LOCAL))
        if domain and start < at:
            yield start, domain.end()
            free = domain.end()
        else:
            free = at + 1
        at = text.find("@", free)


def _ibans(text: str) -> Iterator[tuple[int, int]]:
    """Account numbers with right check digits.  A candidate may run on into
    words or numbers behind it, so it is first cut to its country's size."""
    m = IBAN.search(text)
    while m:
        ends = [i for i, c in enumerate(m[0], 1) if c != " "]
        sizes = (IBAN_SIZES.get(m[0][:2], len(ends)), len(ends))
        fits = (ends[n - 1] for n in sizes if 15 <= n <= min(len(ends), 34) and m[0][ends[n - 1] :][:1] in ("", " "))
        end = next((e for e in fits if mod97(m[0][:e].replace(" ", ""))), None)
        if end:
            yield m.start(), m.start() + end
        m = IBAN.search(text, m.start() + (end or 1))


def _context_score(text: str, kind: str, start: int, end: int) -> float:
    before = CONTEXT_WORD[kind].search(text, max(0, start - NEAR), start)
    # One more character tells whether the last word goes on.
    after = CONTEXT_WORD[kind].search(text, end, end + NEAR + 1)
    near = before is not None or (after is not None and after.end() <= end + NEAR)
    return BASE_SCORE[kind] + CONTEXT_SCORE * near


def find_personal_data(text: str) -> list[tuple[str, int, int]]:
    """Spans ``(kind, start, end)`` of one text, by kind in the order of
    ``KINDS``, then start."""
    found = [("email", *span) for span in _emails(text)]
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or "0") <= 255 for part in m.groups()):
            found.append(("ip", *m.span()))
    short = []
    for m in CARD.finditer(text):
        digits = _digits(m[0]) if len(m[0]) < 40 else ""
        if 16 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
        elif 12 <= len(digits) <= 15 and luhn(digits):
            short.append(m.span())
    if "+" in text:
        found += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    found += [("iban", *span) for span in _ibans(text) if _context_score(text, "iban", *span) >= LEAST_SCORE]
    taken = overlap_test(found)
    for start, end in short:
        if not taken(start, end) and _context_score(text, "account", start, end) >= LEAST_SCORE:
            found.append(("account", start, end))
    return sorted(found, key=lambda s: (KINDS.index(s[0]), s[1]))


def personal_spans(text: Column) -> Column:
    """Spans of personal data in a text column, in the order of ``KINDS``, then by start.

    E-mail and IP addresses (each part up to 255), card numbers of 16 to 19
    digits that pass the Luhn check and international phone numbers count by
    their form.  Bank accounts must pass the mod-97 check.  Shorter numbers
    that pass the Luhn check score too low by themselves and count if a word
    such as "card" or "account" stands near.  Texts are searched whole; null
    and empty ones have no spans.
    """

    @F.pandas_udf(SPANS)
    def spans(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([span_rows(find_personal_data(t or "")) for t in texts])

    return spans(text)
