"""Personal data in texts, replaced by pseudonyms of the same format.

Each value found is checked (card and account numbers by their check digits, dates by
the calendar, addresses and phone numbers by their ranges), read as a number within its
format, and moved by a keyed permutation to another valid value of that format.  Equal
values therefore get equal pseudonyms in all documents, however they are punctuated, and
without the key nobody can tell which value stood there.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from datetime import date, timedelta
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from simgraph.llm.feistel import Permutation
from simgraph.llm.words import slices

DIGITS = "0123456789"
LOWER = "abcdefghijklmnopqrstuvwxyz"
FIRST_DAY, LAST_DAY = date(1900, 1, 1), date(2099, 12, 31)

# What a value of each kind looks like; the first that matches at a place is tried.
FORMATS = {
    "email": r"(?<![\w.+-])[A-Za-z0-9._%+-]+@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}(?![\w-])",
    "secret": r"(?<![A-Za-z0-9])AKIA[A-Z0-9]{16}(?![A-Za-z0-9])|(?i:(?<![a-z])(?:password|passwd|token|secret|api_?key)['\"]?\s*[=:]\s*['\"]?)[A-Za-z0-9_+/-]{8,}",
    "iban": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])",
    "date": r"(?<![0-9./-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}|[0-9]{1,2}/[0-9]{1,2}/[0-9]{4})(?![0-9/-]|\.[0-9])",
    "ip": r"(?<![0-9.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![0-9]|\.[0-9])",
    "ssn": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    "card": r"(?<![0-9+])(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5})(?![0-9])",
    "phone": r"(?<![0-9+])(?:\+1[ .-]?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}|\+[0-9]{1,3}[ .-]?(?:\([0-9]{1,4}\)[ .-]?)?[0-9](?:[ .-]?[0-9]){5,11}|(?:1[ .-])?(?:\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}[ .-])[2-9][0-9]{2}[ .-][0-9]{4})(?![0-9])",
}
_ALL = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in FORMATS.items()))
ACCOUNT_LENGTHS = {
    code[:2]: int(code[2:])
    for code in """
    AD24 AE23 AL28 AT20 AZ28 BA20 BE16 BG22 BH22 BR29 BY28 CH21 CR22 CY28 CZ24 DE22 DK18 DO28 EE20 EG29 ES24 FI18 FO18 FR27 GB22
    GE22 GI23 GL18 GR27 GT28 HR21 HU28 IE22 IL23 IQ23 IS26 IT27 JO30 KW30 KZ20 LB28 LC32 LI21 LT20 LU20 LV21 MC27 MD24 ME22 MK19
    MR27 MT31 MU30 NL18 NO15 PK24 PL28 PS29 PT25 QA29 RO24 RS22 SA24 SC31 SE24 SI19 SK24 SM27 TN24 TR26 UA29 VA22 VG24 XK20
    """.split()
}
"""Letters and digits of an international account number, by its country code."""
CLUE = "[0-9@=:]|AKIA"
"""Every value of some format holds one of these."""
REACH = 48
"""No value that contains spaces is longer than this."""


def places(text: str) -> Iterator[tuple[int, int]]:
    """The stretches of a text around clues, cut at spaces, which hold every value whole."""
    start = end = 0
    for m in re.finditer(CLUE, text):
        if m.start() + REACH < end:
            continue
        first = text.rfind(" ", 0, max(0, m.start() - REACH)) + 1
        if first > end:
            if end:
                yield start, end
            start = first
        end = text.find(" ", m.start() + 2 * REACH)
        if end < 0:
            end = len(text)
            break
    if end:
        yield start, end


def luhn(digits: str) -> bool:
    """Whether the last digit of a card number is its check digit."""
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def iban_remainder(account: str) -> int:
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97


def account_ends(candidate: str) -> Iterator[int]:
    """Where the account number that a run of capitals and digits begins with may end, the likeliest place first."""
    length = ACCOUNT_LENGTHS.get(candidate[:2])
    if length and (m := re.match(rf"(?: ?[A-Z0-9]){{{length}}}(?= |$)", candidate)):
        yield m.end()
    yield len(candidate)
    if not length:
        yield from (m.start() for m in reversed(list(re.finditer(" ", candidate))) if len(candidate[: m.start()].replace(" ", "")) >= 15)


def fill(pattern: str, symbols: str, old: str) -> str:
    """Put ``symbols`` in the places of ``pattern`` that ``old`` has letters or digits of; keep the rest."""
    new = iter(symbols)
    return "".join(next(new) if c in old else c for c in pattern)


class Pseudonyms:
    """Pseudonyms under one key."""

    def __init__(self, key: bytes):
        self.key = key
        self.of = lru_cache(100_000)(self._of)
        self._permutation = lru_cache(1000)(lambda kind, size: Permutation(key + kind.encode(), size))

    def spelled(self, kind: str, value: str, hexadecimal: bool = False, valid: Callable[[str], bool] = lambda _: True) -> str:
        """Permute letters within letters and digits within digits; other characters stay."""
        letters = LOWER[:6] if hexadecimal else LOWER
        alphabets = [DIGITS if c in DIGITS else letters if c in letters else letters.upper() if c in letters.upper() else c for c in value]

        def text(number: int) -> str:
            out = []
            for a in reversed(alphabets):
                number, place = divmod(number, len(a))
                out.append(a[place])
            return "".join(reversed(out))

        number, size = 0, 1
        for a, c in zip(alphabets, value, strict=True):
            number, size = number * len(a) + a.index(c), size * len(a)
        return value if size == 1 else text(self._permutation(kind, size).successor(number, lambda n: valid(text(n))))

    def _of(self, kind: str, value: str) -> str | None:
        """The pseudonym of a value, or None if it isn't a valid one."""
        return getattr(self, "_" + kind)(value)

    def _email(self, value: str) -> str:
        name, at, host = value.rpartition("@")
        return self.spelled("email", name.lower()) + at + host

    def _secret(self, value: str) -> str:
        start = 4 if value.startswith("AKIA") else re.match(r"(?i:[a-z_]+['\"]?\s*[=:]\s*['\"]?)", value).end()
        body = value[start:]
        return value[:start] + self.spelled("secret", body, hexadecimal=bool(re.fullmatch("[0-9a-f]+", body)))

    def _iban(self, value: str) -> str | None:
        plain = value.replace(" ", "")
        if iban_remainder(plain) != 1:
            return None
        account = self.spelled("iban", plain[4:])
        check = 98 - iban_remainder(plain[:2] + "00" + account)
        return fill(value, f"{plain[:2]}{check:02d}{account}", plain)

    def _date(self, value: str) -> str | None:
        order = (0, 1, 2) if "-" in value else (2, 1, 0) if "." in value else (2, 0, 1)
        parts = re.split(r"[-./]", value)
        if "/" in value and int(parts[0]) > 12:  # no month, so the day stands first
            order = (2, 1, 0)
        try:
            day = date(*(int(parts[i]) for i in order))
        except ValueError:
            return None
        if not FIRST_DAY <= day <= LAST_DAY:
            return None
        width = [len(p) for p in parts]

        def shown(number: int) -> list[str]:
            d = FIRST_DAY + timedelta(number)
            fields = dict(zip(order, (d.year, d.month, d.day), strict=True))
            return [f"{fields[i]:0{2 if width[i] == 2 else 1}d}" for i in range(3)]

        new = self._permutation("date", (LAST_DAY - FIRST_DAY).days + 1).successor((day - FIRST_DAY).days)
        return re.search(r"[-./]", value)[0].join(shown(new))

    def _ip(self, value: str) -> str | None:
        parts = [int(p) for p in value.split(".")]
        if max(parts) > 255:
            return None
        new = self._permutation("ip", 2**32).successor(int.from_bytes(bytes(parts), "big"), lambda n: 0 < n >> 24 < 224 and n >> 24 not in (10, 127))
        return ".".join(map(str, new.to_bytes(4, "big")))

    def _ssn(self, value: str) -> str | None:
        def valid(v: str) -> bool:
            return v[:3] not in ("000", "666") and v[0] != "9" and v[4:6] != "00" and v[7:] != "0000"

        return self.spelled("ssn", value, valid=valid) if valid(value) else None

    def _card(self, value: str) -> str | None:
        digits = re.sub("[ -]", "", value)
        if not luhn(digits) or len(set(digits)) == 1:
            return None
        body = digits[0] + self.spelled("card", digits[1:-1])
        return fill(value, body + next(d for d in DIGITS if luhn(body + d)), DIGITS)

    def _phone(self, value: str) -> str | None:
        country = re.match(r"\+[0-9]{1,3}(?![0-9])|\+1|1[ .-]|\+[0-9]{2}|", value)[0]
        digits = re.sub("[^0-9]", "", value[len(country) :])
        if len(digits) < 6:
            return None
        american = len(digits) == 10 and digits[0] > "1" and digits[3] > "1"
        return country + fill(value[len(country) :], self.spelled("phone", digits, valid=lambda d: d[0] > "1" and d[3] > "1" if american else d[0] != "0" or digits[0] == "0"), DIGITS)

    def replace(self, text: str) -> tuple[str, Counter]:
        """The text with pseudonyms, and how many values of each kind it held."""
        found: Counter = Counter()
        pieces, done = [], 0
        for place, end in places(text):
            while m := _ALL.search(text, place, end):
                kind, value, new = self._first_valid(m.lastgroup, m[0])
                if new is None:  # a valid value may begin within one that is not
                    place = m.start() + 1
                    continue
                found[kind] += 1
                pieces += text[done : m.start()], new
                place = done = m.start() + len(value)
        return "".join([*pieces, text[done:]]), found

    def _first_valid(self, kind: str, candidate: str) -> tuple[str, str, str | None]:
        """The kind, the value and the pseudonym of what a candidate begins with; None if that isn't valid."""
        if kind == "iban":
            tried = ((kind, candidate[:end]) for end in account_ends(candidate))
        elif kind == "card" and re.fullmatch(FORMATS["phone"], candidate):  # digits that fail one check may still be a phone number
            tried = iter([(kind, candidate), ("phone", candidate)])
        else:
            tried = iter([(kind, candidate)])
        return next(((k, value, new) for k, value in tried if (new := self.of(k, value)) is not None), (kind, candidate, None))


def pseudonymise(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace personal data in ``text``: ``id, text, found`` (values replaced, by kind).

    Each row of ``docs`` gives one row.  Null stays null and empty text empty; a text
    without personal data comes back as it was.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pseudonyms = Pseudonyms(key)
        for part in slices(batches):
            texts, found = part["text"].to_pylist(), [{} for _ in range(part.num_rows)]
            for i in np.flatnonzero(pc.fill_null(pc.match_substring_regex(part["text"], CLUE), False).to_numpy(zero_copy_only=False)):
                texts[i], found[i] = pseudonyms.replace(texts[i])
            yield pa.RecordBatch.from_arrays([part["id"], pa.array(texts, pa.string()), pa.array([list(f.items()) for f in found], pa.map_(pa.string(), pa.int64()))], ["id", "text", "found"])

    return docs.select("id", "text").mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, text string, found map<string,long>")
