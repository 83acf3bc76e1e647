"""Permutations and pseudonyms.  All personal data here is made up for the test."""

from __future__ import annotations

import re

import numpy as np
import pytest

from simgraph.llm.feistel import Permutation
from simgraph.llm.pseudonyms import Pseudonyms, iban_remainder, luhn, pseudonymise


@pytest.mark.parametrize("size", [1, 2, 3, 10, 1000, 1025])
def test_permutations_reach_every_number_once(size):
    p = Permutation(b"k", size)
    assert sorted(map(p, range(size))) == list(range(size))
    assert [p.inverse(p(i)) for i in range(size)] == list(range(size))
    assert sorted(p.many(np.arange(size))) == list(range(size))
    assert size == 1 or all(p.successor(i) != i for i in range(size))
    even = range(0, size, 2)
    assert sorted(p.successor(i, lambda n: n % 2 == 0) for i in even) == list(even)


def test_values_keep_their_format_and_stay_linked():
    p = Pseudonyms(b"key")
    text = "Card 4111 1111 1111 1111 or 4111111111111111, mail Jo.9@ex.org, call +1 (555) 234-5678, born 1980-02-29, at 8.8.4.4, GB82 WEST 1234 5698 7654 32, 123-45-6789."
    new, found = p.replace(text)
    assert found == {"card": 2, "email": 1, "phone": 1, "date": 1, "ip": 1, "iban": 1, "ssn": 1}
    m = re.fullmatch(r"Card (\d{4} \d{4} \d{4} \d{4}) or (\d{16}), mail ([a-z]{2}\.\d)@ex\.org, call \+1 (\(\d{3}\) \d{3}-\d{4}), born (\d{4}-\d\d-\d\d), at ([\d.]+), (GB\d\d [A-Z]{4} \d{4} \d{4} \d{4} \d\d), (\d{3}-\d\d-\d{4})\.", new)
    assert m[1].replace(" ", "") == m[2] and luhn(m[2]) and iban_remainder(m[7].replace(" ", "")) == 1
    assert not any(part in text for part in m.groups())
    assert p.replace(text)[0] == new != Pseudonyms(b"other").replace(text)[0]
    assert p.replace("5.6.1999")[0].count(".") == 2 and p.replace('token = "0123abcd0123"')[0].startswith('token = "')


def test_invalid_values_stay():
    text = "Version 4.0, 4111 1111 1111 1112, 1980-02-30, 300.1.1.1, CC BY 4.0, room 12345, 000-12-3456, a@b"
    assert Pseudonyms(b"key").replace(text) == (text, {})


def test_dates_with_slashes_in_either_order():
    p = Pseudonyms(b"key")
    year, month, day = p.replace("1980-12-25")[0].split("-")
    assert (year, month, day) != ("1980", "12", "25")
    assert p.replace("12/25/1980, 25/12/1980") == (f"{month}/{day}/{year}, {day}/{month}/{year}", {"date": 2})
    assert p.replace("31/02/1980, 25/13/1980") == ("31/02/1980, 25/13/1980", {})


def test_values_next_to_capitals_and_digits():
    p = Pseudonyms(b"key")
    account, card = "DE89 3704 0044 0532 0130 00", "4111 1111 1111 1111"
    hidden, hidden_card = p.replace(account)[0], p.replace(card)[0]
    assert hidden != account and hidden_card != card
    assert p.replace(f"{account} BIC COBADEFF, {account} EUR 20") == (f"{hidden} BIC COBADEFF, {hidden} EUR 20", {"iban": 2})
    assert p.replace(f"NR20 {card} and AB12 {account} OK") == (f"NR20 {hidden_card} and AB12 {hidden} OK", {"card": 1, "iban": 1})


def test_rows(spark):
    rows = [(1, None), (2, ""), (None, "x 9.9.9.9"), (3, "x 9.9.9.9"), (3, "x 9.9.9.9"), (4, "word " * 100_000 + "9.9.9.9")]
    got = pseudonymise(spark.createDataFrame(rows, "id long, text string"), b"key").collect()
    texts = [r.text for r in got]
    assert texts[:2] == [None, ""] and len(got) == 6 and len(set(texts[2:5])) == 1 and texts[5].endswith(texts[2][2:])
    assert pseudonymise(spark.createDataFrame([], "id long, text string, found string"), b"key").collect() == []
