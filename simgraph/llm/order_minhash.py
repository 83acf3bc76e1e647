"""Document fingerprints that are sensitive to edit distance: order minhash.

A text is read as overlapping runs of ``K`` words (fewer at its end), each numbered by how
often the same run occurred before it.  A hash of run and number deals them into ``PARTS`` groups.  From
each group the ``TAKEN`` runs with the smallest hashes are taken, put back into text
order, and hashed as a tuple.  A moved passage so changes a fingerprint even where the
set of runs stays the same.  The likeness of two fingerprints is the share of groups with
equal tuples.

All of it is column expressions: no text leaves the JVM, and none is shuffled.  Sorting
plain integers is far cheaper there than sorting structs, so a run and its place share
one: the upper 40 bits are a hash, the lower 24 the place (places repeat after 16 million
words).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

K = 3
PARTS = 64
TAKEN = 2
EMPTY = "0" * 8
"""What a group without runs adds to a fingerprint."""


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it in ``body``, however often it occurs there."""
    return F.transform(F.array(value), body)[0]


def _hash(packed: Column) -> Column:
    return F.shiftright(packed, 24)


def _place(packed: Column) -> Column:
    return packed.bitwiseAND(F.lit((1 << 24) - 1))


def _pack(hashed: Column, place: Column) -> Column:
    return hashed.bitwiseAND(F.lit(-1 << 24)).bitwiseOR(place.cast("long").bitwiseAND(F.lit((1 << 24) - 1)))


def _stretches(rows: Column, group: Callable[[Column], Column], body: Callable[[Column], Column], kind: str) -> Column:
    """Cut a sorted array into stretches of equal ``group`` and apply ``body`` to each of them."""

    def cut(r: Column) -> Column:
        starts = F.filter(F.sequence(F.lit(1), F.size(r)), lambda i: (i == 1) | (group(F.get(r, i - 1)) != group(F.get(r, i - 2))))
        return _let(starts, lambda s: F.transform(s, lambda start, n: body(F.slice(r, start, F.coalesce(F.get(s, n + 1), F.size(r) + 1) - start))))

    return _let(rows, lambda r: F.when(F.size(r) > 0, cut(r)).otherwise(F.array().cast(f"array<{kind}>")))


def _numbered(runs: Column) -> Column:
    """Hash every run of a sorted array again, together with its number among equal ones."""

    def again(run: Column, number: Column) -> Column:
        return _pack(F.xxhash64(_hash(run), number), _place(run))

    def split(r: Column) -> Column:
        def repeats(x: Column, i: Column) -> Column:
            return _hash(x).eqNullSafe(_hash(F.get(r, i - 1)))

        first = F.transform(F.filter(r, lambda x, i: ~repeats(x, i)), lambda x: again(x, F.lit(0)))
        later = _stretches(F.filter(r, repeats), _hash, lambda same: F.transform(same, lambda x, n: again(x, n + 1)), "array<bigint>")
        return F.concat(first, F.flatten(later))

    return _let(runs, split)


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text as ``8 * PARTS`` hexadecimal characters.

    Words are runs without ASCII white space.  Null, empty and blank texts have the
    fingerprint of nothing.  Equal texts have equal fingerprints.
    """
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\f\r"))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))
    runs = _let(words, lambda w: F.transform(w, lambda x, i: _pack(F.xxhash64(x, *(F.get(w, i + j) for j in range(1, K))), i)))

    def part(run: Column) -> Column:
        return F.shiftrightunsigned(run, 64 - PARTS.bit_length() + 1).cast("int")

    def code(rows: Column) -> Column:
        in_order = F.transform(F.array_sort(F.transform(F.slice(rows, 1, TAKEN), lambda r: F.struct(_place(r), _hash(r)))), lambda r: r["col2"])
        return F.struct(part(rows[0]), F.substring(F.lpad(F.lower(F.hex(F.xxhash64(in_order))), 16, "0"), 1, 8))

    tuples = _stretches(F.sort_array(_numbered(F.sort_array(runs))), part, code, "struct<col1:int,col2:string>")
    return _let(F.map_from_entries(tuples), lambda m: F.array_join(F.transform(F.sequence(F.lit(0), F.lit(PARTS - 1)), lambda p: F.coalesce(F.element_at(m, p), F.lit(EMPTY))), ""))


def likeness(a: Column, b: Column) -> Column:
    """The share of groups, among those that either text fills, with equal tuples; 1 for two texts without words."""

    def part(text: Column, i: Column) -> Column:
        return text.substr(i * 8 + 1, F.lit(8))

    places = F.sequence(F.lit(0), F.lit(PARTS - 1))
    filled = F.size(F.filter(places, lambda i: (part(a, i) != EMPTY) | (part(b, i) != EMPTY)))
    equal = F.size(F.filter(places, lambda i: (part(a, i) == part(b, i)) & (part(a, i) != EMPTY)))
    return F.when(filled == 0, F.lit(1.0)).otherwise(equal / filled)
