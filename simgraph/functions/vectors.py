"""Column expressions for embedding vectors: validation, text codec and cosine scores.

All arithmetic is done in double precision.  Vectors are ``array<float>`` columns.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number in plain or exponent form, as accepted inside vector text.
NUMBER_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
# One element of vector text: a number with optional surrounding whitespace.
ELEMENT_PATTERN = r"^\s*" + NUMBER_PATTERN + r"\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_bad_element(vec: Column | str) -> Column:
    """True when some element is null, NaN or infinite."""
    return F.exists(
        _col(vec),
        lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf"))),
    )


def is_valid_vector(vec: Column | str, dim: int) -> Column:
    """True when the vector is non-null, has ``dim`` elements and all are finite."""
    v = _col(vec)
    return F.coalesce(v.isNotNull() & (F.size(v) == dim) & ~has_bad_element(v), F.lit(False))


def vector_problem(vec: Column | str, dim: int) -> Column:
    """A short reason why a vector is not valid, or null when it is."""
    v = _col(vec)
    return (
        F.when(v.isNull(), F.lit("missing vector"))
        .when(F.size(v) != dim, F.lit("wrong dimension"))
        .when(has_bad_element(v), F.lit("non-finite element"))
    )


def parse_vector_text(text: Column | str) -> Column:
    """Parse '[a, b, ...]' text into ``array<float>``; null when the text is malformed.

    '[]' gives an empty array.  Numbers are decimal or exponent form; words such as
    NaN or inf are not numbers.  Each element is checked on its own, so long vectors
    never meet a deeply nested pattern.
    """
    t = _col(text)
    bracketed = t.startswith("[") & t.endswith("]") & (F.length(t) >= 2)
    inner = F.substring(t, F.lit(2), F.length(t) - 2)
    parts = F.split(inner, ",")
    empty = F.regexp_replace(inner, r"\s", "") == ""
    numbers = F.forall(parts, lambda x: x.rlike(ELEMENT_PATTERN))
    values = F.transform(parts, lambda x: F.regexp_replace(x, r"\s", "").cast("float"))
    return (
        F.when(t.isNull() | ~bracketed, F.lit(None))
        .when(empty, F.array().cast("array<float>"))
        .when(numbers, values)
    )


def vector_to_text(vec: Column | str) -> Column:
    """Write a vector as '[a,b,...]' with each float in its shortest exact form."""
    v = _col(vec)
    return F.concat(F.lit("["), F.array_join(F.transform(v, lambda x: x.cast("string")), ","), F.lit("]"))


def dot(a: Column | str, b: Column | str) -> Column:
    """Dot product in double; null when lengths differ."""
    a, b = _col(a), _col(b)
    prods = F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double"))
    return F.when(F.size(a) == F.size(b), F.aggregate(prods, F.lit(0.0), lambda acc, x: acc + x))


def norm(a: Column | str) -> Column:
    """Euclidean norm in double."""
    a = _col(a)
    return F.sqrt(F.aggregate(a, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double")))


def is_zero_vector(a: Column | str) -> Column:
    """True when every element is zero (an empty vector counts as zero)."""
    return F.forall(_col(a), lambda x: x == 0)


def cosine_similarity(a: Column | str, b: Column | str) -> Column:
    """a.b / (|a||b|); 0.0 when either norm is zero; null when lengths differ."""
    d = dot(a, b)
    na, nb = norm(a), norm(b)
    return F.when(d.isNull(), F.lit(None)).when((na == 0) | (nb == 0), F.lit(0.0)).otherwise(d / (na * nb))


def cosine_distance(a: Column | str, b: Column | str) -> Column:
    """1 - a.b/(|a||b|) clamped to [0, 2]; null when a norm is zero or lengths differ."""
    d = dot(a, b)
    na, nb = norm(a), norm(b)
    raw = F.lit(1.0) - d / (na * nb)
    return F.when((na == 0) | (nb == 0) | d.isNull(), F.lit(None)).otherwise(F.least(F.greatest(raw, F.lit(0.0)), F.lit(2.0)))
