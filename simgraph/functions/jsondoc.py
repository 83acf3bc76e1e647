"""JSON documents: object checks and containment of a filter document.

Containment follows the usual document-store rule:

- an object contains another when every key of the filter is present and its value
  contains the filter's value;
- an array contains another when every filter element is contained in some element,
  in any order;
- scalars match by JSON type and value: ``1`` matches ``1.0`` but not ``"1"``; JSON
  ``null`` matches only ``null``, never a missing key; a string never matches an array.

Two forms are offered.  ``contains_filter`` compiles a filter known when the plan is
built into a Catalyst expression over ``VARIANT`` values, so it runs inside whole-stage
code generation.  ``document_contains`` evaluates already-parsed Python values, for
filters that arrive as data, one per row.
"""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMERIC_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_json_object(text: Column | str) -> Column:
    """True when the text parses as a JSON object (false for null or broken text)."""
    v = F.try_parse_json(_col(text))
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def _is_number(v: Column) -> Column:
    k = _kind(v)
    return k.isin(*_NUMERIC_KINDS) | k.startswith("DECIMAL")


def _field(v: Column, key: str) -> Column:
    path = "$[" + json.dumps(key) + "]" if not key.isidentifier() else "$." + key
    return F.try_variant_get(v, path, "variant")


def _compile(v: Column, flt: Any) -> Column:
    if isinstance(flt, dict):
        cond = _kind(v).startswith("OBJECT")
        for key, sub in flt.items():
            child = _field(v, key)
            cond = cond & child.isNotNull() & _compile(child, sub)
        return cond
    if isinstance(flt, list):
        cond = _kind(v).startswith("ARRAY")
        elements = F.try_variant_get(v, "$", "array<variant>")
        for sub in flt:
            cond = cond & F.exists(elements, _element_test(sub))
        return cond
    if flt is None:
        return F.is_variant_null(v)
    if isinstance(flt, bool):
        return (_kind(v) == "BOOLEAN") & (F.try_variant_get(v, "$", "boolean") == F.lit(flt))
    if isinstance(flt, (int, float)):
        return _is_number(v) & (F.try_variant_get(v, "$", "double") == F.lit(float(flt)))
    if isinstance(flt, str):
        return (_kind(v) == "STRING") & (F.try_variant_get(v, "$", "string") == F.lit(flt))
    raise TypeError(f"not a JSON value: {flt!r}")


def _element_test(flt: Any):
    def test(e: Column) -> Column:
        return _compile(e, flt)

    return test


def contains_filter(doc: Column | str, flt: dict | str) -> Column:
    """Predicate: the JSON text in ``doc`` contains the filter document ``flt``.

    Null or unparsable documents contain nothing; the empty filter ``{}`` keeps every
    document that is a JSON object.
    """
    if isinstance(flt, str):
        flt = json.loads(flt)
    v = F.try_parse_json(_col(doc))
    if isinstance(flt, dict) and not flt:
        return F.coalesce(v.isNotNull() & _kind(v).startswith("OBJECT"), F.lit(False))
    return F.coalesce(_compile(v, flt), F.lit(False))


def _same_scalar(d: Any, f: Any) -> bool:
    if f is None:
        return d is None
    if isinstance(f, bool):
        return isinstance(d, bool) and d == f
    if isinstance(f, (int, float)):
        return isinstance(d, (int, float)) and not isinstance(d, bool) and d == f
    if isinstance(f, str):
        return isinstance(d, str) and d == f
    return False


def document_contains(doc: Any, flt: Any) -> bool:
    """Containment of parsed JSON values (see the module docstring)."""
    if isinstance(flt, dict):
        return isinstance(doc, dict) and all(k in doc and document_contains(doc[k], v) for k, v in flt.items())
    if isinstance(flt, list):
        return isinstance(doc, list) and all(any(document_contains(e, fe) for e in doc) for fe in flt)
    if isinstance(doc, (dict, list)):
        return False
    return _same_scalar(doc, flt)
