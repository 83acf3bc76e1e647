"""Deterministic ids and content hashes.

Generated ids are derived from row content, so a rerun over the same input produces the
same ids and a retried task cannot mint a second one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TYPE_PREFIX = "type:"
"""Prefix of type vertex ids; entity ids may not start with it."""

HAS_TYPE = "HAS_TYPE"
"""Label of membership edges (entity -> type)."""

ENTITY_LABEL = "Entity"
TYPE_LABEL = "kg_type"

_SEP = "\u001f"


def content_hash(text: Column | str) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 text, exactly as given."""
    t = F.col(text) if isinstance(text, str) else text
    return F.sha2(t, 256)


def sorted_props(props: Column | str) -> Column:
    """A map<string,string> as an array of (key, value) sorted by key; null maps are empty."""
    p = F.col(props) if isinstance(props, str) else props
    return F.array_sort(F.map_entries(F.coalesce(p, F.create_map().cast("map<string,string>"))))


def derived_id(prefix: str, *parts: Column) -> Column:
    """prefix + 32 hex characters of SHA-256 over the given parts (nulls kept distinct)."""
    fields = [F.coalesce(p.cast("string"), F.lit("\u0000")) for p in parts]
    return F.concat(F.lit(prefix), F.substring(F.sha2(F.concat_ws(_SEP, *fields), 256), 1, 32))


def type_vertex_id(name: Column | str) -> Column:
    n = F.col(name) if isinstance(name, str) else name
    return F.concat(F.lit(TYPE_PREFIX), n)


def membership_edge_id(entity_id: Column | str, type_name: Column | str) -> Column:
    e = F.col(entity_id) if isinstance(entity_id, str) else entity_id
    return F.concat(e, F.lit("/" + HAS_TYPE + "/"), type_vertex_id(type_name))
