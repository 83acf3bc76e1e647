"""Matching chain, star and cycle patterns given as node and edge specs.

A pattern is a list of :class:`Node` specs (alias, label, optional predicate over the
vertex columns) and :class:`Rel` specs (alias, from alias, to alias, labels, direction,
hop range).  Rels are joined in the order given, each as one equi-join on the bound
end; a rel whose both ends are already bound closes a cycle with an equality filter.
Within a match all edges are pairwise different.  The result has one struct column per
node alias (the vertex row) and per rel alias (id, src, dst, label for one hop; edge
ids, vertex ids and hop count for a hop range).  Callers go on with ``filter``,
``groupBy`` and ``orderBy``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from simgraph.operators.graph import Graph
from simgraph.operators.traversal import directed_adjacency


@dataclass
class Node:
    alias: str
    label: str | None = None
    where: Column | None = None


@dataclass
class Rel:
    alias: str
    src: str
    dst: str
    labels: list[str] | None = None
    direction: str = "out"
    min_hops: int = 1
    max_hops: int = 1
    props: dict = field(default_factory=dict)


def _vertex_table(graph: Graph, node: Node) -> DataFrame:
    v = graph.vertices
    if node.label:
        v = v.filter(F.col("label") == node.label)
    if node.where is not None:
        v = v.filter(node.where)
    return v.select(F.col("id").alias(f"_{node.alias}_id"), F.struct(*[F.col(c) for c in v.columns]).alias(node.alias))


def _single_hop(graph: Graph, rel: Rel) -> DataFrame:
    e = graph.edges
    if rel.labels:
        e = e.filter(F.col("label").isin(*rel.labels))
    for k, val in rel.props.items():
        e = e.filter(F.col("props")[k] == F.lit(val))
    info = F.struct("id", "src", "dst", "label")
    fwd = e.select(F.col("src").alias("_a"), F.col("dst").alias("_b"), info.alias(rel.alias), F.array("id").alias(f"_{rel.alias}_eids"))
    rev = e.select(F.col("dst").alias("_a"), F.col("src").alias("_b"), info.alias(rel.alias), F.array("id").alias(f"_{rel.alias}_eids"))
    if rel.direction == "out":
        return fwd
    if rel.direction == "in":
        return rev
    return fwd.unionByName(rev.filter(F.col(f"{rel.alias}.src") != F.col(f"{rel.alias}.dst")))


def _hop_range(graph: Graph, rel: Rel, starts: DataFrame) -> DataFrame:
    adj = directed_adjacency(graph.edges, rel.direction, rel.labels)
    frontier = starts.select(F.col("_a"), F.col("_a").alias("v"), F.array().cast("array<string>").alias("eids"), F.array("_a").alias("nodes"))
    parts = []
    for hop in range(1, rel.max_hops + 1):
        frontier = (
            frontier.join(adj, "v")
            .filter(~F.array_contains("eids", F.col("eid")))
            .select("_a", F.col("u").alias("v"), F.concat("eids", F.array("eid")).alias("eids"), F.concat("nodes", F.array("u")).alias("nodes"))
        )
        if hop >= rel.min_hops:
            parts.append(frontier.withColumn("hops", F.lit(hop)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "_a",
        F.col("v").alias("_b"),
        F.struct(F.col("eids").alias("edge_ids"), "nodes", "hops").alias(rel.alias),
        F.col("eids").alias(f"_{rel.alias}_eids"),
    )


def match(graph: Graph, nodes: list[Node], rels: list[Rel]) -> DataFrame:
    """All matches of the pattern; see the module docstring."""
    if not rels:
        raise ValueError("a pattern needs at least one relationship")
    by_alias = {n.alias: n for n in nodes}
    for r in rels:
        for a in (r.src, r.dst):
            by_alias.setdefault(a, Node(a))
    first = rels[0]
    bound = _vertex_table(graph, by_alias[first.src])
    bound_aliases = {first.src}
    eid_cols = []
    flip = {"out": "in", "in": "out", "both": "both"}
    for rel in rels:
        if rel.src not in bound_aliases and rel.dst in bound_aliases:
            rel = Rel(rel.alias, rel.dst, rel.src, rel.labels, flip[rel.direction], rel.min_hops, rel.max_hops, rel.props)
        if rel.src not in bound_aliases:
            raise ValueError(f"relationship {rel.alias} must touch an alias bound earlier")
        src_id = f"_{rel.src}_id"
        if rel.min_hops == 1 and rel.max_hops == 1:
            hops = _single_hop(graph, rel)
        else:
            starts = bound.select(F.col(src_id).alias("_a")).distinct()
            hops = _hop_range(graph, rel, starts)
        bound = bound.join(hops, bound[src_id] == hops["_a"]).drop("_a")
        dst_id = f"_{rel.dst}_id"
        if rel.dst in bound_aliases:
            bound = bound.filter(F.col(dst_id) == F.col("_b")).drop("_b")
        else:
            bound = bound.join(_vertex_table(graph, by_alias[rel.dst]), F.col("_b") == F.col(dst_id)).drop("_b")
            bound_aliases.add(rel.dst)
        eid_cols.append(f"_{rel.alias}_eids")
    if len(eid_cols) > 1:
        all_ids = F.flatten(F.array(*[F.col(c) for c in eid_cols]))
        bound = bound.filter(F.size(all_ids) == F.size(F.array_distinct(all_ids)))
    keep = [n for n in by_alias if n in bound_aliases] + [r.alias for r in rels]
    return bound.select(*keep)
