"""Pattern jobs: cycles, typed chains and hop ranges matched over the graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simgraph.functions.ids import ENTITY_LABEL, TYPE_LABEL
from simgraph.operators.graph import Graph, entity_vertices
from simgraph.operators.patterns import Node, Rel, match
from simgraph.plans.graph_jobs import accepted_edges, kept_entities, load_raw_graph


def knows_triangles(spark: SparkSession, root: str) -> DataFrame:
    """Directed three-cycles a->b->c->a of KNOWS edges, one row per edge triple."""
    edges = accepted_edges(spark, root).filter(F.col("label") == "KNOWS")
    graph = Graph(entity_vertices(kept_entities(spark, root)), edges)
    m = match(
        graph,
        [Node("a", ENTITY_LABEL), Node("b", ENTITY_LABEL), Node("c", ENTITY_LABEL)],
        [Rel("e1", "a", "b", ["KNOWS"]), Rel("e2", "b", "c", ["KNOWS"]), Rel("e3", "c", "a", ["KNOWS"])],
    )
    return m.select(F.col("a.id").alias("a"), F.col("b.id").alias("b"), F.col("c.id").alias("c"))


def employer_headcount(spark: SparkSession, root: str, type_name: str = "Organization") -> DataFrame:
    """Per organisation-typed entity: distinct employees and EMPLOYED_AT edges into it."""
    graph = load_raw_graph(spark, root).graph
    m = match(
        graph,
        [Node("p", ENTITY_LABEL), Node("o", ENTITY_LABEL), Node("t", TYPE_LABEL, F.col("name") == type_name)],
        [Rel("e", "p", "o", ["EMPLOYED_AT"]), Rel("m", "o", "t", ["HAS_TYPE"])],
    )
    return m.groupBy(F.col("o.id").alias("org_id")).agg(
        F.countDistinct("p.id").alias("employees"), F.countDistinct("e.id").alias("edges")
    )


def pattern_match(spark: SparkSession, root: str) -> DataFrame:
    """A caller-style chain: who reports, within one or two REPORTS_TO hops, to someone
    employed at an entity, with the reporting chain and the employer."""
    graph = load_raw_graph(spark, root).graph
    m = match(
        graph,
        [Node("p", ENTITY_LABEL), Node("boss", ENTITY_LABEL), Node("org", ENTITY_LABEL)],
        [Rel("r", "p", "boss", ["REPORTS_TO"], "out", 1, 2), Rel("w", "boss", "org", ["EMPLOYED_AT"])],
    )
    return m.select(
        F.col("p.id").alias("person"),
        F.col("boss.id").alias("boss"),
        F.col("org.id").alias("org"),
        F.col("r.hops").alias("hops"),
        F.col("r.edge_ids").alias("reporting_edges"),
        F.col("w.id").alias("employment_edge"),
    )
