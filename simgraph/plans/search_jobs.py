"""Similarity search jobs over a request log (``search_requests``) and stored ``vectors``.

Requests carry a query vector or an anchor id, k, a metadata filter, a region wanted
in the ``people`` table and a graph depth.  Each job answers the whole log at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simgraph import DIM, MAX_K
from simgraph.functions.jsondoc import is_json_object
from simgraph.functions.vectors import cosine_similarity, is_valid_vector, is_zero_vector, vector_problem
from simgraph.operators import hybrid as hy
from simgraph.operators.connections import nearest_unconnected, shortest_connections
from simgraph.operators.graph import Graph
from simgraph.operators.knn import close_pairs, nearest, nearest_others, same_direction
from simgraph.operators.merge import merge_entities, merge_report
from simgraph.operators.reach import two_edges_around
from simgraph.plans.graph_jobs import accepted_edges, kept_entities, load_raw_graph, write_graph
from simgraph.sources.tables import broadcast_if_small, cut_lineage, latest_table, output_dir, read_table, write_table

PEOPLE_TIES = ["region", "role", "level", "active"]


def requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "search_requests")


def vectors(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "vectors")


def people(spark: SparkSession, root: str) -> DataFrame:
    """The people table, one row per id: the latest ``updated_at``."""
    return hy.latest_rows(read_table(spark, root, "people"), "id", "updated_at", PEOPLE_TIES)


def vector_queries(spark: SparkSession, root: str, k: int | None = 10) -> DataFrame:
    """Requests with a valid query vector as (query_id, query_vector, k)."""
    r = requests(spark, root).filter(is_valid_vector("query_vector", DIM))
    kcol = F.lit(k) if k is not None else clamped_k(F.col("k"))
    return r.select(F.col("request_id").alias("query_id"), "query_vector", kcol.cast("int").alias("k"), "metadata_filter")


def filtered_queries(spark: SparkSession, root: str) -> DataFrame:
    """Requests with a valid query vector and a JSON object as filter."""
    return vector_queries(spark, root, k=None).filter(is_json_object("metadata_filter")).withColumnRenamed("metadata_filter", "filter")


def clamped_k(k, default: int = 10, max_k: int = MAX_K):
    return F.least(F.greatest(F.coalesce(k, F.lit(default)), F.lit(1)), F.lit(max_k))


def anchor_queries(spark: SparkSession, root: str) -> DataFrame:
    """Requests without a vector whose anchor is stored, with the anchor's embedding."""
    v = vectors(spark, root).select(F.col("id").alias("source_id"), F.col("embedding").alias("query_vector"))
    r = requests(spark, root).filter(F.col("query_vector").isNull() & F.col("source_id").isNotNull())
    return r.drop("query_vector").join(v, "source_id", "inner")


def _answer(hits: DataFrame) -> DataFrame:
    return hits.select(F.col("query_id").alias("request_id"), "rank", "id", "score")


def knn(spark: SparkSession, root: str) -> DataFrame:
    """Exact 10 nearest stored vectors for every request with a valid query vector."""
    q = vector_queries(spark, root, k=10).drop("metadata_filter")
    return _answer(nearest(q, vectors(spark, root)))


def knn_filtered(spark: SparkSession, root: str) -> DataFrame:
    """Top-k among vectors whose metadata contains the request's filter (filter first)."""
    return _answer(nearest(filtered_queries(spark, root), vectors(spark, root)))


def knn_by_id(spark: SparkSession, root: str) -> DataFrame:
    """Neighbours of stored anchors, the anchor excluded; k <= 0 gives nothing."""
    a = anchor_queries(spark, root)
    k = F.least(F.coalesce(F.col("k"), F.lit(10)), F.lit(MAX_K))
    q = a.select(
        F.col("request_id").alias("query_id"),
        "query_vector",
        k.cast("int").alias("k"),
        F.when(is_json_object("metadata_filter"), F.col("metadata_filter")).alias("filter"),
        F.col("source_id").alias("exclude_id"),
    ).filter(F.col("k") > 0)
    return _answer(nearest(q, vectors(spark, root)))


def knn_self_join(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """For every stored vector, its k nearest other stored vectors."""
    hits = nearest_others(vectors(spark, root), k)
    return hits.select(F.col("query_id").alias("id"), "rank", F.col("id").alias("neighbor_id"), "score")


def near_duplicate_vectors(spark: SparkSession, root: str, max_distance: float = 1e-4) -> DataFrame:
    """Unordered pairs of stored vectors at cosine distance at most ``max_distance``."""
    pairs = close_pairs(vectors(spark, root), max_distance)
    return pairs.select(F.col("a").alias("id_a"), F.col("b").alias("id_b"), "score")


def cosine_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Cosine similarity between each request's vector and its anchor's stored vector."""
    v = vectors(spark, root).select(F.col("id").alias("source_id"), "embedding")
    r = requests(spark, root).filter(F.col("query_vector").isNotNull() & F.col("source_id").isNotNull())
    pairs = r.join(v, "source_id", "inner")
    same = F.size("query_vector") == F.size("embedding")
    return pairs.select(
        "request_id",
        "source_id",
        F.when(same, cosine_similarity("query_vector", "embedding")).alias("similarity"),
        same.alias("ok"),
    )


def hits_join_table(spark: SparkSession, root: str) -> DataFrame:
    """knn hits whose people row has region 'NA', with that row attached."""
    q = vector_queries(spark, root, k=10).drop("metadata_filter")
    hits = nearest(q, vectors(spark, root))
    joined = hy.hits_join_table(hits, people(spark, root), {"region": "NA"})
    return joined.select(F.col("query_id").alias("request_id"), "rank", "id", "score", "sql_row")


def _hybrid(spark: SparkSession, root: str, queries: DataFrame, region: str, labels: list[str] | None) -> DataFrame:
    # Types are never listed as neighbours, so relationships are all that one hop needs.
    edges = accepted_edges(spark, root)
    out = hy.hybrid_query(queries, vectors(spark, root), people(spark, root), {"region": region}, edges, 1, labels)
    return out.select(F.col("query_id").alias("request_id"), "rank", "id", "score", "neighbors")


def hybrid_query(spark: SparkSession, root: str) -> DataFrame:
    """20 nearest per request vector, then people region 'NA', then depth-1 neighbours."""
    q = vector_queries(spark, root, k=20).drop("metadata_filter")
    return _hybrid(spark, root, q, "NA", None)


def hybrid_query_deep(spark: SparkSession, root: str) -> DataFrame:
    """As hybrid_query, with all entities within two edges, those that share a type included, and their number."""
    q = vector_queries(spark, root, k=20).drop("metadata_filter")
    hits = cut_lineage(hy.hybrid_query(q, vectors(spark, root), people(spark, root), {"region": "NA"}).select(F.col("query_id").alias("request_id"), "rank", "id", "score"))
    reach = two_edges_around(load_raw_graph(spark, root).graph.edges, hits.select(F.col("id").alias("seed")))
    around = reach.lists().join(reach.counts(), "seed").withColumnRenamed("seed", "id")
    return hits.join(around, "id").select("request_id", "rank", "id", "score", "neighbor_count", "neighbors")


def hybrid_query_by_id(spark: SparkSession, root: str) -> DataFrame:
    """10 nearest to a stored anchor (anchor kept), region 'EU', depth-1 neighbours."""
    a = anchor_queries(spark, root)
    q = a.select(F.col("request_id").alias("query_id"), "query_vector", F.lit(10).alias("k"))
    return _hybrid(spark, root, q, "EU", None)


def hybrid_query_employers(spark: SparkSession, root: str) -> DataFrame:
    """As hybrid_query, with neighbours along EMPLOYED_AT edges only."""
    q = vector_queries(spark, root, k=20).drop("metadata_filter")
    return _hybrid(spark, root, q, "NA", ["EMPLOYED_AT"])


def anchor_vectors(asking: DataFrame, stored: DataFrame) -> DataFrame:
    """The vectors that requests name as (source_id, _anchor), picked before a join shuffles them."""
    asked = broadcast_if_small(asking.select("source_id").distinct())
    return stored.select(F.col("id").alias("source_id"), F.col("embedding").alias("_anchor")).join(asked, "source_id", "left_semi")


def serve_plan(spark: SparkSession, r: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Answer request rows ``r``: returns (answers, rejects).

    The query is the request's vector when given, else the anchor's stored embedding
    (an unknown anchor gives no hits).  k defaults to 10, clamped to 1..200.  The
    metadata filter applies before the cut when it is a JSON object.  Then, with a
    region, hits need a people row of that region.  neighbor_count is taken at the
    request's depth (default 1).
    """
    v = vectors(spark, root)
    has_vec = F.col("query_vector").isNotNull()
    has_anchor = F.col("source_id").isNotNull()
    reason = (
        F.when(~has_vec & ~has_anchor, F.lit("no query vector or anchor"))
        .when(has_vec & ~is_valid_vector("query_vector", DIM), vector_problem("query_vector", DIM))
    )
    tagged = r.withColumn("reason", reason)
    rejects = tagged.filter(F.col("reason").isNotNull())
    ok = tagged.filter(F.col("reason").isNull()).drop("reason")
    ok = ok.join(anchor_vectors(ok.filter(~has_vec), v), "source_id", "left").withColumn(
        "query_vector", F.when(has_vec, F.col("query_vector")).otherwise(F.col("_anchor"))
    ).filter(F.col("query_vector").isNotNull())
    ok = cut_lineage(ok.drop("_anchor"))
    q = ok.select(
        F.col("request_id").alias("query_id"),
        "query_vector",
        clamped_k(F.col("k")).cast("int").alias("k"),
        F.when(is_json_object("metadata_filter"), F.col("metadata_filter")).alias("filter"),
    )
    hits = nearest(q, v).withColumnRenamed("query_id", "request_id")
    opts = ok.select("request_id", "region", F.coalesce(F.col("depth"), F.lit(1)).cast("int").alias("depth"))
    hits = hits.join(opts, "request_id")
    ppl = people(spark, root).select("id", F.col("region").alias("_region"))
    hits = hits.join(ppl, "id", "left").filter(F.col("region").isNull() | (F.col("_region") == F.col("region")))
    graph = load_raw_graph(spark, root).graph
    counted = hy.attach_neighbor_counts(hits.select("request_id", "rank", "id", "score", "depth"), graph.edges, "depth")
    answers = counted.select("request_id", "rank", "id", "score", "neighbor_count")
    return answers, rejects


def search_requests_serve(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Answer the whole request log; writes answers and rejected requests."""
    answers, rejects = serve_plan(spark, requests(spark, root), root)
    folder = output_dir(spark, "search_requests_serve", out)
    write_table(answers, folder, "answers")
    write_table(rejects, folder, "rejects")
    return latest_table(spark, folder, "answers")


def similar_entities(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """For each kept entity with a vector, the k most similar other such entities."""
    ents = kept_entities(spark, root).select("id", "name")
    v = vectors(spark, root).join(ents.select("id"), "id", "left_semi")
    hits = nearest_others(v, k)
    return hits.join(ents.select(F.col("id").alias("sid"), F.col("name").alias("similar_name")), F.col("id") == F.col("sid")).select(
        F.col("query_id").alias("id"), "rank", F.col("id").alias("similar_id"), "similar_name", "score"
    )


def link_suggestions(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """For each entity with a vector, the most similar ones that share no relationship or neighbour with it."""
    ids = kept_entities(spark, root).select("id")
    entities = vectors(spark, root).where(~is_zero_vector("embedding")).join(ids, "id", "left_semi")
    return nearest_unconnected(entities, accepted_edges(spark, root), k)


def search_explain(spark: SparkSession, root: str, most_edges: int = 5) -> DataFrame:
    """How relationships connect each result of a search by anchor to the anchor: a shortest path, or nulls."""
    anchors = requests(spark, root).select("request_id", F.col("source_id").alias("a"))
    ids = kept_entities(spark, root).select("id")
    hits = cut_lineage(knn_by_id(spark, root).join(anchors, "request_id").join(ids.withColumnRenamed("id", "a"), "a", "left_semi").select("request_id", "rank", "a", F.col("id").alias("b")))
    paths = shortest_connections(accepted_edges(spark, root), hits, most_edges)
    return hits.join(paths, ["a", "b"], "left").select("request_id", "rank", F.col("b").alias("id"), "nodes", "labels")


def entity_merge(spark: SparkSession, root: str, out: str | None = None, max_distance: float = 1e-4) -> DataFrame:
    """Merge entities whose vectors point the same way; one row per entity that stays.

    Writes the merged ``vertices`` and the rewired ``edges``.
    """
    graph = load_raw_graph(spark, root).graph
    merged, went = merge_entities(graph, same_direction(vectors(spark, root), max_distance))
    folder = output_dir(spark, "entity_merge", out)
    write_graph(merged, folder)
    return merge_report(Graph(latest_table(spark, folder, "vertices"), latest_table(spark, folder, "edges")), went)


def metadata_contains(spark: SparkSession, root: str) -> DataFrame:
    """(filter_no, id) for six fixed filter documents over stored metadata."""
    from simgraph.functions.jsondoc import contains_filter

    filters = [
        {"team": "eng"},
        {"n": 1},
        {"tags": ["x"]},
        {"tags": "x"},
        {"geo": {"r": "EU"}},
        {"team": None},
    ]
    v = vectors(spark, root).select("id", "metadata")
    matches = F.array(*[F.when(contains_filter("metadata", f), F.lit(i + 1)) for i, f in enumerate(filters)])
    return v.select("id", F.explode(F.array_compact(matches)).alias("filter_no")).select(
        F.col("filter_no").cast("int"), "id"
    )


def vector_get(spark: SparkSession, root: str) -> DataFrame:
    """Stored vectors whose id is a request's anchor id."""
    ids = requests(spark, root).select(F.col("source_id").alias("id")).filter(F.col("id").isNotNull()).distinct()
    return vectors(spark, root).join(ids, "id", "left_semi").select("id", "embedding", "metadata")
