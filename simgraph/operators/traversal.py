"""Graph traversals as iterated joins, one join per hop for all seeds at once.

Paths are *trails*: they never use an edge twice but may revisit vertices, and parallel
edges are distinct edges.  Two facts keep neighbourhood queries from listing trails:

- a vertex other than the seed ends a trail of at most ``d`` edges exactly when its
  breadth-first distance is at most ``d``;
- the seed itself ends a closed trail of at most ``d`` edges exactly when it has a loop,
  or some edge (x, y), not the tree edge of x or of y, joins two different branches of
  the breadth-first tree with ``dist(x) + dist(y) + 1 <= d``.  A branch is the child of
  the seed that a vertex descends from; the seed has a branch of its own.

Breadth-first state is (seed, vertex, dist, branch, parent edge).  Per (seed, vertex)
the parent is chosen by ``min`` in a hash aggregate, so hub vertices reached by many
paths are reduced map-side before any shuffle.  Each hop's state is checkpointed when
the session has a shared checkpoint folder, which keeps plans and lineage short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simgraph.functions.ids import TYPE_PREFIX
from simgraph.operators.masks import reach_masks
from simgraph.sources.tables import cut_lineage as checkpoint_shared


SHALLOW_HOPS = 2
"""Plans up to this many hops deep keep their lineage; deeper hops are checkpointed."""

EDGES_TOGETHER = 1_000
"""Edges of one vertex that stay in one task where busy vertices are split."""


def cut_lineage(df: DataFrame, hop: int | None = None) -> DataFrame:
    """Checkpoint ``df`` to the shared checkpoint folder when the session has one.

    With ``hop`` given, only hops beyond :data:`SHALLOW_HOPS` are checkpointed: short
    plans are cheaper to recompute than to write out.
    """
    if hop is not None and hop <= SHALLOW_HOPS:
        return df
    return checkpoint_shared(df)


def adjacency(edges: DataFrame, labels: list[str] | None = None) -> DataFrame:
    """Undirected adjacency (v, u, eid): both orientations of each edge, loops once."""
    e = edges if not labels else edges.filter(F.col("label").isin(*labels))
    fwd = e.select(F.col("src").alias("v"), F.col("dst").alias("u"), F.col("id").alias("eid"))
    rev = e.filter(F.col("src") != F.col("dst")).select(
        F.col("dst").alias("v"), F.col("src").alias("u"), F.col("id").alias("eid")
    )
    return fwd.unionByName(rev)


def directed_adjacency(edges: DataFrame, direction: str = "both", labels: list[str] | None = None) -> DataFrame:
    """Adjacency (v, u, eid) for walking 'out' (src to dst), 'in' or 'both' ways."""
    e = edges if not labels else edges.filter(F.col("label").isin(*labels))
    fwd = e.select(F.col("src").alias("v"), F.col("dst").alias("u"), F.col("id").alias("eid"))
    rev = e.select(F.col("dst").alias("v"), F.col("src").alias("u"), F.col("id").alias("eid"))
    if direction == "out":
        return fwd
    if direction == "in":
        return rev
    return fwd.unionByName(rev.filter(F.col("v") != F.col("u")))


def is_entity(col: str) -> F.Column:
    return ~F.col(col).startswith(TYPE_PREFIX)


def busy_parts(adj: DataFrame, most: int = EDGES_TOGETHER) -> DataFrame:
    """(v, parts) for vertices with more than ``most`` edges: into how many parts to split these."""
    sizes = adj.groupBy("v").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > most)
    return cut_lineage(sizes.select("v", F.ceil(F.col("n") / most).cast("int").alias("parts")))


def step_along(frontier: DataFrame, adj: DataFrame, busy: DataFrame | None = None) -> DataFrame:
    """Each row of ``frontier`` with every edge of its ``v``.

    With ``busy`` from :func:`busy_parts`, the edges of a busy vertex are dealt to several
    tasks, since many seeds meet there and each of them takes all its edges.
    """
    if busy is None:
        return frontier.join(adj, "v")
    parts = F.coalesce("parts", F.lit(1))
    dealt = adj.join(F.broadcast(busy), "v", "left").withColumn("_part", F.pmod(F.hash("eid", "u"), parts)).drop("parts")
    asked = frontier.join(F.broadcast(busy), "v", "left").withColumn("_part", F.explode(F.sequence(F.lit(0), parts - 1))).drop("parts")
    return asked.join(dealt, ["v", "_part"]).drop("_part")


def bfs(adj: DataFrame, seeds: DataFrame, depth: int, busy: DataFrame | None = None) -> DataFrame:
    """Breadth-first state (seed, v, dist, branch, peid) for all seeds, up to ``depth``.

    ``seeds`` has a ``seed`` column.  The seed itself has dist 0 and null branch.
    ``busy`` as for :func:`step_along`.
    """
    start = seeds.select("seed").distinct().select(
        "seed",
        F.col("seed").alias("v"),
        F.lit(0).alias("dist"),
        F.lit(None).cast("string").alias("branch"),
        F.lit(None).cast("string").alias("peid"),
    )
    visited = start
    frontier = visited
    for d in range(1, depth + 1):
        step = step_along(frontier.select("seed", "v", "branch"), adj, busy).select(
            "seed",
            F.col("u").alias("v"),
            F.coalesce(F.col("branch"), F.col("u")).alias("branch"),
            F.col("eid").alias("peid"),
        )
        step = step.join(visited.select("seed", "v"), ["seed", "v"], "left_anti")
        frontier = step.groupBy("seed", "v").agg(F.min(F.struct("branch", "peid")).alias("_p")).select(
            "seed", "v", F.lit(d).alias("dist"), F.col("_p.branch").alias("branch"), F.col("_p.peid").alias("peid")
        )
        frontier = cut_lineage(frontier, d)
        visited = cut_lineage(visited.unionByName(frontier), d)
    return visited


def closed_trail_lengths(adj: DataFrame, state: DataFrame, depth: int) -> DataFrame:
    """(seed, length): the shortest closed trail through each seed, if at most ``depth``.

    ``state`` is :func:`bfs` output computed to at least ``depth // 2``.
    """
    near = state.filter(F.col("dist") <= depth // 2)
    seeds = near.filter(F.col("dist") == 0).select("seed")
    loops = (
        adj.filter(F.col("v") == F.col("u"))
        .select(F.col("v").alias("seed"))
        .distinct()
        .join(seeds, "seed", "left_semi")
        .withColumn("length", F.lit(1))
    )
    if depth < 2:
        return loops
    # Each edge is there both ways, so only its end nearer to the seed needs expanding, and
    # between ends equally near the one with fewer edges.
    x = near.select("seed", F.col("v").alias("x"), F.col("dist").alias("dx"), F.col("branch").alias("bx"), F.col("peid").alias("px"))
    y = near.select("seed", F.col("v").alias("y"), F.col("dist").alias("dy"), F.col("branch").alias("by"), F.col("peid").alias("py"))
    steps = adj.select(F.col("v").alias("x"), F.col("u").alias("y"), "eid")
    outward = x.filter(F.col("dx") <= depth // 2 - 1).join(steps, "x").join(y, ["seed", "y"]).filter(F.col("dy") == F.col("dx") + 1)
    met = outward
    if depth > 2:
        sizes = adj.groupBy("v").agg(F.count(F.lit(1)).alias("n"))
        rising = steps.join(sizes.select(F.col("v").alias("x"), F.col("n").alias("nx")), "x").join(sizes.select(F.col("v").alias("y"), F.col("n").alias("ny")), "y")
        rising = rising.filter(F.struct("nx", "x") < F.struct("ny", "y")).select("x", "y", "eid")
        level = x.filter(F.col("dx").between(1, (depth - 1) // 2)).join(rising, "x").join(y, ["seed", "y"]).filter(F.col("dy") == F.col("dx"))
        met = outward.unionByName(level)
    cycles = met.filter(
        ~F.col("bx").eqNullSafe(F.col("by")) & ~F.col("eid").eqNullSafe(F.col("px")) & ~F.col("eid").eqNullSafe(F.col("py"))
    ).select("seed", (F.col("dx") + F.col("dy") + 1).alias("length"))
    return cycles.unionByName(loops).groupBy("seed").agg(F.min("length").cast("int").alias("length"))


def seeds_on_closed_trails(adj: DataFrame, state: DataFrame, depth: int) -> DataFrame:
    """Seeds (seed) that lie on a closed trail of at most ``depth`` edges."""
    return closed_trail_lengths(adj, state, depth).select("seed")


def neighbors(edges: DataFrame, seeds: DataFrame, depth: int = 1, labels: list[str] | None = None) -> DataFrame:
    """(seed, neighbor): entities at the end of a trail of 1..depth undirected edges.

    Trails may pass through type vertices; only entities are returned.  The seed is its
    own neighbour when it lies on a closed trail of at most ``depth`` edges.
    """
    adj = cut_lineage(adjacency(edges, labels), depth)
    state = bfs(adj, seeds, depth)
    others = state.filter((F.col("dist") >= 1) & is_entity("v")).select("seed", F.col("v").alias("neighbor"))
    selves = seeds_on_closed_trails(adj, state, depth).select("seed", F.col("seed").alias("neighbor"))
    return others.unionByName(selves).distinct()


def neighbor_lists(edges: DataFrame, seeds: DataFrame, depth: int = 1, labels: list[str] | None = None) -> DataFrame:
    """(seed, neighbors): sorted distinct neighbour ids per seed, seeds with none omitted."""
    n = neighbors(edges, seeds, depth, labels)
    return n.groupBy("seed").agg(F.sort_array(F.collect_set("neighbor")).alias("neighbors"))


def neighbor_counts(edges: DataFrame, seeds: DataFrame, depth: int = 1, labels: list[str] | None = None) -> DataFrame:
    """(seed, neighbor_count) for every seed, zero included."""
    n = neighbors(edges, seeds, depth, labels).groupBy("seed").agg(F.count(F.lit(1)).alias("neighbor_count"))
    return seeds.select("seed").distinct().join(n, "seed", "left").select(
        "seed", F.coalesce(F.col("neighbor_count"), F.lit(0)).cast("bigint").alias("neighbor_count")
    )


def neighbors_by_depth(edges: DataFrame, seeds: DataFrame, labels: list[str] | None = None) -> DataFrame:
    """(seed, depth, neighbor) for seeds carrying their own ``depth``.

    One breadth-first search serves every depth (see :func:`neighbor_counts_by_depth`).
    """
    pairs = seeds.select("seed", F.col("depth").cast("int").alias("depth")).distinct()
    adj = cut_lineage(adjacency(edges, labels))
    state = bfs_limited(adj, pairs)
    top = pairs.agg(F.max("depth")).first()[0] or 0
    others = (
        pairs.join(state.filter((F.col("dist") >= 1) & is_entity("v")), "seed")
        .filter(F.col("dist") <= F.col("depth"))
        .select("seed", "depth", F.col("v").alias("neighbor"))
    )
    if top < 1:
        return others
    lengths = closed_trail_lengths(adj, state, top)
    selves = pairs.join(lengths, "seed").filter(F.col("length") <= F.col("depth")).select(
        "seed", "depth", F.col("seed").alias("neighbor")
    )
    return others.unionByName(selves).distinct()


def jaccard(edges: DataFrame, pairs: DataFrame, depth: int = 1, labels: list[str] | None = None) -> DataFrame:
    """(a, b, jaccard) of the neighbour sets of each pair; 0.0 when both are empty.

    Each pair expands only its smaller neighbour set, so cost is the sum over pairs of
    min(|A|, |B|) and no pairs of neighbours are ever formed.
    """
    p = pairs.select("a", "b").distinct()
    seeds = p.select(F.col("a").alias("seed")).unionByName(p.select(F.col("b").alias("seed"))).distinct()
    n = cut_lineage(neighbors(edges, seeds, depth, labels))
    sizes = n.groupBy("seed").agg(F.count(F.lit(1)).alias("size"))
    sized = (
        p.join(sizes.select(F.col("seed").alias("a"), F.col("size").alias("na")), "a", "left")
        .join(sizes.select(F.col("seed").alias("b"), F.col("size").alias("nb")), "b", "left")
        .fillna(0, ["na", "nb"])
    )
    small_a = sized.filter(F.col("na") <= F.col("nb"))
    small_b = sized.filter(F.col("na") > F.col("nb"))
    mine = n.select(F.col("seed").alias("s1"), F.col("neighbor").alias("n1"))
    other = n.select(F.col("seed").alias("s2"), F.col("neighbor").alias("n2"))
    inter_a = small_a.join(mine, F.col("a") == F.col("s1")).join(
        other, (F.col("b") == F.col("s2")) & (F.col("n1") == F.col("n2")), "left_semi"
    )
    inter_b = small_b.join(mine, F.col("b") == F.col("s1")).join(
        other, (F.col("a") == F.col("s2")) & (F.col("n1") == F.col("n2")), "left_semi"
    )
    inter = inter_a.select("a", "b").unionByName(inter_b.select("a", "b")).groupBy("a", "b").agg(
        F.count(F.lit(1)).alias("i")
    )
    out = sized.join(inter, ["a", "b"], "left").fillna(0, ["i"])
    union = F.col("na") + F.col("nb") - F.col("i")
    return out.select("a", "b", F.when(union == 0, F.lit(0.0)).otherwise(F.col("i") / union).alias("jaccard"))


def shortest_paths(edges: DataFrame, pairs: DataFrame, max_depth: int = 5) -> DataFrame:
    """(start_id, end_id, nodes, edge_ids, length): one shortest trail per pair.

    Ties go to the smallest ``nodes`` array, then ``edge_ids``.  Distances are searched
    outward from each distinct end, until all its starts are reached.  Every start then
    walks back, at each hop to the smallest vertex that is one nearer, so that only one
    path per pair is ever built.  For start == end the shortest closed trail is returned
    (see :func:`shortest_closed_trails`).  No trail within ``max_depth``: no row.
    """
    adj = cut_lineage(adjacency(edges))
    p = cut_lineage(pairs.select("start_id", "end_id").distinct())
    open_pairs = p.filter(F.col("start_id") != F.col("end_id"))
    frontier = open_pairs.select("end_id", F.col("end_id").alias("v"), F.lit(0).alias("dist")).distinct()
    reached = frontier
    wanted = pending = open_pairs.withColumnRenamed("start_id", "v")
    hops = 0
    while hops < max_depth and not pending.isEmpty():
        hops += 1
        step = frontier.join(pending.select("end_id").distinct(), "end_id", "left_semi").join(adj, "v")
        step = step.select("end_id", F.col("u").alias("v")).distinct().join(reached, ["end_id", "v"], "left_anti")
        frontier = cut_lineage(step.withColumn("dist", F.lit(hops)))
        reached = reached.unionByName(frontier)
        pending = wanted.join(reached, ["end_id", "v"], "left_anti")

    nearer = reached.select("end_id", F.col("v").alias("u"), (F.col("dist") + 1).alias("left"))
    walk = wanted.join(reached, ["end_id", "v"]).select(
        F.col("v").alias("start_id"), "end_id", "v", F.array("v").alias("nodes"), F.array().cast("array<string>").alias("edge_ids"),
        F.col("dist").alias("left"), F.col("dist").alias("length"),
    )
    result = walk.where("left = 0")
    for _ in range(hops):
        # The next edge depends only on where a walk stands and ends, so walks that meet look for it once.
        standing = walk.where("left > 0").select("end_id", "v", "left").distinct()
        steps = standing.join(adj, "v").join(nearer, ["end_id", "u", "left"], "left_semi")
        onward = steps.groupBy("end_id", "v").agg(F.min(F.struct("u", "eid")).alias("_s"))
        walk = walk.where("left > 0").join(onward, ["end_id", "v"]).select(
            "start_id", "end_id", F.col("_s.u").alias("v"), F.concat("nodes", F.array("_s.u")).alias("nodes"),
            F.concat("edge_ids", F.array("_s.eid")).alias("edge_ids"), (F.col("left") - 1).alias("left"), "length",
        )
        walk = cut_lineage(walk)
        result = result.unionByName(walk.where("left = 0"))
    result = result.select("start_id", "end_id", "nodes", "edge_ids", "length")
    closed = p.filter(F.col("start_id") == F.col("end_id"))
    if closed.isEmpty():
        return result
    return result.unionByName(shortest_closed_trails(edges, closed.select(F.col("start_id").alias("seed")), max_depth))


def trails(
    edges: DataFrame,
    seeds: DataFrame,
    depth: int,
    direction: str = "both",
    labels: list[str] | None = None,
    entities_only: bool = True,
) -> DataFrame:
    """Every trail of 1..depth edges from each seed: (seed, nodes, edge_ids, length).

    Trails may pass through type vertices; with ``entities_only`` only trails ending at
    an entity are returned.  Output grows exponentially with depth around hubs;
    restrict labels first.
    """
    adj = cut_lineage(directed_adjacency(edges, direction, labels), depth)
    frontier = seeds.select("seed").distinct().select(
        "seed", F.col("seed").alias("v"), F.array("seed").alias("nodes"), F.array().cast("array<string>").alias("edge_ids")
    )
    parts = []
    for d in range(1, depth + 1):
        frontier = (
            frontier.join(adj, "v")
            .filter(~F.array_contains("edge_ids", F.col("eid")))
            .select(
                "seed",
                F.col("u").alias("v"),
                F.concat("nodes", F.array("u")).alias("nodes"),
                F.concat("edge_ids", F.array("eid")).alias("edge_ids"),
            )
        )
        frontier = cut_lineage(frontier, d)
        parts.append(frontier.withColumn("length", F.lit(d)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    if entities_only:
        out = out.filter(is_entity("v"))
    return out.select("seed", "nodes", "edge_ids", F.col("length").cast("int"))


def shortest_closed_trails(edges: DataFrame, seeds: DataFrame, max_depth: int = 5) -> DataFrame:
    """(start_id, end_id, nodes, edge_ids, length) of the smallest shortest closed trail.

    The length L comes from the breadth-first branch rule.  Trails are then grown to L
    edges only, keeping at hop d just vertices within L - d of the seed, and the
    smallest (nodes, edge_ids) that returns to the seed is kept.
    """
    adj = cut_lineage(adjacency(edges), max_depth)
    state = cut_lineage(bfs(adj, seeds, max_depth), max_depth)
    lengths = cut_lineage(closed_trail_lengths(adj, state, max_depth), max_depth)
    frontier = (
        state.filter(F.col("dist") == 0)
        .join(lengths, "seed")
        .select("seed", "length", "v", F.array("v").alias("nodes"), F.array().cast("array<string>").alias("edge_ids"))
    )
    dist = state.select("seed", F.col("v").alias("u"), F.col("dist").alias("du"))
    closed = []
    for d in range(1, max_depth + 1):
        frontier = (
            frontier.filter(F.col("length") >= d)
            .join(adj, "v")
            .filter(~F.array_contains("edge_ids", F.col("eid")))
            .join(dist, ["seed", "u"])
            .filter(F.col("du") <= F.col("length") - d)
            .select(
                "seed",
                "length",
                F.col("u").alias("v"),
                F.concat("nodes", F.array("u")).alias("nodes"),
                F.concat("edge_ids", F.array("eid")).alias("edge_ids"),
            )
        )
        frontier = cut_lineage(frontier, d)
        closed.append(frontier.filter((F.col("v") == F.col("seed")) & (F.col("length") == d)))
    done = closed[0]
    for c in closed[1:]:
        done = done.unionByName(c)
    best = done.groupBy("seed", "length").agg(F.min(F.struct("nodes", "edge_ids")).alias("_p"))
    return best.select(
        F.col("seed").alias("start_id"), F.col("seed").alias("end_id"), "_p.nodes", "_p.edge_ids", F.col("length").cast("int")
    )


def subgraph(edges: DataFrame, centres: DataFrame, depth: int) -> DataFrame:
    """(center, kind, id): vertices within ``depth`` of each centre and the edges with
    an endpoint closer than ``depth``.  Centres without edges give nothing."""
    adj = cut_lineage(adjacency(edges), depth)
    busy = busy_parts(adj)
    state = bfs(adj, centres.select(F.col("center").alias("seed")), depth, busy)
    has_edges = adj.select(F.col("v").alias("seed")).distinct()
    state = state.join(has_edges, "seed", "left_semi")
    verts = state.select(F.col("seed").alias("center"), F.lit("vertex").alias("kind"), F.col("v").alias("id"))
    inner = state.filter(F.col("dist") < depth).select("seed", "v")
    es = step_along(inner, adj, busy).select(F.col("seed").alias("center"), F.lit("edge").alias("kind"), F.col("eid").alias("id"))
    return verts.unionByName(es).distinct()


def bfs_limited(adj: DataFrame, limits: DataFrame) -> DataFrame:
    """Breadth-first state like :func:`bfs`, each seed expanding only to its own depth.

    ``limits`` has (seed, depth).  One loop over hops serves every depth at once.
    """
    lim = cut_lineage(limits.groupBy("seed").agg(F.max("depth").alias("_limit")))
    top = lim.agg(F.max("_limit")).first()[0] or 0
    start = lim.select(
        "seed",
        F.col("seed").alias("v"),
        F.lit(0).alias("dist"),
        F.lit(None).cast("string").alias("branch"),
        F.lit(None).cast("string").alias("peid"),
    )
    visited, frontier = start, start
    for d in range(1, top + 1):
        step = (
            frontier.join(lim.filter(F.col("_limit") >= d).select("seed"), "seed", "left_semi")
            .select("seed", "v", "branch")
            .join(adj, "v")
            .select("seed", F.col("u").alias("v"), F.coalesce(F.col("branch"), F.col("u")).alias("branch"), F.col("eid").alias("peid"))
        )
        step = step.join(visited.select("seed", "v"), ["seed", "v"], "left_anti")
        frontier = step.groupBy("seed", "v").agg(F.min(F.struct("branch", "peid")).alias("_p")).select(
            "seed", "v", F.lit(d).alias("dist"), F.col("_p.branch").alias("branch"), F.col("_p.peid").alias("peid")
        )
        frontier = cut_lineage(frontier, d)
        visited = cut_lineage(visited.unionByName(frontier), d)
    return visited


def neighbor_counts_by_depth(edges: DataFrame, seeds: DataFrame, labels: list[str] | None = None) -> DataFrame:
    """(seed, depth, neighbor_count) for seeds that carry their own ``depth``.

    The count at depth d is the entities at distance 1..d, plus the seed itself when its
    shortest closed trail has at most d edges.  Seeds with nothing in reach count 0.
    Who reaches whom is kept as bits (see :mod:`simgraph.operators.masks`), never as rows.
    """
    pairs = cut_lineage(seeds.select("seed", F.col("depth").cast("int").alias("depth")).distinct())
    adj = cut_lineage(adjacency(edges, labels))
    out = pairs.join(reach_masks(adj, pairs).counts(), ["seed", "depth"], "left")
    top = pairs.agg(F.max("depth")).first()[0] or 0
    self_count = F.lit(0)
    if top >= 1:
        near = bfs_limited(adj, pairs.filter("depth > 0").select("seed", F.expr("depth div 2").cast("int").alias("depth")))
        out = out.join(closed_trail_lengths(adj, near, top).withColumnRenamed("length", "_self"), "seed", "left")
        self_count = F.when(F.col("_self") <= F.col("depth"), 1).otherwise(0)
    return out.select("seed", "depth", (F.coalesce(F.col("n"), F.lit(0)) + self_count).cast("bigint").alias("neighbor_count"))
