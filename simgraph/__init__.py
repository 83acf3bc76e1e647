"""simgraph: embeddings, a property graph and relational tables queried together on Spark.

Every operator is a function from DataFrames to DataFrames.  Graph, vectors and side
tables are linked only by equal id text.  Sub-packages:

- ``functions``: column expressions (vector checks and scores, JSON containment, ids).
- ``operators``: the graph, vector, search, traversal, pattern and embedding operators.
- ``plans``: ready-made jobs that read raw input tables from a folder and run operators.
- ``sources``: reading input tables, saving and reloading datasets, output folders.
- ``streaming``: Structured Streaming versions of the maintenance and search jobs.
"""

DIM = 768
"""Default embedding dimension."""

MAX_K = 200
"""Default upper clamp for the number of neighbours per search."""

__all__ = ["DIM", "MAX_K"]
