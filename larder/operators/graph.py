"""Graph traversals expressed as iterated joins and aggregations.

Each round is one DataFrame step whose result is checkpointed, so the plan
does not grow with the number of rounds and a lost executor only costs the
current round.  Rounds end when nothing changes any more, however long the
graph's chains are.

A checkpoint has a file per partition, even for empty ones, and many rounds of many
tiny files cost more than their rows.  So rounds over a small graph write few files.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.workspace import checkpoint_root


#: Rows that a file of a round has on average, at least.
ROWS_A_FILE = 20_000


def _cut(df: DataFrame, files: int | None = None) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return (df.coalesce(files) if files else df).checkpoint(eager=True)


def connected_components(nodes: DataFrame, links: DataFrame, most: int | None = None) -> DataFrame:
    """Label every node with the smallest node of its connected component.

    ``nodes`` has a ``node`` column; ``links`` has ``node`` and ``hub`` columns
    and connects all nodes sharing a hub (a bipartite node-hub graph, so a hub
    shared by many nodes adds one row per node, never one per pair).  Returns
    ``node`` and ``component``.  Nodes without links are their own component.

    A node that hears of a smaller label passes it on to the node it was
    labelled with, and every label is then replaced by that label's own label.
    Whole groups merge in each round, so the rounds grow with the logarithm of
    the longest chain.  ``most`` says how many nodes or links there are about, if
    the caller knows; otherwise they are counted.
    """
    files = most and most // ROWS_A_FILE + 1
    links = _cut(links.select("node", "hub").distinct(), files)
    labels = _cut(nodes.select("node").distinct().withColumn("component", F.col("node")), files)
    files = files or max(links.count(), labels.count()) // ROWS_A_FILE + 1
    while True:
        labelled = links.join(labels, "node")
        hub_label = labelled.groupBy("hub").agg(F.min("component").alias("offer"))
        offers = labelled.join(hub_label, "hub").where(F.col("offer") < F.col("component"))
        offers = _cut(
            offers.select(F.explode(F.array("node", "component")).alias("node"), "offer")
            .groupBy("node")
            .agg(F.min("offer").alias("offer")),
            files,
        )
        if offers.isEmpty():
            return labels
        heard = _cut(
            labels.join(offers, "node", "left").select("node", F.least("component", "offer").alias("component")), files
        )
        above = heard.select(F.col("node").alias("component"), F.col("component").alias("next"))
        labels = _cut(heard.join(above, "component").select("node", F.col("next").alias("component")), files)


def bfs_depth(nodes: DataFrame, edges: DataFrame, roots: DataFrame) -> DataFrame:
    """Shortest number of edges from any root to every node (NULL when unreachable).

    ``nodes`` has ``node``; ``edges`` has ``parent`` and ``child``; ``roots``
    has ``node``.  Returns ``node`` and ``depth``.  Each round expands the
    frontier by one edge; only the new frontier is checkpointed, and the reached
    set is the union of the checkpointed frontiers.
    """
    edges = _cut(edges.select("parent", "child").distinct())
    frontier = _cut(roots.select("node").distinct().withColumn("depth", F.lit(0)))
    reached = frontier
    depth = 0
    while not frontier.isEmpty():
        depth += 1
        frontier = _cut(
            frontier.join(edges, frontier["node"] == edges["parent"])
            .select(F.col("child").alias("node"))
            .distinct()
            .join(reached.select("node"), "node", "left_anti")
            .withColumn("depth", F.lit(depth))
        )
        reached = reached.unionByName(frontier)
    return nodes.select("node").distinct().join(reached, "node", "left")
