"""Graph algorithms implemented as iterative joins and aggregations.

Each iteration is written to shared storage, which truncates lineage and limits recomputation after
executor loss to one iteration. The edges of a hub (high-degree node) are never collected in one task.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    greatest,
    inline,
    least,
    lit,
    pmod,
    struct,
    xxhash64,
)

from airledger.operators.joins import lookup
from airledger.runtime import discard, write_with_metrics, scratch_table

_EDGES_PER_CHUNK = 1024
_EDGES_PER_TASK = 8_000_000
_HUB_LINKS = 100_000


def _symmetrize_edges(links: DataFrame) -> DataFrame:
    src, dst = (col(name) for name in links.columns)
    directed_edges = [
        struct(a.alias("node"), b.alias("other")) for a, b in ((src, dst), (dst, src))
    ]
    return links.select(inline(array(*directed_edges)))


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    joined = lookup(df, mapping.toDF(column, "_next"), column, "left")
    return joined.withColumn(column, coalesce("_next", column)).drop("_next")


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Label each ``node`` with its component's minimum node (``group_id``) and size (``group_size``).

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each node merges into the
    neighbour with the lowest hash, reseeded every iteration, until no edges remain. The graph shrinks
    by a constant factor per iteration, so even long chains converge in O(log n) iterations.
    """
    links = links.toDF("a", "b")
    mappings = []
    stale_tables = []
    for iteration in count():
        canonical = links.select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        )
        links, metrics = write_with_metrics(
            scratch_table, canonical.filter("a <> b").distinct(), n_links=F.count("*")
        )
        discard(*stale_tables)
        stale_tables = [links]
        if not metrics["n_links"]:
            break
        priorities = [
            struct(
                xxhash64(endpoint, lit(iteration)).alias("draw"),
                col(endpoint).alias("id"),
            )
            for endpoint in ("node", "other")
        ]
        mapping = (
            _symmetrize_edges(links)
            .groupBy("node")
            .agg(F.min(least(*priorities))["id"].alias("leader"))
        )
        mappings.append(scratch_table(mapping))
        links = _relabel_nodes(
            _relabel_nodes(links, "a", mappings[-1]), "b", mappings[-1]
        )

    labelled = nodes.select("node", col("node").alias("leader"))
    if mappings:
        final_mapping = mappings[-1]
        for mapping in reversed(mappings[:-1]):
            final_mapping = _relabel_nodes(mapping, "leader", final_mapping)
        labelled = scratch_table(_relabel_nodes(labelled, "leader", final_mapping))
    discard(*stale_tables, *mappings)
    components = labelled.groupBy("leader").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    return lookup(labelled, components, "leader").drop("leader")


def build_star_edges(memberships: DataFrame) -> DataFrame:
    """Connect the nodes that share a ``key`` with one star per key, avoiding all-pairs edges."""
    hubs = (
        memberships.groupBy("key")
        .agg(F.min("node").alias("hub"), F.max("node").alias("_highest"))
        .filter(col("hub") != col("_highest"))
    )
    return lookup(memberships, hubs, "key").select("node", "hub")


def hops_to_root(links: DataFrame) -> DataFrame:
    """Return each linked ``node`` with its component's minimum node (``root``) and distance to it (``hops``).

    Runs a breadth-first search from all nodes at once. Only nodes whose root decreased in the
    previous iteration propagate it to their neighbours.
    """
    edges = scratch_table(_symmetrize_edges(links))
    state = edges.groupBy("node").agg(least("node", F.min("other")).alias("root"))
    state = state.withColumn("hops", (col("root") != col("node")).cast("int"))
    stale_tables = []
    for hops in count(2):
        frontier = state.filter(col("hops") == hops - 1)
        messages = lookup(edges, frontier, "node").select("other", "root", lit(hops))
        best = (
            state.union(messages)
            .groupBy("node")
            .agg(F.min(struct("root", "hops")).alias("best"))
        )
        n_changed = count_if(col("hops") == hops)
        state, metrics = write_with_metrics(
            scratch_table, best.select("node", "best.*"), n_changed=n_changed
        )
        discard(*stale_tables)
        stale_tables = [state]
        if not metrics["n_changed"]:
            break
    discard(edges)
    return state


def build_adjacency_lists(links: DataFrame) -> DataFrame:
    """Store ``(node, target, weight)`` edges as per-``node`` arrays of up to about a thousand ``links``.

    Each propagation step then joins a few rows per node instead of one per edge.
    """
    links = links.toDF("node", "target", "weight")
    chunk_counts = links.groupBy("node").agg(
        ceil(F.count("*") / _EDGES_PER_CHUNK).alias("n_bundles")
    )
    return scratch_table(
        lookup(links, chunk_counts, "node")
        .groupBy("node", pmod(xxhash64("target"), "n_bundles"))
        .agg(collect_list(struct("target", "weight")).alias("links"))
        .select("node", "links")
    )


@contextmanager
def resident_links(links: DataFrame) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Cache ``(node, target, weight)`` edges and yield a reusable :func:`propagate_along_edges` equivalent.

    Within the context, edges stay partitioned and sorted by node, so each step shuffles only the values.
    A low partition count makes map-side aggregation by target more effective. Hub edges are excluded
    from the cache and redistributed across tasks in each step.
    """
    links, edge_metrics = write_with_metrics(
        scratch_table, links.toDF("node", "target", "weight"), n=F.count("*")
    )
    hubs = links.groupBy("node").count().filter(col("count") > _HUB_LINKS)
    hubs, hub_metrics = write_with_metrics(scratch_table, hubs, n=F.count("*"))
    hub_adjacency = (
        [build_adjacency_lists(lookup(links, hubs, "node", "semi"))]
        if hub_metrics["n"]
        else []
    )
    non_hub_edges = lookup(links, hubs, "node", "anti") if hub_adjacency else links
    n_partitions = max(
        links.sparkSession.sparkContext.defaultParallelism,
        edge_metrics["n"] // _EDGES_PER_TASK + 1,
    )
    cached_edges = (
        non_hub_edges.repartition(n_partitions, "node")
        .sortWithinPartitions("node")
        .persist()
    )

    def propagate(values: DataFrame) -> DataFrame:
        value_columns = [name for name in values.columns if name != "node"]
        joined = cached_edges.join(
            values.repartition(n_partitions, "node").hint("merge"), "node"
        )
        messages = joined.select(col("target").alias("node"), "weight", *value_columns)
        return (
            messages.union(propagate_along_edges(hub_adjacency[0], values))
            if hub_adjacency
            else messages
        )

    try:
        # Materialize the cache first; Spark only plans with its partitioning and ordering once populated.
        cached_edges.count()
        yield propagate
    finally:
        cached_edges.unpersist()
        discard(links, hubs, *hub_adjacency)


def propagate_along_edges(adjacency: DataFrame, values: DataFrame) -> DataFrame:
    """Return one row per edge, with its target as ``node``, its ``weight`` and its source's ``values``."""
    value_columns = [name for name in values.columns if name != "node"]
    return lookup(adjacency, values, "node").select(
        inline("links").alias("node", "weight"), *value_columns
    )
