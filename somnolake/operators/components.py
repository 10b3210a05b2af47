"""Connected components of a graph given as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from somnolake.operators.skew import BROADCAST_THRESHOLD_BYTES, LookupTable
from somnolake.sources.scratch import materialize, temporary_folder


def connected_components(
    edges_df: DataFrame,
    broadcast_up_to: int = BROADCAST_THRESHOLD_BYTES,
    folder: str | None = None,
) -> DataFrame:
    """Return one ``(node, component)`` row for each node in the undirected edge list ``(a, b)``.

    Each component is identified by an arbitrary member node. Uses randomised contraction
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020): every node merges into
    the neighbour with the lowest hash. Each iteration removes a constant fraction of the nodes regardless of
    topology, so even a long chain needs only a logarithmic number of progressively cheaper iterations.
    ``edges_df`` is scanned more than once, so materialise it if it is expensive to compute. The result is
    materialised, in ``folder`` if given.
    """
    with temporary_folder(edges_df.sparkSession) as temp_dir:
        leader_lookups: list[LookupTable] = []
        while not leader_lookups or not edges_df.isEmpty():
            leaders_df = materialize(
                _choose_leaders(edges_df, seed=len(leader_lookups)), temp_dir
            )
            leader_lookups.append(
                LookupTable(leaders_df, "_node", broadcast_up_to=broadcast_up_to)
            )
            contracted_df = _replace_with_leader(
                _replace_with_leader(edges_df, "a", leader_lookups[-1]),
                "b",
                leader_lookups[-1],
            ).filter("a != b")
            edges_df = materialize(
                contracted_df.selectExpr(
                    "least(a, b) AS a", "greatest(a, b) AS b"
                ).distinct(),
                temp_dir,
            )

        labels_df = leader_lookups[0].table.toDF("node", "component")
        for lookup in leader_lookups[1:]:
            labels_df = _replace_with_leader(labels_df, "component", lookup)
            # A salted join scans its input twice, so truncate the lineage after each one.
            labels_df = (
                labels_df if lookup.is_small else materialize(labels_df, temp_dir)
            )
        return materialize(labels_df, folder)


def _choose_leaders(edges_df: DataFrame, seed: int) -> DataFrame:
    hashed_endpoints = ", ".join(
        f"struct(xxhash64({seed}, {endpoint}) AS draw, {endpoint} AS id)"
        for endpoint in "ab"
    )
    candidates_df = edges_df.selectExpr(
        "explode(array(a, b)) AS _node", f"least({hashed_endpoints}) AS offer"
    )
    return candidates_df.groupBy("_node").agg(F.expr("min(offer).id AS _leader"))


def _replace_with_leader(
    df: DataFrame, column: str, leader_lookup: LookupTable
) -> DataFrame:
    """Replace each node in ``column`` with its leader. Fully contracted components have none and are unchanged."""
    joined_df = leader_lookup.join(df.withColumn("_node", F.col(column)))
    return joined_df.withColumn(column, F.coalesce("_leader", column)).drop(
        "_node", "_leader"
    )
