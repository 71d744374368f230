"""Distributed connected components for graphs of any size and topology."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, greatest, least

from stayrisk.llm.corpus import store
from stayrisk.operators.joins import lookup_join
from stayrisk.runtime import materialize, get_scratch_dir
from stayrisk.sources.filesystem import FileSystem

# The session's shuffle partitions are sized for the corpus, but the graph is usually much smaller.
EDGES_PER_TASK = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` to `root`, the smallest node in its component, from edges (`a`, `b`).

    In each iteration, a node picks its smallest neighbour as its parent, shortcuts to its
    grandparent, and moves its other edges to the parents (based on Liu and Tarjan, 2019). The edge
    count never grows, and path lengths halve. High-degree nodes do not cause skew, because their
    edges are reduced before the shuffle.
    """
    spark = edges.sparkSession
    edges = edges.where("a != b").selectExpr(
        "greatest(a, b) AS hi", "least(a, b) AS lo"
    )
    edges = materialize(edges)
    n_partitions = 1 + edges.count() // EDGES_PER_TASK
    # Write each iteration to a table. With checkpoints, size estimates would square each iteration.
    with FileSystem(spark, get_scratch_dir(spark)).staging_folder() as staging_dir:
        for iteration in count():
            edges = edges.coalesce(n_partitions)
            parents = edges.groupBy("hi").agg(F.min("lo"), F.count("*").alias("n"))
            parents = materialize(parents.coalesce(n_partitions))
            joined = lookup_join(edges, parents.toDF("hi", "above_hi", "n"), ["hi"])
            joined = lookup_join(
                joined, parents.drop("n").toDF("lo", "above_lo"), ["lo"], "left"
            )
            if not joined.where("n > 1 OR above_lo IS NOT NULL").count():
                return parents.drop("n").toDF("node", "root")
            a, b = expr("IF(lo = above_hi, hi, above_hi)"), coalesce("above_lo", "lo")
            next_edges = joined.select(
                greatest(a, b).alias("hi"), least(a, b).alias("lo")
            )
            edges = store(
                next_edges.where("hi != lo").distinct().coalesce(n_partitions),
                f"{staging_dir}/{iteration}",
            )


def with_component_root(
    df: DataFrame, components: DataFrame, node_col: str, root_col: str
) -> DataFrame:
    """Add `root_col` with the component root of `node_col`, defaulting to the node itself."""
    joined = lookup_join(df, components.toDF(node_col, root_col), [node_col], "left")
    return joined.withColumn(root_col, coalesce(root_col, node_col))
