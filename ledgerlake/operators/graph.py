"""Related-party groups: connected components of customers.

Customers are linked directly (customer links) and through shared account
ownership. Components are found with the alternating large-star /
small-star edge rewriting of Kiveris et al., "Connected Components in
MapReduce and Beyond" (SoCC 2014): each round is a few aggregates and joins
on the node id, the number of rounds grows with the logarithm of the node
count, and the edge set never grows. Shared ownership is added as a star
around the account's smallest customer, never as all pairs of owners, so
an account with many owners costs one edge per owner.

Each round's edges are written to the session's shared folder and read
back, which cuts the lineage and lets a lost executor's work be re-read
instead of recomputed from the first round.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import lit_day
from ..session import job_dir
from . import latest


def _remove(spark, path: str) -> None:
    """Deletes a round folder this job wrote itself."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def _undirected(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def _large_star(edges: DataFrame) -> DataFrame:
    both = _undirected(edges)
    low = both.groupBy("src").agg(F.least(F.col("src"), F.min("dst")).alias("m"))
    return (
        both.where(F.col("dst") > F.col("src"))
        .join(low, "src")
        .select(F.col("dst").alias("src"), F.col("m").alias("dst"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    oriented = edges.select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")
    ).where(F.col("src") != F.col("dst"))
    low = oriented.groupBy("src").agg(F.min("dst").alias("m"))
    j = oriented.join(low, "src")
    to_center = j.where(F.col("dst") != F.col("m")).select(F.col("dst").alias("src"), F.col("m").alias("dst"))
    self_to_center = low.select("src", F.col("m").alias("dst"))
    return to_center.unionByName(self_to_center).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    """Order-independent summary of an edge set: its size and the sum of
    64-bit edge hashes (as an exact decimal). Different fingerprints prove
    the sets differ; equal ones are confirmed with :func:`_same_edges`."""
    row = edges.agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)")).alias("h")
    ).first()
    return row["n"], row["h"]


def _same_edges(a: DataFrame, b: DataFrame) -> bool:
    """Equality of two distinct edge sets, as one job: a full outer join on
    the edge with no row missing a side."""
    j = a.withColumn("_a", F.lit(True)).join(b.withColumn("_b", F.lit(True)), ["src", "dst"], "full_outer")
    return j.where(F.col("_a").isNull() | F.col("_b").isNull()).limit(1).count() == 0


def _write_round(edges: DataFrame, path: str) -> DataFrame:
    """Writes one round's edges and reads them back: the next round starts
    from files, so its lineage is one scan and each round is computed once
    (a checkpoint of an unpersisted plan would compute it twice)."""
    edges.write.mode("overwrite").parquet(path)
    return edges.sparkSession.read.parquet(path)


def components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``node, group_id``: the smallest node id reachable from each node.

    ``nodes`` has column ``node``; ``edges`` has ``src`` and ``dst``. Each
    round's edges are written under the session's shared folder; a round's
    folder is removed once the next round no longer needs it, and the last
    one stays, as the result reads it.
    """
    spark = edges.sparkSession
    work = job_dir(spark, "ledgerlake", f"components-{uuid.uuid4().hex}")
    e = _write_round(edges.where(F.col("src") != F.col("dst")).select("src", "dst").distinct(), f"{work}/round=0")
    seen = _fingerprint(e)
    for i in count(1):
        nxt = _write_round(_small_star(_large_star(e)), f"{work}/round={i}")
        # a cheap aggregate settles most rounds; the exact comparison runs only when it cannot
        now = _fingerprint(nxt)
        done = now == seen and _same_edges(e, nxt)
        seen = now
        _remove(spark, f"{work}/round={i - 1}")
        e = nxt
        if done:
            break
    label = _undirected(e).groupBy("src").agg(F.least(F.col("src"), F.min("dst")).alias("group_id"))
    all_nodes = nodes.select("node").unionByName(_undirected(e).select(F.col("src").alias("node"))).distinct()
    return all_nodes.join(label.withColumnRenamed("src", "node"), "node", "left").select(
        "node", F.coalesce("group_id", "node").alias("group_id")
    )


def related_party_groups(
    drop_customers: DataFrame,
    drop_customer_customer: DataFrame,
    drop_account_customer: DataFrame,
    as_of: str | _dt.date,
) -> DataFrame:
    """Customer groups as of a day: direct links of the latest link file on
    or before the day, and co-owners of each account in its latest file on
    or before the day. Every customer known as of the day is a node."""
    d = lit_day(as_of)
    links = drop_customer_customer.where(F.col("file_day") <= d)
    last_links = links.agg(F.max("file_day")).first()[0]
    link_edges = links.where(F.col("file_day") == F.lit(last_links)).select(
        F.col("customer_id1").alias("src"), F.col("customer_id2").alias("dst")
    )
    owners = drop_account_customer.where(F.col("file_day") <= d)
    latest_file = owners.groupBy("account_id").agg(F.max("file_day").alias("file_day"))
    listed = owners.join(latest_file, ["account_id", "file_day"]).select("account_id", "customer_id")
    center = listed.groupBy("account_id").agg(F.min("customer_id").alias("dst"))
    own_edges = listed.join(center, "account_id").select(F.col("customer_id").alias("src"), "dst")
    edges = link_edges.unionByName(own_edges).where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    known = latest.current_customers(drop_customers, as_of).select(F.col("customer_id").alias("node"))
    edge_nodes = _undirected(edges).select(F.col("src").alias("node"))
    nodes = known.unionByName(edge_nodes).distinct()
    groups = components(nodes, edges)
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "group_id").select(F.col("node").alias("customer_id"), "group_id", "group_size")
