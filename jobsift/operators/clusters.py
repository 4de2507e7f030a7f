"""Clusters of records that describe the same job (connected components).

Records are linked through link keys (a shared URL, or the same normalised
company and title). Instead of emitting every pair of records within a key,
each record is linked to the smallest one that shares the key. Components are
found over these short edges alone: URLs and names are shuffled once, and
records that share no key take no part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift.config import new_run_dir, shuffles_freed
from jobsift.functions.text import collapse_ws
from jobsift.operators.components import components


def normalise(col: Column) -> Column:
    """Lower-cased, trimmed, with Unicode white space runs collapsed."""
    return collapse_ws(F.lower(col))


def link_keys(records: DataFrame) -> DataFrame:
    """(record_key, link) memberships: equal non-null URLs, or equal non-empty company and title."""
    named = records.select("record_key", "url", normalise(F.col("company")).alias("c"), normalise(F.col("title")).alias("t"))
    by_name = F.when((F.col("c") != "") & (F.col("t") != ""), F.concat(F.lit("n\u0001"), "c", F.lit("\u0001"), "t"))
    links = F.array(F.concat(F.lit("u\u0001"), F.col("url")), by_name)
    return named.select("record_key", F.explode(links).alias("link")).where(F.col("link").isNotNull())


def _stored(df: DataFrame) -> DataFrame:
    """``df`` written as compressed columns and read back; a checkpoint would take several times the space."""
    path = new_run_dir(df.sparkSession, "components")
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_labels(members: DataFrame) -> DataFrame:
    """(record_key, label): the smallest record key of its component, for each record that shares a link with another."""
    with shuffles_freed(members.sparkSession):
        shared = members.groupBy("link").agg(F.min("record_key").alias("a"), F.max("record_key").alias("last")).where("a < last")
        edges = members.join(shared, "link").select("a", F.col("record_key").alias("b"))
        return components(edges, _stored).withColumnRenamed("node", "record_key")


def duplicate_clusters(records: DataFrame) -> DataFrame:
    """One row per record: its cluster id (smallest record key) and the cluster size."""
    labels = connected_labels(link_keys(records))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return records.select("record_key").distinct().join(labels.join(sizes, "label"), "record_key", "left").select(
        "record_key", F.coalesce("label", "record_key").alias("cluster_id"), F.coalesce("size", F.lit(1)).alias("cluster_size"))
