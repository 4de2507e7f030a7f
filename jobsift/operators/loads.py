"""Warehouse loads: append, upsert and dimension/bridge merges.

Tables are Parquet folders treated as immutable snapshots: a load never
writes over a path it reads. An append writes only the new rows to a fresh
folder and returns the old snapshot plus that folder; an upsert writes the
whole new table to a fresh folder.

The batch side of every load (one run's offers or postings) is small next to
the warehouse tables, so lookups are written as semi-joins of the big table
against the batch keys: Spark can then broadcast the batch (AQE does it when
the measured batch size is under ``spark.sql.autoBroadcastJoinThreshold``)
and the warehouse table is scanned, never shuffled.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.observation import Observation

from jobsift import schemas
from jobsift.config import as_of_value, time_literal
from jobsift.operators.sequence import number_rows

log = logging.getLogger(__name__)


def anti_join_small(batch: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``batch`` whose key is absent from ``table``.

    Found as two joins against the batch keys (present = table semi batch,
    then batch anti present), so only batch-sized data is ever shuffled or
    broadcast, whatever the size of ``table``.
    """
    keys = list(keys)
    batch_keys = batch.select(*keys).distinct()
    present = table.select(*keys).join(batch_keys, keys, "left_semi")
    return batch.join(present, keys, "left_anti")


def append_new(target: DataFrame, batch: DataFrame, out_dir: str, key: str = "id") -> tuple[DataFrame, dict]:
    """Append the batch rows whose key is not in the target; existing keys are skipped.

    Writes only the new rows to ``out_dir`` and returns (target ∪ new rows,
    counts of appended and skipped rows). Appending the same batch again adds
    nothing, and the result does not depend on how the batch is chunked.
    The batch is computed once (persisted); both counts are metrics observed
    during the write, not extra passes.
    """
    batch = batch.select(*target.columns).persist(StorageLevel.MEMORY_AND_DISK)
    seen, kept = Observation("batch"), Observation("appended")
    present = target.select(key).join(batch.select(key).distinct(), key, "left_semi")
    fresh = (batch.observe(seen, F.count(F.lit(1)).alias("n"))
             .join(present, key, "left_anti").observe(kept, F.count(F.lit(1)).alias("n")))
    fresh.write.mode("errorifexists").parquet(out_dir)
    total, appended = int(seen.get.get("n", 0)), int(kept.get.get("n", 0))
    batch.unpersist()
    counts = {"appended": appended, "skipped": total - appended}
    log.info("appended %d row(s), skipped %d existing key(s)", counts["appended"], counts["skipped"])
    written = target.sparkSession.read.schema(target.schema).parquet(out_dir)
    return target.unionByName(written), counts


def last_per_url(batch: DataFrame, order: Sequence[str] = ("path", "position")) -> DataFrame:
    """The last row of each non-empty URL in ``order`` (null and empty URLs dropped)."""
    w = Window.partitionBy("url").orderBy(*[F.col(c).desc() for c in order])
    valid = batch.where(F.col("url").isNotNull() & (F.col("url") != ""))
    return valid.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


UPSERT_COLUMNS = ["title", "company", "location", "contract_type", "description", "source", "scraped_at"]


def changed_postings(jobs: DataFrame, batch: DataFrame, as_of=None, order: Sequence[str] = ("path", "position")) -> DataFrame:
    """The rows that an upsert of ``batch`` on ``url`` changes or adds, as they are after it.

    A batch URL already present takes the batch values on the seven loaded
    columns, nulls included. A new URL gets ``max(id)`` + its rank among new
    URLs in ascending URL order and ``created_at = as_of``. ``jobs`` is only
    looked up, never stored or shuffled whole.
    """
    latest = last_per_url(batch, order).select("url", *UPSERT_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
    known = jobs.select("id", "url", "created_at").join(latest.select("url"), "url", "left_semi")
    base = jobs.agg(F.coalesce(F.max("id"), F.lit(0)).alias("m")).first()["m"]
    numbered = number_rows(latest.join(known.select("url"), "url", "left_anti"), ["url"], name="id", start=int(base) + 1)
    created = numbered.withColumn("created_at", time_literal(as_of_value(as_of)))
    cols = schemas.JOBS.names
    return known.join(latest, "url").select(*cols).unionByName(created.select(*cols))


def upsert_postings(jobs: DataFrame, batch: DataFrame, as_of=None,
                    order: Sequence[str] = ("path", "position")) -> DataFrame:
    """Upsert postings on ``url``: the batch's last row per URL wins, ids and creation times stay.

    Rows whose URL is absent from the batch, or null, are unchanged; see
    :func:`changed_postings` for the others.
    """
    return replace_rows(jobs, changed_postings(jobs, batch, as_of, order))


def replace_rows(table: DataFrame, changed: DataFrame, key: str = "id") -> DataFrame:
    """``table`` with the rows of ``changed`` in place of those with the same key."""
    return table.join(changed.select(key), key, "left_anti").select(*changed.columns).unionByName(changed)


def merge_skills(skills: DataFrame, names: DataFrame, as_of=None) -> DataFrame:
    """Add unseen skill names (exact comparison) with ids after the current maximum.

    New names are numbered in ascending name order; category is null and
    ``created_at = as_of``. Existing rows are unchanged.
    """
    return skills.select("id", "name", "category", "created_at").unionByName(new_skill_rows(skills, names, as_of))


def new_job_skill_links(bridge: DataFrame, pairs: DataFrame, jobs: DataFrame, skills: DataFrame) -> DataFrame:
    """(job_id, skill_id) links of (url, skill) pairs that the bridge does not hold yet.

    URLs resolve through ``jobs`` and names through ``skills``, exactly; pairs
    that do not resolve are left out, and repeated pairs appear once.
    """
    wanted = pairs.where(F.col("url").isNotNull() & (F.col("url") != "")).select("url", "skill").distinct()
    job_ids = jobs.select(F.col("url"), F.col("id").alias("job_id")).join(
        wanted.select("url").distinct(), "url", "left_semi")
    resolved = (wanted.join(job_ids, "url")
                .join(skills.select(F.col("name").alias("skill"), F.col("id").alias("skill_id")),
                      "skill")
                .select("job_id", "skill_id").distinct())
    return anti_join_small(resolved, bridge, ["job_id", "skill_id"])


def merge_job_skills(bridge: DataFrame, pairs: DataFrame, jobs: DataFrame, skills: DataFrame) -> DataFrame:
    """Add (job_id, skill_id) links for (url, skill) pairs; links are never deleted."""
    return bridge.select("job_id", "skill_id").unionByName(new_job_skill_links(bridge, pairs, jobs, skills))


def new_skill_rows(skills: DataFrame, names: DataFrame, as_of=None) -> DataFrame:
    """Skill rows for unseen names, numbered after the current maximum id in name order."""
    run_time = as_of_value(as_of)
    batch = names.select("name").where(F.col("name").isNotNull()).distinct()
    fresh = batch.join(skills.select("name"), "name", "left_anti")
    base = skills.agg(F.coalesce(F.max("id"), F.lit(0)).alias("m")).first()["m"]
    numbered = number_rows(fresh, ["name"], name="id", start=int(base) + 1)
    return numbered.select("id", "name", F.lit(None).cast("string").alias("category"),
                           time_literal(run_time).alias("created_at"))


def skill_pairs(postings: DataFrame) -> DataFrame:
    """(url, skill) for each skill of each standardised posting."""
    return postings.select("url", F.explode("skills").alias("skill"))


def offer_skills_long(enriched_offers: DataFrame, postings: DataFrame, as_of=None) -> DataFrame:
    """One row per (posting, source, skill) across the API offers and the board postings."""
    run_time = time_literal(as_of_value(as_of))
    api = enriched_offers.select(F.col("id").alias("job_id"), F.lit("FRANCE_TRAVAIL").alias("source"),
                                 F.explode("extracted_keywords").alias("skill"))
    board = postings.where(F.col("url").isNotNull() & (F.col("url") != "")).select(
        F.col("url").alias("job_id"), F.lit("WELCOME_JUNGLE").alias("source"), F.explode("skills").alias("skill"))
    rows = api.unionByName(board).where(F.col("job_id").isNotNull() & F.col("skill").isNotNull()).distinct()
    return rows.withColumn("etl_timestamp", run_time)


def write_json_snapshot(df: DataFrame, out_dir: str) -> DataFrame:
    """Write UTF-8 JSON Lines with ISO times to a fresh folder and read it back with the same schema."""
    (df.write.mode("errorifexists")
     .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]")
     .option("ignoreNullFields", "false")
     .json(out_dir))
    return (df.sparkSession.read.schema(df.schema)
            .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]")
            .json(out_dir))


def write_csv_export(df: DataFrame, out_dir: str) -> DataFrame:
    """Write CSV with a header and no index; nested columns as JSON text; read it back as text.

    Fields holding the separator, quotes or line breaks are quoted, quotes
    doubled; null is an empty field, and empty fields read back as null.
    """
    flat = df.select(*[F.to_json(F.col(f.name)).alias(f.name)
                       if f.dataType.typeName() in ("array", "struct", "map") else F.col(f.name)
                       for f in df.schema.fields])
    (flat.write.mode("errorifexists").option("header", "true")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").option("escape", '"')
     .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss").option("encoding", "UTF-8").csv(out_dir))
    back = (df.sparkSession.read.option("header", "true").option("escape", '"').option("multiLine", "true")
            .schema(", ".join(f"`{c}` string" for c in flat.columns)).csv(out_dir))
    return back.select(*[F.nullif(F.col(c), F.lit("")).alias(c) for c in back.columns])
