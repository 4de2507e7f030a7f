"""Streaming loads over a landing folder of stored-file tables.

Collectors append chunks of the file table (path, store, file name,
modified_at, body) as Parquet files to a landing folder. A file stream
source picks up each new chunk once (its offsets live in the checkpoint), in
modification-time order, and ``foreachBatch`` runs the same DataFrame logic
as the batch loads.

Every batch writes its output to a folder named after its batch id,
overwriting it on replay, and reads only the outputs of earlier batches. A
batch replayed after a failure therefore recomputes exactly the same rows,
and a restart resumes after the last committed batch.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from jobsift import schemas
from jobsift.operators import loads, offers, postings
from jobsift.sources import api, board

log = logging.getLogger(__name__)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def committed_batches(spark: SparkSession, root: str, before: int | None = None) -> list[str]:
    """Folders under ``root`` that hold all finished batches (those before ``before``), oldest first.

    They are ``batch=<n>``, or ``compact=<n>`` in place of batch n and all before it.
    """
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    found = {"batch": [], "compact": []}
    for st in fs.listStatus(p):
        kind, _, number = st.getPath().getName().partition("=")
        if st.isDirectory() and kind in found and fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            if before is None or int(number) < before:
                found[kind].append((int(number), st.getPath().toString()))
    compact = max(found["compact"], default=None)
    return [path for _, path in sorted([*([compact] if compact else []), *(b for b in found["batch"] if compact is None or b[0] > compact[0])])]


def read_batches(spark: SparkSession, root: str, schema, before: int | None = None) -> DataFrame | None:
    paths = committed_batches(spark, root, before)
    if not paths:
        return None
    return spark.read.schema(schema).parquet(*paths)


def file_stream(spark: SparkSession, landing_dir: str, schema, max_files: int = 1) -> DataFrame:
    """New chunks of a stored-file table, oldest first, ``max_files`` chunks per batch."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", str(max_files))
            .option("latestFirst", "false").parquet(landing_dir))


def _run(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint_dir: str,
         available_now: bool = True) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


# API offers -------------------------------------------------------------------------------------------------


def offer_ingest_handler(base: DataFrame, out_root: str, as_of=None) -> Callable[[DataFrame, int], None]:
    """foreachBatch body: offers of the batch's pages, appended when their id is new."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        shaped = offers.to_warehouse_shape(offers.enrich_offers(offers.dedupe_offers(api.offer_rows(batch)), as_of))
        earlier = read_batches(spark, out_root, schemas.OFFERS, before=batch_id)
        existing = base if earlier is None else base.unionByName(earlier)
        fresh = loads.anti_join_small(shaped.select(*base.columns), existing, ["id"])
        fresh.write.mode("overwrite").parquet(f"{out_root}/batch={batch_id}")
        log.info("offer batch %d written", batch_id)

    return handle


def ingest_offers(spark: SparkSession, landing_dir: str, checkpoint_dir: str, out_root: str, base: DataFrame,
                  as_of=None, max_files: int = 1, available_now: bool = True) -> StreamingQuery:
    """Start the incremental offer load; new ids of each batch go to ``out_root/batch=<id>``."""
    stream = file_stream(spark, landing_dir, schemas.API_FILES, max_files)
    return _run(stream, offer_ingest_handler(base, out_root, as_of), checkpoint_dir, available_now)


def ingested_offers(spark: SparkSession, base: DataFrame, out_root: str) -> DataFrame:
    """The offers table: the starting table plus every committed batch."""
    added = read_batches(spark, out_root, schemas.OFFERS)
    return base if added is None else base.unionByName(added)


# Board postings ---------------------------------------------------------------------------------------------

TABLE_SCHEMAS = {"jobs": schemas.JOBS, "skills": schemas.SKILLS, "job_skills": schemas.JOB_SKILLS}


def current_tables(spark: SparkSession, base: dict[str, DataFrame], out_root: str,
                   before: int | None = None, job_columns: Sequence[str] = schemas.JOBS.names) -> dict[str, DataFrame]:
    """The posting tables as of the committed batches before ``before``; postings with ``job_columns`` (id among them) alone.

    Batches store deltas only: the posting rows they changed or added, and
    the skills and links they added. Postings are the base rows whose id no
    delta touched plus the newest delta version of each touched id; skills
    and links are append-only unions.
    """
    paths = committed_batches(spark, out_root, before)
    cols = list(job_columns)
    if not paths:
        return base | {"jobs": base["jobs"].select(*cols)}
    versioned = T.StructType(schemas.JOBS.fields + [T.StructField("_batch", T.IntegerType())])
    deltas = spark.read.schema(versioned).parquet(*[f"{p}/jobs" for p in paths])
    # Only the deltas are aggregated (delta-sized); the base table is never
    # shuffled: it drops the ids the deltas replaced with an anti-join whose
    # small side Spark can broadcast.
    newest = deltas.groupBy("id").agg(F.max_by(F.struct(*cols), F.col("_batch")).alias("j")).select("j.*")
    jobs = base["jobs"].select(*cols).join(newest.select("id"), "id", "left_anti").unionByName(newest)

    def added(name):
        return spark.read.schema(TABLE_SCHEMAS[name]).parquet(*[f"{p}/{name}" for p in paths])

    return {"jobs": jobs, "skills": base["skills"].unionByName(added("skills")),
            "job_skills": base["job_skills"].unionByName(added("job_skills"))}


def compact_postings(spark: SparkSession, base: dict[str, DataFrame], out_root: str,
                     target_dir: str) -> dict[str, DataFrame]:
    """Fold the base and every committed delta into one new snapshot under ``target_dir``.

    The result is the base for a fresh stream (new checkpoint and output
    folder); the old folders are left untouched, so a failure midway loses
    nothing.
    """
    current = current_tables(spark, base, out_root)
    out = {}
    for name, df in current.items():
        df.write.mode("errorifexists").parquet(f"{target_dir}/{name}")
        out[name] = spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{target_dir}/{name}")
    return out


def posting_upsert_handler(base: dict[str, DataFrame], out_root: str, as_of=None):
    """foreachBatch body: standardise the batch's record files and upsert jobs, skills and links together.

    Only the batch's own changes are written: postings whose URL is in the
    batch (updated or new), new skill names and new links.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        records = board.posting_records(batch, carry=("modified_at",))
        std = postings.standardise_postings(records, as_of, carry=("modified_at",), numbered=False).persist()
        # A lookup by URL: without the texts, which would be shuffled again in every batch.
        cur = current_tables(spark, base, out_root, before=batch_id, job_columns=("id", "url", "created_at"))
        changed = loads.changed_postings(cur["jobs"], std, as_of, order=("modified_at", "path", "position")).persist()
        new_skills = loads.new_skill_rows(cur["skills"], std.select(F.explode("skills").alias("name")), as_of).persist()
        new_links = loads.new_job_skill_links(cur["job_skills"], loads.skill_pairs(std), changed, cur["skills"].unionByName(new_skills))
        target = f"{out_root}/batch={batch_id}"
        # The three deltas of one batch count as committed only once its
        # _SUCCESS marker exists; a replay overwrites them.
        changed.withColumn("_batch", F.lit(batch_id)).write.mode("overwrite").parquet(f"{target}/jobs")
        new_skills.write.mode("overwrite").parquet(f"{target}/skills")
        new_links.write.mode("overwrite").parquet(f"{target}/job_skills")
        _mark_done(spark, target)
        for df in (std, changed, new_skills):
            df.unpersist()

    return handle


def _mark_done(spark: SparkSession, folder: str) -> None:
    fs, p = _fs(spark, folder)
    fs.create(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS"), True).close()


def upsert_postings_stream(spark: SparkSession, landing_dir: str, checkpoint_dir: str, out_root: str,
                           base: dict[str, DataFrame], as_of=None, max_files: int = 1,
                           available_now: bool = True) -> StreamingQuery:
    """Start the streaming posting upsert over record files (paths containing ``/processed/``)."""
    stream = file_stream(spark, landing_dir, schemas.SCRAPE_FILES, max_files).where(
        F.col("path").contains("/processed/"))
    return _run(stream, posting_upsert_handler(base, out_root, as_of), checkpoint_dir, available_now)


# Daily offer counts -----------------------------------------------------------------------------------------

LATE_AFTER_DAYS = 3
PARTIAL = "day date, n_files bigint, n_offers bigint"
DAY_IDS = "day date, id string"
LATE = "path string, file_name string, day date, modified_at timestamp_ntz"


def dated_files(files: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Files with a collection day, whether they are late, and of each of their offers only the id."""
    pages = api.parse_pages(files.withColumn("day", api.collection_day(F.col("file_name")))).where(F.col("day").isNotNull())
    deadline = F.to_timestamp_ntz(F.date_add("day", 1 + late_after_days))
    offer = lambda o: F.struct(o.isNotNull().alias("held"), o["id"].alias("id"))
    return pages.select("path", "file_name", "day", "modified_at", (F.col("modified_at") > deadline).alias("late"),
                        F.when(F.col("parsed"), F.transform("page.resultats", offer)).alias("offers"))


def daily_counts_handler(out_root: str, late_after_days: int = LATE_AFTER_DAYS):
    """foreachBatch body: per-day partial counts and day-id pairs of on-time files; late files aside."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        files = dated_files(batch, late_after_days).persist()
        target = f"{out_root}/batch={batch_id}"
        files.where("late").select("path", "file_name", "day", "modified_at").write.mode("overwrite").parquet(
            f"{target}/late_files")
        on_time = files.where(~F.col("late"))
        exploded = on_time.select("day", F.posexplode_outer("offers").alias("pos", "o"))
        first = F.col("pos").isNull() | (F.col("pos") == 0)
        exploded.groupBy("day").agg(F.count(F.when(first, 1)).alias("n_files"),
                                    F.count(F.when(F.col("o.held"), 1)).alias("n_offers")) \
            .write.mode("overwrite").parquet(f"{target}/partials")
        exploded.where(F.col("o.id").isNotNull() & (F.col("o.id") != "")).select("day", F.col("o.id").alias("id")) \
            .distinct().write.mode("overwrite").parquet(f"{target}/day_ids")
        _mark_done(batch.sparkSession, target)
        files.unpersist()

    return handle


def count_offers_stream(spark: SparkSession, landing_dir: str, checkpoint_dir: str, out_root: str,
                        max_files: int = 1, available_now: bool = True) -> StreamingQuery:
    """Start the streaming per-day offer count over API page chunks."""
    stream = file_stream(spark, landing_dir, schemas.API_FILES, max_files)
    return _run(stream, daily_counts_handler(out_root), checkpoint_dir, available_now)


def daily_counts(spark: SparkSession, out_root: str) -> DataFrame:
    """Running totals per collection day over every committed batch."""
    paths = committed_batches(spark, out_root)
    if not paths:
        return spark.createDataFrame([], "day date, n_files bigint, n_offers bigint, n_ids bigint")
    partials = spark.read.schema(PARTIAL).parquet(*[f"{p}/partials" for p in paths])
    ids = spark.read.schema(DAY_IDS).parquet(*[f"{p}/day_ids" for p in paths])
    totals = partials.groupBy("day").agg(F.sum("n_files").alias("n_files"), F.sum("n_offers").alias("n_offers"))
    distinct_ids = ids.groupBy("day").agg(F.count_distinct("id").alias("n_ids"))
    return totals.join(distinct_ids, "day", "left").select(
        "day", "n_files", "n_offers", F.coalesce("n_ids", F.lit(0)).alias("n_ids"))


def late_files(spark: SparkSession, out_root: str) -> DataFrame:
    """The side output: every file that arrived too late to count."""
    paths = committed_batches(spark, out_root)
    if not paths:
        return spark.createDataFrame([], LATE)
    return spark.read.schema(LATE).parquet(*[f"{p}/late_files" for p in paths])


# Compaction -------------------------------------------------------------------------------------------------

FILE_BYTES = 64 << 20  # stored bytes that one file takes over; a task reads and writes no more than that


def _compact(spark: SparkSession, root: str, tables: dict[str, DataFrame]) -> None:
    """Writes ``tables``, which hold all finished batches, to a ``compact`` folder that takes their place.

    Readers switch to it once it is marked as done. The batches stay where they
    are, for readers that have begun and for a stream that repeats its last batch.
    """
    paths = committed_batches(spark, root)
    last = paths[-1].rsplit("/", 1)[-1]
    if last.startswith("compact="):
        return
    target = f"{root}/compact={last.removeprefix('batch=')}"
    for name, table in tables.items():
        folders = [_fs(spark, f"{path}/{name}".rstrip("/")) for path in paths]
        size = sum(fs.getContentSummary(folder).getLength() for fs, folder in folders)
        table.repartition(max(1, min(len(table.inputFiles()), -(-size // FILE_BYTES)))).write.mode("overwrite").parquet(f"{target}/{name}".rstrip("/"))
    _mark_done(spark, target)


def compact_offers(spark: SparkSession, out_root: str) -> None:
    """Merges the files of all offer batches so far; the stream goes on from them."""
    added = read_batches(spark, out_root, schemas.OFFERS)
    if added is not None:
        _compact(spark, out_root, {"": added})


def compact_daily_counts(spark: SparkSession, out_root: str) -> None:
    """Merges the partial counts, offer ids and late files of all batches so far, with one row for each day or id."""
    paths = committed_batches(spark, out_root)
    if paths:
        partials, ids, late = (spark.read.schema(schema).parquet(*[f"{p}/{name}" for p in paths])
                               for name, schema in (("partials", PARTIAL), ("day_ids", DAY_IDS), ("late_files", LATE)))
        partials = partials.groupBy("day").agg(F.sum("n_files").alias("n_files"), F.sum("n_offers").alias("n_offers"))
        _compact(spark, out_root, {"partials": partials, "day_ids": ids.distinct(), "late_files": late})


def compact_stream_tables(spark: SparkSession, base: DataFrame, offers_root: str, counts_root: str) -> DataFrame:
    """Compacts the offers and the daily counts; returns their rows and the files that a reader opens before and after."""
    tables = {"offers": (lambda: ingested_offers(spark, base, offers_root), lambda: compact_offers(spark, offers_root)),
              "daily_counts": (lambda: daily_counts(spark, counts_root), lambda: compact_daily_counts(spark, counts_root))}
    rows = []
    for name, (read, compact) in tables.items():
        before = len(read().inputFiles())
        compact()
        after = read()
        rows.append((name, after.count(), before, len(after.inputFiles())))
    return spark.createDataFrame(rows, "table_name string, n_rows bigint, n_files_before bigint, n_files_after bigint")
