"""Multi-step pipelines: API load, posting load, combined runs and the market report."""

from __future__ import annotations

import datetime as _dt
import json
import logging
from collections.abc import Callable, Iterable, Iterator

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.observation import Observation

from jobsift import schemas
from jobsift.config import as_of_value, new_run_dir
from jobsift.operators import loads, offers, postings, reports
from jobsift.plans import inputs
from jobsift.sources import api, board
from jobsift.sources.fallback import first_non_empty

log = logging.getLogger(__name__)
REPORT_ROW = "section string, label string, n bigint, pct double"


def load_api_offers(files: DataFrame, target: DataFrame, out_dir: str, start, end, as_of=None,
                    csv_dir: str | None = None) -> tuple[DataFrame, dict]:
    """Pages of a collection-day range → overlay → dedupe → enrich → shape → append new ids.

    Returns the resulting table and the run counts. A range matching no page
    adds nothing.
    """
    selected = api.overlay_stores(api.files_in_range(files, start, end))
    pages = Observation("api_pages")
    rows = api.offer_rows(selected, observation=pages)
    enriched = offers.enrich_offers(offers.dedupe_offers(rows), as_of)
    if csv_dir:
        enriched = enriched.persist(StorageLevel.MEMORY_AND_DISK)
        loads.write_csv_export(enriched.select(*offers.ENRICHED_COLUMNS), csv_dir)
    result, counts = loads.append_new(target, offers.to_warehouse_shape(enriched), out_dir)
    counts["unreadable_pages"] = api.log_unreadable(pages)
    log.info("API load %s..%s: %s", start, end, counts)
    return result, counts


def api_offer_load(spark: SparkSession, tables_dir: str, start="2025-01-01", end="2025-06-30",
                   as_of=None) -> DataFrame:
    """The offers table after loading the API pages collected between ``start`` and ``end``."""
    run = new_run_dir(spark, "api-load")
    target = ensure_table(spark, inputs.wh_offers(spark, tables_dir), schemas.OFFERS)
    result, _ = load_api_offers(inputs.api_files(spark, tables_dir), target, f"{run}/offers", start, end, as_of)
    return result


def ensure_table(spark: SparkSession, df: DataFrame | None, schema) -> DataFrame:
    """The given table, or an empty one with ``schema`` when there is none."""
    return df if df is not None else spark.createDataFrame([], schema)


def load_postings(records: DataFrame, jobs: DataFrame, skills: DataFrame, bridge: DataFrame, run_dir: str,
                  as_of=None, write_snapshot: bool = True, write_jobs: bool = True, write_skills: bool = True,
                  write_links: bool = True) -> dict[str, DataFrame]:
    """Standardise records once, then feed every enabled sink from that one input.

    The standardised batch is persisted so the snapshot, the upsert and the
    two skill merges share one read and one parse of the record files.
    """
    std = postings.standardise_postings(records, as_of, numbered=write_snapshot).persist(StorageLevel.MEMORY_AND_DISK)
    out: dict[str, DataFrame] = {}
    if write_snapshot:
        out["snapshot"] = loads.write_json_snapshot(std.select(*postings.STANDARD_COLUMNS), f"{run_dir}/snapshot")

    def settle(name: str, df: DataFrame, enabled: bool) -> DataFrame:
        # The written table (or, with the sink off, a persisted copy) feeds the
        # next step, so no upstream step is computed twice.
        if not enabled:
            out[name] = df.persist(StorageLevel.MEMORY_AND_DISK)
            return out[name]
        path = f"{run_dir}/{name}"
        df.write.mode("errorifexists").parquet(path)
        out[name] = df.sparkSession.read.schema(df.schema).parquet(path)
        return out[name]

    # Only the postings of this batch (updated or new) are written, so a load
    # writes batch-sized data whatever the table size.
    changed = settle("jobs_delta", loads.changed_postings(jobs, std, as_of), write_jobs)
    out["jobs"] = loads.replace_rows(jobs, changed)
    # Skills and links are append-only: only the new rows are written, and
    # each table is the previous rows plus the written additions.
    names = std.select(F.explode("skills").alias("name"))
    if write_skills:
        added = settle("skills_added", loads.new_skill_rows(skills, names, as_of), True)
        new_skills = skills.select(*added.columns).unionByName(added)
        out["skills"] = new_skills
    else:
        new_skills = settle("skills", loads.merge_skills(skills, names, as_of), False)
    if write_links:
        links_added = settle("job_skills_added",
                             loads.new_job_skill_links(bridge, loads.skill_pairs(std), changed, new_skills), True)
        out["job_skills"] = bridge.select("job_id", "skill_id").unionByName(links_added)
    else:
        settle("job_skills", loads.merge_job_skills(bridge, loads.skill_pairs(std), changed, new_skills), False)
    return out


def posting_load(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """The postings table after loading the records of every file in both stores."""
    records = board.posting_records(inputs.scrape_files(spark, tables_dir))
    out = load_postings(records, inputs.wh_jobs(spark, tables_dir), inputs.wh_skills(spark, tables_dir),
                        inputs.wh_job_skills(spark, tables_dir), new_run_dir(spark, "posting-load"), as_of)
    return out["jobs"]


def load_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and readable files per source, for the run log."""
    return _load_counts(inputs.api_files(spark, tables_dir), inputs.scrape_files(spark, tables_dir))


def _api_counts(files: DataFrame, need_offers_array: bool = True) -> DataFrame:
    pages = api.parse_pages(files).where(F.col("parsed"))
    if need_offers_array:
        pages = pages.where(F.col("page.resultats").isNotNull())
    return pages.agg(F.coalesce(F.sum(F.size(F.array_compact("page.resultats"))), F.lit(0)).cast("bigint").alias("n_records"),
                     F.count(F.lit(1)).alias("n_files")).select(F.lit("france_travail").alias("source"), "*")


def _board_counts(files: DataFrame) -> DataFrame:
    recs = board.record_files(files).where(F.col("records").isNotNull())
    n_rec = F.size(F.filter("records", lambda r: r.isNotNull()))
    return recs.agg(F.coalesce(F.sum(n_rec), F.lit(0)).cast("bigint").alias("n_records"),
                    F.count(F.lit(1)).alias("n_files")).select(F.lit("welcome_jungle").alias("source"), "*")


def _load_counts(api_files: DataFrame, scrape_files: DataFrame) -> DataFrame:
    return _api_counts(api_files).unionByName(_board_counts(scrape_files))


SOURCES = ("france_travail", "welcome_jungle")


def run_all_sources(spark: SparkSession, tables_dir: str, sources: str = "all", start=None, end=None,
                    as_of=None) -> DataFrame:
    """Run the API and posting loads for one day range; report volume per source.

    The default range is the seven days ending on the run day. Each load runs
    on its own; a failing one gets a row with null counts and does not stop
    the other.
    """
    run_time = as_of_value(as_of)
    end_d = _day(end) if end else run_time.date()
    start_d = _day(start) if start else end_d - _dt.timedelta(days=6)
    wanted = SOURCES if sources == "all" else (sources,)
    run = new_run_dir(spark, "all-sources")
    rows = []
    for source in wanted:
        try:
            if source == "france_travail":
                files = api.overlay_stores(api.files_in_range(inputs.api_files(spark, tables_dir), start_d, end_d))
                target = inputs.wh_offers(spark, tables_dir)
                load_api_offers(inputs.api_files(spark, tables_dir), target, f"{run}/offers", start_d, end_d,
                                run_time)
                counted = _api_counts(files, need_offers_array=False)
            elif source == "welcome_jungle":
                scrape = inputs.scrape_files(spark, tables_dir)
                day = F.to_date("modified_at")
                in_range = scrape.where(day.between(F.lit(start_d), F.lit(end_d)))
                load_postings(board.posting_records(in_range), inputs.wh_jobs(spark, tables_dir),
                              inputs.wh_skills(spark, tables_dir), inputs.wh_job_skills(spark, tables_dir),
                              f"{run}/postings", run_time)
                counted = _board_counts(in_range)
            else:
                raise ValueError(f"unknown source {source}")
            r = counted.first()
            rows.append((source, int(r["n_records"]), int(r["n_files"])))
        except Exception:
            log.exception("load of %s failed; continuing with the other sources", source)
            rows.append((source, None, None))
    return spark.createDataFrame(rows, "source string, n_records bigint, n_files bigint")


def all_sources_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both loads over the default seven-day range, with volume per source."""
    return run_all_sources(spark, tables_dir)


def offer_skills_long(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Skills per posting across API offers and board postings, one row per (posting, source, skill)."""
    enriched = offers.enrich_offers(offers.dedupe_offers(api.offer_rows(inputs.api_files(spark, tables_dir))), as_of)
    std = postings.standardise_postings(board.posting_records(inputs.scrape_files(spark, tables_dir)), as_of, numbered=False)
    return loads.offer_skills_long(enriched, std, as_of)


def market_report(spark: SparkSession, tables_dir: str, k_skills: int = 20, k_locations: int = 15,
                  report_dir: str | None = None, as_of=None) -> DataFrame:
    """Summary, contract, skill, location and source tables as one long result.

    The joined postings are computed once and cached; every section is a small
    aggregate of them. The whole report (with the scrape time range and the run
    time) is also written as one JSON document.
    """
    pws = reports.postings_with_skills(inputs.wh_jobs(spark, tables_dir), inputs.wh_job_skills(spark, tables_dir),
                                       inputs.wh_skills(spark, tables_dir))
    return report_rows(pws, k_skills, k_locations, report_dir, as_of)


def report_rows(postings_with_skills: DataFrame, k_skills: int = 20, k_locations: int = 15, report_dir: str | None = None, as_of=None,
                origin: str = "warehouse") -> DataFrame:
    """The sections of the market report for any postings with their skills; also written as one JSON document."""
    spark = postings_with_skills.sparkSession
    pws = postings_with_skills.select("id", "source", "contract_type", "location", "scraped_at", "skills").persist(StorageLevel.MEMORY_AND_DISK)
    totals = reports.skill_totals(pws)
    summary_counts = pws.agg(F.count(F.lit(1)).alias("total_jobs"),
                             F.count_distinct("source").alias("unique_sources"))
    s = summary_counts.first()
    t = totals.first()
    summary_rows = [("summary", "total_jobs", int(s["total_jobs"]), None),
                    ("summary", "unique_sources", int(s["unique_sources"]), None),
                    ("summary", "unique_skills", int(t["unique_skills"]), None),
                    ("summary", "total_mentions", int(t["total_mentions"]), None)]
    parts = [spark.createDataFrame(summary_rows, REPORT_ROW)]
    parts.append(reports.distribution(pws, "contract_type").select(
        F.lit("contract").alias("section"), F.col("contract_type").alias("label"), "n", "pct"))
    parts.append(reports.top_skills(pws, k_skills).select(
        F.lit("skill").alias("section"), F.col("skill").alias("label"), "n", F.lit(None).cast("double").alias("pct")))
    parts.append(reports.top_locations(pws, k_locations).select(
        F.lit("location").alias("section"), F.col("city").alias("label"), "n", "pct"))
    parts.append(reports.distribution(pws, "source").select(
        F.lit("source").alias("section"), F.col("source").alias("label"), "n", "pct"))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    result = result.persist()
    span = reports.dataset_summary(pws).first()
    document = {
        "generated_at": as_of_value(as_of).isoformat(), "origin": origin,
        "total_jobs": int(span["total_jobs"]), "sources": list(span["sources"]),
        "scraped_at": {"min": _iso(span["min_scraped_at"]), "max": _iso(span["max_scraped_at"])},
    }
    sections = ((name, result.where(F.col("section") == name).select("label", "n", "pct").toLocalIterator())
                for name in ("summary", "contract", "skill", "location", "source"))
    out_dir = report_dir or new_run_dir(spark, "market-report")
    _write_text(spark, f"{out_dir}/market_report.json", _report_text(document, sections))
    pws.unpersist()
    return result


def report_from_first_source(warehouse: Callable[[], DataFrame] | None, scrape_files: DataFrame, report_dir: str | None = None, as_of=None) -> DataFrame:
    """The market report with its ``origin``: the warehouse, else the newest record file in S3, else the newest local one.

    ``warehouse`` gives the warehouse postings with their skills; None, or a
    failure to read them, means that the warehouse is down. Of a store only its
    newest file counts: if it can't be read or holds no record, the store is
    passed over. Without any postings there are no rows.
    """
    def newest(store: str) -> Callable[[], DataFrame]:
        return lambda: postings.standardise_postings(board.latest_record_file(scrape_files.where(F.col("store") == store)), as_of)

    sources = [("warehouse", warehouse)] if warehouse else []
    origin, found = first_non_empty([*sources, ("s3", newest("s3")), ("local", newest("local"))])
    if found is None:
        return scrape_files.sparkSession.createDataFrame([], f"origin string, {REPORT_ROW}")
    return report_rows(found, report_dir=report_dir, as_of=as_of, origin=origin).select(F.lit(origin).alias("origin"), "*")


def fallback_market_report(spark: SparkSession, tables_dir: str, warehouse_available: bool = False, as_of=None) -> DataFrame:
    """The market report for when the warehouse can't be read."""
    def warehouse() -> DataFrame:
        return reports.postings_with_skills(inputs.wh_jobs(spark, tables_dir), inputs.wh_job_skills(spark, tables_dir), inputs.wh_skills(spark, tables_dir))

    return report_from_first_source(warehouse if warehouse_available else None, inputs.scrape_files(spark, tables_dir), as_of=as_of)


def _iso(v) -> str | None:
    return v.isoformat() if v is not None else None


def _report_text(document: dict, sections: Iterable[tuple[str, Iterable[Row]]]) -> Iterator[str]:
    """The JSON text of ``document`` and its sections, row by row, as contract and source labels can be many."""
    yield json.dumps(document, ensure_ascii=False, indent=2)[:-2] + ',\n  "sections": {'
    started = False
    for name, rows in sections:
        before = (",\n" if started else "\n") + f"    {json.dumps(name)}: [\n"
        for row in rows:
            yield before + "      " + json.dumps(row.asDict(), ensure_ascii=False)
            before, started = ",\n", True
        if before == ",\n":
            yield "\n    ]"
    yield "\n  }\n}"


def _write_text(spark: SparkSession, path: str, parts: Iterable[str]) -> None:
    """Write one text file through the Hadoop file system of ``path``."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    stream = fs.create(hpath, False)
    try:
        for part in parts:
            stream.write(bytearray(part.encode("utf-8")))
    finally:
        stream.close()


def _day(v) -> _dt.date:
    if isinstance(v, _dt.datetime):
        return v.date()
    if isinstance(v, _dt.date):
        return v
    return _dt.date.fromisoformat(str(v))



# Reference SQL (DuckDB dialect) over the input tables registered as views under their names.

LOAD_COUNTS_SQL = """
WITH pages AS (SELECT body -> '$.resultats' AS r FROM api_files
               WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body -> '$.resultats') = 'ARRAY'),
     recs AS (SELECT CASE json_type(body)
                       WHEN 'ARRAY' THEN len(list_filter(CAST(body AS JSON[]), lambda e: json_type(e) = 'OBJECT'))
                       WHEN 'OBJECT' THEN 1 ELSE 0 END AS n
              FROM scrape_files WHERE path LIKE '%/processed/%' AND json_valid(body))
SELECT 'france_travail' AS source,
       CAST((SELECT COALESCE(sum(len(list_filter(CAST(r AS JSON[]), lambda e: json_type(e) = 'OBJECT'))), 0)
             FROM pages) AS BIGINT) AS n_records,
       (SELECT count(*) FROM pages) AS n_files
UNION ALL
SELECT 'welcome_jungle', CAST((SELECT COALESCE(sum(n), 0) FROM recs) AS BIGINT), (SELECT count(*) FROM recs)
"""
