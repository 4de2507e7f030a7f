"""Quality checks: failures counted per check, and failing rows set aside.

A check has a condition for the rows it looks at and one for those that fail. All
checks of a table are evaluated in the pass that writes the keys of its failing rows
to the quarantine table; the counts are observed on the way.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.observation import Observation

from jobsift.functions.text import collapse_ws

COUNTS = "table_name string, check_name string, n_checked bigint, n_failed bigint"
QUARANTINE = "table_name string, check_name string, row_key string"


class Check(NamedTuple):
    name: str
    fails: Column
    applies: Column | None = None  # None: all rows


def has_text(value: Column) -> Column:
    """Whether a label says something: not null, blank or a `non disponible` phrase."""
    return F.coalesce((collapse_ws(value) != "") & ~F.lower(value).contains("non disponible"), F.lit(False))


def run_checks(table: DataFrame, name: str, key: Column, checks: Sequence[Check], quarantine: str) -> list[tuple]:
    """(table, check, rows looked at, failed) of each check; keys of failing rows go to a new folder under ``quarantine``."""
    seen = Observation(f"quality of {name}")
    flags = [key.cast("string").alias("row_key")]
    for i, check in enumerate(checks):
        looked_at = F.lit(True) if check.applies is None else F.coalesce(check.applies, F.lit(False))
        flags += [looked_at.alias(f"on{i}"), (looked_at & F.coalesce(check.fails, F.lit(False))).alias(f"bad{i}")]
    flagged = table.select(*flags).observe(seen, *(F.count(F.when(F.col(f"{kind}{i}"), 1)).alias(f"{kind}{i}") for i in range(len(checks)) for kind in ("on", "bad")))
    failed = F.filter(F.array(*(F.when(F.col(f"bad{i}"), F.lit(c.name)) for i, c in enumerate(checks))), lambda x: x.isNotNull())
    flagged.select(F.lit(name).alias("table_name"), F.explode(failed).alias("check_name"), "row_key").write.parquet(f"{quarantine}/{name}")
    counts = seen.get
    return [(name, c.name, int(counts.get(f"on{i}", 0)), int(counts.get(f"bad{i}", 0))) for i, c in enumerate(checks)]


def api_file_checks() -> list[Check]:
    """A readable page is a JSON object, with as many offers as its range header says."""
    header = F.get_json_object("body", "$.Content-Range")
    low, high, total = (F.regexp_extract(header, r"^offres (\d+)-(\d+)/(\d+)$", i).try_cast("bigint") for i in (1, 2, 3))
    n = F.json_array_length(F.get_json_object("body", "$.resultats"))
    return [Check("unreadable", F.json_object_keys("body").isNull()),
            Check("wrong_count", n != F.when(total == 0, 0).otherwise(high - low + 1), n.isNotNull() & total.isNotNull() & F.json_object_keys("body").isNotNull())]


def scrape_file_checks() -> list[Check]:
    """A readable file is a JSON object or array; a batch has as many postings as its metadata says."""
    stated = F.regexp_extract(F.get_json_object("body", "$.metadata"), r'"total_jobs":(-?\d+)[,}]', 1).try_cast("bigint")
    n = F.json_array_length(F.get_json_object("body", "$.jobs"))
    is_object = F.json_object_keys("body").isNotNull()
    return [Check("unreadable", ~is_object & F.json_array_length("body").isNull()), Check("wrong_count", n != stated, n.isNotNull() & stated.isNotNull() & is_object)]


def quality_report(spark: SparkSession, quarantine: str, api_files: DataFrame, scrape_files: DataFrame, jobs: DataFrame, skills: DataFrame,
                   job_skills: DataFrame, offers: DataFrame) -> DataFrame:
    """One row for each check of files and warehouse tables, also where nothing fails."""
    job_ids, skill_ids = jobs.select(F.col("id").alias("job_id"), F.lit(True).alias("has_job")), skills.select(F.col("id").alias("skill_id"), F.lit(True).alias("has_skill"))
    skilled = job_skills.join(skill_ids, "skill_id").groupBy(F.col("job_id").alias("id")).agg(F.lit(True).alias("skilled"))
    links = job_skills.join(job_ids, "job_id", "left").join(skill_ids, "skill_id", "left")
    amounts = F.col("min_salary").isNotNull() & F.col("max_salary").isNotNull() & ~F.isnan("min_salary") & ~F.isnan("max_salary")
    rows = [
        *run_checks(api_files, "api_files", F.col("path"), api_file_checks(), quarantine),
        *run_checks(scrape_files, "scrape_files", F.col("path"), scrape_file_checks(), quarantine),
        *run_checks(jobs.join(skilled, "id", "left"), "wh_jobs", F.col("id"),
                    [*(Check(f"no_{c}", ~has_text(F.col(c))) for c in ("company", "location", "description")), Check("no_skills", F.col("skilled").isNull())], quarantine),
        *run_checks(links, "wh_job_skills", F.concat_ws(":", "job_id", "skill_id"), [Check("orphan", F.col("has_job").isNull() | F.col("has_skill").isNull())], quarantine),
        *run_checks(offers, "wh_offers", F.col("id"), [Check("salary_range", F.col("min_salary") > F.col("max_salary"), amounts)], quarantine),
    ]
    return spark.createDataFrame(rows, COUNTS)


def read_quarantine(spark: SparkSession, quarantine: str) -> DataFrame:
    """(table_name, check_name, row_key) of all failing rows."""
    return spark.read.schema(QUARANTINE).option("recursiveFileLookup", "true").parquet(quarantine)
