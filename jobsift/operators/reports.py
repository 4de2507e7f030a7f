"""Labour-market report tables.

Counts are aggregated with partial (map-side) aggregation, so a label that
holds a large share of the rows never gathers its rows in one task. Windows
run only over the aggregated rows, one per label. Shares divide by all input
rows, null labels included, although null labels get no row of their own;
two-decimal shares round half to even.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobsift.functions.text import derive_city
from jobsift.operators.sequence import number_rows


def postings_with_skills(jobs: DataFrame, bridge: DataFrame, skills: DataFrame) -> DataFrame:
    """Each posting with the sorted names of its linked skills ([] when none).

    Links whose skill id has no skill row contribute nothing. The skill
    dimension is broadcast if its measured size is small; links are aggregated per job before the
    join back to the postings.
    """
    named = bridge.join(skills.select(F.col("id").alias("skill_id"), "name"), "skill_id")
    per_job = named.groupBy("job_id").agg(F.array_sort(F.collect_list("name")).alias("skills"))
    joined = jobs.join(per_job, jobs["id"] == per_job["job_id"], "left").drop("job_id")
    return joined.withColumn("skills", F.coalesce(F.col("skills"), F.array().cast("array<string>")))


def share(n: Column, total: Column, digits: int) -> Column:
    """100 * n / total rounded half to even; null when total is 0."""
    return F.when(total > 0, F.bround(F.lit(100.0) * n / total, digits))


def label_totals(counts: DataFrame, label: str) -> tuple[int, int]:
    """(all rows, distinct non-null labels) of a per-label count table, as one small aggregate.

    Scalars rather than a window over every label, so a label set as large
    as the company or city list never lands in one partition.
    """
    row = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("t"), F.count(label).alias("u")).first()
    return int(row["t"]), int(row["u"])


def distribution(df: DataFrame, label: str, digits: int = 2) -> DataFrame:
    """Count and share per non-null label, largest first (ties by label)."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).persist()
    total, _ = label_totals(counts, label)
    t = F.lit(total).cast("bigint")
    return (counts.where(F.col(label).isNotNull())
            .select(label, "n", share(F.col("n"), t, digits).alias("pct"), t.alias("total"))
            .orderBy(F.col("n").desc(), F.col(label)))


def top_k(counts: DataFrame, label: str, k: int | None, rank: bool = True) -> DataFrame:
    """The ``k`` rows with largest ``n``, ties cut by label ascending, with rank 1..k; ``k=None`` ranks all rows, in many tasks."""
    if k is None and rank:
        numbered = number_rows(counts.withColumn("_fewest", -F.col("n")), ["_fewest", label], name="rank").drop("_fewest")
        return numbered.withColumn("rank", F.col("rank").cast("int")).orderBy("rank")
    ordered = counts.orderBy(F.col("n").desc(), F.col(label))
    if k is not None:
        ordered = ordered.limit(k)
    if not rank:
        return ordered
    w = Window.orderBy(F.col("n").desc(), F.col(label))
    return ordered.withColumn("rank", F.row_number().over(w).cast("int"))


def skill_counts(postings: DataFrame) -> DataFrame:
    """(skill, n): number of postings whose skills contain each name."""
    exploded = postings.select("id", F.explode(F.array_distinct("skills")).alias("skill"))
    return exploded.groupBy("skill").agg(F.count(F.lit(1)).alias("n"))


def top_skills(postings: DataFrame, k: int | None = 20) -> DataFrame:
    """Most demanded skills; ``k=None`` gives the whole table behind the word cloud."""
    return top_k(skill_counts(postings), "skill", k).select("rank", "skill", "n")


def skill_totals(postings: DataFrame) -> DataFrame:
    """Distinct skill names in use and total number of posting-skill mentions."""
    exploded = postings.select(F.explode("skills").alias("skill"))
    return exploded.agg(F.count_distinct("skill").alias("unique_skills"),
                        F.count(F.lit(1)).alias("total_mentions"))


def with_city(postings: DataFrame) -> DataFrame:
    return postings.withColumn("city", derive_city(F.col("location")))


def top_locations(postings: DataFrame, k: int = 15) -> DataFrame:
    """Cities with most postings, their shares, and the number of distinct cities."""
    counts = with_city(postings).groupBy("city").agg(F.count(F.lit(1)).alias("n")).persist()
    total, unique = label_totals(counts, "city")
    top = top_k(counts.where(F.col("city").isNotNull()), "city", k, rank=False)
    t = F.lit(total).cast("bigint")
    return top.select("city", "n", share(F.col("n"), t, 2).alias("pct"),
                      F.lit(unique).cast("bigint").alias("unique_locations"), t.alias("total"))


def dataset_summary(postings: DataFrame) -> DataFrame:
    """Posting count, sorted distinct sources and the scrape time range."""
    return postings.agg(
        F.count(F.lit(1)).alias("total_jobs"),
        F.array_sort(F.collect_set("source")).alias("sources"),
        F.min("scraped_at").alias("min_scraped_at"), F.max("scraped_at").alias("max_scraped_at"))


def top_companies(jobs: DataFrame, k: int = 10) -> DataFrame:
    """Top recruiting companies (exact values) and the number of distinct companies."""
    counts = jobs.where(F.col("company").isNotNull()).groupBy("company").agg(F.count(F.lit(1)).alias("n")).persist()
    _, n_companies = label_totals(counts, "company")
    return top_k(counts, "company", k).select("rank", "company", "n",
                                              F.lit(n_companies).cast("bigint").alias("n_companies"))


def top_api_labels(offers: DataFrame, k: int = 10) -> DataFrame:
    """Most frequent contract labels and work-place labels among offers."""
    contract = offers.where(F.col("typeContratLibelle").isNotNull()).groupBy(
        F.col("typeContratLibelle").alias("label")).agg(F.count(F.lit(1)).alias("n"))
    place = offers.groupBy(F.coalesce(F.col("lieu_travail_libelle"), F.lit("Non spécifié")).alias("label")).agg(
        F.count(F.lit(1)).alias("n"))
    parts = []
    for field, counts in (("contract", contract), ("place", place)):
        parts.append(top_k(counts, "label", k).select(F.lit(field).alias("field"), "rank", "label", "n"))
    return parts[0].unionByName(parts[1])


def top_competences(offers: DataFrame, k: int = 10) -> DataFrame:
    """Most frequent required competences; an offer repeating a label counts each time."""
    labels = offers.select(F.explode("competences").alias("label")).where(F.col("label").isNotNull())
    counts = labels.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    return top_k(counts, "label", k).select("rank", "label", "n")


def category_shares(enriched: DataFrame, dimensions: Sequence[str] = ("contract_type_std", "experience_level"),
                    digits: int = 1) -> DataFrame:
    """Count and share of each value of each classification column, in one pass."""
    long = enriched.select(F.explode(F.array(*[
        F.struct(F.lit(d).alias("dimension"), F.col(d).alias("label")) for d in dimensions])).alias("x"))
    counts = long.groupBy("x.dimension", "x.label").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("dimension"))
    return counts.select("dimension", "label", "n", share(F.col("n"), total, digits).alias("pct"))


def salary_stats(enriched: DataFrame) -> DataFrame:
    """Share of offers with a minimum salary and null-skipping means of both amounts."""
    agg = enriched.agg(F.count("min_salary").alias("n"), F.count(F.lit(1)).alias("_all"),
                       F.avg("min_salary").alias("avg_min"), F.avg("max_salary").alias("avg_max"))
    return agg.select("n", share(F.col("n"), F.col("_all"), 1).alias("pct"), "avg_min", "avg_max")


TECHNOLOGIES = ["python", "java", "javascript", "sql", "aws", "machine_learning"]


def technology_adoption(enriched: DataFrame) -> DataFrame:
    """Number and share of offers flagging each of the six technologies; all six rows always."""
    sums = enriched.agg(F.count(F.lit(1)).alias("_all"),
                        *[F.coalesce(F.sum(f"has_{t}"), F.lit(0)).cast("bigint").alias(t) for t in TECHNOLOGIES])
    long = sums.select("_all", F.explode(F.array(*[
        F.struct(F.lit(t).alias("tech"), F.col(t).alias("n")) for t in TECHNOLOGIES])).alias("x"))
    return long.select("x.tech", "x.n", share(F.col("x.n"), F.col("_all"), 1).alias("pct"))


def salary_by_contract(enriched: DataFrame) -> DataFrame:
    """Salary levels per contract class, pay period and currency; amounts are not converted."""
    paid = enriched.where(F.col("min_salary").isNotNull())
    return paid.groupBy("contract_type_std", "salary_periodicity", "currency").agg(
        F.count(F.lit(1)).alias("n"), F.avg("min_salary").alias("avg_min"), F.avg("max_salary").alias("avg_max"),
        F.min("min_salary").alias("lowest_min"), F.max("max_salary").alias("highest_max"))


def skills_by_city(postings: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` skills of each city, with their share of the city's postings.

    Ranking windows run over (city, skill) counts, at most one row per skill
    per city, so a city holding most postings does not make one large task.
    """
    located = with_city(postings).where(F.col("city").isNotNull())
    city_sizes = located.groupBy("city").agg(F.count(F.lit(1)).alias("city_n"))
    pairs = located.select("city", "id", F.explode(F.array_distinct("skills")).alias("skill"))
    counts = pairs.groupBy("city", "skill").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("city").orderBy(F.col("n").desc(), F.col("skill"))
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.join(city_sizes, "city").select(
        "city", "rank", "skill", "n", (F.col("n") / F.col("city_n")).alias("share"))


def skill_demand_by_month(postings: DataFrame) -> DataFrame:
    """Postings per (scrape month, skill): demand over time; postings without a scrape time are left out."""
    dated = postings.where(F.col("scraped_at").isNotNull()).select(
        F.date_trunc("month", "scraped_at").cast("date").alias("month"), "id",
        F.explode(F.array_distinct("skills")).alias("skill"))
    return dated.groupBy("month", "skill").agg(F.count(F.lit(1)).alias("n"))


def company_contract_mix(jobs: DataFrame, k: int = 10) -> DataFrame:
    """Contract-type counts and shares within each of the ``k`` companies with most postings.

    Null contract types count in the company's total but get no row.
    """
    counts = jobs.where(F.col("company").isNotNull()).groupBy("company").agg(F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.col("n").desc(), F.col("company")).limit(k).withColumnRenamed("n", "company_n")
    mix = (jobs.join(F.broadcast(top), "company")
           .groupBy("company", "company_n", "contract_type").agg(F.count(F.lit(1)).alias("n")))
    return mix.where(F.col("contract_type").isNotNull()).select(
        "company", "contract_type", "n", (F.col("n") / F.col("company_n")).alias("share"))


def skill_demand_trend(postings: DataFrame) -> DataFrame:
    """Postings per scrape month and skill against the calendar month before.

    A skill that drops out gets one row with ``n`` = 0. The earliest month has
    nothing to be compared with, so its comparison columns are null.
    """
    counts = skill_demand_by_month(postings)
    months = postings.agg(*[F.date_trunc("month", f("scraped_at")).cast("date") for f in (F.min, F.max)]).first()
    first, last = (F.lit(m).cast("date") for m in months)
    before = counts.select(F.add_months("month", 1).alias("month"), "skill", F.lit(0).alias("n"), F.col("n").alias("previous_n"))
    both = counts.withColumn("previous_n", F.lit(0)).unionByName(before).where(F.col("month") <= last)
    trend = both.groupBy("month", "skill").agg(F.sum("n").alias("n"), F.sum("previous_n").alias("previous_n"))
    trend = trend.withColumn("previous_n", F.when(F.col("month") > first, F.col("previous_n")))
    change = F.col("n") - F.col("previous_n")
    return trend.select("month", "skill", "n", "previous_n", change.alias("change"),
                        F.when(F.col("previous_n") > 0, 100 * change / F.col("previous_n")).alias("change_pct"))


def skill_pairs(postings: DataFrame) -> DataFrame:
    """Skills asked for together: postings with both, shares of either skill's postings, and lift over chance."""
    total = postings.count()
    sets = postings.select(F.array_distinct("skills").alias("skills"))
    pairs = (sets.select("skills", F.explode("skills").alias("skill_a"))
             .select("skill_a", F.explode(F.filter("skills", lambda s: s > F.col("skill_a"))).alias("skill_b"))
             .groupBy("skill_a", "skill_b").agg(F.count(F.lit(1)).alias("n")))
    counts = skill_counts(postings)
    a, b = (counts.select(F.col("skill").alias(f"skill_{x}"), F.col("n").alias(f"n_{x}")) for x in "ab")
    return pairs.join(a, "skill_a").join(b, "skill_b").select(
        "skill_a", "skill_b", "n", (F.col("n") / F.col("n_a")).alias("share_a"), (F.col("n") / F.col("n_b")).alias("share_b"),
        (F.col("n") * F.lit(float(total)) / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift"))


def place_city(place: Column) -> Column:
    """City of an offer's place label, upper case: ``75 - Paris`` and ``Paris (75)`` give ``PARIS``; null without letters."""
    bare = F.regexp_replace(F.regexp_replace(place, r"(?s)^\d.*? - ", ""), r"\([^(]*\)\z", "")
    return F.when(bare.rlike(r"\p{L}"), F.upper(F.trim(bare)))


def salary_by_city(enriched: DataFrame) -> DataFrame:
    """Salary levels per city, pay period and currency; amounts are not converted."""
    paid = enriched.withColumn("city", place_city(F.col("lieu_travail_clean"))).where("min_salary is not null and city is not null")
    return paid.groupBy("city", "salary_periodicity", "currency").agg(
        F.count(F.lit(1)).alias("n"), F.avg("min_salary").alias("avg_min"), F.avg("max_salary").alias("avg_max"),
        F.min("min_salary").alias("lowest_min"), F.max("max_salary").alias("highest_max"))
