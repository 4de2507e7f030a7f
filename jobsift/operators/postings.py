"""Board posting operators: standardisation, ids, previews and merges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobsift.config import as_of_value
from jobsift.functions import dates, rules, text, vocab
from jobsift.operators.sequence import number_rows

DESCRIPTION_SENTINEL = "Description non disponible"
STANDARD_COLUMNS = ["id", "title", "company", "location", "description", "url", "contract_type", "source",
                    "scraped_at", "skills"]


def clean_posting_fields(records: DataFrame) -> DataFrame:
    """Clean title, company, location and description in place."""
    return records.withColumns({c: text.clean_posting_text(F.col(c))
                                for c in ("title", "company", "location", "description")})


def attribute_source(records: DataFrame) -> DataFrame:
    """Keep each record's own source, else infer it from its URL."""
    return records.withColumn("source", rules.attribute_source(F.col("source"), F.col("url")))


def assign_ids(records: DataFrame, order: Sequence[str] = ("path", "position"), name: str = "id") -> DataFrame:
    """Number records 1..n in ``order`` when they carry no id."""
    if name in records.columns:
        return records
    return number_rows(records, list(order), name=name, start=1)


def standardise_postings(records: DataFrame, as_of=None, technical: Sequence[str] = vocab.TECH_SKILLS,
                         languages: Sequence[str] = vocab.LANGUAGES, carry: Sequence[str] = (),
                         numbered: bool = True) -> DataFrame:
    """Cleaned, classified postings with skills and 1-based ids in (path, position) order.

    Skills come from the raw description; the text columns are cleaned
    afterwards. One row per record, none dropped. Numbering sorts and stores
    the rows, so loads that don't use the id leave it out with ``numbered``.
    """
    run_time = as_of_value(as_of)
    staged = records.select(
        "path", "position", *carry,
        text.clean_posting_text(F.col("title")).alias("title"),
        text.clean_posting_text(F.col("company")).alias("company"),
        text.clean_posting_text(F.col("location")).alias("location"),
        text.clean_posting_text(F.col("description")).alias("description"),
        "url",
        rules.posting_contract_class(F.col("contract_type")).alias("contract_type"),
        rules.attribute_source(F.col("source"), F.col("url")).alias("source"),
        dates.parse_scrape_time(F.col("scraped_at"), run_time).alias("scraped_at"),
        vocab.extract_skills(F.col("description"), technical, languages).alias("skills"),
    )
    return assign_ids(staged) if numbered else staged


def preview_postings(records: DataFrame, n: int = 3, width: int = 200) -> DataFrame:
    """First ``n`` records in (path, position) order with a cut description and its length."""
    desc = F.col("description")
    shown = desc.isNotNull() & (desc != DESCRIPTION_SENTINEL)
    return records.orderBy("path", "position").limit(n).select(
        "path", "position", "title", "company", "location", "contract_type", "url",
        F.when(shown, F.concat(F.substring(desc, 1, width), F.lit("..."))).alias("excerpt"),
        F.when(shown, F.length(desc)).cast("int").alias("description_length"),
    )


def merge_searches(*searches: DataFrame, dedupe: bool = False) -> DataFrame:
    """Concatenate search results by column name; optionally keep the first row per URL.

    With ``dedupe``, rows with a null URL are all kept.
    """
    merged = searches[0]
    for other in searches[1:]:
        merged = merged.unionByName(other, allowMissingColumns=True)
    if not dedupe:
        return merged
    w = Window.partitionBy("url").orderBy("path", "position")
    firsts = merged.where(F.col("url").isNotNull()).withColumn("_rn", F.row_number().over(w)) \
        .where("_rn = 1").drop("_rn")
    return firsts.unionByName(merged.where(F.col("url").isNull()))
