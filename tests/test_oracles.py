"""Jobs against their reference SQL, run by DuckDB over the same Parquet tables."""

import math
import os

import duckdb
import pytest

from jobsift.plans import api_jobs, board_jobs, page_jobs, pipelines, setup_jobs, warehouse_jobs

CASES = {
    "postings_with_skills": (warehouse_jobs.postings_with_skills, warehouse_jobs.POSTINGS_WITH_SKILLS_SQL),
    "bucketed_postings_with_skills": (warehouse_jobs.bucketed_postings_with_skills, warehouse_jobs.POSTINGS_WITH_SKILLS_SQL),
    "contract_distribution": (warehouse_jobs.contract_distribution, warehouse_jobs.CONTRACT_DISTRIBUTION_SQL),
    "source_distribution": (warehouse_jobs.source_distribution, warehouse_jobs.SOURCE_DISTRIBUTION_SQL),
    "top_skills": (warehouse_jobs.top_skills, warehouse_jobs.TOP_SKILLS_SQL),
    "skill_totals": (warehouse_jobs.skill_totals, warehouse_jobs.SKILL_TOTALS_SQL),
    "city_derivation": (warehouse_jobs.city_derivation, warehouse_jobs.CITY_DERIVATION_SQL),
    "top_locations": (warehouse_jobs.top_locations, warehouse_jobs.TOP_LOCATIONS_SQL),
    "dataset_summary": (warehouse_jobs.dataset_summary, warehouse_jobs.DATASET_SUMMARY_SQL),
    "top_companies": (warehouse_jobs.top_companies, warehouse_jobs.TOP_COMPANIES_SQL),
    "skills_by_city": (warehouse_jobs.skills_by_city, warehouse_jobs.SKILLS_BY_CITY_SQL),
    "warehouse_postings_read": (warehouse_jobs.warehouse_postings_read, warehouse_jobs.WAREHOUSE_POSTINGS_READ_SQL),
    "search_grid": (setup_jobs.search_grid, setup_jobs.SEARCH_GRID_SQL),
    "collection_coverage": (setup_jobs.collection_coverage, setup_jobs.COLLECTION_COVERAGE_SQL),
    "latest_page_fetch": (page_jobs.latest_page_fetch, page_jobs.LATEST_PAGE_FETCH_SQL),
    "offer_rows": (api_jobs.offer_rows, api_jobs.OFFER_ROWS_SQL),
    "flatten_offers": (api_jobs.flatten_offers, api_jobs.FLATTEN_OFFERS_SQL),
    "offer_dedup": (api_jobs.offer_dedup, api_jobs.OFFER_DEDUP_SQL),
    "overlay_offer_stores": (api_jobs.overlay_offer_stores, api_jobs.OVERLAY_OFFER_STORES_SQL),
    "top_competences": (api_jobs.top_competences, api_jobs.TOP_COMPETENCES_SQL),
    "daily_offer_volume": (api_jobs.daily_offer_volume, api_jobs.DAILY_OFFER_VOLUME_SQL),
    "load_counts": (pipelines.load_counts, pipelines.LOAD_COUNTS_SQL),
    "posting_records": (board_jobs.posting_records, board_jobs.POSTING_RECORDS_SQL),
    "source_attribution": (board_jobs.source_attribution, board_jobs.SOURCE_ATTRIBUTION_SQL),
    "posting_preview": (board_jobs.posting_preview, board_jobs.POSTING_PREVIEW_SQL),
    "scrape_batch_postings": (board_jobs.scrape_batch_postings, board_jobs.SCRAPE_BATCH_POSTINGS_SQL),
    "search_merge": (board_jobs.search_merge, board_jobs.SEARCH_MERGE_SQL),
    "skill_demand_by_month": (warehouse_jobs.skill_demand_by_month, warehouse_jobs.SKILL_DEMAND_BY_MONTH_SQL),
    "skill_demand_trend": (warehouse_jobs.skill_demand_trend, warehouse_jobs.SKILL_DEMAND_TREND_SQL),
    "skill_pairs": (warehouse_jobs.skill_pairs, warehouse_jobs.SKILL_PAIRS_SQL),
    "api_contract_class": (api_jobs.api_contract_class, api_jobs.API_CONTRACT_CLASS_SQL),
    "seniority_class": (api_jobs.seniority_class, api_jobs.SENIORITY_CLASS_SQL),
    "posting_contract_class": (board_jobs.posting_contract_class, board_jobs.POSTING_CONTRACT_CLASS_SQL),
    "page_contract_label": (board_jobs.page_contract_label, board_jobs.PAGE_CONTRACT_LABEL_SQL),
    "experience_band": (board_jobs.experience_band, board_jobs.EXPERIENCE_BAND_SQL),
    "offer_dates": (api_jobs.offer_dates, api_jobs.OFFER_DATES_SQL),
    "job_link_harvest": (page_jobs.job_link_harvest, page_jobs.JOB_LINK_HARVEST_SQL),
    "company_contract_mix": (warehouse_jobs.company_contract_mix, warehouse_jobs.COMPANY_CONTRACT_MIX_SQL),
}


def normal(row):
    out = []
    for v in row:
        if isinstance(v, float):
            v = round(v, 9) if not math.isnan(v) else "nan"
        elif isinstance(v, list):
            v = tuple(v)
        out.append(v)
    return tuple(out)


def duck(sf, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in os.listdir(sf):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(sf, f)}')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_dir, name, scale):
    sf = os.path.join(data_dir, scale)
    job, sql = CASES[name]
    got = sorted((normal(r) for r in job(spark, sf).collect()), key=repr)
    want = sorted((normal(r) for r in duck(sf, sql)), key=repr)
    assert got == want
