"""Jobs over a folder of exported tables, one function per job.

Each takes ``(spark, tables_dir)``: ``tables_dir`` holds ``raw_listings``,
``listing_pages``, ``run_events``, ``dashboard_requests`` and
``catalog_partitions`` as ``{name}.parquet``.  They return lazy DataFrames;
jobs that write say so and return what they wrote, read back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homelake.functions.dates import days_on_market, listing_date, parse_date, partition_date, partition_key
from homelake.functions.measures import lot_acres, lot_acres_by_unit, price_per_sqft
from homelake.operators.conform import conform_columns, distinct_rows
from homelake.operators.dashboard import slice_rows, slice_stored_rows, weekly_series
from homelake.operators.filters import failure_events as select_failures
from homelake.operators.filters import search_scope as within_search_box
from homelake.operators.history import market_turnover, price_changes, snapshot_neighbours
from homelake.operators.ingest import stamp_snapshot, union_pages
from homelake.operators.metrics import MEDIAN_COLUMNS, METRIC_SOURCES, market_metrics, metric_inputs, single_metric
from homelake.operators.peers import peer_price_check
from homelake.operators.progress import days_of, partition_filter
from homelake.operators.progress import pending_partitions as pending_from_listing
from homelake.operators.runs import refresh_run_report
from homelake.operators.timeline import (
    date_spine as spine_of,
    expand_daily as expand_each_snapshot,
    snapshot_day_ownership as ownership_of,
)
from homelake.plans.layers import raw_layer
from homelake.plans.staging import (
    distinct_listings,
    plan_pending_staging,
    plan_staging,
    snapshot_earliest,
    staged_rows,
)
from homelake.schemas import CATALOG_COLUMNS, CURATED_COLUMNS, PARTITION_COLUMN, RAW_COLUMNS
from homelake.sources import pages as page_source
from homelake.sources.lake import Lake, list_partitions as listing_rows, listing_days, sql_scan
from homelake.sources.paged_search import SearchRead, read_searches, recorded_answers
from homelake.sources.tables import read_table
from homelake.session import new_work_path, stored


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_listings")


def _catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "catalog_partitions")


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "listing_pages")


# -- conforming and timeline ------------------------------------------------


def conformed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows projected onto the 44 staged columns, every row kept."""
    return conform_columns(_raw(spark, tables_dir))


def distinct_conformed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conformed raw rows with exact repeats removed."""
    return distinct_rows(conform_columns(_raw(spark, tables_dir)))


def raw_listing_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw row's listing date, anchored on its snapshot day."""
    raw = _raw(spark, tables_dir)
    return raw.select(
        "zpid", PARTITION_COLUMN, "daysonzillow",
        listing_date(PARTITION_COLUMN, "daysonzillow").alias("listing_date"),
    )


def snapshot_earliest_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest listing date of each raw snapshot."""
    return snapshot_earliest(_raw(spark, tables_dir))


def snapshot_spine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every day each snapshot covers."""
    return spine_of(snapshot_earliest(_raw(spark, tables_dir)))


def day_owners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The snapshot owning each covered day."""
    return ownership_of(spine_of(snapshot_earliest(_raw(spark, tables_dir))))


def snapshot_expansion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each snapshot's distinct rows repeated for every day it was listed."""
    rows = distinct_listings(_raw(spark, tables_dir)).select(
        PARTITION_COLUMN, "zpid", "listing_date", "price", "city", "zip_code"
    )
    return expand_each_snapshot(rows).select(
        "snapshot_date", PARTITION_COLUMN, "zpid", "listing_date", "price", "city", "zip_code"
    )


def staged_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staged rows of all raw snapshots (not written)."""
    return staged_rows(_raw(spark, tables_dir))


def staged_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days present in the staged history.

    Every owned day holds at least the row whose listing date starts its
    snapshot's coverage, so the days follow from the small ownership table
    without expanding any listing row.
    """
    return day_owners(spark, tables_dir).select(PARTITION_COLUMN)


def staged_ages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Age in days of every staged row on the day it describes."""
    staged = staged_history(spark, tables_dir)
    return staged.select(
        "zpid", PARTITION_COLUMN, "listing_date",
        days_on_market(PARTITION_COLUMN, "listing_date").alias("days_on_market"),
    )


def listing_price_per_sqft(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price per square foot of each distinct conformed row."""
    rows = distinct_conformed(spark, tables_dir)
    return rows.select(
        "zpid", PARTITION_COLUMN, "price", "living_area",
        price_per_sqft("price", "living_area").alias("price_per_sqft"),
    )


def raw_lot_acres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lot size in acres, fixed divisor and unit-aware, for every raw row."""
    raw = _raw(spark, tables_dir)
    return raw.select(
        "zpid", PARTITION_COLUMN, "lotareavalue", "lotareaunit",
        lot_acres("lotareavalue").alias("lot_acres"),
        lot_acres_by_unit("lotareavalue", "lotareaunit").alias("lot_acres_by_unit"),
    )


def listing_price_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Asking-price moves of each listing between consecutive snapshots."""
    return price_changes(_raw(spark, tables_dir))


def listing_turnover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings that are new, kept, returned or gone in each snapshot, per place."""
    raw = _raw(spark, tables_dir)
    return market_turnover(raw, snapshot_neighbours(raw))


def homes_against_peers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each home for sale with the median price per square foot of similar homes."""
    return peer_price_check(_raw(spark, tables_dir))


# -- metrics ------------------------------------------------------------------


def market_metrics_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate daily metrics over the whole staged history (not written)."""
    return market_metrics(staged_history(spark, tables_dir))


def _metric_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staged history, cut to what the metrics need; raw is de-duplicated
    once however often it is read."""
    return plan_staging(_raw(spark, tables_dir), columns=METRIC_SOURCES).rows


#: Columns by which, along with the day, listings are dealt before their metrics.
PLACE = ("city", "zip_code")


def market_metrics_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily metrics with exact lower medians."""
    plan = plan_staging(_raw(spark, tables_dir), columns=METRIC_SOURCES, together=PLACE)
    return market_metrics(plan.rows, exact=True, dealt_by=("first_day",))


def market_metrics_unit_aware(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact daily metrics whose lot size respects the recorded unit."""
    plan = plan_staging(_raw(spark, tables_dir), extra=("lotareaunit",), columns=(*METRIC_SOURCES, "lotareaunit"), together=PLACE)
    return market_metrics(plan.rows, exact=True, lot_by_unit=True, dealt_by=("first_day",))


def listing_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged rows per day, city and ZIP code (``total_listings``)."""
    return single_metric(staged_history(spark, tables_dir), "total_listings")


def median_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate lower median price per day, city and ZIP code."""
    return single_metric(staged_history(spark, tables_dir), "median_listing_price")


def median_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate lower median days on market per day, city and ZIP code."""
    return single_metric(staged_history(spark, tables_dir), "median_days_on_market")


def median_price_per_sqft(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate lower median price per square foot per day, city and ZIP code."""
    return single_metric(staged_history(spark, tables_dir), "median_price_per_square_ft")


def median_lot_acres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate lower median lot size in acres per day, city and ZIP code
    (``avg_lot_size``, its historical name)."""
    return single_metric(staged_history(spark, tables_dir), "avg_lot_size")


# -- filters and dashboard ------------------------------------------------------


def listings_in_search_box(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows inside the search's bounding box."""
    return within_search_box(_raw(spark, tables_dir)).select(
        "zpid", PARTITION_COLUMN, "latitude", "longitude", "city", "zipcode"
    )


def dashboard_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overview and trends requests answered with exact daily metrics rows."""
    metrics = stored(market_metrics_exact(spark, tables_dir), "metrics")
    requests = read_table(spark, tables_dir, "dashboard_requests")
    return slice_stored_rows(metrics, requests, ("overview", "trends"))


def dashboard_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trends requests answered with a weekly series of exact metrics."""
    requests = read_table(spark, tables_dir, "dashboard_requests")
    return weekly_series(metric_inputs(_metric_rows(spark, tables_dir)), requests, MEDIAN_COLUMNS)


def dashboard_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings-tab requests answered with staged listing rows."""
    columns = ("zpid", PARTITION_COLUMN, "city", "zip_code", "street_address", "price", "home_status", "listing_date")
    requests = read_table(spark, tables_dir, "dashboard_requests")
    return slice_rows(plan_staging(_raw(spark, tables_dir), columns=columns).rows, requests, ("listings",))


def workflow_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Workflow failure events, one per event id."""
    return select_failures(read_table(spark, tables_dir, "run_events"))


def run_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each refresh run ended, when it ran, and which of its jobs failed."""
    return refresh_run_report(read_table(spark, tables_dir, "run_events"))


# -- catalog -------------------------------------------------------------------


def parsed_partition_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog partition values read as dates (midnight suffix accepted)."""
    cat = _catalog(spark, tables_dir)
    return cat.select(*CATALOG_COLUMNS, parse_date("partition_value").alias(PARTITION_COLUMN))


def partition_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog partition values normalised to canonical day keys."""
    cat = _catalog(spark, tables_dir)
    day = partition_date("partition_value")
    return cat.select(
        *CATALOG_COLUMNS, day.alias(PARTITION_COLUMN), partition_key(day).alias("partition_key")
    )


def catalog_partition_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The partition list of every layer table in the catalog, plus the
    (empty) list of a table that does not exist."""
    cat = _catalog(spark, tables_dir)
    tables = [tuple(r) for r in cat.select("layer", "table_name").distinct().collect()]
    tables.append(("curated", "listings_backup"))
    out = None
    for layer, table in sorted(set(tables)):
        part = listing_rows(cat, layer, table)
        out = part if out is None else out.unionByName(part)
    return out


def pending_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw days still to stage and staged days still to curate."""
    return pending_from_listing(_catalog(spark, tables_dir))


def pending_raw_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conformed raw rows of the snapshots still to stage."""
    raw = _raw(spark, tables_dir)
    staged = set(days_of(listing_days(_catalog(spark, tables_dir), "staged")))
    pending = [d for d in days_of(raw.select(PARTITION_COLUMN)) if d not in staged]
    return conform_columns(partition_filter(raw, pending))


# -- pages ---------------------------------------------------------------------


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A verdict for every landed page fetch; unusable fetches are written to
    a quarantine folder (Parquet by snapshot day) under the shared folder."""
    pages = _pages(spark, tables_dir)
    validated = page_source.validate_pages(page_source.decode_bodies(pages))
    (
        page_source.quarantine(validated, pages)
        .write.mode("overwrite")
        .partitionBy("snapshot_date")
        .parquet(new_work_path(spark, "quarantine"))
    )
    return page_source.page_validation(validated)


def read_landed_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The usable fetch of every page of every search; fails on a gap."""
    return page_source.paged_source(_pages(spark, tables_dir)).select(
        "snapshot_date", "search_id", "page_num", "fetch_id", "total_pages", "body"
    )


def _read_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    decoded = page_source.decode_bodies(_pages(spark, tables_dir))
    validated = page_source.validate_pages(decoded)
    page_source.require_complete(validated)
    return page_source.read_pages(validated, decoded)


def page_elements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per listing element of every page read."""
    return page_source.page_unnest(_read_pages(spark, tables_dir))


def stamped_elements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing elements stamped with their fetch day."""
    rows = page_source.unnest_pages(_read_pages(spark, tables_dir))
    return stamp_snapshot(rows).select(
        "snapshot_date", "search_id", "page_num", "item_index",
        F.col("listing.zpid").alias("zpid"), PARTITION_COLUMN,
    )


def sanitized_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flattened listing objects under sanitised names, in raw column order."""
    flat = page_source.flattened_listings(page_source.unnest_pages(_read_pages(spark, tables_dir)))
    return flat.select(*[n for n, _ in RAW_COLUMNS if n != PARTITION_COLUMN])


def ingested_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw-layer rows of the landed pages (not written)."""
    return page_source.raw_rows(_read_pages(spark, tables_dir))


def raw_with_ingested(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored raw rows and newly ingested rows, united by column name."""
    return union_pages(_raw(spark, tables_dir), ingested_rows(spark, tables_dir))


def replayed_searches(spark: SparkSession, tables_dir: str) -> SearchRead:
    """All searches of the recorded runs, read as from the live service."""
    responses = read_table(spark, tables_dir, "search_responses")
    # A replay has as many answers as were recorded, however often it is asked.
    most = responses.groupBy(*page_source.PAGE_KEY).count().agg(F.max("count")).first()[0] or 0
    return read_searches(responses.select(*page_source.SEARCH_KEY), recorded_answers(responses), most_attempts=most + 1)


def searched_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page of every search of the recorded runs that are whole."""
    return replayed_searches(spark, tables_dir).pages.drop("envelope")


# -- lake-writing jobs ------------------------------------------------------------


def new_lake(spark: SparkSession) -> Lake:
    """A lake in a fresh folder under the shared folder, registered under
    namespaces of its own (``raw_<id>``, ...) so several runs can share one
    session catalog."""
    root = new_work_path(spark, "lake")
    token = root.rsplit("-", 1)[-1]
    return Lake(spark, root, {layer: f"{layer}_{token}" for layer in ("raw", "staged", "curated")})


def staged_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the staged layer from all raw snapshots into a new lake,
    register it, and return the stored rows."""
    lake = new_lake(spark)
    plan = plan_staging(_raw(spark, tables_dir), dealt=True)
    lake.replace("staged", plan.rows, plan.days, dealt=True)
    return lake.read("staged")


def curated_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated metrics over the whole staged history, written by day into a
    new lake and registered; returns the stored rows."""
    lake = new_lake(spark)
    plan = plan_staging(_raw(spark, tables_dir))
    metrics = market_metrics(plan.rows)
    lake.replace("curated", metrics, plan.days)
    return lake.read("curated").select(*[c for c, _ in CURATED_COLUMNS])


def staged_pending(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage the raw snapshots the catalog lists as not yet staged, writing
    only new day partitions into a new lake; returns the rows written."""
    lake = new_lake(spark)
    plan = plan_pending_staging(_raw(spark, tables_dir), _catalog(spark, tables_dir))
    if not plan.days:
        return plan.rows
    written = lake.write_new_days("staged", plan.rows, plan.days, dealt=True)
    return lake.read_days("staged", written)


def ingest_landed_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the landed pages into the raw layer of a new lake, quarantining
    unusable fetches; returns the raw rows written."""
    lake = new_lake(spark)
    return raw_layer(lake, _pages(spark, tables_dir), quarantine_path=f"{lake.root}/quarantine/pages")


SNAPSHOT_SIZES_SQL = """
SELECT as_of_date, count(*) AS listing_rows, count(DISTINCT zpid) AS listings,
       count(DISTINCT city) AS cities
FROM listings
GROUP BY as_of_date
"""


def layer_sql_scan(spark: SparkSession, tables_dir: str, sql: str = SNAPSHOT_SIZES_SQL) -> DataFrame:
    """Register the exported raw table as ``listings`` in a fresh namespace
    and run ``sql`` against that namespace (by default: rows, listings and
    cities per snapshot)."""
    namespace = f"raw_{uuid.uuid4().hex[:8]}"
    path = f"{tables_dir.rstrip('/')}/raw_listings.parquet"
    location = new_work_path(spark, "namespace")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}` LOCATION '{location}'")
    spark.sql(f"CREATE TABLE `{namespace}`.`listings` USING parquet LOCATION '{path}'")
    return sql_scan(spark, sql, namespace)
