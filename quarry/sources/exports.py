"""Loading of raw exports: each table as CSV or JSON, into typed Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators.counters import COUNTER_WINDOWS
from quarry.sources.tables import read_table, scan_csv, scan_csv_dated, scan_json_records

#: What leads did before their assignment; each is counted over several windows.
ACTIVITIES = ("item_views", "item_favorites", "user_contacts", "chat_opens", "call_clicks", "leadgen_prev_assigned",
              "leadgen_prev_answered", "leadgen_prev_positive", "seller_page_views")
_LEAD = ("lead_id STRING, user_id STRING, assignment_ts TIMESTAMP_NTZ, assignment_date DATE, item_price_log DOUBLE, "
         "item_category STRING, seller_type STRING, platform STRING, "
         + ", ".join(f"{a}_{w}d DOUBLE" for a in ACTIVITIES for w in COUNTER_WINDOWS))
#: The declared columns of each export.
EXPORTS = {
    "lead_train": f"{_LEAD}, target INT",
    "lead_test": _LEAD,
    "lead_events": "event_id LONG, lead_id STRING, event_ts TIMESTAMP_NTZ, event_type STRING, item_price_log DOUBLE, "
                   "src_slot DOUBLE, ctx_seq STRING",
    "store_prices": "_c0 LONG, name STRING, " + ", ".join(f"shop_{i} DOUBLE" for i in range(1, 8)),
    "chain_prices": "_c0 LONG, chain STRING, name STRING, price STRING, maker STRING",
    "project_budgets": "project_id STRING, start_date DATE, end_date DATE, department STRING, category STRING, "
                       "budget_planned DOUBLE, budget_actual DOUBLE, success_rate DOUBLE",
    "wage_series": "series_id STRING, month DATE, value DOUBLE",
    "recipes": "recipe_id LONG, cuisine STRING, ingredients ARRAY<STRING>",
}


def scan_export(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One export of ``folder`` with its declared types: wages with day-first dates, recipes as JSON, the others as CSV."""
    if name == "recipes":
        return scan_json_records(spark, f"{folder}/{name}.json", EXPORTS[name])
    scan = scan_csv_dated if name == "wage_series" else scan_csv
    return scan(spark, f"{folder}/{name}.csv", EXPORTS[name])


def load_exports(spark: SparkSession, folder: str, tables: str) -> DataFrame:
    """Write every export of ``folder`` as a Parquet table below ``tables``; returns the lead events as loaded.

    A missing export, a missing column or a value that does not parse fails the load.
    """
    scans = {name: scan_export(spark, folder, name) for name in EXPORTS}  # all paths are checked before any is written
    for name, rows in scans.items():
        rows.write.parquet(f"{tables}/{name}.parquet")
    return read_table(spark, tables, "lead_events")
