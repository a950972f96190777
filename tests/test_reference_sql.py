"""Every query with reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import duckdb
import pytest

from conftest import normalize, spark_rows
from slaboard.plans import history, mailbox, per_export, quality, reports, rows
from slaboard.plans.reference_sql import REFERENCE_SQL

QUERIES = {
    "classified_tickets": reports.classified_tickets,
    "active_tickets": reports.active_tickets,
    "technician_backlog": reports.technician_backlog,
    "due_today": reports.due_today,
    "outage_backlog": reports.outage_backlog,
    "classification_counts": reports.classification_counts,
    "kpi_summary": reports.kpi_summary,
    "headline_counts": reports.headline_counts,
    "count_by": per_export.count_by,
    "deadline_buckets": per_export.deadline_buckets,
    "value_counts": per_export.value_counts,
    "global_totals": per_export.global_totals,
    "with_subtotals": per_export.with_subtotals,
    "with_grand_total": per_export.with_grand_total,
    "merge_counts": per_export.merge_counts,
    "row_total": per_export.row_total,
    "sort_within_groups": per_export.sort_within_groups,
    "deadline_between": rows.deadline_between,
    "due_by_day": rows.due_by_day,
    "outage_linked": rows.outage_linked,
    "active_in_queue": rows.active_in_queue,
    "next_cutoff": rows.next_cutoff,
    "report_label": rows.report_label,
    "parse_dayfirst": rows.parse_dayfirst,
    "project_by_position": rows.project_by_position,
    "relanded_files": quality.relanded_files,
    "repeated_sheet_rows": quality.repeated_sheet_rows,
    "technician_breach_ranking": per_export.technician_breach_ranking,
    "backlog_trend": per_export.backlog_trend,
    "ensure_columns": rows.ensure_columns,
    "ticket_lifecycle": history.ticket_lifecycle,
    "deadline_extensions": history.deadline_extensions,
    "technician_reassignments": history.technician_reassignments,
    "ticket_history_scd": history.ticket_history_scd,
    "ticket_current_upsert": history.ticket_current_upsert,
    "closure_deadline_check": history.closure_deadline_check,
    "export_diff": per_export.export_diff,
    "new_breaches": per_export.new_breaches,
    "outage_impact": history.outage_impact,
    "breach_rate_by_category": history.breach_rate_by_category,
    "normalize_label": rows.normalize_label,
    "region_label_variants": quality.region_label_variants,
    "header_drift": quality.header_drift,
    "share_percent": per_export.share_percent,
    "metrics_to_rows": per_export.metrics_to_rows,
    "lookup_metric": per_export.lookup_metric,
    "daily_kpi_trend": per_export.daily_kpi_trend,
    "matching_messages": mailbox.matching_messages,
    "newest_messages": mailbox.newest_messages,
    "recent_messages": mailbox.recent_messages,
    "spreadsheet_attachments": mailbox.spreadsheet_attachments,
    "first_match": mailbox.first_match,
    "export_delivery_latency": mailbox.export_delivery_latency,
}


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("export_rows", "export_files", "mail_pages", "report_runs"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_reference_sql(spark, data_root, folder, name):
    root = f"{data_root}/{folder}"
    got = spark_rows(QUERIES[name](spark, root))
    want = normalize(duck(root).execute(REFERENCE_SQL[name]).fetchall())
    assert len(got) == len(want)
    assert got == want
