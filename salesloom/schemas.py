"""Schemas of all tables that the jobs read or write."""

from __future__ import annotations

from collections.abc import Mapping

Schema = Mapping[str, str]


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def _string_columns(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "string")


DROP_FILES = {
    "file_id": "bigint",
    **_string_columns("file_name", "mime_type"),
    "uploaded_at": "timestamp",
}

REPORT_GRID = {
    "file_id": "bigint",
    "sheet": "string",
    "row_no": "bigint",
    "cells": "array<string>",
}

SHEET_EXPORTS = {
    "export_id": "bigint",
    **_string_columns("file_name", "sheet", "csv_text"),
}

GEO_REFERENCE = {
    "geo_id": "bigint",
    **_string_columns("address_key", "formatted_address"),
    "latitude": "double",
    "longitude": "double",
}

CHART_REQUESTS = {
    "request_id": "bigint",
    "requested_at": "timestamp",
    **_string_columns("doc_target", "category", "date_range", "from_date", "to_date"),
}

# Composite key of an upload: its source ('drop' or 'csv') and its ID within that source.
UPLOAD_KEY = {"source": "string", "upload_id": "bigint"}

# ``carried`` indicates whether the coordinates were carried forward from the previous snapshot.
CUSTOMER_MASTER = {
    "row_id": "bigint",
    **_string_columns(
        "channel", "customer_id", "customer_name", "customer_address", "formal_address"
    ),
    **_string_columns("city", "province", "shop_type", "contact_name"),
    "longitude": "double",
    "latitude": "double",
    "error_type": "string",
    "updated_date": "date",
    "carried": "boolean",
    **UPLOAD_KEY,
}

SALES_DIRECT = {
    **_string_columns("sku", "series_num", "customer_id", "customer_name"),
    "invoice_date": "date",
    "qty_mc": "decimal(18,6)",
    "qty_packs": "decimal(18,2)",
    "amount": "decimal(18,2)",
    "amount_million": "decimal(18,8)",
    **_string_columns("city", "province", "shop_type", "customer_address"),
    "latitude": "double",
    "longitude": "double",
    "invoice_year": "int",
    "invoice_month": "int",
    "iso_week": "int",
    "system_date": "date",
}

SALES_DISTRIBUTOR = {
    name: data_type
    for name, data_type in SALES_DIRECT.items()
    if name not in ("customer_id", "customer_address")
}

# One row per document page; unpaginated documents from older runs have null page columns.
# For a rebuilt custom range, ``replaced_date`` identifies the document sets it supersedes.
CHART_DOC = {
    **_string_columns(
        "doc_target", "graph_type", "category", "dt_range", "to_date", "from_date"
    ),
    "process_date": "date",
    "json_file": "string",
    "page_no": "bigint",
    "page_count": "bigint",
    "entry_count": "bigint",
    "replaced_date": "date",
}

# The ordered part files that make up a document's full JSON.
DOCUMENT_BODIES = {
    "body": "string",
    "parts": "array<string>",
    "byte_count": "bigint",
    "group_count": "bigint",
}

# Columns that legacy tables predating the warehouse may lack; missing ones are read as null.
ADDED_COLUMNS = {
    "carried",
    *UPLOAD_KEY,
    "page_no",
    "page_count",
    "entry_count",
    "replaced_date",
}

BATCH_REGISTRY = {
    "batch_date": "date",
    "section": "string",
    "row_count": "bigint",
    "first_invoice": "date",
    "last_invoice": "date",
    "amount": "decimal(28,2)",
}

FILE_STATUS = {
    "file_id": "bigint",
    **_string_columns("table_name", "kind", "archive_name"),
    "process_date": "date",
    "process_status": "string",
}

# Within a run, ``file_id`` is unique across both upload sources.
RUN_STATUS = {**FILE_STATUS, **UPLOAD_KEY}

RUN_PROGRESS = {"run_date": "date", **_string_columns("stage", "outcome")}

GRID_ARCHIVE = {**REPORT_GRID, **_string_columns("kind", "archive_name")}

# The producer's completion marker for a fully written upload, with its expected row count.
UPLOAD_MANIFEST = {"file_id": "bigint", "row_count": "bigint"}

# Arrivals are identified by micro-batch. ``loaded_up_to`` is the highest previously admitted ID.
UPLOAD_QUEUE = {
    **UPLOAD_MANIFEST,
    "arrived_rows": "bigint",
    "arrived_bytes": "bigint",
    **_string_columns("first_arrival", "last_arrival", "status"),
    "load_no": "bigint",
    "loaded_up_to": "bigint",
}

LANDED_SHEETS = {
    "export_id": "bigint",
    "row_no": "bigint",
    **_string_columns("file_name", "sheet"),
    "cells": "array<string>",
}

MALFORMED_EXPORTS = {**SHEET_EXPORTS, "reason": "string"}

# All landed exports, including empty ones; ``reason`` is set only for malformed exports.
LANDED_EXPORTS = {
    "export_id": "bigint",
    **_string_columns("file_name", "sheet", "reason"),
}

REJECTED_UPLOADS = {**UPLOAD_KEY, **_string_columns("file_name", "reason")}

REJECTED_CUSTOMERS = {
    "file_id": "bigint",
    "channel": "string",
    "row_no": "bigint",
    **_string_columns("customer_id", "customer_name", "customer_address"),
    **_string_columns("city", "province", "shop_type", "contact_name"),
}

ADDRESS_ERRORS = _string_columns(
    "channel", "customer_id", "customer_name", "city", "customer_address", "error_type"
)

# ``start_row`` is set when the problem applies to a single block of a distributor report.
LAYOUT_PROBLEMS = {
    "file_id": "bigint",
    **_string_columns("channel", "status"),
    "start_row": "bigint",
}

UNREADABLE_CELLS = {
    "file_id": "bigint",
    "row_no": "bigint",
    "col_no": "int",
    **_string_columns("measure", "channel", "heading", "cell_text"),
}

PROBLEM_LINES = {
    "channel": "string",
    "file_id": "bigint",
    "row_no": "bigint",
    "col_no": "int",
    "invoice_date": "date",
    **_string_columns("customer_id", "customer_name", "sku", "series_num"),
    "qty_mc": "decimal(18,6)",
    "qty_packs": "decimal(18,2)",
    "amount": "decimal(18,2)",
    "problem": "string",
    "quarantined": "boolean",
}

MISSING_BUYERS = _string_columns("channel", "buyer")

ERROR_REPORT = {
    "processing_date": "date",
    **_string_columns("report_type", "output_json"),
}

SEGMENT_QUALITY = {
    "process_date": "date",
    **_string_columns("method", "segment"),
    "customers": "bigint",
    "silhouette": "double",
}

_BUYER_MONTH_SUMS = {
    **_string_columns("channel", "customer_name"),
    "month_start": "date",
    "line_count": "bigint",
    "qty_mc": "decimal(28,6)",
    "amount_million": "decimal(28,8)",
}

MONTHLY_TOTALS = {**_BUYER_MONTH_SUMS, "merge_action": "string"}

# Each run's incremental contribution to the monthly sales totals.
MONTHLY_ADDITIONS = {**_BUYER_MONTH_SUMS, "system_date": "date"}

DISTINCT_SALES = {
    "invoice_date": "date",
    "sku": "string",
    "amount": "decimal(18,2)",
    "customer_name": "string",
    "copies": "bigint",
    "first_batch": "date",
    "last_batch": "date",
}

PROVINCE_MONTHS = {
    **_string_columns("channel", "province"),
    "month_start": "date",
    "line_count": "bigint",
    "qty_mc": "decimal(28,6)",
    "amount_million": "decimal(28,8)",
}

CUSTOMER_TOTALS = {
    **_string_columns("customer_id", "company", "city"),
    "line_count": "bigint",
    "frequency": "bigint",
    "spend": "decimal(28,2)",
    "day_sum": "bigint",
    "last_invoice": "date",
}

CURRENT_CUSTOMERS = {
    **_string_columns("channel", "customer_id"),
    "row_id": "bigint",
    **_string_columns(
        "customer_name", "customer_address", "city", "province", "shop_type"
    ),
    "longitude": "double",
    "latitude": "double",
    "updated_date": "date",
    "first_listed": "date",
}

STREAM_BASELINE = {"channel": "string", "system_date": "date"}

TABLES: Mapping[str, Schema] = {
    "drop_files": DROP_FILES,
    "report_grid": REPORT_GRID,
    "sheet_exports": SHEET_EXPORTS,
    "geo_reference": GEO_REFERENCE,
    "chart_requests": CHART_REQUESTS,
    "customer_master": CUSTOMER_MASTER,
    "sales_direct": SALES_DIRECT,
    "sales_distributor": SALES_DISTRIBUTOR,
    "chart_doc": CHART_DOC,
    "document_bodies": DOCUMENT_BODIES,
    "run_status": RUN_STATUS,
    "arrival_status": FILE_STATUS,
    "run_progress": RUN_PROGRESS,
    "grid_archive": GRID_ARCHIVE,
    "landed_sheets": LANDED_SHEETS,
    "landed_exports": LANDED_EXPORTS,
    "malformed_exports": MALFORMED_EXPORTS,
    "rejected_uploads": REJECTED_UPLOADS,
    "upload_manifest": UPLOAD_MANIFEST,
    "arrived_rows": REPORT_GRID | UPLOAD_MANIFEST,
    "upload_queue": UPLOAD_QUEUE,
    "rejected_customers": REJECTED_CUSTOMERS,
    "layout_problems": LAYOUT_PROBLEMS,
    "unreadable_cells": UNREADABLE_CELLS,
    "problem_lines": PROBLEM_LINES,
    "missing_buyers": MISSING_BUYERS,
    "error_report": ERROR_REPORT,
    "segment_quality": SEGMENT_QUALITY,
    "stream_baseline": STREAM_BASELINE,
    "distinct_sales": DISTINCT_SALES,
    "monthly_additions": MONTHLY_ADDITIONS,
}
