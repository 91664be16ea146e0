"""Request handlers for chart documents, intended to be called by a web service."""

from __future__ import annotations

import datetime as dt
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame

from salesloom.documents.requests import (
    current_ranges,
    latest_presets,
    latest_segments,
    numbered_pages,
)
from salesloom.plans.chart_publish import publish_range
from salesloom.plans.document_export import export_documents
from salesloom.settings import CHANNELS, DEFAULTS, SEGMENT_CATEGORY, TARGETS, Settings
from salesloom.sources.warehouse import Warehouse


class BadRequest(ValueError):
    """Raised when a request has an unknown target or category, or an invalid date range."""


@dataclass(frozen=True)
class ChartRequest:
    """A validated request for segments, a custom date range (``days``), or otherwise a preset."""

    target: str
    category: str
    preset: str | None
    days: tuple[dt.date, dt.date] | None

    @classmethod
    def parse(
        cls,
        target: str,
        category: str,
        preset: str | None = None,
        from_date: str | dt.date | None = None,
        to_date: str | dt.date | None = None,
    ) -> ChartRequest:
        """Validate request parameters. The category is case-insensitive; empty dates count as unset."""
        normalized_category = (category or "").lower()
        if target not in TARGETS:
            raise BadRequest(f"unknown target {target!r}")
        if normalized_category not in (*CHANNELS, SEGMENT_CATEGORY):
            raise BadRequest(f"unknown category {category!r}")
        if normalized_category == SEGMENT_CATEGORY or not (from_date or to_date):
            return cls(target, normalized_category, preset, None)
        start_date = _parse_date(from_date)
        end_date = _parse_date(to_date)
        if start_date > end_date:
            raise BadRequest(f"{start_date} is after {end_date}")
        return cls(target, normalized_category, None, (start_date, end_date))


@dataclass(frozen=True)
class Page:
    """One page of a response, with its body and pagination metadata."""

    graph_type: str
    copy_no: int | None
    page: int
    page_count: int
    json_file: str | None

    def as_json(self) -> str:
        """Serialize the chart and page metadata and the unmodified body as one line of JSON."""
        return json.dumps(vars(self), ensure_ascii=False)


@dataclass(frozen=True)
class Answer:
    """The stored pages that match a request, and whether they were built on demand."""

    pages: DataFrame
    built: bool

    def response(self) -> Iterator[Page]:
        """Iterate over the pages in order, each with its chart, page number and page count."""
        pages_df = numbered_pages(self.pages).select(
            *(field.name for field in fields(Page))
        )
        sorted_df = pages_df.orderBy("graph_type", "copy_no", "page")
        return (Page(*row) for row in sorted_df.toLocalIterator())


def get_stored_response(warehouse: Warehouse, request: ChartRequest) -> Answer:
    """Serve a request from storage only. The result has no pages if they have not been built yet."""
    table = warehouse.table("chart_doc")
    filters = {"doc_target": request.target, "category": request.category}
    if request.category == SEGMENT_CATEGORY:
        pages_df = latest_segments(table.read(**filters))
    elif request.days is None:
        pages_df = latest_presets(table.read(**filters, dt_range=request.preset))
    else:
        start_date, end_date = map(str, request.days)
        pages_df = current_ranges(
            table.read(**filters, from_date=start_date, to_date=end_date)
        )
    return Answer(pages_df, built=False)


def serve_request(
    warehouse: Warehouse,
    request: ChartRequest,
    today: dt.date,
    settings: Settings = DEFAULTS,
) -> Answer:
    """Serve a request from storage, building a custom date range on demand if it is not stored."""
    stored_response = get_stored_response(warehouse, request)
    if request.days is None or not stored_response.pages.isEmpty():
        return stored_response
    pages_df = publish_range(
        warehouse, request.target, request.category, request.days, today, settings
    )
    return Answer(pages_df, built=True)


def serve_request_as_files(
    warehouse: Warehouse,
    request: ChartRequest,
    today: dt.date,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Like ``serve_request``, but return each document's full body as files (see ``export_documents``)."""
    return export_documents(
        warehouse, serve_request(warehouse, request, today, settings).pages
    )


def _parse_date(value: str | dt.date | None) -> dt.date:
    if isinstance(value, dt.date):
        return dt.date(value.year, value.month, value.day)
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", value or ""):
        raise BadRequest(f"{value!r} is not written as yyyy-MM-dd")
    try:
        return dt.date.fromisoformat(value)
    except ValueError as error:
        raise BadRequest(f"{value!r} is not a date") from error
