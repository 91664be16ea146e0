"""Constants and helpers shared by the query modules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from salesloom.operators.uploads import Uploads, dropped, route_files
from salesloom.sources.inputs import read_uploads

# Default run date, fixed so that results are reproducible.
RUN_DATE = dt.date(2021, 3, 26)


def uploads_in(spark: SparkSession, folder: str) -> Uploads:
    """Load all spreadsheets listed in a folder's ``drop_files``, with their grid rows."""
    listing, grid = read_uploads(spark, folder)
    return Uploads(route_files(dropped(listing)), grid)
