"""Parse customer workbooks, which have one sheet per channel with the same seven columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, get, lit, regexp_substr, when

from salesloom.functions.choices import lookup_value
from salesloom.operators.joins import lookup_join
from salesloom.settings import DIRECT, DISTRIBUTOR

SHEET_CHANNELS = {"Direct": DIRECT, "Distributor": DISTRIBUTOR}

# The columns after the customer number, left to right.
CUSTOMER_DETAILS = (
    "customer_name",
    "customer_address",
    "city",
    "province",
    "shop_type",
    "contact_name",
)

# The first cell of the distributor sheet's header, which may appear below banner rows.
DISTRIBUTOR_HEADER = "Customer Number"

# A distribution center's code is the first word with an interior digit or hyphen, such as G012.
# Anchoring at the start of a word gives the same match and avoids repeatedly rescanning long
# names.
_WORD = r"[\p{L}\p{N}_]"
CENTER_CODE_PATTERN = rf"(?<!{_WORD}){_WORD}+[\p{{Nd}}-]{_WORD}+"


def parse_customer_rows(grid: DataFrame, files: DataFrame) -> DataFrame:
    """Parse both sheets of each workbook in ``files`` into customer rows with uppercased details.

    The distributor's own customer numbers are not usable as keys, so a center is identified by
    the code in its name, or by the full name if it contains no opening parenthesis.
    """
    sheet_keys = ["file_id", "channel"]
    rows = grid.filter(col("sheet").isin(*SHEET_CHANNELS)).select(
        "file_id",
        lookup_value("sheet", SHEET_CHANNELS.items()).alias("channel"),
        "row_no",
        "cells",
    )
    is_distributor = col("channel") == DISTRIBUTOR
    header_row_no = when(
        is_distributor & (get("cells", 0) == DISTRIBUTOR_HEADER), col("row_no")
    )
    headers = (
        rows.groupBy(*sheet_keys)
        .agg(coalesce(F.min(header_row_no), F.min("row_no")).alias("header"))
        .join(files, "file_id", "left_semi")
    )

    name = get("cells", 1)
    center_code = when(
        name.contains("("), regexp_substr(name, lit(CENTER_CODE_PATTERN))
    ).otherwise(name)
    return (
        lookup_join(rows, headers, sheet_keys, "inner")
        .filter("row_no > header AND exists(cells, cell -> cell IS NOT NULL)")
        .select(
            *sheet_keys,
            "row_no",
            when(is_distributor, center_code)
            .otherwise(get("cells", 0))
            .alias("customer_id"),
            *(
                expr(f"upper(get(cells, {index})) AS {col_name}")
                for index, col_name in enumerate(CUSTOMER_DETAILS, start=1)
            ),
        )
    )
