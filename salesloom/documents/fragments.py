"""Split a page into the JSON text fragments that it contributes to the complete document.

A document's lists span its pages, and one page can extend several of them, such as the labels
and each product's values. Every fragment has a *position*, and concatenating all fragments in
position order produces the complete body. No process ever has to hold more than one page.

A shape describes which parts of a value are extended across pages. It is ``ENTRIES``, an
``AlignedShape``, a ``GroupedShape``, or a dict mapping an object's paginated fields to shapes.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import Any

FragmentPosition = tuple[int, ...]

# The names of a group and its ancestors, outermost first. The document root has an empty path.
GroupPath = tuple[str | None, ...]

# The shape of a list to which every page appends entries.
ENTRIES = "entries"

_LAST_POSITION = 1 << 62


@dataclass(frozen=True)
class AlignedShape:
    """A list with the same items on every page, merged across pages by index."""

    item: Any


@dataclass(frozen=True)
class GroupedShape:
    """A sequence of groups in which a page's last group may continue on the next page.

    Groups are either list items identified by ``field`` or an object's object-valued members.
    """

    item: Any
    field: str | None = None


_LIST_SHAPE = {"output": ENTRIES}
_BARS_SHAPE = {"labels": ENTRIES, "datasets": AlignedShape({"data": ENTRIES})}
_CLUSTERS_SHAPE = GroupedShape(
    {"datasets": AlignedShape({"label": ENTRIES, "data": ENTRIES})}, "cluster"
)

SHAPES = {
    **dict.fromkeys(("top_locations", "top_companies", "top_products"), _LIST_SHAPE),
    **dict.fromkeys(
        ("province_map", "city_map", "company_map", "company_doughnut"), _LIST_SHAPE
    ),
    **dict.fromkeys(("city_product_bars", "company_product_bars"), _BARS_SHAPE),
    "city_company_bars": GroupedShape(_BARS_SHAPE),
    **dict.fromkeys(("company_weekly_bars", "week_of_month_bars"), {"data": ENTRIES}),
    "monthly_country": dict.fromkeys(("labels", "data", "backgroundColor"), ENTRIES),
    **{
        f"monthly_{label}": {"datasets": ENTRIES}
        for label in ("province", "city", "company")
    },
    "monthly_company_products": {"dataForProducts": ENTRIES},
    **{
        f"segment_{label}": {"output": _CLUSTERS_SHAPE}
        for label in ("city", "company", "product")
    },
    "segment_city_company": {
        "output": GroupedShape({"data": _CLUSTERS_SHAPE}, "Filter")
    },
}


def split_page(
    graph_type: str,
    json_file: str,
    page: int,
    spans: Mapping[GroupPath, tuple[int, int]],
) -> Iterator[tuple[FragmentPosition, str]]:
    """Split a page into ``(position, text)`` fragments.

    ``spans`` maps the document root and each multi-page group on this page to its first and last page.
    """

    def split_value(
        value: Any,
        shape: Any,
        position: FragmentPosition,
        group_path: GroupPath,
        prefix: str,
    ) -> Iterator:
        if not value:
            raise ValueError(
                f"page {page} of {graph_type} adds nothing to one of its lists"
            )
        first_page, last_page = spans[group_path]
        open_bracket, close_bracket = "{}" if isinstance(value, dict) else "[]"
        if page == first_page:
            yield (*position, 0), prefix + open_bracket
        if shape == ENTRIES:
            yield (*position, page), "," * (page > first_page) + _to_compact_json(
                value
            )[1:-1]
        else:
            yield from split_members(value, shape, position, group_path)
        if page == last_page:
            yield (*position, _LAST_POSITION), close_bracket

    def split_members(
        value: Any, shape: Any, position: FragmentPosition, group_path: GroupPath
    ) -> Iterator:
        first_page, _ = spans[group_path]
        members = (
            value.items()
            if isinstance(value, dict)
            else ((None, item) for item in value)
        )
        for index, (key, member) in enumerate(members):
            is_group = isinstance(shape, GroupedShape) and isinstance(member, dict)
            needs_comma = index > 0 or (is_group and page > first_page)
            prefix = "," * needs_comma + (
                "" if key is None else f"{_to_compact_json(key)}:"
            )
            if is_group:
                child_path = (*group_path, member[shape.field] if shape.field else key)
                if child_path in spans:
                    yield from split_value(
                        member,
                        shape.item,
                        (*position, spans[child_path][0], _LAST_POSITION),
                        child_path,
                        prefix,
                    )
                else:
                    yield (*position, page, index), prefix + _to_compact_json(member)
            elif member_shape := _shape_of(shape, key):
                yield from split_value(
                    member,
                    member_shape,
                    (*position, first_page, index),
                    group_path,
                    prefix,
                )
            elif page == first_page:
                yield (*position, first_page, index), prefix + _to_compact_json(member)

    return split_value(json.loads(json_file), SHAPES[graph_type], (), (), "")


def _shape_of(shape: Any, key: str | None) -> Any:
    """Return the shape of a member present on every page, or None if its value is constant."""
    if isinstance(shape, dict):
        return shape.get(key)
    return shape.item if isinstance(shape, AlignedShape) else None


def _to_compact_json(value: Any) -> str:
    return json.dumps(value, ensure_ascii=False, separators=(",", ":"))
