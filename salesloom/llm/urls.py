"""Column expressions for parsing URLs and extracting canonical and redirect targets.

A normalized URL, or *address*, starts at ``://`` and has a lowercase host and no fragment.
URLs that normalize to the same value identify the same page, regardless of scheme.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_remove,
    btrim,
    call_function,
    concat,
    concat_ws,
    least,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    split,
    substr,
    transform,
    trim,
    when,
)

from salesloom.llm.text import ascii_lower, bind, or_empty

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"

# Query parameters used only for traffic attribution.
_TRACKING_PARAM_PATTERN = r"(?i)^(utm_[a-z]+|gclid|fbclid|msclkid)(=|$)"

# Also match comments and scripts so that tags inside them are skipped.
_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*)>)"
)
_REFRESH_TARGET_PATTERN = r"""(?i)url\s*=[\s'"]*([^'"]*)"""


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased text from the first ``://`` to ``/``, ``?`` or ``#``, or ''."""
    return ascii_lower(_extract_url_part(url, 1))


def extract_path(url: Column) -> Column:
    """Return the path up to ``?`` or ``#``, or '' if the URL is null or has no ``://``."""
    return _extract_url_part(url, 2)


def normalize_url(url: Column) -> Column:
    """Return the normalized URL, or null if it has no host."""
    normalized = concat(
        lit("://"), extract_host(url), extract_path(url), _extract_url_part(url, 3)
    )
    return when(_extract_url_part(url, 1) != "", normalized)


def domain_suffixes(host: Column, max_labels: int) -> Column:
    """Return the host and its parent domains, keeping those with at most ``max_labels`` labels."""
    num_labels = least(size(split(host, r"\.")), lit(max_labels))
    levels = sequence(-num_labels, lit(-1))
    dot = lit(".")
    return transform(
        levels, lambda level: call_function("substring_index", host, dot, level)
    )


def infer_redirect_target(address: Column) -> Column:
    """Infer the redirect target of a normalized URL from common site conventions.

    Strips a ``www.`` or ``m.`` prefix, an index file, a trailing slash and tracking parameters.
    """
    host = regexp_replace(_extract_url_part(address, 1), r"^(www|m)\.(?=[^.]+\.)", "")
    path = regexp_replace(
        _extract_url_part(address, 2), r"/(index\.(html?|php))?\z", ""
    )
    params = split(substr(_extract_url_part(address, 3), lit(2)), "&")
    query = array_join(
        F.filter(params, lambda param: ~param.rlike(_TRACKING_PARAM_PATTERN)), "&"
    )
    return concat_ws("?", concat(lit("://"), host, path), nullif(query, lit("")))


def extract_declared_targets(html: Column) -> Column:
    """Extract the unresolved targets of a page's canonical links and meta refresh redirects."""

    def extract_target(tag: Column) -> Column:
        is_canonical = _extract_attribute(tag, "rel").rlike(
            r"(?i)(^|\s)canonical(\s|$)"
        )
        is_refresh = _extract_attribute(tag, "http-equiv").rlike(r"(?i)^refresh$")
        refresh_url = regexp_extract(
            _extract_attribute(tag, "content"), _REFRESH_TARGET_PATTERN, 1
        )
        raw_target = when(is_canonical, _extract_attribute(tag, "href")).when(
            is_refresh, refresh_url
        )
        return replace(trim(raw_target), lit("&amp;"), lit("&"))

    tags = array_remove(regexp_extract_all(or_empty(html), lit(_TAG_PATTERN), 1), "")
    return F.filter(transform(tags, extract_target), lambda target: target != "")


def resolve(base_url: Column, reference: Column) -> Column:
    """Resolve an absolute or relative reference to a normalized URL, or null if unresolvable."""
    site_root = concat(lit("://"), _extract_url_part(base_url, 1))
    base_path = extract_path(base_url)
    base_dir = regexp_extract(base_path, r"(?s)^(.*)/", 1)
    ref_path, ref_suffix = (
        regexp_extract(reference, r"(?s)^([^?#]*)(.*)", group) for group in (1, 2)
    )
    merged_path = (
        when(ref_path == "", base_path)
        .when(ref_path.startswith("/"), ref_path)
        .otherwise(concat_ws("/", base_dir, ref_path))
    )
    url = (
        when(reference.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), reference)
        .when(reference.startswith("//"), concat(lit(":"), reference))
        .when(
            ~ref_path.rlike(r"^[^/]*:"),
            concat(site_root, _remove_dot_segments(merged_path), ref_suffix),
        )
    )
    return bind(url, normalize_url)


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(or_empty(url), _URL_PARTS_PATTERN, group)


def _extract_attribute(tag: Column, name: str) -> Column:
    value = regexp_extract(
        tag, rf"""(?i)\s{name}\s*=\s*("[^"]*"|'[^']*'|[^\s"']+)""", 1
    )
    return btrim(value, lit("\"'"))


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            when(segment == "..", regexp_replace(acc, r"/[^/]*\z", ""))
            .when(segment == ".", acc)
            .otherwise(concat(acc, lit("/"), segment))
        )

    terminated_path = regexp_replace(path, r"/\.\.?\z", "$0/")
    segments = regexp_extract_all(terminated_path, lit("/([^/]*)"), 1)
    return aggregate(segments, lit(""), apply_segment)
