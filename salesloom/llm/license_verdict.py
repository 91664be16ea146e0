"""Determine the licences a text declares from the notices detected in it."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from typing import NamedTuple

UNRECOGNISED = "NOASSERTION"

# 'All rights reserved' often precedes an open-source licence, so it is only used as a fallback.
RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# A licence file's notices are accepted as is if they cover at least this fraction of its terms.
MIN_COVERAGE = 0.75

# Below that coverage, require a title near the start of the file or a near-verbatim notice.
HEAD_TERMS = 40
VERBATIM_THRESHOLD = 0.95

_SPDX_ID_PATTERN = r"[( \t]*[A-Za-z0-9](?:[\w.:-]*\w)?\+?[) \t]*"
SPDX_TAG_PATTERN = rf"(?i)SPDX-License-Identifier:({_SPDX_ID_PATTERN}(?:\b(?:AND|OR|WITH)\b{_SPDX_ID_PATTERN})*)"

_COPYRIGHT_LINE = re.compile(r"(?im)^[^\w\n]*copyright\s*(?:\(c\)|©|\d).*")


class Notice(NamedTuple):
    """A passage that matches a template.

    Attributes:
        license: The template's licence, or ``UNRECOGNISED`` if the passage names another one.
        cosine: Cosine similarity between the passage and the template.
        start: Token offset of the passage within the text.
        is_named: Whether the wording identifies the licence, e.g. a title rather than a clause.
    """

    license: str
    cosine: float
    start: int
    is_named: bool


class Verdict(NamedTuple):
    """A text's primary licence, its cosine similarity, and all licences the text declares."""

    license: str | None
    similarity: float | None
    licenses: list[str]


def parse_spdx_tags(text: str, known_licenses: Mapping[str, str]) -> list[Notice]:
    """Return a notice per licence in the SPDX tags; ``known_licenses`` is keyed by lowercase id."""
    expressions = " ".join(re.findall(SPDX_TAG_PATTERN, text)).lower()
    tokens = re.findall(
        r"[\w.:+-]+", re.sub(r"(?<=[\s)])with[\s(]+\S+", " ", expressions)
    )
    base_ids = (
        re.sub(r"(-only|-or-later|\+)$", "", t)
        for t in tokens
        if t not in ("and", "or")
    )
    return [
        Notice(known_licenses.get(spdx, UNRECOGNISED), 1.0, 0, True)
        for spdx in base_ids
    ]


def classify_header(notices: Sequence[Notice]) -> Verdict:
    """Classify a file from a non-empty sequence of notices in descending order of priority."""
    candidates = [
        notice for notice in notices if notice.license != RIGHTS_RESERVED
    ] or notices
    licenses = sorted({notice.license for notice in candidates})
    primary = next(
        (notice for notice in candidates if notice.license != UNRECOGNISED),
        candidates[0],
    )
    return Verdict(primary.license, primary.cosine, licenses)


def classify_license_file(
    notices: Sequence[Notice], text: str, matched_terms: int
) -> Verdict:
    """Classify a licence file without letting one reused or quoted passage determine the result."""
    total_terms = len(re.findall(r"[^\W_]+", _COPYRIGHT_LINE.sub("", text)))
    if matched_terms >= MIN_COVERAGE * total_terms:
        return classify_header(notices)
    recognised = [
        n for n in notices if n.license not in (UNRECOGNISED, RIGHTS_RESERVED)
    ]
    verbatim = [notice for notice in recognised if notice.cosine >= VERBATIM_THRESHOLD]
    titles = sorted(
        (n for n in recognised if n.start < HEAD_TERMS), key=lambda notice: notice.start
    )
    primary = next((notice for notice in titles + verbatim if notice.is_named), None)
    license, cosine = (
        (primary.license, primary.cosine) if primary else (UNRECOGNISED, None)
    )
    return Verdict(
        license, cosine, sorted({license, *(notice.license for notice in verbatim)})
    )
