"""Tests for license text matching and inheritance from parent directories. All files are synthetic."""

from __future__ import annotations

import math
import random
import re
import textwrap
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from salesloom.llm import queries
from salesloom.llm.license_match import TemplateIndex
from salesloom.llm.license_scan import scan_licenses
from salesloom.llm.license_templates import TEMPLATES
from tests.llm.support import (
    assert_colliding_columns_preserved,
    make_df,
    prose,
    with_colliding_columns,
)

FILE_SCHEMA = "repository string, path string, text string"
MIT = "Released under the MIT License."
APACHE = "Licensed under the Apache License, Version 2.0."
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"
INDEX = TemplateIndex(TEMPLATES)


def match_licenses(*texts: str) -> list[str | None]:
    return INDEX.best_matches(pa.array(texts), 0.8)[0].to_pylist()


def extract_terms(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def test_cosine_similarity_matches_reference_tf_idf():
    licenses = {name for name, _ in TEMPLATES}
    doc_freq = Counter(
        t
        for _, t in {(name, t) for name, text in TEMPLATES for t in extract_terms(text)}
    )

    def vectorize(text: str) -> dict[str, float]:
        weights = {
            term: (1 + math.log(count))
            * (1 + math.log((1 + len(licenses)) / (1 + doc_freq[term])))
            for term, count in Counter(extract_terms(text)).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    rng = random.Random(1)
    template_vectors = [vectorize(text) for _, text in TEMPLATES]
    texts = [
        " ".join(rng.choices([*extract_terms(t), "é", "foo"], k=30))
        for _, t in TEMPLATES[::4]
    ]
    for vector, actual in zip(
        map(vectorize, texts), INDEX.best_matches(pa.array(texts), 0.1)[1]
    ):
        term_products = [
            [vector[term] * template[term] for term in vector.keys() & template]
            for template in template_vectors
        ]
        assert actual.as_py() == pytest.approx(
            max(sum(products) for products in term_products if len(products) >= 3)
        )


def test_matches_every_template_as_wrapped_comment_deep_in_file():
    def make_source_file(template: str) -> str:
        comment = textwrap.indent(textwrap.fill(template, 70), "# ")
        return f"{prose(1, 900)}\n\n# Copyright 2020 Nobody. All rights reserved.\n#\n{comment}\n"

    actual = match_licenses(*(make_source_file(template) for _, template in TEMPLATES))
    assert actual == [name for name, _ in TEMPLATES]


def test_matches_every_template_without_surrounding_blank_lines():
    code = "\n".join(f"{prose(n, 1)} = call({prose(n + 9, 3)})" for n in range(7))
    comments = [
        textwrap.indent(textwrap.fill(template, 70), "# ") for _, template in TEMPLATES
    ]
    files = pa.array([f"{code}\n{comment}\n{code}" for comment in comments])
    _, similarities, all_licenses = INDEX.best_matches(files, 0.8)
    assert all_licenses.to_pylist() == [[name] for name, _ in TEMPLATES]
    assert set(similarities.to_pylist()) == {1.0}


def test_matches_notice_within_sentence_but_not_across_texts():
    expected = {
        "Copyright (c) 2020 Jane Doe, released under the MIT License": "MIT",
        "Photo by Jane Doe, licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        f"{prose(1, 9)} released under": None,
        f"the MIT License {prose(2, 9)}": None,
    }
    assert match_licenses(*expected) == list(expected.values())


def test_classifies_held_out_notices():
    held_out = {
        "Copyright (c) Nobody. Licensed under the MIT license.": "MIT",
        "/* This code is distributed under the Apache 2.0 License */": "Apache-2.0",
        "This program is released under version 3 of the GNU General Public License": "GPL-3.0",
        "It is distributed under version 2 of the GNU General Public License.": "GPL-2.0",
        "THIS!! WORK!! IS!! RELEASED!! UNDER!! CC!! BY-NC-SA!! 4.0": "CC-BY-NC-SA-4.0",
        "Released under the Made-Up Hobby License.": None,
        "Mit.\nDas ist mit der Lizenz.": None,
        "The general public may apply for a fishing license.": None,
        "": None,
    }
    assert match_licenses(*held_out) == list(held_out.values())


def test_files_inherit_from_nearest_license_file(spark, either_size):
    root_license = ("MIT", "inherited", "LICENSE")
    vendored_license = ("Apache-2.0", "inherited", "lib/COPYING.txt")
    expected = {
        ("r", "LICENSE", MIT): ("MIT", "license_file", "LICENSE"),
        ("r", "LICENSE-APACHE", APACHE): (
            "Apache-2.0",
            "license_file",
            "LICENSE-APACHE",
        ),
        ("r", "main.py", None): root_license,
        ("r", None, ""): root_license,
        ("r", "library/license.py", "code"): root_license,
        ("r", "lib/COPYING", "see the other file"): (
            "NOASSERTION",
            "license_file",
            "lib/COPYING",
        ),
        ("r", "lib/COPYING.txt", APACHE): (
            "Apache-2.0",
            "license_file",
            "lib/COPYING.txt",
        ),
        ("r", "/lib//./" + "deep/" * 300 + "a.c", "code"): vendored_license,
        ("r", "lib/b.c", f"{prose(1, 400_000)}\n{MIT}"): ("MIT", "header", "lib/b.c"),
        ("r", "lib/own/licence.md", None): (
            "NOASSERTION",
            "license_file",
            "lib/own/licence.md",
        ),
        ("r", "lib/own/c.c", "code"): (
            "NOASSERTION",
            "inherited",
            "lib/own/licence.md",
        ),
        ("other", "lib/d.c", "code"): (None, None, None),
        (None, "LICENSE", MIT): ("MIT", "license_file", "LICENSE"),
        (None, "x/e.c", "code"): root_license,
    }
    files_df = with_colliding_columns(
        make_df(spark, [*expected] * 2, FILE_SCHEMA), "License", "folder", "stated"
    )
    rows = scan_licenses(files_df).collect()
    actual = Counter(
        (*row[:2], row.license, row.license_origin, row.license_path) for row in rows
    )
    assert actual == {(*file[:2], *result): 2 for file, result in expected.items()}
    assert_colliding_columns_preserved(rows)


def test_template_fragments_do_not_match_additional_licenses():
    wrapped_templates = [textwrap.fill(template, 70) for _, template in TEMPLATES]
    all_licenses = INDEX.best_matches(pa.array(wrapped_templates), 0.8)[2]
    assert all_licenses.to_pylist() == [[name] for name, _ in TEMPLATES]


def test_concatenated_notices_do_not_match_third_license():
    pairs = list(combinations(TEMPLATES, 2))
    combined_texts = pa.array(
        [f"{first}\n\n{second}" for (_, first), (_, second) in pairs]
    )
    expected = [
        sorted({first, second} - {ALL_RIGHTS_RESERVED})
        for (first, _), (second, _) in pairs
    ]
    actual = INDEX.best_matches(combined_texts, 0.8)[2].to_pylist()
    mismatches = {
        (*expected_ids, *actual_ids)
        for expected_ids, actual_ids in zip(expected, actual)
        if expected_ids != actual_ids
    }
    # This mismatch is allowed: BSD-2-Clause plus the third clause is the BSD-3-Clause license.
    assert mismatches <= {("BSD-2-Clause", "BSD-3-Clause", "BSD-3-Clause")}


def test_lists_all_licenses_in_same_file_or_directory(spark):
    copyleft = "SPDX-License-Identifier: GPL-3.0"
    expected = {
        ("r", "LICENSE-MIT", MIT): ["MIT"],
        ("r", "LICENSE-APACHE", APACHE): ["Apache-2.0"],
        ("r", "src/a.c", None): ["Apache-2.0", "MIT"],
        ("r", "src/b.c", f"{MIT}\n{prose(1, 900)}\n{copyleft}\n\n{MIT}"): [
            "GPL-3.0",
            "MIT",
        ],
        ("r", "lib/COPYING", f"{APACHE}\n\n{copyleft}\n{prose(2, 9)}"): [
            "Apache-2.0",
            "GPL-3.0",
        ],
        ("r", "lib/c.c", "code"): ["Apache-2.0", "GPL-3.0"],
        ("r", "own/LICENSE", "Ask us first."): ["NOASSERTION"],
        ("other", "d.c", "code"): None,
    }
    rows = scan_licenses(
        with_colliding_columns(make_df(spark, expected, FILE_SCHEMA), "named")
    ).collect()
    assert {row.path: row.all_licenses for row in rows} == {
        path: licenses for (_, path, _), licenses in expected.items()
    }


def scan_licenses_by_path(spark, files: dict[str, str]) -> dict[str, tuple]:
    rows = scan_licenses(
        make_df(spark, [("r", *file) for file in files.items()], FILE_SCHEMA)
    ).collect()
    return {
        row.path: (row.license, row.license_origin, row.all_licenses) for row in rows
    }


def get_longest_template(license_id: str) -> str:
    return max(
        (template for name, template in TEMPLATES if name == license_id), key=len
    )


def test_all_rights_reserved_applies_only_as_fallback(spark):
    header = """// Copyright 2020 The Foo Authors. All rights reserved.
        // Use of this source code is governed by a BSD-style
        // license that can be found in the LICENSE file."""
    text = f"Copyright 2020 Foo. All rights reserved.\n\n{get_longest_template('BSD-3-Clause')}"
    assert scan_licenses_by_path(
        spark, {"a/LICENSE": text, "a/x.go": header, "b/x.go": header}
    ) == {
        "a/LICENSE": ("BSD-3-Clause", "license_file", ["BSD-3-Clause"]),
        "a/x.go": ("BSD-3-Clause", "inherited", ["BSD-3-Clause"]),
        "b/x.go": (ALL_RIGHTS_RESERVED, "header", [ALL_RIGHTS_RESERVED]),
    }


def test_spdx_tag_lists_every_license_and_unknown_id_does_not_inherit(spark):
    expected = {
        "MIT AND GPL-3.0-only": ("MIT", ["GPL-3.0", "MIT"]),
        "MIT OR Apache-2.0 */": ("MIT", ["Apache-2.0", "MIT"]),
        "((GPL-2.0+ WITH Linux-syscall-note) or isc) -->": (
            "GPL-2.0",
            ["GPL-2.0", "ISC"],
        ),
        "SSPL-1.0": ("NOASSERTION", ["NOASSERTION"]),
        "MIT-0 AND LGPL-2.1-or-later.": ("LGPL-2.1", ["LGPL-2.1", "NOASSERTION"]),
    }
    files = {
        f"{n}.c": f"/* SPDX-License-Identifier: {tag}\nOR x"
        for n, tag in enumerate(expected)
    }
    actual = scan_licenses_by_path(spark, files | {"LICENSE": MIT})
    assert [actual[path] for path in files] == [
        (primary, "header", licenses) for primary, licenses in expected.values()
    ]


def test_license_file_is_not_classified_by_excerpt_from_another_license(spark):
    clause = min(
        (template for _, template in TEMPLATES if "endorse" in template), key=len
    )
    exhibit = """The contents of this file are subject to the Mozilla Public License
        Version 1.1 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at"""
    terms = prose(1, 600)
    gpl_mention = "It may be released under the GNU General Public License 3."
    actual = scan_licenses_by_path(
        spark,
        {
            "a/LICENSE": f"MOZILLA PUBLIC LICENSE\nVersion 1.1\n\n{terms}\n\n{exhibit}",
            "b/LICENSE": f"The Artistic License\n\n{terms}\n\n{clause.replace('Neither', 'Not')}",
            "c/LICENSE": f"Mozilla Public License Version 2.0\n\n{terms}\n\n{gpl_mention}",
            "d/LICENSE": f"{get_longest_template('MIT')}\n\nBut only on these terms: {terms}",
            "e/LICENSE": "Copyright (c) 2020 Some Body\n" * 99
            + get_longest_template("MIT"),
            "e/old.c": exhibit,
        },
    )
    unknown = "NOASSERTION"
    primary_licenses = [primary for _, (primary, *_) in sorted(actual.items())]
    assert primary_licenses == [unknown, unknown, "MPL-2.0", unknown, "MIT", unknown]
    assert actual["a/LICENSE"][2] == [unknown] and actual["d/LICENSE"][2] == [
        "MIT",
        unknown,
    ]


def test_corpus_scan_matches_reference_directory_traversal(spark, medium_tables):
    notices = {
        APACHE: "Apache-2.0",
        MIT: "MIT",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "All rights reserved.": ALL_RIGHTS_RESERVED,
    }
    files, declared = [], {}
    documents_df = queries.read_corpus_table(spark, medium_tables, "documents")
    for n, text, source in documents_df.select("doc_id", "text", "source").collect():
        licenses = {name for notice, name in notices.items() if notice in text}
        name = (
            f"LICENSE-{n}"
            if licenses - {ALL_RIGHTS_RESERVED} and n % 5 < 2
            else f"{n}.txt"
        )
        path = "/".join([str(n % 2), str(n % 3), str(n % 7)][: n % 4] + [name])
        files.append((source, path, text))
        declared[source, path] = licenses - {ALL_RIGHTS_RESERVED} or licenses

    def resolve_licenses(source: str, path: str) -> tuple:
        licenses = declared[source, path]
        path_parts = path.split("/")
        if "LICENSE" in path or licenses - {ALL_RIGHTS_RESERVED}:
            return "license_file" if "LICENSE" in path else "header", sorted(licenses)
        for depth in reversed(range(len(path_parts))):
            prefix = "/".join([*path_parts[:depth], "LICENSE"])
            if inherited := [
                declared[s, p]
                for s, p in declared
                if s == source and p.startswith(prefix)
            ]:
                return "inherited", sorted(set().union(*inherited))
        return ("header", [ALL_RIGHTS_RESERVED]) if licenses else (None, None)

    rows = scan_licenses(make_df(spark, files, FILE_SCHEMA)).collect()
    assert {row[:2]: (row.license_origin, row.all_licenses) for row in rows} == {
        file: resolve_licenses(*file) for file in declared
    }
    assert all(row.license in (row.all_licenses or [None]) for row in rows)


def test_empty_input_returns_no_licenses(spark):
    assert scan_licenses(make_df(spark, [], FILE_SCHEMA)).count() == 0
