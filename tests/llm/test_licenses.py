"""Tests for license detection, including which text variations still match and which do not."""

import re
import textwrap
from importlib.resources import files

from starmart.llm import queries
from starmart.llm.license_catalog import ALL_RIGHTS_RESERVED_ID, known_licenses
from starmart.llm.licenses import scan_licenses
from tests.llm import plain
from tests.support import assert_same_rows, create_df


def read_license_text(license_id):
    return (
        files("starmart.llm")
        .joinpath("license_texts", f"{license_id}.txt")
        .read_text(encoding="utf-8")
    )


def detect_licenses(spark, texts, catalog=None):
    rows = (
        scan_licenses(plain.create_documents_df(spark, enumerate(texts)), catalog)
        .orderBy("doc_id")
        .collect()
    )
    return [(row.license_id, row.license_ids) for row in rows]


def test_detects_license_despite_formatting_and_spelling_variants(spark):
    mit = read_license_text("MIT")
    bsd = read_license_text("BSD-3-Clause")
    # The copyright holders are fictional.
    variants = {
        f"The MIT Licence (MIT)\n\nCopyright (c) 2019-2024 Ada Example\n\n{mit}": "MIT",
        mit.upper().replace("\n", "\r\n").replace('"', "”"): "MIT",
        textwrap.indent(f"© Example Ltd\n{textwrap.fill(mit, 25)}", " * "): "MIT",
        mit.replace("sublicense", "sub-licence").replace(" and ", " & "): "MIT",
        f"Copyright 2001 Example Corp.\nAll rights reserved.\n\n{bsd}": "BSD-3-Clause",
        re.sub(r"(?m)^\d\.", "  *", bsd).replace(
            "COPYRIGHT HOLDER OR", "COPYRIGHT OWNER OR"
        ): "BSD-3-Clause",
        read_license_text("Zlib")
        .replace(", ", ",\n")
        .replace("ledgment", "ledgement"): "Zlib",
    }
    assert [full_match for full_match, _ in detect_licenses(spark, variants)] == list(
        variants.values()
    )


def test_modified_license_does_not_match(spark):
    mit = read_license_text("MIT")
    modified = [
        mit.replace("free of charge", "for a fee"),
        mit + "No resale.",
        mit[:500],
        "Not licensed under MIT.",
    ]
    assert detect_licenses(spark, modified) == [(None, [])] * 4


def test_detects_notices_in_lines_or_paragraphs_of_longer_text(spark):
    texts = [
        "words " * 300_000
        + "\n# SPDX-License-Identifier: MPL-2.0\nmore\nAll Rights Reserved",
        "Title\n\nThis work is licenced under a Creative Commons\nAttribution 4.0 International Licence.\n\nThe end",
        "Licensed under the Apache License, Version 2.0.",
    ]
    expected = [
        (None, [ALL_RIGHTS_RESERVED_ID, "MPL-2.0"]),
        (None, ["CC-BY-4.0"]),
        ("Apache-2.0", ["Apache-2.0"]),
    ]
    assert detect_licenses(spark, texts) == expected


def test_detects_standard_source_file_headers(spark):
    # The copyright holder is fictional.
    headers = {
        """/*
         * Copyright 2020 Example Ltd
         *
         * Licensed under the Apache License, Version 2.0 (the "License");
         * you may not use this file except in compliance with the License.
         * You may obtain a copy of the License at
         *
         *     https://www.apache.org/licenses/LICENSE-2.0
         */""": "Apache-2.0",
        """# This library is free software; you can redistribute it and/or
        # modify it under the terms of the GNU Lesser General Public
        # License as published by the Free Software Foundation; either
        # version 2.1 of the License, or (at your option) any later version.""": "LGPL-2.1-or-later",
        """-- This Source Code Form is subject to the terms of the Mozilla Public
        -- License, v. 2.0. If a copy of the MPL was not distributed with this
        -- file, You can obtain one at https://mozilla.org/MPL/2.0/.""": "MPL-2.0",
        "// SPDX-License-Identifier: GPL-2.0-only": "GPL-2.0-only",
    }
    detected = detect_licenses(spark, [f"{header}\n\nmain()" for header in headers])
    assert detected == [(None, [license_id]) for license_id in headers.values()]


def test_job_loads_additional_licenses_from_directory(spark, tmp_path):
    # The license is fictional.
    clauses = [
        f"{number}. Whilst clause {number} holds, you may share this work."
        for number in range(1, 60)
    ]
    (tmp_path / "licences").mkdir()
    (tmp_path / "licences" / "Long-1.0+.txt").write_text("\n\n".join(clauses))
    texts = [
        "\n".join(clauses).replace("Whilst", "WHILE"),
        "\n".join(clauses[1:]),
        read_license_text("ISC"),
    ]
    plain.create_documents_df(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    licenses_df = queries.document_licenses(
        spark, str(tmp_path), str(tmp_path / "licences")
    )
    assert_same_rows(
        licenses_df.select("doc_id", "license_id"),
        [(0, "Long-1.0+"), (1, None), (2, "ISC")],
    )


def test_article_is_not_merged_into_license_name(spark):
    detected = detect_licenses(
        spark, ["Released under a GPL-3.0", "Released under AGPL-3.0"]
    )
    assert [full_match for full_match, _ in detected] == ["GPL-3.0", "AGPL-3.0"]


def test_known_licenses_have_unique_digests(spark):
    catalog = known_licenses(spark).collect()
    detected = detect_licenses(spark, [row.text for row in catalog])
    assert [full_match for full_match, _ in detected] == [
        row.license_id for row in catalog
    ]


def test_custom_catalog_with_duplicates_and_nulls_works_without_broadcast(
    spark, no_broadcast
):
    catalog_rows = [
        ("B", "Do as you please"),
        ("A", "do as you please!"),
        ("C", None),
        ("D", "..."),
        (None, "one"),
    ]
    catalog = create_df(spark, catalog_rows, "license_id string, text string")
    detected = detect_licenses(
        spark, ["DO AS YOU\nPLEASE", *plain.EDGE_CASE_TEXTS], catalog
    )
    assert detected == [("A", ["A", "B"])] + [(None, [])] * len(plain.EDGE_CASE_TEXTS)


def test_counts_duplicate_rows_and_handles_empty_input(spark):
    rows = [(1, "one"), (1, "one"), (1, "two"), (None, None)]
    docs = plain.create_documents_df(spark, rows).selectExpr(
        "*", "1 AS digest", "2 AS lines"
    )
    assert_same_rows(
        scan_licenses(docs).select("doc_id", "copies"), [(1, 2), (1, 1), (None, 1)]
    )
    assert scan_licenses(plain.create_documents_df(spark, [])).collect() == []


def test_job_detects_notices_in_sample_data(spark, sample_dir):
    notices = {
        "All rights reserved.": ALL_RIGHTS_RESERVED_ID,
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Released under the MIT License.": "MIT",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    }

    def normalize(line):
        return re.sub(r"\W", "", line.lower())

    id_by_notice = {
        normalize(notice): license_id for notice, license_id in notices.items()
    }
    expected = [
        (
            doc_id,
            sorted(
                {
                    id_by_notice[line]
                    for line in map(normalize, text.split("\n"))
                    if line in id_by_notice
                }
            ),
        )
        for doc_id, text in plain.table(sample_dir, "documents", "doc_id", "text")
    ]
    assert any(license_ids for _, license_ids in expected)
    assert_same_rows(
        queries.document_licenses(spark, sample_dir).select("doc_id", "license_ids"),
        expected,
    )
