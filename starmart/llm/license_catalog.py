"""Built-in license catalog: the full text of several short licenses, plus common license notices."""

from collections.abc import Iterator
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.rows import literal_rows

# Common names for each license, keyed by SPDX identifier.
LICENSE_NAMES = {
    "0BSD": ["BSD Zero Clause License", "Zero-Clause BSD"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License"],
    "CC0-1.0": ["CC0", "CC0 1.0 Universal"],
    "ISC": ["ISC License"],
    "MIT": ["MIT License", "MIT License (MIT)"],
    "Unlicense": [],
    "Zlib": ["zlib License"],
}

# Versioned licenses as (SPDX identifier prefix, full name, versions).
VERSIONED_LICENSES = [
    ("AGPL", "GNU Affero General Public License", ["3.0"]),
    ("Apache", "Apache License", ["2.0"]),
    ("EPL", "Eclipse Public License", ["1.0", "2.0"]),
    ("GFDL", "GNU Free Documentation License", ["1.2", "1.3"]),
    ("GPL", "GNU General Public License", ["2.0", "3.0"]),
    ("LGPL", "GNU Lesser General Public License", ["2.1", "3.0"]),
    ("MPL", "Mozilla Public License", ["1.1", "2.0"]),
    ("CC-BY", "Creative Commons Attribution", ["3.0", "4.0"]),
    ("CC-BY-NC", "Creative Commons Attribution-NonCommercial", ["3.0", "4.0"]),
    (
        "CC-BY-NC-ND",
        "Creative Commons Attribution-NonCommercial-NoDerivatives",
        ["3.0", "4.0"],
    ),
    (
        "CC-BY-NC-SA",
        "Creative Commons Attribution-NonCommercial-ShareAlike",
        ["3.0", "4.0"],
    ),
    ("CC-BY-ND", "Creative Commons Attribution-NoDerivatives", ["3.0", "4.0"]),
    ("CC-BY-SA", "Creative Commons Attribution-ShareAlike", ["3.0", "4.0"]),
]

# Phrases that precede the license name in a notice.
NOTICE_PREFIXES = [
    "Licensed under",
    "Released under",
    "Distributed under",
    "Distributed under the terms of",
    "This work is licensed under",
    "This project is licensed under",
    "This software is released under",
]

# The paragraph that identifies the license in each publisher's recommended source file header.
APACHE_HEADER = """
    Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
    with the License. You may obtain a copy of the License at
"""
APACHE_URL = "http://www.apache.org/licenses/LICENSE-2.0"
MOZILLA_HEADER = """
    This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
    distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.
"""
GNU_HEADER = """
    This {work} is free software: you can redistribute it and/or modify it under the terms of the {name} as published
    by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.
"""

ALL_RIGHTS_RESERVED_ID = "LicenseRef-all-rights-reserved"


def known_licenses(spark: SparkSession) -> DataFrame:
    """Return ``license_id`` and ``text`` for every built-in license text and notice."""
    return literal_rows(spark, _iter_license_texts(), "license_id string, text string")


def read_licenses(spark: SparkSession, licenses_dir: str) -> DataFrame:
    """Read ``license_id`` and ``text`` from a directory with one file per license, such as the SPDX License List.

    The license ID is the file name without its ``.txt`` extension.
    """
    license_id = F.regexp_replace("_metadata.file_name", r"\.txt\z", "").alias(
        "license_id"
    )
    return spark.read.text(licenses_dir, wholetext=True).select(
        license_id, F.col("value").alias("text")
    )


def _iter_license_headers() -> Iterator[tuple[str, str]]:
    yield from (("Apache-2.0", APACHE_HEADER + url) for url in ("", APACHE_URL))
    yield "MPL-2.0", MOZILLA_HEADER
    for id_prefix, name, versions in VERSIONED_LICENSES:
        for version in versions if id_prefix.endswith("GPL") else []:
            only, or_later = (
                f"{id_prefix}-{version}-only",
                f"{id_prefix}-{version}-or-later",
            )
            yield from (
                (license_id, f"SPDX-License-Identifier: {license_id}")
                for license_id in (only, or_later)
            )
            for work_type in ("program", "library", "file"):
                yield or_later, GNU_HEADER.format(
                    work=work_type, name=name, version=version.removesuffix(".0")
                )


def _iter_license_names() -> Iterator[tuple[str, list[str]]]:
    yield from LICENSE_NAMES.items()
    for id_prefix, name, versions in VERSIONED_LICENSES:
        for version in versions:
            version_variants = dict.fromkeys([version, version.removesuffix(".0")])
            templates = [
                f"{name} {{}}",
                f"{name}, version {{}}",
                f"{name} v{{}}",
                f"{id_prefix}v{{}}",
            ]
            aliases = [
                template.format(variant)
                for template in templates
                for variant in version_variants
            ]
            yield f"{id_prefix}-{version}", [
                *aliases,
                f"{name} {version} International License",
            ]


def _iter_license_texts() -> Iterator[tuple[str, str]]:
    yield ALL_RIGHTS_RESERVED_ID, "All rights reserved."
    yield from _iter_license_headers()
    for license_id, names in _iter_license_names():
        yield license_id, f"SPDX-License-Identifier: {license_id}"
        for name in [license_id, *names]:
            for prefix in NOTICE_PREFIXES:
                yield from (
                    (license_id, f"{prefix} {article}{name}.")
                    for article in ("", "the ")
                )
    for file in files(__package__).joinpath("license_texts").iterdir():
        license_id, body = file.name.removesuffix(".txt"), file.read_text(
            encoding="utf-8"
        )
        titles = [
            article + name
            for name in LICENSE_NAMES[license_id]
            for article in ("", "The ")
        ]
        yield from ((license_id, f"{title}\n\n{body}") for title in ["", *titles])
