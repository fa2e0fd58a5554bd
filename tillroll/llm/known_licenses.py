"""The default reference licences for licence scanning."""

from collections.abc import Iterator
from itertools import product
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Ordered from lowest to highest precedence. Any licence overrides "all rights reserved".
LICENSE_CATEGORIES = (
    "reserved",
    "public_domain",
    "permissive",
    "copyleft",
    "restricted",
)

# Full texts and standard headers, each in a file named by its SPDX identifier.
_LICENSE_TEXTS_DIR = Path(__file__).parent / "license_texts"
# Phrases that precede the licence name in a one-line notice.
_NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "This work is licensed under",
)
_GNU_LICENSES = (
    ("GPL", "GNU General Public License", 2),
    ("GPL", "GNU General Public License", 3),
    ("LGPL", "GNU Lesser General Public License", 2.1),
    ("LGPL", "GNU Lesser General Public License", 3),
    ("AGPL", "GNU Affero General Public License", 3),
)
# The standard file header notice for GNU licences.
_GNU_NOTICE_TEMPLATE = """This {work} is free software: you can redistribute it and/or modify it under the
terms of the {name} as published by the Free Software Foundation, either version {version} of the
License, or (at your option) any later version."""
_CREATIVE_COMMONS_ELEMENTS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}


def known_licenses(spark: SparkSession) -> DataFrame:
    """Return ``license_id``, ``terms`` and ``text`` for full licence texts and one-line notices."""
    rows = [("LicenseRef-All-Rights-Reserved", "reserved", "All rights reserved.")]
    for license_id, category, names in _iter_licenses():
        texts = [f"SPDX-License-Identifier: {license_id}"]
        texts += map(" ".join, product(_NOTICE_PREFIXES, ("", "the"), names))
        if (path := _LICENSE_TEXTS_DIR / f"{license_id}.txt").exists():
            titles = ("", names[0], f"The {names[0]} ({license_id})")
            texts += [
                f"{title}\n{path.read_text(encoding='utf-8')}" for title in titles
            ]
        rows += [(license_id, category, text) for text in texts]
    rows += _iter_gnu_or_later_notices()
    return spark.createDataFrame(
        pa.table(list(zip(*rows)), ["license_id", "terms", "text"])
    )


def _iter_gnu_or_later_notices() -> Iterator[tuple[str, str, str]]:
    for short_name, name, version in _GNU_LICENSES:
        license_id = f"{short_name}-{version:.1f}-or-later"
        yield license_id, "copyleft", f"SPDX-License-Identifier: {license_id}"
        for work in ("program", "library", "file"):
            yield license_id, "copyleft", _GNU_NOTICE_TEMPLATE.format(
                work=work, name=name, version=version
            )


def _iter_licenses() -> Iterator[tuple[str, str, list[str]]]:
    for short_name in ("MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause", "Zlib"):
        yield short_name, "permissive", [f"{short_name} License", short_name]
    names = ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0"]
    yield "Apache-2.0", "permissive", names
    yield "MPL-2.0", "copyleft", ["Mozilla Public License, version 2.0", "MPL 2.0"]
    yield "Unlicense", "public_domain", ["Unlicense"]
    yield "CC0-1.0", "public_domain", ["CC0 1.0", "CC0"]
    for short_name, name, version in _GNU_LICENSES:
        names = [
            f"{name}, version {version}",
            f"{name} v{version:.1f}",
            f"{short_name}v{version}",
        ]
        yield f"{short_name}-{version:.1f}-only", "copyleft", names
    for short_name in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND"):
        category = {"BY": "permissive", "BY-SA": "copyleft"}.get(
            short_name, "restricted"
        )
        full_name = "-".join(map(_CREATIVE_COMMONS_ELEMENTS.get, short_name.split("-")))
        for version in ("3.0", "4.0"):
            names = [
                f"CC {short_name} {version}",
                f"Creative Commons {full_name} {version} License",
            ]
            yield f"CC-{short_name}-{version}", category, names
