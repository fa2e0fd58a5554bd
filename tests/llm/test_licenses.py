import textwrap
from collections import Counter

from tests.llm.support import EDGE_CASE_ROWS, create_documents_df
from tests.support import read_table_rows
from tillroll.llm import queries
from tillroll.llm.known_licenses import known_licenses
from tillroll.llm.licenses import scan_licenses

RESERVED = "LicenseRef-All-Rights-Reserved"
NOTICES = {
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
    "All rights reserved.": RESERVED,
    "Released under the MIT License.": "MIT",
}


def collect_license_scan(spark, texts, licenses_df=None):
    result = scan_licenses(
        create_documents_df(spark, list(enumerate(texts))), licenses_df
    )
    return [row[1:] for row in sorted(result.collect())]


def test_each_known_license_text_matches_only_its_own_license(spark):
    licenses = known_licenses(spark).collect()
    expected = [([row.license_id], row.terms, True) for row in licenses]
    assert collect_license_scan(spark, [row.text for row in licenses]) == expected


def test_matching_ignores_formatting_spelling_and_copyright_but_not_wording(
    spark, cluster_like
):
    full_texts = {
        r.license_id: r.text
        for r in known_licenses(spark).collect()
        if r.text[0] == "\n"
    }
    mit = full_texts["MIT"]
    bsd = full_texts["BSD-3-Clause"]
    # The copyright holders are fictitious.
    mit_variants = [
        *(textwrap.fill(mit, width) for width in range(20, 60)),
        "MIT Licence\r\n\r\nCopyright (c) 2019 Quendt & Co.\r\n"
        + mit.replace("\n", "\r\n"),
        textwrap.indent("© Blatt Ltd" + mit.upper(), " * "),
        mit.replace("sublicense", "sub-licence")
        .replace('"', "“")
        .replace("HOLDERS", "owners"),
    ]
    assert collect_license_scan(spark, mit_variants) == [
        (["MIT"], "permissive", True)
    ] * len(mit_variants)
    bulleted_bsd = (
        bsd.replace("1. ", "* ").replace("2. ", "(b) ").replace("AND CON", "& CON")
    )
    bsd_with_copyright = f"Copyright 2001 Blatt\nAll rights reserved.{bulleted_bsd}"
    cases = {
        bsd_with_copyright: (["BSD-3-Clause"], "permissive", True),
        f"A preface.\n\n{textwrap.fill(mit)}\n\nMore.": (["MIT"], "permissive", False),
        mit.replace("free of charge", "for a fee"): ([], None, False),
        "It was never released under the MIT License.": ([], None, False),
        "\n".join(NOTICES): (
            sorted({*NOTICES.values()} - {RESERVED}),
            "restricted",
            False,
        ),
        "word " * 400_000 + "\nall rights reserved": ([RESERVED], "reserved", False),
    }
    assert collect_license_scan(spark, cases) == list(cases.values())


def test_detects_multi_paragraph_license_in_source_file_header(spark):
    def make_source_file(header):
        # The copyright holder and source code are fictitious.
        comment = textwrap.indent(
            f"Copyright 2020 Blatt\n{header}", " * ", lambda line: True
        )
        return f"// Adds numbers.\n\n/*\n{comment}\n */\nint add(int a, int b);\n"

    licenses = known_licenses(spark).collect()
    headers = [
        row for row in licenses if row.text[0] == "\n" or "free software" in row.text
    ]
    assert {"MIT", "BSD-3-Clause", "Apache-2.0", "MPL-2.0", "LGPL-2.1-or-later"} < {
        row.license_id for row in headers
    }
    expected = {
        make_source_file(row.text): ([row.license_id], row.terms, False)
        for row in headers
    }
    mit = next(row.text for row in headers if row.license_id == "MIT")
    for altered in (
        mit.replace("\n\n", "\n\nNot for profit.\n\n", 1),
        mit.rpartition("\n\n")[0],
    ):
        expected[make_source_file(altered)] = ([], None, False)
    assert collect_license_scan(spark, expected) == list(expected.values())


def test_handles_edge_case_rows_and_custom_license_table(spark):
    entries = [("Own", "house", "Twice: the same row!")] * 2
    entries += [("Blank", None, "?"), ("No", "x", None)]
    licenses_df = spark.createDataFrame(
        entries, "license_id string, terms string, text string"
    )
    result = scan_licenses(
        create_documents_df(spark, EDGE_CASE_ROWS), licenses_df
    ).collect()
    assert Counter((row.doc_id, *row.licenses, row.terms) for row in result) == Counter(
        (i, "Own", "house") if i == 9007 else (i, None) for i, _ in EDGE_CASE_ROWS
    )
    assert collect_license_scan(spark, []) == []
    assert collect_license_scan(spark, NOTICES, licenses_df.limit(0)) == [
        ([], None, False)
    ] * len(NOTICES)


def test_query_detects_license_notices_in_sample_data(spark, medium_data):
    def normalize(line):
        return "".join(filter(str.isalnum, line.lower()))

    def find_licenses(text):
        return [
            name
            for line, name in NOTICES.items()
            if normalize(line) in map(normalize, text.split("\n"))
        ]

    expected = {
        doc["doc_id"]: find_licenses(doc["text"])
        for doc in read_table_rows(medium_data, "documents")
    }
    actual = queries.license_scan(spark, medium_data).collect()
    assert (
        any(expected.values())
        and {row.doc_id: row.licenses for row in actual} == expected
    )
