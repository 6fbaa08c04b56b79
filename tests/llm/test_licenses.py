"""Tests for license detection regardless of formatting. All copyright holders are fictional."""

import hashlib
import textwrap

from orderlake.llm import known_licenses, queries
from orderlake.llm.known_licenses import ALL_RIGHTS_RESERVED
from orderlake.llm.licenses import builtin_licenses, read_licenses, scan_licenses
from tests.compare import make_dataframe, plan_of, rows
from tests.llm import corpus
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    PYTHON_OPERATORS,
    make_documents,
    generate_prose,
)

UNTITLED_LICENSE_TEXTS = {
    name: text
    for name, text in known_licenses.iter_license_texts()
    if text.startswith("\n")
}
MIT = UNTITLED_LICENSE_TEXTS["MIT"]
BSD = UNTITLED_LICENSE_TEXTS["BSD-3-Clause"]


def scan_license_rows(spark, texts, licenses_df=None):
    scanned_df = scan_licenses(make_documents(spark, texts), licenses_df)
    return rows(scanned_df.orderBy("doc_id").select("license", "notices"))


def test_matching_ignores_formatting_case_copyright_lines_and_spelling_variants(spark):
    commented = textwrap.indent(textwrap.fill(MIT, 23), " * ").replace("\n", "\r\n")
    respelled = (
        MIT.replace("sublicense", "sub-licence")
        .replace(" and ", " & ")
        .replace('"', "”")
    )
    bulleted = BSD.replace("\n1.", "\n *").replace("\n2.", "\n(b)")
    bulleted = bulleted.replace("HOLDER OR", "OWNER OR").replace(
        "the copyright holder", "Eli Ltd"
    )
    texts = [
        f"MIT License\n\nCopyright (c) 2021 Ann Example\n{MIT}",
        f"/* © Example Ltd\n{commented} */",
        f"The MIT Licence (MIT)\nCOPYRIGHT 1999-2004 Bo\n(C) 2005 Cy\n{respelled.upper()}",
        f"Copyright (c) <year> <owner>. All rights reserved.\n{bulleted}",
    ]
    assert [name for name, _ in scan_license_rows(spark, texts)] == [
        "MIT",
        "MIT",
        "MIT",
        "BSD-3-Clause",
    ]


def test_modified_licenses_and_bare_mentions_do_not_match(spark):
    texts = [
        MIT.replace("free of charge", "for a fee"),
        f"{MIT} The Software shall be used for good.",
        "This is not licensed under the MIT License.",
        "The MIT License",
    ]
    assert scan_license_rows(spark, texts) == [(None, [])] * len(texts)


def test_detects_notice_lines_and_paragraphs_in_long_documents(spark):
    filler = "\n".join(generate_prose(50, seed) for seed in range(3_000))
    notices = (
        "# SPDX-License-Identifier: MPL-2.0\nCopyright 2020 Dee. All rights reserved."
    )
    texts = [
        f"{filler}\n{notices}",
        f"{filler}\n \n{MIT}\n\n{filler}\nReleased under the GPLv3",
    ]
    assert scan_license_rows(spark, texts) == [
        (None, [ALL_RIGHTS_RESERVED, "MPL-2.0"]),
        (None, ["GPL-3.0", "MIT"]),
    ]


def test_detects_gnu_spdx_tags_with_any_suffix(spark):
    tags = {
        "GPL-2.0-only": "GPL-2.0",
        "GPL-2.0+": "GPL-2.0",
        "AGPL-3.0-or-later": "AGPL-3.0",
    }
    texts = [f"// SPDX-License-Identifier: {tag}\nint main;" for tag in tags]
    assert scan_license_rows(spark, texts) == [(None, [name]) for name in tags.values()]


def test_each_builtin_text_matches_its_own_license(spark):
    names, texts = zip(*known_licenses.iter_license_texts())
    assert tuple(name for name, _ in scan_license_rows(spark, texts)) == names


def test_normalization_is_compatible_with_builtin_digests(spark):
    text = """Copyright (C) 2007 Fay. All rights reserved.\r\n  1. The Licence & its <https://x>
        b) copyright owner (c) 2.0\r(c) You must. IN NO EVENT SHALL Fay BE LIABLE. É"""
    normalized = "thelicenseanditshttpxcopyrightholderc20youmustinnoeventshallbeliableé"
    [(_, digest, *_)] = rows(scan_licenses(make_documents(spark, [text])))
    assert digest == hashlib.sha256(normalized.encode()).hexdigest()


def test_loads_custom_licenses_from_directory(spark, tmp_path, as_if_large):
    for name in ("House-1.0", "House-1.0-copy"):
        (tmp_path / f"{name}.txt").write_text("Use it\nas you like.")
    (tmp_path / "Blank.txt").write_text("...")
    licenses_df = builtin_licenses(spark).union(read_licenses(spark, str(tmp_path)))
    results = scan_license_rows(spark, ["USE IT,\nas you\nlike!", MIT, ""], licenses_df)
    assert [name for name, _ in results] == ["House-1.0", "MIT", None]


def test_null_empty_and_duplicate_rows_are_reported_once(spark):
    docs_df = make_dataframe(
        spark,
        DOCUMENT_SCHEMA,
        [(1, None), (2, ""), (None, MIT), (3, "A-b c"), (3, "A-b c")],
    )
    scanned_df = scan_licenses(
        corpus.add_placeholder_columns(docs_df, "license digest lines part notices")
    )
    empty_digest, abc_digest = (
        hashlib.sha256(normalized).hexdigest() for normalized in (b"", b"abc")
    )
    [null_id_row, *other_rows] = rows(scanned_df.orderBy("doc_id"))
    assert null_id_row[2] == "MIT"
    assert other_rows == [
        (1, empty_digest, None, []),
        (2, empty_digest, None, []),
        (3, abc_digest, None, []),
    ]


def test_detects_sample_notices_without_python_udfs(spark, tables):
    data_dir = str(tables / "sf0.01")
    license_by_notice = {
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "All rights reserved.": ALL_RIGHTS_RESERVED,
        "Released under the MIT License.": "MIT",
    }
    expected = {
        doc_id: [
            name
            for notice, name in license_by_notice.items()
            if notice in text.split("\n")
        ]
        for doc_id, text in corpus.read_rows(data_dir, "documents", "doc_id", "text")
    }
    scanned_df = queries.document_licenses(spark, data_dir)
    assert (
        any(expected.values())
        and dict(rows(scanned_df.select("doc_id", "notices"))) == expected
    )
    assert not [name for name in PYTHON_OPERATORS if name in plan_of(scanned_df)]
