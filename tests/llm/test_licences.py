"""Tests for licence detection by canonical digest. All copyright holders are fictional."""

import re
import textwrap

from pinkslip.llm import queries
from pinkslip.llm.licence_texts import BSD_3_CLAUSE, MIT, MPL_HEADER
from pinkslip.llm.licences import scan_licences
from pinkslip.llm.tables import DOCUMENTS
from tests.llm.support import documents, generate_text
from tests.support import (
    LARGE_DATA_SPARK_CONF,
    assert_same_rows,
    create_df,
    read_table,
    settings,
    collect_tuples,
)


def scanned(spark, texts, licences_df=None):
    result_df = scan_licences(documents(spark, enumerate(texts)), licences_df).orderBy(
        "doc_id"
    )
    return collect_tuples(result_df, "licence", "licences")


def test_matching_ignores_layout_case_copyright_lines_and_spelling_variants(spark):
    bsd_owner_variant = BSD_3_CLAUSE.replace("HOLDER", "OWNER")
    variants = {
        f"MIT License\n\nCopyright (c) 2021 Ada Example\n\n{MIT}": "MIT",
        f"© Example Ltd\r\nAll rights reserved.\r\n{MIT.upper()}": "MIT",
        MIT.replace("sublicense", "sub-licence")
        .replace('"', "”")
        .replace(" and ", " & "): "MIT",
        textwrap.indent(
            f"Copyright 1999 Bo Example\n{BSD_3_CLAUSE}", " * "
        ): "BSD-3-Clause",
        BSD_3_CLAUSE.replace("1. ", "* ").replace("2. ", "(b) "): "BSD-3-Clause",
        MPL_HEADER.replace("https", "http"): "MPL-2.0",
        **{textwrap.fill(MIT, width): "MIT" for width in range(20, 80)},
        **{textwrap.fill(MPL_HEADER, width): "MPL-2.0" for width in range(40, 90)},
        **{
            "\n".join(
                textwrap.fill(paragraph, width)
                for paragraph in bsd_owner_variant.split("\n\n")
            ): "BSD-3-Clause"
            for width in range(20, 80)
        },
    }
    assert [licence for licence, _ in scanned(spark, variants)] == list(
        variants.values()
    )


def test_modified_licence_terms_do_not_match(spark):
    modified_texts = [
        MIT.replace("free of charge", "for a fee"),
        MIT + " Not for resale.",
        MIT[:-40],
    ]
    modified_texts += [
        "This is not released under the MIT License.",
        "Licensed under the Apache License, Version 1.0.",
    ]
    assert scanned(spark, modified_texts) == [(None, [])] * len(modified_texts)


def test_detects_line_and_paragraph_notices_in_long_text(spark):
    text = f"{generate_text(100_000, 1)}\nReleased under the MIT licence\n\n{MPL_HEADER}\n\n{generate_text(9, 2)}"
    assert scanned(spark, [text]) == [(None, ["MIT", "MPL-2.0"])]


def test_handles_custom_licences_and_edge_case_rows(spark):
    custom_licences_df = create_df(
        spark,
        "licence string, text string",
        [("B", "Ours."), ("A", "ours"), ("Blank", "..."), ("No", None)],
    )
    rows = [(1, None), (2, ""), (3, "..."), *[(4, "OURS")] * 9, (None, "ours!")]
    with settings(spark, LARGE_DATA_SPARK_CONF):
        result_df = scan_licences(documents(spark, rows), custom_licences_df).drop(
            "digest"
        )
        assert_same_rows(
            result_df,
            [
                (1, None, []),
                (2, None, []),
                (3, None, []),
                (4, "A", ["A"]),
                (None, "A", ["A"]),
            ],
        )
    assert scanned(spark, [], custom_licences_df) == []


def test_detects_notices_in_sample_data_without_python_udfs(spark, medium_data, capsys):
    notices = {
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "All rights reserved.": "LicenseRef-All-Rights-Reserved",
        "Released under the MIT License.": "MIT",
    }
    result_df = queries.document_licences(spark, medium_data)
    licences_by_doc = dict(collect_tuples(result_df, "doc_id", "licences"))
    for row in read_table(medium_data, DOCUMENTS):
        assert {
            notices[line] for line in row["text"].split("\n") if line in notices
        } <= set(licences_by_doc[row["doc_id"]])
        assert (
            not licences_by_doc[row["doc_id"]]
            or "icense" in row["text"].lower()
            or "rights" in row["text"].lower()
        )
    result_df.explain()
    assert not re.search("Python|Arrow", capsys.readouterr().out)
