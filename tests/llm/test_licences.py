"""Tests for the licence classifier on held-out notices. All notices are synthetic."""

import re

import pytest

from playmeter.llm.licence_templates import NOTICES
from playmeter.llm.licences import UNKNOWN, scan_licences, train_licence_model
from playmeter.llm.queries import read_table
from tests.llm.corpus import (
    to_multiset,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
)

HELD_OUT_CASES = {
    "Copyright 2031 Nobody Ltd. All Rights Reserved": "proprietary",
    "© Niemand GmbH, alle Rechte vorbehalten.": "proprietary",
    "Our tool is released under the MIT licence, enjoy!": "MIT",
    "Permission is hereby granted, free of charge, to any person obtaining\na copy of this software and associated\n"
    "documentation files, to deal in it": "MIT",
    " * Licensed under the Apache\n * License, Version 2.0; see the notice file": "Apache",
    "Foo is licensed under the GNU General Public License, version 2 or later.": "GPL",
    "Bar is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
    "Public License.": "LGPL",
    "The server is under the GNU Affero General Public License, version 3 only.": "AGPL",
    "Photos licensed under CC BY-NC 3.0 by their authors.": "CC-BY-NC",
    "The map is licensed under CC BY-SA 4.0 as well.": "CC-BY-SA",
    "The data is licensed under a Creative Commons Attribution 4.0 International License.": "CC-BY",
    "// SPDX-License-Identifier: BSD-2-Clause": "BSD",
    "This file is subject to the terms of the Mozilla Public License, v. 2.0": "MPL",
    "Er kam mit einer License zum MIT.": UNKNOWN,
    "An Apache helicopter flew under the bridge.": UNKNOWN,
    "All tables are reserved; know your rights.": UNKNOWN,
    "Released under the Frobnicator Public License, version 9.": UNKNOWN,
}
IN_SAMPLE_CASES = {
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC",
    "This work is licensed under the GNU General Public License, version 3.": "GPL",
    "Licensed under the Apache License, Version 2.0.": "Apache",
    "Released under the MIT License.": "MIT",
    "All rights reserved.": "proprietary",
}


@pytest.fixture(scope="module")
def sample(spark, data_root):
    return read_table(spark, str(data_root / "sf0.01"), "documents")


@pytest.fixture(scope="module")
def model(spark, sample):
    return train_licence_model(
        make_documents_df(spark, make_edge_case_rows()).unionByName(
            sample, allowMissingColumns=True
        )
    )


def test_classifies_held_out_notices_and_rejects_hard_negatives(spark, model):
    results = (
        scan_licences(make_documents_df(spark, enumerate(HELD_OUT_CASES)), model)
        .orderBy("doc_id")
        .collect()
    )
    assert (
        dict(zip(HELD_OUT_CASES, (row.family for row in results), strict=True))
        == HELD_OUT_CASES
    )


def test_detects_sample_notices_without_false_positives(sample, model):
    for row in scan_licences(sample, model).join(sample, "doc_id").collect():
        assert set(row.families) >= {
            family for notice, family in IN_SAMPLE_CASES.items() if notice in row.text
        }
        assert not row.families or re.search("Licens|reserved", row.text)


def test_edge_case_rows_are_unknown_and_long_text_is_fully_scanned(spark, model):
    long_text = f"All rights reserved.\n{generate_text(1, 40_000)}\n\n{generate_text(2, 5_000)} Released under the MIT License."
    results = scan_licences(
        make_documents_df(
            spark, [(1, long_text), (1, long_text), *make_edge_case_rows()]
        ),
        model,
    ).collect()
    assert [
        [notice[:2] for notice in row.notices] for row in results if row.doc_id == 1
    ] == [[(0, "proprietary"), (2, "MIT")]] * 2
    assert [row[1:] for row in results if row.doc_id != 1] == [
        (UNKNOWN, None, None, [], [])
    ] * len(make_edge_case_rows())


def test_model_can_be_trained_on_empty_corpus(spark):
    empty_corpus_model = train_licence_model(make_documents_df(spark, []))
    assert scan_licences(make_documents_df(spark, []), empty_corpus_model).isEmpty()
    assert to_multiset(
        scan_licences(
            make_documents_df(spark, enumerate(IN_SAMPLE_CASES)), empty_corpus_model
        ),
        "doc_id",
        "family",
    ) == to_multiset(enumerate(IN_SAMPLE_CASES.values()))


def test_every_notice_contains_its_keyword():
    assert all(
        keyword in re.findall(r"\w+", text.lower())
        for notices in NOTICES.values()
        for keyword, text in notices
    )
