"""Tests for PII detection against reference Python regexes. All addresses and numbers are synthetic."""

import random
import re

from playmeter.llm.personal_data import find_personal_data
from playmeter.sources.files import materialize
from tests.llm.corpus import (
    to_multiset,
    make_documents_df,
    make_edge_case_rows,
    get_physical_plan,
)


def extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def is_luhn_valid(value: str) -> bool:
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 13 <= len(extract_digits(value)) <= 19 and is_luhn_valid(value),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}
FRAGMENTS = (
    *("a@b.c", "_x", "@", ".", ".", "-", " ", " ", "+", "(", ")", "😀", "é", "\n", "٣"),
    *(
        "1",
        "25",
        "256",
        "0000000000255",
        "10.0.0.1",
        "4111 1111 1111 1111",
        "4222222222222",
        "+1 (202) 555-0143",
    ),
)


def find_reference_spans(text: str) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_core_pii_spans_match_reference_regexes(spark):
    rng = random.Random(1)
    rows = [(n, "".join(rng.choices(FRAGMENTS, k=n % 40))) for n in range(1500)]
    rows += [
        (2000, "a@b.c_d@e.f"),
        (2001, "999.1.2.3.4"),
        (2002, "4111111111111111 7"),
        *make_edge_case_rows(),
    ]
    expected = [(doc_id, *find_reference_spans(text or "")) for doc_id, text in rows]
    results = find_personal_data(make_documents_df(spark, rows)).collect()
    assert {span[0] for row in expected for span in row[1:]} == set(REFERENCE_DETECTORS)
    assert to_multiset(
        (
            row.doc_id,
            *(span[:3] for span in row.spans if span.kind in REFERENCE_DETECTORS),
        )
        for row in results
    ) == to_multiset(expected)


def test_validates_additional_pii_by_checksum_and_context_and_masks_spans(spark):
    cases = {
        "pay GB82 WEST 1234 5698 7654 32 now": "pay <iban> now",
        "pay GB83WEST12345698765432 now": "pay GB83WEST12345698765432 now",
        "😀 DE89370400440532013000.": "😀 <iban>.",
        "SSN: 123-45-6789": "SSN: <ssn>",
        "SSN: 000-45-6789": "SSN: 000-45-6789",
        "part 123-45-6789": "part 123-45-6789",
        "(202) 555-0143 is my phone": "<local_phone> is my phone",
        "call about order 202-555-0143": "call about order 202-555-0143",
        "call +1 (202) 555-0143": "call <phone>",
        "é x@10.0.0.1 or 10.0.0.2, bye": "é <email> or <ip>, bye",
        None: "",
    }
    results = (
        find_personal_data(make_documents_df(spark, enumerate(cases)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.masked_text for row in results] == list(cases.values())


def test_context_adjusts_core_pii_score_without_dropping_span(spark):
    texts = ["version 1.2.3.4", "1.2.3.4", "client 1.2.3.4", f"client{' ' * 50}1.2.3.4"]
    results = (
        find_personal_data(make_documents_df(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.spans[0].score for row in results] == [0.3, 0.6, 0.95, 0.6]


def test_fully_scans_texts_with_long_runs_or_many_spans(spark):
    texts = [
        "a" * 300_000 + " @",
        "7" * 300_000 + ".1",
        "1 " * 150_000,
        "x@y" + ".z" * 150_000,
        "é a@b.c" * 20_000,
    ]
    results = (
        find_personal_data(make_documents_df(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [len(row.spans) for row in results] == [0, 0, 0, 1, 20_000]
    assert results[4].masked_text == "é <email>" * 20_000


def test_plan_has_no_python_udf_or_shuffle(spark):
    result_df = find_personal_data(materialize(make_documents_df(spark, [])))
    assert result_df.isEmpty()
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(result_df))
