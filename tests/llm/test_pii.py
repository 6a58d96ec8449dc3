"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starsift.llm import pii, pii_rules
from tests.llm.support import (
    EDGE_CASE_ROWS,
    INVALID_KEY_ROWS,
    assert_rows,
    make_documents_df,
    random_text,
)

CARD = "4111 1111 1111 1111"
FRAGMENTS = [
    *"a@.-+ ()é7",
    "x@y.z",
    "1.2.3.",
    "255",
    "256",
    "0000001",
    CARD,
    "+1 (555) 010",
]


def passes_luhn(digits):
    doubled = "".join(str(int(digit) * 2) for digit in digits[-2::-2])
    return sum(map(int, digits[::-2] + doubled)) % 10 == 0


def reference_pii_spans(text):
    rules = [
        (
            "email",
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda *_: True,
        ),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda match, _: max(map(int, match.split("."))) <= 255,
        ),
        (
            "card",
            r"[0-9]([ -]?[0-9])+",
            lambda _, d: 16 <= len(d) <= 19 and passes_luhn(d),
        ),
        ("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda _, digits: 8 <= len(digits) <= 15),
    ]
    return [
        (kind, *match.span())
        for kind, pattern, is_valid in rules
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


def make_context_cue_texts():
    """Build documents for bootstrapping context patterns.

    Seed matches support `reach me`, whose matches in turn support `member`.
    The `invoice` pattern never gains enough support.
    """
    snippets = [f"reach me: user{n}@example.org" for n in range(30)]
    snippets += [f"reach me: QX-{n}4471" for n in range(4)] + ["reach me: 555 010 0199"]
    snippets += [f"member QX-{n}4471" for n in range(4)] + ["member zz_top77"]
    snippets += [f"invoice 2024-{n}0017" for n in range(8)] + [
        "invoice user1@example.org"
    ] * 30
    snippets += [f"the 10.0.0.{n}" for n in range(8)] + [
        "the ISO-9001",
        "the " * 200,
        "QX-04471",
    ]
    return [
        (n, f"{random_text(n, 9)} {text} {random_text(-n, 9)}")
        for n, text in enumerate(snippets, 1)
    ]


def get_discovered_spans(spark, config):
    rows = pii.detect_pii(
        make_documents_df(spark, make_context_cue_texts()), config
    ).collect()
    for row in rows:
        assert [
            span[:3] for span in row.spans if span.kind != pii.DISCOVERED_KIND
        ] == reference_pii_spans(row.text)
    return [
        (row.text[span.start : span.end], span.confidence)
        for row in rows
        for span in row.spans
        if span.kind == pii.DISCOVERED_KIND
    ]


@settings(max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=15).map("".join))
def test_base_spans_match_reference_regexes(text):
    assert pii_rules.find_base_spans(text) == reference_pii_spans(text)


@pytest.mark.parametrize(
    "unit", ["a", "1", "1.", "a@", "@a", " @a.b", "+1 ", "1 ", "_"]
)
def test_scans_adversarial_input_in_linear_time(unit):
    text = unit * 200_000
    start_time = time.process_time()
    list(pii_rules.find_identifier_spans(text, pii_rules.find_base_spans(text)))
    assert time.process_time() - start_time < 10


def test_confidence_propagates_only_through_supported_patterns(spark, either_size):
    spans = get_discovered_spans(spark, pii.BootstrappingConfig())
    confidences = dict(spans)
    assert set(confidences) == {
        *(f"QX-{n}4471" for n in range(4)),
        "555 010 0199",
        "zz_top77",
    }
    assert 0.5 <= confidences["zz_top77"] < confidences["QX-04471"] < 1
    assert [entity for entity, _ in spans].count("QX-04471") == 3


def test_single_iteration_uses_only_seed_supported_patterns(spark):
    confidences = dict(
        get_discovered_spans(spark, pii.BootstrappingConfig(max_iterations=1))
    )
    assert "QX-04471" in confidences
    assert "zz_top77" not in confidences


def test_redaction_handles_edge_cases_and_duplicate_rows(spark):
    pii_text = f"\U0001f4da a.b@example.org, {CARD} or +1.2.30.255 0100!"
    rows = [
        (1, pii_text),
        (1, pii_text),
        (None, pii_text),
        *EDGE_CASE_ROWS,
        *INVALID_KEY_ROWS,
    ]
    redacted_df = pii.redact(pii.detect_pii(make_documents_df(spark, rows)))
    redacted_text = "\U0001f4da <EMAIL>, <CARD> or <PHONE>!"
    expected = [
        (doc_id, redacted_text if text == pii_text else text) for doc_id, text in rows
    ]
    assert_rows(redacted_df.select("doc_id", "text"), expected)
