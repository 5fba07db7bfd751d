"""Test PII detection and redaction. All names, addresses, numbers and keys here are synthetic."""

import random
import re

import numpy as np
import pytest

from salesmart.llm.label_model import estimate_reliabilities, fit_classifier
from salesmart.llm.personal_data import find_personal_data, label_candidates
from tests.llm.corpus import (
    collect_and_check,
    documents,
    sort_rows,
    with_edge_case_rows,
)

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"aé🙂@..+- ()\n",
    *"1|25|256|0007|a@b.c|1.2.3|4111 1111|+1 555 0100".split("|"),
]
REDACTIONS = {
    "🙂 a@b.org+c@d.org, 10.0.0.1": "🙂 [EMAIL][EMAIL], [IP]",
    "+3056 9309 0259 04 or 1.2.3.4@5.6.7.8 then": "[PHONE][CARD] or [EMAIL][IP][IP] then",
    "call +1 (415) 555-0134 or call (415) 555-0199": "call [PHONE] or call [LOCAL_PHONE]",
    "Dear Maria Keller, ask Mr. Xavor Quill.": "Dear [PERSON], ask Mr. [PERSON].",
    "ssn 219-09-9999, born 1990-04-12": "ssn [NATIONAL_ID], born [BIRTH_DATE]",
    "she lives at 12 Imaginary Lane now": "she lives at [ADDRESS] now",
    'token = "0made1up2for3this4test5"': 'token = "[SECRET]"',
    "pay to DE89 3704 0044 0532 0130 00.": "pay to [IBAN].",
    "my account number is 83920174": "my account number is [ACCOUNT]",
}
CLEAN_TEXTS = [
    "Licensed under the General Public License, version 3.",
    "The The The, near Saint Peter Church, on 2020-01-05",
    "invoice 83920174, 999.1.1.1, commit 0a1b2c3d4e5f60718293a4b5c6d7e8f9",
    "Plain Words here and 12345678901234",
]
# Naive regexes would take quadratic time or overflow the stack on these inputs.
LARGE_TEXT_CASES = {
    "a" * 200_000 + " @ 1" + "2" * 200_000: 0,
    "a@b" + ".c" * 50_000: 1,
    "a@b.c " * 5000: 5000,
}


def passes_luhn(digits):
    terms = [int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits))]
    return sum(sum(divmod(term, 10)) for term in terms) % 10 == 0


def high_confidence_spans(text):
    spans = []
    for priority, (kind, pattern) in enumerate(PATTERNS.items()):
        for match in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", match[0])
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (kind == "card" and 14 <= len(digits) <= 19 and passes_luhn(digits))
                or (kind == "phone" and 10 <= len(digits) <= 15)
            ):
                spans.append((match.start(), priority, match.end(), kind))
    return [(start, end, kind) for start, _, end, kind in sorted(spans)]


@pytest.fixture(scope="module")
def found(spark):
    rng = random.Random(0)
    fuzz_texts = ["".join(rng.choices(FRAGMENTS, k=40)) for _ in range(400)]
    rows = with_edge_case_rows(
        [*REDACTIONS, *CLEAN_TEXTS, *LARGE_TEXT_CASES, *fuzz_texts]
    )
    result_df = find_personal_data(
        documents(spark, rows, "spans", "redacted", "kind", "digits")
    )
    actual = collect_and_check(result_df, "doc_id", "text", "spans", "redacted")
    assert [row[:2] for row in actual] == sort_rows(rows)
    return [row[1:] for row in actual]


def test_high_confidence_spans_equal_validated_regex_matches(found):
    for text, spans, _ in found:
        if text in LARGE_TEXT_CASES:
            assert len(spans) == LARGE_TEXT_CASES[text]
        else:
            assert [
                span[:3] for span in spans if span.certain
            ] == high_confidence_spans(text)


def test_classifier_adds_spans_and_leaves_clean_texts_unchanged(found):
    redacted = {text: result for text, _, result in found}
    expected = REDACTIONS | {text: text for text in [*CLEAN_TEXTS, "", None]}
    assert {text: redacted[text] for text in expected} == expected


def test_reliabilities_are_recovered_without_labels():
    rng = np.random.default_rng(0)
    true_reliabilities = np.array([0.95, 0.85, 0.7, 0.6, 0.6])
    true_labels = rng.choice([1, -1], (20_000, 1), p=[0.4, 0.6])
    is_correct = rng.random((20_000, 5)) < true_reliabilities
    votes = np.where(is_correct, true_labels, -true_labels) * (
        rng.random((20_000, 5)) < 0.8
    )
    ones = np.ones(len(votes))
    reliabilities, soft_labels = estimate_reliabilities(
        votes, ones[:, None], ones == 0, ones
    )
    assert reliabilities == pytest.approx(true_reliabilities, abs=0.02)

    features = np.column_stack([ones, votes])
    accuracy = np.mean(
        (features @ fit_classifier(features, soft_labels, ones) > 0)
        == (true_labels[:, 0] > 0)
    )
    assert accuracy > np.mean((votes.sum(axis=1) > 0) == (true_labels[:, 0] > 0)) + 0.03


def test_query_plans_contain_no_python_udfs(spark, capsys):
    docs_df = documents(spark, [(1, "a@b.c")])
    label_candidates(docs_df).explain()
    find_personal_data(docs_df).explain()
    assert not re.search("Python|Pandas|InArrow", capsys.readouterr().out)


def test_empty_input_returns_no_rows(spark):
    assert find_personal_data(documents(spark, [])).collect() == []
