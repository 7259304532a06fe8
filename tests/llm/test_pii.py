"""Test rule-based PII spans against reference regexes, and the model's context-based detection of other spans.

All addresses, numbers and keys in this file are synthetic test data.
"""

import hashlib
import random
import re
from itertools import accumulate

import pytest

from hpcledger.llm import queries
from hpcledger.llm.pii import (
    fit_span_model,
    made_up_examples,
    redact,
    with_personal_spans,
)
from hpcledger.llm.tables import read_table
from tests.llm.corpora import collect_by_id, documents, table, with_clashing_columns


def extract_digits(value):
    return [int(digit) for digit in re.sub("[^0-9]", "", value)]


def passes_luhn(value):
    return (
        sum(
            sum(divmod(digit * (1 + index % 2), 10))
            for index, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: all(int(octet) <= 255 for octet in value.split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 14 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text):
    matches = [
        (kind, match)
        for kind, (pattern, _) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
    ]
    spans = [
        (kind, *match.span())
        for kind, match in matches
        if REFERENCE_RULES[kind][1](match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def proven(row):
    return [span[:3] for span in row.spans if span.proven]


@pytest.fixture(scope="module")
def model(spark):
    return fit_span_model(made_up_examples(spark))


def test_detects_and_redacts_rule_based_spans_in_random_fragments(spark, model):
    fragments = [
        "a.b@c.de",
        "_x@y.z",
        "@",
        "10.0.0.255",
        "1.2.3.256",
        "0001.02.3.4",
        "4111 1111-1111 1111",
        "7",
    ]
    fragments += [
        "+1 (555) 010-9999",
        "+44",
        ".",
        "-",
        " ",
        " ",
        "\n",
        "é",
        "😀",
        "\ufeff",
        "٣",
    ]
    rng = random.Random(0)
    texts = [
        None,
        "",
        *("".join(rng.choices(fragments, k=rng.randint(1, 12))) for _ in range(600)),
    ]
    detected = collect_by_id(with_personal_spans(documents(spark, texts), model))
    redacted = collect_by_id(redact(documents(spark, texts), model))
    assert redacted[0].text is None
    for doc_id, text in enumerate(texts):
        assert proven(detected[doc_id]) == reference_spans(text), text
        pii_offsets = {
            offset
            for span in detected[doc_id].spans
            for offset in range(span.start, span.end)
        }
        remaining_text = "".join(
            char for offset, char in enumerate(text or "") if offset not in pii_offsets
        )
        assert re.sub(r"\[[A-Z]+]", "", redacted[doc_id].text or "") == remaining_text


def test_classifies_ambiguous_values_by_context(spark, model):
    expected = {
        "please call 555-0142 tonight": "please call [TELEPHONE] tonight",
        "reach us on (212) 555-0187.": "reach us on [TELEPHONE].",
        "born on 1984-03-17 in a town": "born on [BIRTHDAY] in a town",
        "SSN 900-12-3456": "SSN [IDENTITY]",
        "pay to DE00 1234 5678 0000 1111 22 soon": "pay to [ACCOUNT] soon",
        'token = "0123456789abcdef0123456789abcdef01234567"': 'token = "[SECRET]"',
        "ask sam [at] example [dot] org": "ask [MAILBOX]",
        "from +1 (555) 010-9999 or sam@example.org": "from [PHONE] or [EMAIL]",
    }
    non_pii = [
        "order 555-0142 has shipped",
        "published 1984-03-17",
        "commit 0123456789abcdef0123456789abcdef01234567",
    ]
    non_pii += [
        "from 1990-2004, at 12:30:45, version 2.10.1",
        "pi is 3.1415926",
        "about 1 200 000 people",
        "page 12",
    ]
    expected |= dict(zip(non_pii, non_pii))
    assert [
        row.text for row in redact(documents(spark, expected), model).collect()
    ] == list(expected.values())


def test_redacts_street_addresses_but_not_years_before_street_names(spark, model):
    # These addresses are synthetic test data.
    expected = {
        "we met at 48 Quillon Street last May": "we met at [ADDRESS] last May",
        "Kim lives at 1204 Tarn Road.": "Kim lives at [ADDRESS].",
        "Anschrift: Fichtelstraße 17a, oben": "Anschrift: [ADDRESS], oben",
        "Sam habite au 9, rue de la Brume depuis hier": "Sam habite au [ADDRESS] depuis hier",
        "vive en Calle Almendral 31 ahora": "vive en [ADDRESS] ahora",
    }
    non_pii = ["after the 1929 Wall Street crash", "12 people crossed the street"]
    expected |= dict(zip(non_pii, non_pii))
    assert [
        row.text for row in redact(documents(spark, expected), model).collect()
    ] == list(expected.values())


def test_fully_redacts_phone_lists_keys_tokens_and_passwords(spark, model):
    expected = {
        "call 555-0142 555-0143 555-0144 today": "call [TELEPHONE] today",
        "aws_secret_access_key = madeUpKeyQxZt/K7MDENG/bPxRfiCYnotRealKey": "aws_secret_access_key = [SECRET]",
        "password=hunter2xyz!": "password=[PASSWORD]",
        '{"password": "made up words"}': '{"password": "[PASSWORD]"}',
        f"then ghp_{'MadeUp0' * 5}x was pasted": "then [TOKEN] was pasted",
    }
    non_pii = [
        "Forgot your password: click here",
        "password=${DB_PASS}",
        "see /usr/local/share/fonts/type1/extra",
    ]
    expected |= dict(zip(non_pii, non_pii))
    assert [
        row.text for row in redact(documents(spark, expected), model).collect()
    ] == list(expected.values())


def test_recall_and_false_positive_rate_on_unseen_examples(spark, model):
    rows = with_personal_spans(
        made_up_examples(spark, 8, seed=1), model, spans_column="found"
    ).collect()
    pii_predictions, non_pii_predictions = (
        [bool(row.found) for row in rows if bool(row.spans) == has_pii]
        for has_pii in (True, False)
    )
    assert sum(pii_predictions) >= 0.95 * len(pii_predictions)
    assert sum(non_pii_predictions) <= 0.05 * len(non_pii_predictions)


def test_avoids_quadratic_time_on_long_runs_and_many_spans(spark, model):
    texts = [
        "1" * 400_000,
        "a" * 400_000 + " 1",
        "1 " * 200_000,
        "x@y" + ".z" * 100_000,
        "é a@b.co " * 20_000,
    ]
    actual = [row.text for row in redact(documents(spark, texts), model).collect()]
    assert actual == [*texts[:3], "[EMAIL]", "é [EMAIL] " * 20_000]


def test_handles_extra_columns_duplicate_rows_and_empty_input(spark, model):
    docs = with_clashing_columns(table(spark, [(None, "at 10.1.2.3", None)] * 2))
    assert redact(docs, model).collect() == [
        (None, "at [IP]", *row[2:]) for row in docs.collect()
    ]
    assert redact(documents(spark, []), model).collect() == []


def test_detects_all_rule_based_spans_and_no_plain_words_in_sample_corpus(
    spark, data_dir, model
):
    rows = with_personal_spans(
        read_table(spark, data_dir, "documents"), model
    ).collect()
    assert any(row.spans for row in rows)
    for row in rows:
        assert proven(row) == reference_spans(row.text)
        assert all(
            re.search("[0-9@]", row.text[span.start : span.end]) for span in row.spans
        )


def test_query_span_counts_and_digest_match_reference(spark, data_dir):
    actual = collect_by_id(queries.personal_data(spark, data_dir))
    for doc in read_table(spark, data_dir, "documents").collect():
        expected_spans, row = [
            ":".join(map(str, span)) for span in reference_spans(doc.text)
        ], actual[doc.doc_id]
        counts = [
            sum(span.startswith(f"{kind}:") for span in expected_spans)
            for kind in REFERENCE_RULES
        ]
        assert row[1:6] == (
            *counts,
            hashlib.sha256(",".join(expected_spans).encode()).hexdigest(),
        )
        assert [
            span
            for span in row.spans.split(",")
            if span.partition(":")[0] in REFERENCE_RULES
        ] == expected_spans
