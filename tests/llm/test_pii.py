import random
import re
from collections import Counter
from hashlib import sha256

import pytest

from starforge.llm import queries
from starforge.llm.pii import detect_pii, redact, train_detector
from starforge.llm.pii_examples import generate_synthetic_examples
from tests.llm.corpora import (
    collect_by_doc_id,
    numbered,
    executed_plan,
    table,
    with_conflicting_columns,
)

# All addresses, numbers and keys in this file are synthetic test data.


def digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    luhn_sum = sum(
        sum(divmod(digit * (1 + pos % 2), 10))
        for pos, digit in enumerate(reversed(digits(value)))
    )
    return 13 <= len(digits(value)) <= 19 and luhn_sum % 10 == 0


STRICT_FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: all(int(octet) <= 255 for octet in value.split(".")),
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 9 <= len(digits(value)) <= 15),
}


def strict_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in STRICT_FORMATS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def detector(spark):
    return train_detector(generate_synthetic_examples(spark, queries.PII_EXAMPLES))


def test_strict_spans_match_reference_regexes(spark, detector):
    rng = random.Random(0)
    fragments = [
        *"a_@.+- ()😀\n17",
        "a@b.c",
        "x.org",
        "255",
        "256",
        "0001.",
        "1.2.3",
        "4111 1111 1111 1111",
        "+49 30 123456",
    ]
    texts = [
        "a@b.c_d@e.f",
        *("".join(rng.choices(fragments, k=14)) for _ in range(3000)),
    ]
    actual = collect_by_doc_id(detect_pii(numbered(spark, texts), detector), "pii")
    assert [sorted(span[:3] for span in spans if span.certain) for spans in actual] == [
        sorted(strict_spans(text)) for text in texts
    ]


def test_precision_and_recall_on_held_out_examples(spark, detector):
    rows = detect_pii(
        generate_synthetic_examples(spark, 2000, seed=1), detector
    ).collect()
    predicted = {
        (i, *span[:3])
        for i, row in enumerate(rows)
        for span in row.pii
        if not span.certain
    }
    strict_matches = {
        (i, *span[:3]) for i, row in enumerate(rows) for span in row.pii if span.certain
    }
    expected = {
        (i, *span) for i, row in enumerate(rows) for span in row.spans
    } - strict_matches
    assert len(predicted & expected) >= 0.95 * len(predicted) and len(
        predicted & expected
    ) >= 0.95 * len(expected)


def test_context_disambiguates_spans_with_same_format(spark, detector):
    key = "9f2c41d07be35a68c1d94e7720ab58f3c6d0e1b4"
    cases = {
        "Please call 0301234567 today": "Please call [PHONE] today",
        "Your order 0301234567 has shipped": None,
        f'Set token = "{key}" first': 'Set token = "[SECRET]" first',
        f"Fixed in commit {key} yesterday": None,
        "😀 Pay by card 4111 1111 1111 1112, not cash": "😀 Pay by card [CARD], not cash",
        "\ufeffWrite to ann [at] example [dot] org or ann@example.org.": "\ufeffWrite to [EMAIL] or [EMAIL].",
        "Seen +1 (826) 555-4081 192.0.2.44 twice": "Seen [PHONE] [IP] twice",
        "On 2021-03-14 at 10:42:07 it cost $1,250,000.00": None,
    }
    redacted = redact(numbered(spark, cases), detector)
    assert collect_by_doc_id(redacted, "redacted") == [
        expected or text for text, expected in cases.items()
    ]
    assert not re.search("EvalPython|Exchange|UDF", executed_plan(redacted))


def test_handles_long_repetitive_texts_and_many_spans(spark, detector):
    texts = [
        "1 " * 200_000,
        "7" * 400_000,
        "a" * 400_000 + " @",
        "a@" + "b." * 200_000 + "c",
        "é a@b.cd " * 30_000,
    ]
    rows = sorted(redact(numbered(spark, texts), detector).collect())
    assert [sum(span.certain for span in row.pii) for row in rows] == [
        0,
        0,
        0,
        1,
        30_000,
    ]
    assert rows[4].redacted == "é [EMAIL] " * 30_000


def test_handles_edge_case_rows(spark, detector):
    rows = [(1, None), (2, ""), (None, "a@b.cd"), (None, "a@b.cd")]
    actual = redact(
        with_conflicting_columns(
            table(spark, rows), "pii redacted span features value"
        ),
        detector,
    ).collect()
    assert Counter(
        (row.doc_id, row.redacted, len(row.pii), row.span) for row in actual
    ) == {
        (1, None, 0, "span"): 1,
        (2, "", 0, "span"): 1,
        (None, "[EMAIL]", 1, "span"): 2,
    }


def test_handles_empty_inputs(spark, detector):
    assert redact(table(spark, []), detector).isEmpty()
    untrained_detector = train_detector(generate_synthetic_examples(spark, 0))
    redacted = redact(
        numbered(spark, ["call 0301234567 or a@b.cd"]), untrained_detector
    )
    assert redacted.first().redacted == "call 0301234567 or [EMAIL]"


def test_query_hashes_strict_spans_and_does_not_flag_clean_texts(
    spark, realistic, detector, monkeypatch
):
    monkeypatch.setattr(queries, "train_detector", lambda examples: detector)
    docs = spark.read.parquet(f"{realistic}/documents.parquet")
    for row in queries.personal_data(spark, realistic).join(docs, "doc_id").collect():
        spans = strict_spans(row.text)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256 == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [row[f"n_{kind}"] for kind in STRICT_FORMATS] == [
            [s[0] for s in spans].count(k) for k in STRICT_FORMATS
        ]
        assert set(serialized_spans) <= set(row.spans.split(","))
        has_long_number = re.search("[0-9a-fA-F]{16}", row.text) and re.search(
            "[0-9]{3}", row.text
        )
        assert bool(row.spans) == bool(spans or has_long_number)
