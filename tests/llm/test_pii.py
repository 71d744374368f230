"""Detected entities match a regex reference, and other words are flagged only if they disclose one.

All names, addresses and numbers in this module are synthetic.
"""

import hashlib
import math
import random
import re
from collections import defaultdict

import pytest

from stayrisk.llm import jobs
from stayrisk.llm.pii import SanitisationPolicy, find_personal_data, sanitise
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    make_random_text,
    read_stored_rows,
    tables_dir,
)
from tests.support import assert_rows_equal, collect_by_key


def extract_digits(value):
    return [int(character) for character in value if character.isdigit()]


def passes_luhn(value):
    reversed_digits = extract_digits(value)[::-1]
    return (
        sum(reversed_digits[::2])
        + sum(sum(divmod(2 * d, 10)) for d in reversed_digits[1::2])
    ) % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda v: 14 <= len(extract_digits(v)) <= 19 and passes_luhn(v),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def find_reference_pii_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        if kind != "email" or "@" in (text or "")
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def make_cooccurrence_corpus():
    """Build a mostly filler corpus in which one email always co-occurs with a rare surname and street."""
    template = "{} Write to Qzarnik at q@example.org in Harbourgate today. {} qzarnik"
    rows = [
        (n, template.format(make_random_text(n, 5, 50), make_random_text(-n, 40, 50)))
        for n in range(1, 5)
    ]
    common_text = "Write to us at the harbour in time today."
    rows += [(n, f"{common_text} {make_random_text(n, 30, 50)}") for n in range(5, 99)]
    return rows + [(100, "Only Xylander is near x@example.org")] * 5


def test_entities_match_reference_on_random_and_edge_case_rows(spark):
    fragments = [
        "a@b.cd",
        "@",
        ".",
        "_",
        "-",
        " ",
        "+",
        "(",
        ")",
        "1.2.3.4",
        "256",
        "007",
        "é😀",
        "x",
    ]
    fragments += ["4111 1111 1111 1111", "+1 555 010 0000", "+36 227206271667", "\n"]
    rng = random.Random(0)
    rows = [
        (n, "".join(rng.choices(fragments, k=25))) for n in range(500)
    ] + make_edge_case_rows()
    expected = [(doc_id, find_reference_pii_spans(text)) for doc_id, text in rows]
    assert {span[0] for _, spans in expected for span in spans} == set(
        REFERENCE_PATTERNS
    )
    # Disclosure scores never exceed 1, so a threshold of 2 leaves only the entities.
    assert_rows_equal(
        find_personal_data(documents(spark, rows), SanitisationPolicy(threshold=2)),
        expected,
    )


def test_long_repetitive_text_does_not_overflow_or_hang(spark):
    rows = [(1, "1" * 300_000), (2, "a@b" + ".c" * 100_000), (3, "@ " + "a" * 300_000)]
    actual_df = find_personal_data(documents(spark, rows))
    assert_rows_equal(actual_df, [(1, []), (2, [("email", 0, 200_003)]), (3, [])])


@pytest.mark.parametrize("fixture", ["spark", "as_if_huge"])
def test_quasi_identifiers_are_generalised_or_removed(spark, request, fixture):
    request.getfixturevalue(fixture)
    rows = (
        make_cooccurrence_corpus()
        + make_edge_case_rows(50)
        + [(None, "😀 +36 227206271667, 10.0.0.1")]
    )
    docs_df = documents(spark, rows)
    sanitised_df = sanitise(docs_df)
    assert sanitised_df.dtypes == docs_df.dtypes
    masks = {
        "[Qq]zarnik": "[REMOVED]",
        "Harbourgate": "Har*",
        r"\w@example.org": "[EMAIL]",
    }
    masks["Only Xylander is near"] = "[REMOVED] [REMOVED] [REMOVED] [REMOVED]"
    for pattern, mask in (masks | {r"\+36 \d+": "[PHONE]", "10.0.0.1": "[IP]"}).items():
        rows = [(doc_id, text and re.sub(pattern, mask, text)) for doc_id, text in rows]
    assert_rows_equal(sanitised_df.select("doc_id", "text"), rows)


def test_redacts_names_in_one_or_two_distinct_texts(spark):
    template = "Write to {} at {} {}"
    people = [("Vorquist", "v@example.org", "today")]
    people += [("Yzmerel", "y@example.org", suffix) for suffix in ("today", "in time")]
    people += [("Jundrake", "j@example.org", "today")] * 20
    rows = [(200 + n, template.format(*person)) for n, person in enumerate(people)]
    sanitised_df = sanitise(documents(spark, make_cooccurrence_corpus() + rows)).where(
        "doc_id >= 200"
    )
    expected = [
        (template.format("[REMOVED]", "[EMAIL]", suffix),) for *_, suffix in people
    ]
    assert_rows_equal(sanitised_df.select("text"), expected)


def test_redacts_name_regardless_of_distance_from_email(spark):
    filler = make_random_text("filler", 100, 50)
    texts = [f"Vorquist {filler} v@example.org", f"{filler} Vorquist v@example.org"]
    sanitised_df = sanitise(
        documents(spark, make_cooccurrence_corpus() + list(enumerate(texts, 200)))
    )
    expected = [
        (200, f"[REMOVED] {filler} [EMAIL]"),
        (201, f"{filler} [REMOVED] [EMAIL]"),
    ]
    assert_rows_equal(
        sanitised_df.where("doc_id >= 200").select("doc_id", "text"), expected
    )


def test_stems_do_not_leak_entity_characters(spark):
    rows = [(n, "x41 111") for n in range(20)] + [(200, "x4111 1111 1111 1111y")]
    sanitised_df = sanitise(documents(spark, rows)).where("doc_id = 200")
    assert sanitised_df.first().text == "[REMOVED][CARD][REMOVED]"


def test_disclosure_score_drops_when_word_occurs_without_entity(spark):
    # The word is in 8 of 107 documents and the email in 4, so the score is 1 - ln 2 / ln 26.75 = 0.789.
    docs_df = documents(
        spark,
        make_cooccurrence_corpus() + [(200 + n, f"Harbourgate {n}") for n in range(4)],
    )
    for threshold, expected_count in (0.78, 1), (0.80, 0):
        actual = collect_by_key(
            find_personal_data(docs_df, SanitisationPolicy(threshold)).distinct(),
            "doc_id",
        )
        assert [span.kind for span in actual[1].spans].count(
            "generalised"
        ) == expected_count
        assert actual[200].spans == []


def test_quasi_identifiers_match_reference_formula(spark):
    rng = random.Random(0)
    texts = [make_random_text(n, 12, 400) for n in range(120)]
    for n in range(60):
        texts[n] += "".join(
            f" p{rng.randrange(40)}@example.org" for _ in range(1 + n % 3)
        )
    texts += texts[:10] * 2
    inverted_index = defaultdict(set)
    for n, text in enumerate(texts):
        for word in text.split():
            inverted_index[word].add(n)
            inverted_index[word[:3] + "*"].add(n)

    def discloses_entity(term, text):
        entity_doc_sets = (inverted_index[word] for word in text.split() if "@" in word)
        term_docs = inverted_index[term]
        return any(
            1
            + math.log(
                len(term_docs & entity_docs) / len(term_docs),
                len(texts) / len(entity_docs),
            )
            >= 0.7
            for entity_docs in entity_doc_sets
        )

    def iter_expected_spans(text):
        for match in re.finditer(r"w\d+x", text):
            if discloses_entity(match[0], text):
                should_remove = len(match[0]) <= 3 or discloses_entity(
                    match[0][:3] + "*", text
                )
                yield "removed" if should_remove else "generalised", *match.span()
        yield from find_reference_pii_spans(text)

    expected = [(n, list(iter_expected_spans(text))) for n, text in enumerate(texts)]
    assert len({span[0] for _, spans in expected for span in spans}) == 3
    assert_rows_equal(
        find_personal_data(
            documents(spark, list(enumerate(texts))), SanitisationPolicy(0.7)
        ),
        expected,
    )


def test_empty_input(spark):
    assert sanitise(documents(spark, [])).count() == 0


def test_job_reports_every_document(spark):
    expected = []
    for doc_id, text in read_stored_rows(
        "documents", "doc_id", "text", tables="sf0.01"
    ):
        spans = find_reference_pii_spans(text)
        serialised_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS]
        expected.append(
            (doc_id, *counts, hashlib.sha256(serialised_spans.encode()).hexdigest())
        )
    assert_rows_equal(
        jobs.personal_data_report(spark, tables_dir("sf0.01")).drop("spans"), expected
    )
