"""Secret scanning with the keyword prefilter matches a regex reference.

All credentials in this module are synthetic.
"""

import hashlib
import random
import re
import zlib

from stayrisk.llm import jobs
from stayrisk.llm.secret_scan import BASE58, BASE62, find_secrets
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    read_stored_rows,
    tables_dir,
)
from tests.support import assert_rows_equal, collect_by_key

ASSIGNMENT_PATTERN = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
REFERENCE_PATTERNS = [
    ("assign", ASSIGNMENT_PATTERN, 2, 12),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
]


def find_reference_secret_spans(text):
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in REFERENCE_PATTERNS
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def encode_base_n(number, alphabet, width):
    base = len(alphabet)
    return "".join(
        alphabet[number // base**exponent % base] for exponent in reversed(range(width))
    )


def test_secrets_match_reference_on_random_and_edge_case_rows(spark):
    fragments = [
        "token",
        "SECRET",
        "secretoken",
        "Api_Key",
        "apikey",
        "passwd",
        "paſsword",
        "=",
        ":",
    ]
    fragments += [
        " ",
        '"',
        "'",
        "AKIA",
        "akia",
        "ABCDEFGH12",
        "0123abcd",
        "ff",
        "é😀",
        "\n",
        "x" * 11,
    ]
    rng = random.Random(0)
    rows = [(n, "".join(rng.choices(fragments, k=60))) for n in range(600)]
    rows += make_edge_case_rows() + [(1, "ab12" * 50_000), (2, "token=" * 20_000)]
    expected = [(doc_id, find_reference_secret_spans(text)) for doc_id, text in rows]
    assert {span[0] for _, spans in expected for span in spans} == {
        "assign",
        "access",
        "hex",
    }
    assert_rows_equal(find_secrets(documents(spark, rows)), expected)


def test_detects_only_keys_with_valid_checksums(spark):
    body = "MadeUpForThisTestOnly".ljust(30, "X")
    token = f"ghp_{body}{encode_base_n(zlib.crc32(body.encode()), BASE62, 6)}"
    payload = (
        bytes.fromhex("0488ade4") + bytes(9) + b"made up for the test".ljust(65, b".")
    )
    checksum = hashlib.sha256(hashlib.sha256(payload).digest()).digest()[:4]
    wallet_key = encode_base_n(int.from_bytes(payload + checksum), BASE58, 111)
    texts = [
        f"é {token} {wallet_key}",
        token.replace("Made", "Mode"),
        wallet_key[:50] + wallet_key[:49:-1],
    ]
    actual = collect_by_key(find_secrets(documents(spark, enumerate(texts))), "doc_id")
    assert actual[0].spans == [("service_token", 2, 42), ("wallet_key", 43, 154)]
    assert actual[1].spans == actual[2].spans == []


def test_empty_input(spark):
    assert find_secrets(documents(spark, [])).count() == 0


def test_job_reports_every_document(spark):
    expected = []
    for doc_id, text in read_stored_rows(
        "documents", "doc_id", "text", tables="sf0.01"
    ):
        spans = find_reference_secret_spans(text)
        serialised_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [
            sum(span[0] == kind for span in spans) for kind, *_ in REFERENCE_PATTERNS
        ]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialised_spans.encode()).hexdigest(),
                serialised_spans,
            )
        )
    assert_rows_equal(jobs.secret_report(spark, tables_dir("sf0.01")), expected)
