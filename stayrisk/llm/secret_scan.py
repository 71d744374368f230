"""Detect credentials in text.

An Aho-Corasick automaton searches for the keywords of all rules at once. A rule's regular
expression runs only at offsets where one of its keywords starts, and each match must pass the
rule's validation check. For formats that embed a checksum, that check filters out false positives.
"""

import hashlib
import re
import string
import zlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from stayrisk.llm.corpus import select_id_and_text, map_text_batches
from stayrisk.llm.ragged import Batches, split_batches

# Encoding alphabets, ordered by digit value.
BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"

# Byte translation tables that normalize text before the keyword search. Hex strings have no fixed
# keyword, so the second table maps hex digits to "0", letting 16 zeros serve as the keyword.
LOWERCASE_TABLE = bytes(range(256)).lower()
HEX_TO_ZERO_TABLE = bytes.maketrans(b"0123456789abcdef", b"0" * 16)

SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
FINDINGS_SCHEMA = (
    "doc_id bigint, spans array<struct<kind string, start bigint, end bigint>>"
)


@dataclass(frozen=True)
class SecretRule:
    """Detection rule for one kind of secret.

    Every match of `pattern` must start with a keyword after translation by the `view` table.
    """

    kind: str
    keywords: tuple[str, ...]
    pattern: str
    check: Callable[[re.Match], bool]
    view: bytes = LOWERCASE_TABLE


def _decode_base_n(digits: str, alphabet: str) -> int:
    return reduce(
        lambda acc, digit: acc * len(alphabet) + alphabet.index(digit), digits, 0
    )


def _has_valid_crc32(match: re.Match) -> bool:
    return zlib.crc32(match["body"].encode()) == _decode_base_n(
        match["checksum"], BASE62
    )


def _passes_base58_check(match: re.Match) -> bool:
    decoded = _decode_base_n(match[0], BASE58).to_bytes(82)
    return (
        hashlib.sha256(hashlib.sha256(decoded[:-4]).digest()).digest()[:4]
        == decoded[-4:]
    )


# Heuristic rules based only on pattern and length.
SHAPE_RULES = (
    SecretRule(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 12,
    ),
    SecretRule(
        "access", ("akia",), r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 18
    ),
    SecretRule(
        "hex",
        ("0" * 16,),
        r"[0-9a-f]+",
        lambda match: len(match[0]) >= 16,
        HEX_TO_ZERO_TABLE,
    ),
)

# Published formats with a checksum: GitHub and npm access tokens, and BIP-32 private keys.
CHECKSUM_RULES = (
    SecretRule(
        "service_token",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
        r"(?:gh[pousr]|npm)_(?P<body>[A-Za-z0-9]{30})(?P<checksum>[A-Za-z0-9]{6})",
        _has_valid_crc32,
    ),
    SecretRule(
        "wallet_key",
        ("xprv", "yprv", "zprv", "tprv"),
        rf"[xyzt]prv[{BASE58}]{{107}}",
        _passes_base58_check,
    ),
)

RULES = SHAPE_RULES + CHECKSUM_RULES


def find_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Return each row's `doc_id` and secret `spans`, as end-exclusive code point offsets.

    Matches of the same kind are leftmost and non-overlapping. A match that fails validation is
    dropped and its range is not rescanned. Spans are sorted by start, then by rule order. Null or
    empty text has no spans, and duplicate rows are reported separately. No shuffle is needed, and
    secret values are never included in the result.
    """
    return map_text_batches(
        select_id_and_text(docs), partial(_scan_batches, tuple(rules)), FINDINGS_SCHEMA
    )


def _scan_batches(rules: Sequence[SecretRule], batches: Batches) -> Batches:
    scanner = _Scanner(rules)
    for batch in split_batches(batches):
        spans = [list(scanner.spans(text)) for text in batch["text"].to_pylist()]
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "spans": pa.array(spans, pa.list_(SPAN_TYPE))}
        )


class _Scanner:
    def __init__(self, rules: Sequence[SecretRule]) -> None:
        self._rules = rules
        self._patterns = [re.compile(rule.pattern) for rule in rules]
        self._automata = {rule.view: ahocorasick.Automaton() for rule in rules}
        for rule_idx, rule in enumerate(rules):
            automaton = self._automata[rule.view]
            for keyword in rule.keywords:
                automaton.add_word(
                    keyword, [*automaton.get(keyword, []), (len(keyword), rule_idx)]
                )
        for automaton in self._automata.values():
            automaton.make_automaton()

    def spans(self, text: str) -> Iterator[tuple[str, int, int]]:
        last_match_ends = [0] * len(self._rules)
        for start, rule_idx in sorted(self._hits(text)):
            if start < last_match_ends[rule_idx]:
                continue
            if match := self._patterns[rule_idx].match(text, start):
                last_match_ends[rule_idx] = match.end()
                if self._rules[rule_idx].check(match):
                    yield self._rules[rule_idx].kind, start, match.end()

    def _hits(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield the start offset and rule index of each keyword match."""
        ascii_bytes = text.encode("ascii", "replace")
        for table, automaton in self._automata.items():
            for last_idx, keywords in automaton.iter(
                ascii_bytes.translate(table).decode("latin-1")
            ):
                for length, rule_idx in keywords:
                    yield last_idx + 1 - length, rule_idx
