"""Detect PII, and the words that could disclose it after masking, using Spark SQL.

Protected entities are detected by regex. Following Sanchez and Batet (2016), a term t discloses the
fraction PMI(c; t) / IC(c) of the information in an entity c, where, counted over all documents,

    IC(c) = -ln P(c)        PMI(c; t) = ln(P(c and t) / (P(c) P(t)))

A word that meets the disclosure threshold for an entity is sanitised in every text that mentions
that entity. It is generalised to its prefix if the prefix is safe by the same measure, and removed
otherwise. A text without an entity is never changed.

Every entity is protected, even if only one document mentions it. Frequencies cannot distinguish a
surname from any other word unique to that document, so both are sanitised.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_position,
    array_union,
    bit_xor,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    exists,
    explode,
    first,
    forall,
    format_string,
    isnotnull,
    lead,
    least,
    lit,
    ln,
    lower,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    try_divide,
    upper,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from stayrisk.functions.literals import sql_name
from stayrisk.llm.corpus import (
    wrap_rows_in_struct,
    materialize_and_coalesce,
    select_id_and_text,
    store,
    text_key,
    clean_text,
)
from stayrisk.operators.joins import fits_broadcast, lookup_join
from stayrisk.runtime import get_shuffle_partitions


class EntityRule(NamedTuple):
    """Matches of `pattern` are leftmost and do not overlap. Those that fail `check` are dropped."""

    pattern: str
    check: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ipv4_address(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.try_cast("double") <= 255)


def _is_card_number(value: Column) -> Column:
    digits = _extract_digits(value)
    return F.length(digits).between(14, 19) & call_function("luhn_check", digits)


# Detection rules for protected entities. Possessive quantifiers and lookbehinds do not change the
# matches; they keep time linear and stack depth constant on long runs of letters or digits.
ENTITY_RULES = {
    "email": EntityRule(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        isnotnull,
    ),
    "ip": EntityRule(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ipv4_address),
    "card": EntityRule(r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    "phone": EntityRule(
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(10, 15),
    ),
}
GENERALISED, REMOVED = "generalised", "removed"
SPAN_KINDS = (*ENTITY_RULES, REMOVED, GENERALISED)

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]++"


@dataclass(frozen=True)
class SanitisationPolicy:
    """Settings for when and how a word is sanitised.

    A word is sanitised if it discloses at least `threshold` of the information in any entity in the
    same text. Generalising a word keeps its first `stem` characters.
    """

    threshold: float = 0.9
    stem: int = 3

    def generalised(self, word: Column) -> Column:
        return concat(substring(word, 1, self.stem), lit("*"))


def find_personal_data(
    docs: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Return each row's `doc_id` and `spans` of (kind, start, end), in code points, end exclusive.

    Spans are sorted by start, then in `SPAN_KINDS` order; entities of different kinds may overlap.
    Null or empty texts have no spans. Duplicate rows are reported and counted as separate documents.
    """
    rows = select_id_and_text(docs).select("doc_id", text_key())
    spans = transform("spans", lambda span: span.dropFields("covered_to"))
    return lookup_join(
        rows, _find_spans_by_text(docs, policy), ["text_key"], "left"
    ).select("doc_id", coalesce(spans, array()).alias("spans"))


def sanitise(
    docs: DataFrame,
    policy: SanitisationPolicy = SanitisationPolicy(),
    length_column: str | None = None,
) -> DataFrame:
    """Replace each span with a placeholder such as [EMAIL] or with the word's stem.

    All rows and columns are preserved. Rows without spans, such as those with null text, are
    unchanged. In other rows, `length_column`, if given, is set to the new text length.
    """
    text = clean_text("row.text")

    def redact_segment(span: Column) -> Column:
        preceding_text = text.substr(
            span["covered_to"] + 1, span["start"] - span["covered_to"]
        )
        replacement = (
            when(span["end"] <= span["covered_to"], "")
            .when(
                span["kind"] != GENERALISED, format_string("[%s]", upper(span["kind"]))
            )
            .otherwise(
                policy.generalised(text.substr(span["start"] + 1, lit(policy.stem)))
            )
        )
        return concat(preceding_text, replacement)

    trailing_text = substr(text, array_max("spans.end") + 1)
    redacted_text = concat(
        array_join(transform("spans", redact_segment), ""), trailing_text
    )
    rows = lookup_join(
        wrap_rows_in_struct(docs, text_key()),
        _find_spans_by_text(docs, policy),
        ["text_key"],
        "left",
    )
    row = col("row").withField("text", coalesce("rewritten", "row.text"))
    if length_column:
        length = coalesce(F.length("rewritten"), col("row")[length_column])
        row = row.withField(sql_name(length_column), length)
    return (
        rows.withColumn("rewritten", redacted_text)
        .select(row.alias("row"))
        .select("row.*")
    )


def _find_spans_by_text(docs: DataFrame, policy: SanitisationPolicy) -> DataFrame:
    """Return sorted spans per text with PII. `covered_to` is the maximum end of preceding spans."""
    texts = docs.select(clean_text().alias("text"))
    pii_texts = store(
        texts.where(_has_entity())
        .groupBy(text_key())
        .agg(first("text").alias("text"), count("*").alias("copies"))
    ).repartition(get_shuffle_partitions(docs.sparkSession), "text_key")
    patterns = {kind: lit(rule.pattern) for kind, rule in ENTITY_RULES.items()}
    checks = (
        when(col("kind") == kind, rule.check(col("value")))
        for kind, rule in ENTITY_RULES.items()
    )
    mentions = materialize_and_coalesce(
        _find_matches(pii_texts, patterns).where(coalesce(*checks))
    )

    disclosing_words = _find_disclosing_words(texts, pii_texts, mentions, policy)
    word_spans = (
        _find_matches(pii_texts, {"word": lit(WORD_PATTERN)})
        .select("text_key", lower("value").alias("value"), "start", "end")
        .join(disclosing_words, ["text_key", "value"])
    )

    sort_key = struct("start", array_position(lit(list(SPAN_KINDS)), col("kind")))
    span_window = Window.partitionBy("text_key").orderBy(sort_key)
    preceding_window = span_window.rowsBetween(Window.unboundedPreceding, -1)
    # Remove words that overlap an entity, because their stem could leak part of it.
    overlaps = (col("start") < col("covered_to")) | (col("next_start") < col("end"))
    kind = when((col("kind") == GENERALISED) & overlaps, REMOVED).otherwise(col("kind"))
    span = struct(kind.alias("kind"), "start", "end", "covered_to").alias("span")
    return materialize_and_coalesce(
        mentions.unionByName(word_spans)
        .withColumn("covered_to", zeroifnull(F.max("end").over(preceding_window)))
        .withColumn("next_start", lead("start").over(span_window))
        .where(col("kind").isin(*ENTITY_RULES) | (col("end") > col("covered_to")))
        .groupBy("text_key")
        .agg(sort_array(collect_list(struct(sort_key, span)))["span"].alias("spans"))
    )


def _has_entity() -> Column:
    conditions = (
        exists(regexp_extract_all("text", lit(rule.pattern), 0), rule.check)
        for rule in ENTITY_RULES.values()
    )
    return col("text").rlike("[0-9@]") & reduce(or_, conditions)


def _find_matches(texts: DataFrame, patterns: Mapping[str, Column]) -> DataFrame:
    """Return the `kind`, `value`, `start` and `end` of every regex match.

    Offsets are computed as running sums of the gap and match lengths.
    """

    def extract_matches(kind: str, pattern: Column) -> Column:
        return zip_with(
            split("text", pattern),
            regexp_extract_all("text", pattern, 0),
            lambda gap, value: struct(
                lit(kind).alias("kind"),
                F.length(gap).alias("gap"),
                value.alias("value"),
            ),
        )

    exploded_matches = posexplode(
        concat(*(extract_matches(*item) for item in patterns.items()))
    )
    cumulative_window = Window.partitionBy("text_key", "kind").orderBy("pos")
    return (
        texts.select("text_key", exploded_matches)
        .select("text_key", "pos", "col.*")
        .where(col("value").isNotNull())
        .withColumn(
            "end", F.sum(col("gap") + F.length("value")).over(cumulative_window)
        )
        .selectExpr("text_key", "kind", "value", "end - length(value) AS start", "end")
    )


def _find_disclosing_words(
    texts: DataFrame,
    pii_texts: DataFrame,
    mentions: DataFrame,
    policy: SanitisationPolicy,
) -> DataFrame:
    """Return the words to sanitise per `text_key`, as a lowercase `value` and a span `kind`."""
    terms = materialize_and_coalesce(
        _find_disclosing_terms(texts, pii_texts, mentions, policy)
    )
    stems = terms.selectExpr("text_key", "term AS stem", "true AS stem_reveals")
    should_remove = col("stem_reveals") | (F.length("term") <= policy.stem)
    kind = when(should_remove, REMOVED).otherwise(GENERALISED)
    return (
        terms.where(~col("term").endswith("*"))
        .withColumn("stem", policy.generalised(col("term")))
        .join(stems, ["text_key", "stem"], "left")
        .select("text_key", col("term").alias("value"), kind.alias("kind"))
    )


def _find_disclosing_terms(
    texts: DataFrame,
    pii_texts: DataFrame,
    mentions: DataFrame,
    policy: SanitisationPolicy,
) -> DataFrame:
    """Return each text's words and stems that meet the threshold for one of its entities."""
    pii_text_terms = materialize_and_coalesce(
        _extract_terms(pii_texts, policy, "text_key", "copies")
    )
    corpus_terms = _extract_terms(texts, policy)
    if fits_broadcast(
        candidate_terms := materialize_and_coalesce(
            pii_text_terms.select("term").distinct()
        )
    ):
        corpus_terms = corpus_terms.join(
            broadcast(candidate_terms), "term", "left_semi"
        )
    doc_frequencies = materialize_and_coalesce(
        corpus_terms.groupBy("term").agg(count("*").alias("with_term"))
    )
    information_content = ln(texts.count() / col("with_entity"))

    def is_disclosing(cooccurrence_count: Column) -> Column:
        pmi = ln(cooccurrence_count / col("with_term")) + information_content
        return try_divide(pmi, information_content) >= policy.threshold

    # Co-occurrence cannot exceed either document frequency, so common terms can be safely pruned.
    candidate_pairs = materialize_and_coalesce(
        lookup_join(pii_text_terms, doc_frequencies, ["term"])
        .join(_count_entity_documents(pii_texts, mentions), "text_key")
        .where(is_disclosing(least("with_entity", "with_term")))
    )
    disclosing_pairs = materialize_and_coalesce(
        candidate_pairs.groupBy("entity", "with_entity", "term", "with_term")
        .agg(F.sum("copies").alias("together"))
        .where(is_disclosing(col("together")))
        .select("entity", "term")
    )
    matched_pairs = lookup_join(
        candidate_pairs, disclosing_pairs, ["entity", "term"], "left_semi"
    )
    return matched_pairs.select("text_key", "term").distinct()


def _extract_terms(
    texts: DataFrame, policy: SanitisationPolicy, *passthrough_columns: str
) -> DataFrame:
    """Explode each text into one row per distinct `term`: its lowercase words and their stems."""
    raw_words = array_distinct(regexp_extract_all("text", lit(WORD_PATTERN), 0))
    words = transform(raw_words, lambda word: lower(word)).alias("words")
    terms = array_union("words", transform("words", policy.generalised))
    return texts.select(*passthrough_columns, words).select(
        *passthrough_columns, explode(terms).alias("term")
    )


def _count_entity_documents(pii_texts: DataFrame, mentions: DataFrame) -> DataFrame:
    """Return each `entity` per `text_key`, with its document frequency as `with_entity`.

    Entities that occur in exactly the same texts have the same disclosure scores, so they are keyed
    by a hash of those texts and scored once. The cost of an address directory therefore scales with
    its word count rather than with words times addresses.
    """
    hashed_mentions = mentions.select(
        "text_key", xxhash64("kind", lower("value")).alias("name")
    )
    hashed_mentions = materialize_and_coalesce(
        hashed_mentions.distinct().join(pii_texts.drop("text"), "text_key")
    )
    entity_counts = hashed_mentions.groupBy("name").agg(
        bit_xor(xxhash64("text_key")).alias("entity"),
        F.sum("copies").alias("with_entity"),
    )
    mentions_with_counts = lookup_join(
        hashed_mentions, materialize_and_coalesce(entity_counts), ["name"]
    )
    return mentions_with_counts.select("text_key", "entity", "with_entity").distinct()
