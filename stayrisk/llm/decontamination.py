"""Detect benchmark contamination in documents with a prefix-filtered set join in Spark SQL.

A window is a word n-gram from a benchmark item. A document that contains a window must contain all
of its shingles, so the prefix filter needs only one: the window's rarest shingle in the corpus.
Joining on that shingle alone prevents common phrases from inflating the candidate set. The
shingle's offset in the window gives each candidate's start position. Length and position filters
drop candidates that fall outside the document, and the rest are verified by exact word match.

Words are runs of ASCII letters, ASCII digits and non-ASCII characters. Only A-Z are lowercased.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    explode_outer,
    expr,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from stayrisk.llm.corpus import (
    materialize_and_coalesce,
    select_id_and_text,
    text_key,
    clean_text,
    anti_join,
)
from stayrisk.operators.joins import lookup_join

# List each character: Java regex matches these in one table lookup but checks ranges sequentially.
SEPARATORS = "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
WORD_PATTERN = f"[^{SEPARATORS}]+"


@dataclass(frozen=True)
class ContaminationConfig:
    """Settings for contamination detection.

    A document is contaminated if the fraction of its words covered by matching windows is nonzero
    and at least `share`. Each window has `window` words, or spans the whole item if that is
    shorter. The `shingle` size affects only performance.
    """

    window: int = 13
    share: Fraction = Fraction(1, 20)
    shingle: int = 5

    def is_reached(self) -> Column:
        n_hit, n_words = col("n_hit"), col("n_words")
        return (n_hit > 0) & (
            n_hit * self.share.denominator >= n_words * self.share.numerator
        )


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit`, sorted `item_ids` and a `contaminated` flag per row.

    `items` must have `item_id` and `text` columns. Null text is treated as empty in both tables.
    Duplicate documents are reported separately, while duplicate items count once. Items with a null
    id contribute to `n_hit` but are omitted from `item_ids`.
    """
    windows = _build_benchmark_windows(items, config)
    matches = _find_window_matches(docs, windows, config)
    items_by_window = materialize_and_coalesce(
        windows.groupBy("window").agg(collect_list("item_id").alias("owners"))
    )
    item_ids = (
        lookup_join(matches, items_by_window, ["window"])
        .select("text_key", explode_outer("owners").alias("item_id"))
        .groupBy("text_key")
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )
    hits = materialize_and_coalesce(
        _count_covered_words(matches).drop("n_words").join(item_ids, "text_key")
    )
    n_words = regexp_count("text", lit(WORD_PATTERN)).cast("long").alias("n_words")
    word_counts = select_id_and_text(docs).select("doc_id", n_words, text_key())
    return (
        lookup_join(word_counts, hits, ["text_key"], "left")
        .withColumn("n_hit", zeroifnull("n_hit"))
        .withColumn("item_ids", coalesce("item_ids", array()))
        .withColumn("contaminated", config.is_reached())
        .drop("text_key")
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop the rows that `find_contamination` would flag, preserving all columns."""
    coverage = _count_covered_words(
        _find_window_matches(docs, _build_benchmark_windows(items, config), config)
    )
    contaminated = materialize_and_coalesce(
        coverage.where(config.is_reached()).select("text_key")
    )
    return anti_join(docs, contaminated, text_key())


def _words() -> Column:
    lowercased = translate(clean_text(), string.ascii_uppercase, string.ascii_lowercase)
    return regexp_extract_all(lowercased, lit(WORD_PATTERN), 0).alias("words")


def _explode_shingles(df: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Explode `words` into one hashed `shingle` per start position `pos` and `width`."""
    words = col("words")
    other_cols = df.drop("words").columns
    shifted = (
        F.slice(words, i + 1, size(words)).alias(f"w{i}") for i in range(max(widths))
    )
    ngrams = df.select(
        *other_cols, posexplode(arrays_zip(*shifted)).alias("pos", "run")
    )
    hashes = (
        when(col("width") == width, xxhash64(*(f"run.w{i}" for i in range(width))))
        for width in widths
    )
    ngrams_by_width = ngrams.withColumn("width", explode(lit(list(widths))))
    return ngrams_by_width.select(
        *other_cols, "pos", "width", coalesce(*hashes).alias("shingle")
    )


def _build_benchmark_windows(
    items: DataFrame, config: ContaminationConfig
) -> DataFrame:
    """Return distinct (`item_id`, `window`) pairs, with each window as a space-separated string."""

    def build_window(_: Column, start: Column) -> Column:
        is_valid_start = (start == 0) | (start + config.window <= size("words"))
        return when(
            is_valid_start, array_join(F.slice("words", start + 1, config.window), " ")
        )

    windows = array_compact(transform("words", build_window))
    pairs = items.select("item_id", _words()).select(
        "item_id", explode(windows).alias("window")
    )
    return materialize_and_coalesce(pairs.distinct())


def _find_window_matches(
    docs: DataFrame, windows: DataFrame, config: ContaminationConfig
) -> DataFrame:
    """Find every `window` match in each distinct text, with its `start` and `length` in words."""
    distinct_windows = materialize_and_coalesce(
        windows.select("window")
        .distinct()
        .withColumn("words", split("window", " "))
        .withColumn("length", size("words"))
    )
    shingle_width = least("length", lit(config.shingle))
    widths = [
        width
        for (width,) in distinct_windows.select(shingle_width).distinct().collect()
    ] or [1]
    window_shingles = materialize_and_coalesce(
        _explode_shingles(distinct_windows, widths)
        .where((col("width") == shingle_width) & expr("pos + width <= length"))
        .withColumnRenamed("pos", "offset")
    )
    texts = docs.select(text_key(), "text")
    tokenized = texts.select("text_key", _words()).withColumn("n_words", size("words"))
    doc_shingles = _explode_shingles(tokenized, widths).drop("width")
    candidates = materialize_and_coalesce(
        lookup_join(
            doc_shingles,
            _build_prefix_index(window_shingles, doc_shingles),
            ["shingle"],
        )
        .select("text_key", "n_words", "pos", inline("places"))
        .withColumn("start", col("pos") - col("offset"))
        .where("start >= 0 AND start + length <= n_words")
        .groupBy("text_key")
        .agg(collect_set(struct("start", "length")).alias("places"))
    )

    def extract_passage(span: Column) -> Column:
        words = F.slice("words", span["start"] + 1, span["length"])
        return span.withField("window", array_join(words, " "))

    passages = (
        lookup_join(texts, candidates, ["text_key"])
        .select("text_key", "places", _words())
        .withColumn("n_words", size("words"))
        .select("text_key", "n_words", inline(transform("places", extract_passage)))
    )
    return materialize_and_coalesce(
        lookup_join(
            passages,
            distinct_windows.select("window"),
            ["window"],
            "left_semi",
            distinct=True,
        )
    )


def _build_prefix_index(
    window_shingles: DataFrame, doc_shingles: DataFrame
) -> DataFrame:
    """Index windows by their rarest `shingle`, collecting (offset, length) pairs in `places`.

    The size of `places` is bounded by the number of word pairs in a window, regardless of how many
    windows share the shingle.
    """
    distinct_shingles = materialize_and_coalesce(
        window_shingles.select("shingle").distinct()
    )
    counts = (
        lookup_join(doc_shingles.select("shingle"), distinct_shingles, ["shingle"])
        .groupBy("shingle")
        .count()
    )
    sort_key = struct(zeroifnull("count").alias("count"), "shingle", "offset")
    return materialize_and_coalesce(
        lookup_join(
            window_shingles, materialize_and_coalesce(counts), ["shingle"], "left"
        )
        .groupBy("window", "length")
        .agg(F.min(sort_key).alias("rarest"))
        .where("rarest.count > 0")
        .groupBy("rarest.shingle")
        .agg(collect_set(struct("rarest.offset", "length")).alias("places"))
    )


def _count_covered_words(matches: DataFrame) -> DataFrame:
    """Compute `n_hit`, the number of words in each text covered by at least one match."""
    end = col("start") + col("length")
    window_spec = Window.partitionBy("text_key").orderBy("start")
    prev_max_end = F.max(end).over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        matches.withColumn(
            "new", greatest(end - greatest("start", prev_max_end), lit(0))
        )
        .groupBy("text_key", "n_words")
        .agg(F.sum("new").alias("n_hit"))
    )
