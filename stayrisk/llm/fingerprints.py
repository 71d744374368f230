"""Weighted MinHash fingerprints by improved consistent weighted sampling (Ioffe, 2010) in Spark SQL.

Each text is a bag of lowercased words, weighted by term frequency S. For each sample, r and c are
drawn from Gamma(2, 1) and b from Uniform(0, 1), seeded by a hash of the word independently of the
document, to compute

    t = floor(ln S / r + b)        ln a = ln c - r (t - b + 1)

The sample is the (word, t) pair that minimises a. The probability that two texts match on a sample
equals their generalised Jaccard similarity: the sum of minimum counts over the sum of maximum counts.

Words are counted within each row and reduced to minima in the same stage, so only samples are
shuffled. No shuffle is needed if the input is already partitioned by its keys.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    exp,
    explode,
    floor,
    get,
    inline_outer,
    length,
    lit,
    ln,
    lower,
    lpad,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from stayrisk.functions.literals import sql_name
from stayrisk.llm.corpus import clean_text

SAMPLE_DIGITS = 8

# For a text with total weight W, the minimum a is exponentially distributed with mean 1 / W, so it
# exceeds HORIZON / W once in 26 billion samples. Draws guaranteed to exceed this threshold are
# pruned before computing logarithms.
HORIZON = 24.0


def compute_fingerprints(
    docs: DataFrame, keys: Sequence[str] = ("doc_id",), samples: int = 64, seed: int = 0
) -> DataFrame:
    """Return one `fingerprint` per distinct value of `keys`, with eight hex digits per sample.

    Identical texts have identical fingerprints. Text that is null or has no words gets all zeros.
    Null keys are grouped like any other value. Rows sharing a key are merged into one document
    using each word's maximum count, so duplicate rows do not affect the result.
    """
    if samples < 1:
        raise ValueError("A fingerprint needs at least one sample")
    key_aliases = [f"key_{i}" for i in range(len(keys))]
    texts = docs.select(*map(sql_name, keys), clean_text()).toDF(*key_aliases, "text")
    sample_ids = sequence(lit(seed * samples), lit((seed + 1) * samples - 1))
    term_samples = _with_minhash_sample(
        _compute_term_weights(texts, key_aliases).withColumn(
            "number", explode(sample_ids)
        )
    )

    packed_sample = shiftleft(col("number").cast("long"), 32) + _low_32_bits(
        zeroifnull("least")
    )
    hex_samples = transform(
        sort_array(collect_list(packed_sample)),
        lambda sample: lpad(F.hex(_low_32_bits(sample)), SAMPLE_DIGITS, "0"),
    )
    return (
        term_samples.groupBy(*key_aliases, "number")
        .agg(F.min("sample").alias("least"))
        .groupBy(*key_aliases)
        .agg(array_join(hex_samples, ""))
        .toDF(*keys, "fingerprint")
    )


def likeness(one: Column, other: Column) -> Column:
    """Estimate generalised Jaccard similarity as the fraction of matching fingerprint samples."""
    one, other, digits = one.cast("binary"), other.cast("binary"), lit(SAMPLE_DIGITS)
    positions = sequence(lit(1), length(one), digits)
    matches = F.filter(
        positions, lambda pos: one.substr(pos, digits) == other.substr(pos, digits)
    )
    return size(matches) / size(positions)


def _compute_term_weights(texts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute term weights by run-length encoding each text's sorted word hashes.

    Returns one row per distinct word, or a single row with a null weight if the text has no words.
    """
    words = regexp_extract_all(lower("text"), lit(r"\S+"), 0)
    hashes = transform(words, lambda word: xxhash64(word))
    terms, ends = col("terms"), col("ends")
    run_ends = F.filter(
        transform(terms, lambda _, i: i),
        lambda i: ~get(terms, i).eqNullSafe(get(terms, i + 1)),
    )

    def encode_run(end: Column, run_index: Column) -> Column:
        weight = end - coalesce(get(ends, run_index - 1), lit(-1))
        return struct(get(terms, end).alias("term"), weight.alias("weight"))

    return (
        texts.select(*keys, sort_array(hashes).alias("terms"))
        .withColumns({"ends": run_ends, "total": size(terms)})
        .select(*keys, "total", inline_outer(transform(ends, encode_run)))
        .select(
            *keys,
            coalesce("term", lit(0)).alias("term"),
            ln("weight").alias("log_weight"),
            coalesce(HORIZON * col("weight") / col("total"), lit(1)).alias("near"),
        )
    )


def _with_minhash_sample(terms: DataFrame) -> DataFrame:
    """Add a `sample` column with ln a in the high 32 bits and a hash of (word, t) in the low 32.

    Pruning uses these lower bounds: with r = -ln(u1 u2) and c = -ln(u3 u4), c >= 1 - u3 u4 and
    a >= u1 u2 c / S.
    """
    bits = col("bits")
    r = col("r")
    b = col("b")
    t = col("t")
    u1_u2 = _bits_to_uniform(bits, 0, 20) * _bits_to_uniform(bits, 20, 20)
    u3_u4 = _bits_to_uniform(bits, 40, 12) * _bits_to_uniform(bits, 52, 12)
    log_a = ln(-ln(u3_u4)) - r * (t - b + 1)
    below_threshold = (1 - u3_u4) * exp(col("log_weight") - r * (t - b + 1)) < col(
        "near"
    )
    sample = shiftleft(floor(log_a * 2**24), 32) + _low_32_bits(xxhash64("term", t))
    return (
        terms.withColumn("bits", xxhash64(col("term").bitwiseXOR(col("number"))))
        .where(u1_u2 * (1 - u3_u4) < col("near"))
        .withColumns({"r": -ln(u1_u2), "b": _bits_to_uniform(xxhash64(bits), 0, 32)})
        .withColumn("t", floor(col("log_weight") / r + b))
        .withColumn("sample", when(below_threshold, sample))
    )


def _bits_to_uniform(bits: Column, offset: int, n_bits: int) -> Column:
    """Map `n_bits` of a hash, starting at `offset`, to a uniform value strictly between 0 and 1."""
    return (shiftright(bits, offset).bitwiseAND(2**n_bits - 1) + 0.5) * 0.5**n_bits


def _low_32_bits(bits: Column) -> Column:
    return bits.bitwiseAND(2**32 - 1)
