"""Count tokens per document section or field.

Encoding sections separately produces different tokens from those seen in training. Each document
is therefore encoded once in full, and its token character spans are interval-joined to its
sections. The join runs in the task that encoded the text, so tokens are never shuffled.

A token that crosses a boundary is allocated to one section or gap according to `rule`:

    first     the one containing its first character
    last      the one containing its last character
    majority  the one with the largest character overlap, with ties going to the earliest

All public functions return `COUNTS_SCHEMA`: one row per section, numbered from 0 by position, with
code point offsets. `n_crossing` counts the boundary-crossing tokens allocated to the section. An
extra row per document, with `section` through `end` null, counts tokens outside all sections. A
document's counts therefore sum to its token total, and null or empty text still produces a row.
"""

import re
from collections.abc import Callable, Sequence
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    sort_array,
    struct,
    transform,
)

from stayrisk.functions.literals import sql_name
from stayrisk.llm.corpus import select_id_and_text, map_text_batches, clean_text
from stayrisk.llm.ragged import (
    Batches,
    RaggedArray,
    lengths_to_bounds,
    ranges,
    find_run_starts,
    split_batches,
)
from stayrisk.llm.tokenizer import Vocabulary

ALLOCATION_RULES = ("first", "last", "majority")
COUNTS_SCHEMA = (
    "doc_id bigint, section int, name string, start bigint, end bigint, "
    "n_tokens bigint, n_crossing bigint"
)

# A sentence ends at a line break, or after terminal punctuation and the spaces that follow it.
SENTENCE_PATTERN = r"(?:[^.!?\n]++|[.!?](?! ))++(?:[.!?] +)?|[.!?] +"

# Returns a batch's section (start, end) offsets, grouped by document, and the section names.
SectionFinder = Callable[[pa.RecordBatch], tuple[RaggedArray, pa.Array]]


def count_tokens_by_section(
    docs: DataFrame, vocabulary: Vocabulary, sections: Column, rule: str = "majority"
) -> DataFrame:
    """Count tokens by `sections`, an array of structs with `name`, `start` and an exclusive `end`.

    Sections are clipped to the text, and overlaps are assigned to the earlier section. Sections
    with a null start or end are dropped, and a null array is treated as empty.
    """

    def to_sortable_struct(section: Column) -> Column:
        start, end = (
            section[field].cast("long").alias(field) for field in ("start", "end")
        )
        return struct(start, end, section["name"].cast("string").alias("name"))

    valid_sections = F.filter(
        sections, lambda s: s["start"].isNotNull() & s["end"].isNotNull()
    )
    sorted_sections = coalesce(
        sort_array(transform(valid_sections, to_sortable_struct)), array()
    )
    return _count_tokens(
        select_id_and_text(docs, sorted_sections.alias("sections")),
        vocabulary,
        _get_explicit_sections,
        rule,
    )


def count_tokens_by_field(
    docs: DataFrame,
    vocabulary: Vocabulary,
    fields: Sequence[str],
    separator: str = "\n",
    rule: str = "majority",
) -> DataFrame:
    """Count tokens per column after concatenating `fields`. Null fields are treated as empty."""
    values = [clean_text(sql_name(field)) for field in fields]
    sections, start = [], lit(0)
    for field, value in zip(fields, values):
        end = start + length(value)
        name = lit(field).alias("name")
        sections.append(struct(name, start.alias("start"), end.alias("end")))
        start = end + len(separator)
    concatenated_df = docs.select(
        "doc_id",
        concat_ws(separator, *values).alias("text"),
        array(sections).alias("sections"),
    )
    return count_tokens_by_section(concatenated_df, vocabulary, col("sections"), rule)


def count_tokens_by_match(
    docs: DataFrame,
    vocabulary: Vocabulary,
    name: str,
    pattern: str,
    rule: str = "majority",
) -> DataFrame:
    """Count tokens per match of a Python regular expression, such as `SENTENCE_PATTERN`."""
    find = partial(_find_regex_sections, name, re.compile(pattern))
    return _count_tokens(select_id_and_text(docs), vocabulary, find, rule)


def _get_explicit_sections(batch: pa.RecordBatch) -> tuple[RaggedArray, pa.Array]:
    start, end, name = batch["sections"].flatten().flatten()
    counts = batch["sections"].value_lengths().to_numpy()
    return RaggedArray(np.column_stack([start, end]), lengths_to_bounds(counts)), name


def _find_regex_sections(
    name: str, pattern: re.Pattern, batch: pa.RecordBatch
) -> tuple[RaggedArray, pa.Array]:
    doc_spans = [
        list(map(re.Match.span, pattern.finditer(text)))
        for text in batch["text"].to_pylist()
    ]
    spans = np.fromiter(
        chain.from_iterable(chain.from_iterable(doc_spans)), np.int64
    ).reshape(-1, 2)
    return RaggedArray(spans, lengths_to_bounds(list(map(len, doc_spans)))), pa.repeat(
        name, len(spans)
    )


def _count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, find: SectionFinder, rule: str
) -> DataFrame:
    if rule not in ALLOCATION_RULES:
        raise ValueError(f"The rule must be one of {ALLOCATION_RULES}")
    return map_text_batches(
        docs, partial(_count_batches, vocabulary, find, rule), COUNTS_SCHEMA
    )


def _count_batches(
    vocabulary: Vocabulary, find: SectionFinder, rule: str, batches: Batches
) -> Batches:
    encoder = vocabulary.encoder()
    for batch in split_batches(batches):
        tokens, (sections, names) = encoder.spans(batch["text"]), find(batch)
        # Convert to batch-wide offsets so that a single interval join covers all documents.
        lengths = pc.utf8_length(batch["text"]).to_numpy()
        doc_offsets = lengths_to_bounds(lengths + 1)[:-1]
        doc_idx = sections.row_numbers()
        clipped = np.clip(sections.values, 0, lengths[doc_idx, None])
        edges = np.maximum.accumulate((clipped + doc_offsets[doc_idx, None]).ravel())
        shift = np.repeat(doc_offsets, tokens.lengths())
        bin_idx, is_crossing = _allocate_tokens(*(tokens.values.T + shift), edges, rule)

        # Odd bins are sections. Even bins are gaps, which are aggregated per document.
        output_idx = np.where(
            bin_idx & 1, bin_idx >> 1, len(doc_idx) + tokens.row_numbers()
        )
        n_rows = len(doc_idx) + len(batch)
        n_docs = len(batch)
        start, end = edges.reshape(-1, 2).T - doc_offsets[doc_idx]
        yield pa.record_batch(
            {
                "doc_id": pa.concat_arrays(
                    [batch["doc_id"].take(doc_idx), batch["doc_id"]]
                ),
                "section": _pad_with_nulls(
                    pa.array(ranges(0, sections.lengths()), pa.int32()), n_docs
                ),
                "name": _pad_with_nulls(names, n_docs),
                "start": _pad_with_nulls(pa.array(start), n_docs),
                "end": _pad_with_nulls(pa.array(end), n_docs),
                "n_tokens": np.bincount(output_idx, minlength=n_rows),
                "n_crossing": np.bincount(output_idx[is_crossing], minlength=n_rows),
            }
        )


def _allocate_tokens(
    starts: np.ndarray, ends: np.ndarray, edges: np.ndarray, rule: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's bin and whether it crosses a boundary. Bin i ends at `edges[i]`."""
    first_bin = np.searchsorted(edges, starts, "right")
    last_bin = np.maximum(np.searchsorted(edges, ends, "left"), first_bin)
    is_crossing = first_bin != last_bin
    if rule != "majority":
        return (first_bin if rule == "first" else last_bin), is_crossing
    crossing_idx = np.flatnonzero(is_crossing)
    n_bins = (last_bin - first_bin + 1)[crossing_idx]
    token_idx = np.repeat(crossing_idx, n_bins)
    bin_idx = ranges(first_bin[crossing_idx], n_bins)
    bounds = np.concatenate([[0], edges, [np.iinfo(np.int64).max]])
    overlap = np.minimum(ends[token_idx], bounds[bin_idx + 1]) - np.maximum(
        starts[token_idx], bounds[bin_idx]
    )
    first_bin[crossing_idx] = bin_idx[
        np.lexsort((-overlap, token_idx))[find_run_starts(token_idx)]
    ]
    return first_bin, is_crossing


def _pad_with_nulls(values: pa.Array, count: int) -> pa.Array:
    return pa.concat_arrays([values, pa.nulls(count, values.type)])
