"""Store token ids as fixed-length sequences in Arrow stream files for training loaders to mmap.

Documents are concatenated in ascending id order, each terminated by `end_id`. A file contains whole
documents split into sequences, and only its last sequence is padded. Each sequence is a row of:

    input_ids       fixed-size list of uint16, or of uint32 if the vocabulary needs it
    attention_mask  fixed-size list of bool, false for padding
    doc_ids         ids of the documents that end in this sequence
    doc_ends        their exclusive end offsets in the sequence; `end_id` may also occur mid-text

The Parquet table `manifest` lists the files in order. It is written last, as the commit marker.
"""

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from stayrisk.llm.corpus import select_id_and_text
from stayrisk.llm.ragged import Batches, RaggedArray, split_batches
from stayrisk.llm.tokenizer import Vocabulary
from stayrisk.operators.ordering import RangePartitionedRows
from stayrisk.runtime import materialize, get_shuffle_partitions
from stayrisk.sources.filesystem import FileSystem, escape_glob

WRITTEN_FILES_SCHEMA = "file string, task int, n_sequences bigint, n_tokens bigint"
MANIFEST_SCHEMA = "file string, n_sequences bigint, n_tokens bigint, first_sequence bigint, first_token bigint"
DOCUMENTS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"


@dataclass(frozen=True)
class TokenFileLayout:
    """Token file settings. A task rolls over to a new file roughly every `file_tokens` tokens."""

    end_id: int
    sequence_length: int = 1024
    file_tokens: int = 2**28


def write_token_files(
    docs: DataFrame, vocabulary: Vocabulary, folder: str, layout: TokenFileLayout
) -> DataFrame:
    """Encode all texts into files under `folder`, and return the manifest.

    Null ids sort first, ties are broken by text hash, and duplicate rows are kept. Null or empty
    text encodes to just `end_id`. Empty input produces an empty manifest. Raises FileExistsError if
    the folder already has a manifest. Task retries are idempotent: they write the same bytes to
    the same file names, publishing each file with a single move.
    """
    spark = docs.sparkSession
    filesystem = FileSystem(spark, folder)
    if filesystem.find(folder, "manifest/part-*"):
        raise FileExistsError(f"{folder} already holds token files")
    sort_keys = ["doc_id", "tie"]
    sorted_df = (
        select_id_and_text(docs)
        .withColumn("tie", xxhash64("text"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    write_partition = partial(
        _write_files, vocabulary, filesystem.qualified(folder), layout
    )
    files_df = materialize(sorted_df.mapInArrow(write_partition, WRITTEN_FILES_SCHEMA))
    totals_df = RangePartitionedRows.given(
        files_df, col("file"), col("task")
    ).running_totals({"sequences": col("n_sequences"), "tokens": col("n_tokens")})
    manifest_df = totals_df.selectExpr(
        "file",
        "n_sequences",
        "n_tokens",
        "sequences - n_sequences AS first_sequence",
        "tokens - n_tokens AS first_token",
    )
    manifest_df.write.parquet(f"{folder}/manifest", mode="append")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read each file's name, sequence and token counts, and global sequence and token offsets."""
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{escape_glob(folder)}/manifest")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the stored documents. `start` is the global token offset, excluding padding.

    `ids` contains the token ids as little-endian uint32 values, including the trailing `end_id`.
    """
    read_partition = partial(_read_files, FileSystem(spark, folder).qualified(folder))
    files_df = read_manifest(spark, folder).repartitionByRange(
        get_shuffle_partitions(spark), "file"
    )
    return files_df.mapInArrow(read_partition, DOCUMENTS_SCHEMA)


class TokenFileReader:
    """Lazy, zero-copy random access to a memory-mapped token file on a mounted disk."""

    def __init__(self, path: str) -> None:
        self._rows = pa.ipc.open_stream(pa.memory_map(path)).read_all()

    def __len__(self) -> int:
        return len(self._rows)

    def __getitem__(self, index: int) -> tuple[pa.Array, pa.Array]:
        """Return a sequence's input ids and attention mask as views of the mapped file."""
        return (
            self._rows["input_ids"][index].values,
            self._rows["attention_mask"][index].values,
        )


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop URI to an Arrow filesystem and path."""
    if folder.startswith("file:"):
        return fs.LocalFileSystem(), folder.removeprefix("file:")
    return fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))


def _write_files(
    vocabulary: Vocabulary, folder: str, layout: TokenFileLayout, batches: Batches
) -> Batches:
    filesystem, root = _resolve_filesystem(folder)
    filesystem.create_dir(root)
    partition_id = TaskContext.get().partitionId()
    id_type = (
        pa.uint16() if max(vocabulary.size - 1, layout.end_id) < 2**16 else pa.uint32()
    )
    schema = pa.schema(
        {
            "input_ids": pa.list_(id_type, layout.sequence_length),
            "attention_mask": pa.list_(pa.bool_(), layout.sequence_length),
            "doc_ids": pa.list_(pa.int64()),
            "doc_ends": pa.list_(pa.int32()),
        },
        {"end_id": str(layout.end_id)},
    )
    for file_idx, encoded in groupby(
        _encode(vocabulary, layout, batches), itemgetter(0)
    ):
        filename = f"tokens-{partition_id:07}-{file_idx:05}.arrows"
        temp_path = f"{root}/_{uuid.uuid4().hex}"
        n_sequences = n_tokens = 0
        with filesystem.open_output_stream(temp_path) as sink, pa.ipc.new_stream(
            sink, schema
        ) as writer:
            for batch in _split_into_sequences(
                (documents for _, documents in encoded), schema
            ):
                writer.write_batch(batch)
                n_sequences += len(batch)
                n_tokens += batch["attention_mask"].flatten().true_count
        filesystem.move(temp_path, f"{root}/{filename}")
        counts = {"n_sequences": [n_sequences], "n_tokens": [n_tokens]}
        yield pa.record_batch(
            {"file": [filename], "task": np.int32([partition_id]), **counts}
        )


def _encode(
    vocabulary: Vocabulary, layout: TokenFileLayout, batches: Batches
) -> Iterator[tuple[int, tuple[pa.Array, RaggedArray]]]:
    """Yield batches of document ids and token ids, keyed by output file index."""
    encoder, n_tokens = vocabulary.encoder(), 0
    for batch in split_batches(batches):
        ids = encoder.ids(batch["text"]).ending_with(layout.end_id)
        yield n_tokens // layout.file_tokens, (batch["doc_id"], ids)
        n_tokens += len(ids.values)


def _split_into_sequences(
    documents: Iterable[tuple[pa.Array, RaggedArray]], schema: pa.Schema
) -> Batches:
    """Split documents into fixed-length sequences, carrying the remainder into the next batch."""
    seq_len = schema.field("input_ids").type.list_size
    ids = np.empty(0, "<u4")
    doc_ids = pa.array([], pa.int64())
    ends = np.empty(0, np.int64)
    for batch_doc_ids, batch_tokens in documents:
        doc_ids = pa.concat_arrays([doc_ids, batch_doc_ids])
        ends = np.concatenate([ends, len(ids) + batch_tokens.bounds[1:]])
        ids = np.concatenate([ids, batch_tokens.values])
        if n_tokens := len(ids) - len(ids) % seq_len:
            n_docs = np.searchsorted(ends, n_tokens, "right")
            yield _build_sequence_batch(
                ids[:n_tokens], doc_ids[:n_docs], ends[:n_docs], schema
            )
            ids = ids[n_tokens:]
            doc_ids = doc_ids[n_docs:]
            ends = ends[n_docs:] - n_tokens
    if len(ids):
        yield _build_sequence_batch(ids, doc_ids, ends, schema)


def _build_sequence_batch(
    ids: np.ndarray, doc_ids: pa.Array, ends: np.ndarray, schema: pa.Schema
) -> pa.RecordBatch:
    seq_len = schema.field("input_ids").type.list_size
    padded = np.pad(ids, (0, -len(ids) % seq_len))
    list_offsets = np.searchsorted(
        ends, np.arange(0, len(padded) + 1, seq_len), "right"
    )
    columns = [
        pa.FixedSizeListArray.from_arrays(padded, seq_len),
        pa.FixedSizeListArray.from_arrays(np.arange(len(padded)) < len(ids), seq_len),
        pa.ListArray.from_arrays(list_offsets, doc_ids),
        pa.ListArray.from_arrays(list_offsets, (ends - 1) % seq_len + 1),
    ]
    return pa.record_batch(columns, schema.names).cast(schema)


def _read_files(folder: str, batches: Batches) -> Batches:
    filesystem, root = _resolve_filesystem(folder)
    for batch in batches:
        for entry in batch.to_pylist():
            start = entry["first_token"]
            with filesystem.open_input_stream(f"{root}/{entry['file']}") as source:
                for doc_ids, ids in _reassemble_documents(pa.ipc.open_stream(source)):
                    columns = [
                        doc_ids,
                        start + ids.bounds[:-1],
                        ids.lengths(),
                        ids.to_binary(),
                    ]
                    yield pa.record_batch(
                        columns, ["doc_id", "start", "n_tokens", "ids"]
                    )
                    start += len(ids.values)
            if start != entry["first_token"] + entry["n_tokens"]:
                raise ValueError(
                    f"{entry['file']} does not hold the ids that the manifest lists"
                )


def _reassemble_documents(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, RaggedArray]]:
    """Reassemble documents from sequences. This is the inverse of `_split_into_sequences`."""
    remainder = np.empty(0, "<u4")
    for batch in batches:
        seq_len = batch["input_ids"].type.list_size
        ends = batch["doc_ends"]
        seq_idx = ends.value_parent_indices().to_numpy()
        bounds = np.concatenate(
            [[0], len(remainder) + seq_idx * seq_len + ends.flatten().to_numpy()]
        )
        ids = np.concatenate([remainder, batch["input_ids"].flatten().to_numpy()])
        yield batch["doc_ids"].flatten(), RaggedArray(ids[: bounds[-1]], bounds)
        remainder = ids[bounds[-1] :]
