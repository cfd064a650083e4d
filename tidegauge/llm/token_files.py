"""Store token ids in Arrow IPC files as fixed-length sequences that a trainer can memory-map.

An export is a directory with ``data/*.arrow`` and a Parquet ``manifest``. Each file contains whole
documents, concatenated and split into rows; only the last row is padded. The columns are:

- ``input_ids``: a fixed-size list of 16-bit ids, or 32-bit ids if the vocabulary requires them;
- ``attention_mask``: a fixed-size list of booleans, false for padding;
- ``doc_ids`` and ``doc_lengths``: the documents that start in the row.

Each task attempt writes unique file names, and Spark commits the manifest. Orphaned files from a
lost executor are therefore never listed, and an export without a manifest is incomplete.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64
from tokenizers import Tokenizer

from tidegauge.llm.arrays import to_binary_array, lengths_to_offsets
from tidegauge.llm.frames import select_id_and_text
from tidegauge.llm.staging import ScratchSpace, materialize
from tidegauge.llm.tokenizing import (
    ID_TYPE,
    EncodedBatch,
    encode_documents,
    load_tokenizer,
    sanitize_text,
)
from tidegauge.session import get_shuffle_partitions
from tidegauge.sinks.files import Folder

MANIFEST_SCHEMA = (
    "file string, documents long, tokens long, sequences long, "
    "first_token long, first_sequence long"
)

# Approximate token count per record batch, both on disk and when a read task yields to Spark.
TOKENS_PER_BATCH = 1 << 20

# Maximum number of files each process keeps open for random access to sequences.
MAX_OPEN_FILES = 256


@dataclass(frozen=True)
class TokenFileLayout:
    """Token file layout options. A file is closed once it reaches ``tokens_per_file`` tokens."""

    end_id: int
    sequence_length: int = 1024
    pad_id: int = 0
    tokens_per_file: int = 1 << 24


def write_token_files(
    docs: DataFrame,
    export_dir: str,
    tokenizer_path: str,
    layout: TokenFileLayout,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Export each document's token ids and an end id, sorted by document id; return the manifest.

    A null or empty text produces only the end id, and a long text spans as many rows as needed.
    Null ids sort first, rows that share an id are ordered by a hash of their text, and duplicate
    rows are all written. Other columns are ignored, and empty input produces an empty manifest.

    ``export_dir`` must be accessible to PyArrow on every executor and must not contain an export.
    """
    spark = docs.sparkSession
    target = Folder(spark, export_dir)
    if target.has("manifest"):
        raise FileExistsError(f"{export_dir} already holds an export")
    data_uri = f"{target.uri}/data"
    tokenizer_factory = load_tokenizer(tokenizer_path)
    vocab_ids = Tokenizer.from_file(tokenizer_path).get_vocab().values()
    id_type = (
        np.uint16
        if max(*vocab_ids, layout.end_id, layout.pad_id) < 2**16
        else np.uint32
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        encoded_batches = encode_documents(batches, tokenizer_factory, layout.end_id)
        for file_index, file_batches in enumerate(
            _group_batches_by_file(encoded_batches, layout.tokens_per_file, id_type)
        ):
            file_name = (
                f"part-{partition_id:07d}-{file_index:05d}-{uuid.uuid4().hex}.arrow"
            )
            counts = _write_file(f"{data_uri}/{file_name}", file_batches, layout)
            yield pa.RecordBatch.from_pylist(
                [{"task": partition_id, "file": file_name, **counts}]
            )

    sort_keys = ["id", xxhash64("text")]
    file_stats = (
        select_id_and_text(docs, id_col, text_col)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("id", sanitize_text("text").alias("text"))
        .mapInArrow(
            write_partition,
            "task long, file string, documents long, tokens long, sequences long",
        )
    )
    with ScratchSpace(spark) as scratch:
        return materialize(
            _build_manifest(scratch.table(file_stats, "token-files")),
            target.child("manifest"),
        )


def read_documents(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read an export's documents as ``doc_id``, ``start`` (global token offset) and 32-bit ``ids``."""
    source = Folder(spark, export_dir)
    data_uri = f"{source.uri}/data"

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            yield from TokenFile(f"{data_uri}/{entry['file']}").documents(
                entry["first_token"]
            )

    manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(source.child("manifest"))
    repartitioned_df = manifest.repartition(get_shuffle_partitions(spark), "file")
    return repartitioned_df.mapInArrow(
        read_partition, "doc_id long, start long, ids binary"
    )


class TokenFile:
    """Random-access reader for one file's sequences. Local files are memory-mapped (zero-copy)."""

    def __init__(self, uri: str):
        filesystem, path = _resolve_filesystem(uri)
        self._reader = pa.ipc.open_file(filesystem.open_input_file(path))
        self._rows_per_batch = int(self._reader.schema.metadata[b"rows_per_batch"])

    def __len__(self) -> int:
        last_index = self._reader.num_record_batches - 1
        return (
            last_index * self._rows_per_batch
            + self._reader.get_batch(last_index).num_rows
        )

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and attention mask as views into the file."""
        batch_index, row = divmod(range(len(self))[index], self._rows_per_batch)
        batch = self._reader.get_batch(batch_index)
        return (
            batch["input_ids"][row].values.to_numpy(),
            batch["attention_mask"][row].values,
        )

    def documents(self, first_token: int = 0) -> Iterator[pa.RecordBatch]:
        """Yield batches of the file's documents in order, with offsets starting at ``first_token``."""
        table = self._reader.read_all()
        flat_cols = {name: pc.list_flatten(table[name]) for name in table.column_names}
        doc_ids = flat_cols["doc_ids"].combine_chunks()
        offsets = lengths_to_offsets(flat_cols["doc_lengths"].to_numpy())
        batch_starts = np.unique(offsets[:-1] // TOKENS_PER_BATCH, return_index=True)[1]
        for start, stop in zip(batch_starts, [*batch_starts[1:], len(doc_ids)]):
            span = slice(offsets[start], offsets[stop])
            token_ids = (
                flat_cols["input_ids"][span]
                .filter(flat_cols["attention_mask"][span])
                .to_numpy()
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[start:stop],
                    "start": first_token + offsets[start:stop],
                    "ids": to_binary_array(
                        token_ids.astype(ID_TYPE),
                        offsets[start : stop + 1] - span.start,
                    ),
                }
            )


class TokenExport:
    """Random-access reader for an export's sequences, indexed across files. Does not require Spark."""

    def __init__(self, export_dir: str):
        filesystem, path = _resolve_filesystem(f"{export_dir}/manifest")
        manifest = pq.read_table(path, filesystem=filesystem).sort_by("first_sequence")
        self._data = f"{export_dir}/data"
        self._files = manifest["file"]
        self._bounds = lengths_to_offsets(manifest["sequences"].to_numpy())

    def __len__(self) -> int:
        return int(self._bounds[-1])

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and attention mask as views into its file."""
        index = range(len(self))[index]
        file_index = int(np.searchsorted(self._bounds, index, "right")) - 1
        return _open_token_file(f"{self._data}/{self._files[file_index]}")[
            index - self._bounds[file_index]
        ]


_open_token_file = lru_cache(MAX_OPEN_FILES)(TokenFile)


def _build_manifest(file_stats: DataFrame) -> DataFrame:
    """Add each file's global token and sequence offsets. Collects one row per task to the driver."""
    totals = file_stats.groupBy("task").sum("tokens", "sequences").toArrow()
    task_ids = totals["task"].to_numpy()
    task_window = Window.partitionBy("task").orderBy("file")

    def compute_offset(count_col: str) -> Column:
        task_counts = np.zeros(task_ids.max(initial=0) + 1, np.int64)
        task_counts[task_ids] = totals[f"sum({count_col})"].to_numpy()
        task_offset = lit(lengths_to_offsets(task_counts))[col("task").cast("int")]
        return task_offset + F.sum(count_col).over(task_window) - col(count_col)

    offset_cols = {
        "first_token": compute_offset("tokens"),
        "first_sequence": compute_offset("sequences"),
    }
    return file_stats.withColumns(offset_cols).drop("task")


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    if urlsplit(uri).scheme in ("", "file"):
        return fs.LocalFileSystem(use_mmap=True), uri.removeprefix(
            "file:"
        ).removeprefix("//")
    return fs.FileSystem.from_uri(uri)


def _group_batches_by_file(
    batches: Iterator[EncodedBatch], tokens_per_file: int, id_type: type
) -> Iterator[list[EncodedBatch]]:
    """Yield groups of batches with at least ``tokens_per_file`` tokens; the last may have fewer."""
    buffer = []
    for batch in batches:
        buffer.append(batch._replace(ids=batch.ids.astype(id_type)))
        if sum(len(batch.ids) for batch in buffer) >= tokens_per_file:
            yield buffer
            buffer = []
    if buffer:
        yield buffer


def _write_file(
    uri: str, batches: list[EncodedBatch], layout: TokenFileLayout
) -> dict[str, int]:
    """Write encoded batches to a single file and return its counts for the manifest."""
    doc_id_arrays, length_arrays, token_arrays = zip(*batches)
    doc_ids = pa.concat_arrays(doc_id_arrays)
    lengths = np.concatenate(length_arrays)
    seq_len = layout.sequence_length
    num_tokens = int(lengths.sum())
    padding = np.full(-num_tokens % seq_len, layout.pad_id, token_arrays[0].dtype)
    token_ids = np.concatenate([*token_arrays, padding])
    mask = np.repeat([True, False], [num_tokens, len(padding)])
    list_offsets = np.searchsorted(
        lengths_to_offsets(lengths)[:-1], np.arange(0, len(token_ids) + 1, seq_len)
    )
    rows_per_batch = max(1, TOKENS_PER_BATCH // seq_len)
    table = pa.table(
        {
            "input_ids": pa.FixedSizeListArray.from_arrays(
                pa.array(token_ids), seq_len
            ),
            "attention_mask": pa.FixedSizeListArray.from_arrays(
                pa.array(mask), seq_len
            ),
            "doc_ids": pa.ListArray.from_arrays(list_offsets, doc_ids),
            "doc_lengths": pa.ListArray.from_arrays(list_offsets, lengths),
        },
        metadata={"rows_per_batch": str(rows_per_batch), "end_id": str(layout.end_id)},
    )
    filesystem, path = _resolve_filesystem(uri)
    filesystem.create_dir(path.rpartition("/")[0])
    with filesystem.open_output_stream(path) as sink, pa.ipc.new_file(
        sink, table.schema
    ) as writer:
        writer.write_table(table, max_chunksize=rows_per_batch)
    return {
        "documents": len(doc_ids),
        "tokens": num_tokens,
        "sequences": table.num_rows,
    }
