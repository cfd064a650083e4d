"""Round-trip tests for token files, using both the Spark reader and the training readers."""

import random
import shutil
import zlib
from itertools import accumulate

import pyarrow as pa
import pytest

from tests.compare import assert_same_rows
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    TEXT_FRAGMENTS,
    id_bytes,
    reference_token_ids,
)
from tidegauge.llm import queries
from tidegauge.llm.queries import END_ID, TOKENIZER
from tidegauge.llm.token_files import (
    TokenFileLayout,
    TokenExport,
    TokenFile,
    read_documents,
    write_token_files,
)
from tidegauge.llm.tokenizing import get_vocabulary_path
from tidegauge.session import session_settings


def export(docs, output_dir, layout=TokenFileLayout(END_ID), tokenizer=TOKENIZER):
    manifest = write_token_files(
        docs, str(output_dir), get_vocabulary_path(tokenizer), layout
    )
    return sorted(manifest.collect())


def test_sample_documents_round_trip(spark, sample, sample_texts):
    doc_ids, texts = zip(*sorted(sample_texts(0.001).items()))
    encoded = reference_token_ids(texts)
    start_offsets = accumulate(map(len, encoded), initial=0)
    checksums = (zlib.crc32(id_bytes(ids)) for ids in encoded)
    expected = zip(doc_ids, start_offsets, map(len, encoded), checksums)
    assert_same_rows(queries.token_file_round_trip(spark, sample(0.001)), expected)


@pytest.mark.parametrize("tokenizer", [TOKENIZER, "word_bpe_49k.json"])
def test_edge_case_rows_round_trip_in_order_across_files(
    spark, corpus, tmp_path, tokenizer
):
    rng = random.Random(1)
    rows = EDGE_CASE_ROWS + [
        (n, "".join(rng.choices(TEXT_FRAGMENTS, k=n % 40))) for n in range(10, 900)
    ]
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}
    ):
        layout = TokenFileLayout(END_ID, sequence_length=7, tokens_per_file=1000)
        assert len(export(corpus(rows), tmp_path / "a folder", layout, tokenizer)) > 3
    actual = sorted(
        read_documents(spark, f"{tmp_path}/a folder").collect(), key=lambda r: r.start
    )
    doc_ids, texts = zip(*rows)
    expected = zip(doc_ids, map(id_bytes, reference_token_ids(texts, tokenizer)))
    assert_same_rows([(row.doc_id, row.ids) for row in actual], expected)
    assert [row.doc_id for row in actual] == [
        None,
        *sorted(i for i in doc_ids if i is not None),
    ]
    end_offsets = accumulate(len(row.ids) // 4 for row in actual[:-1])
    assert [row.start for row in actual] == [0, *end_offsets]


@pytest.mark.parametrize(("pad_id", "id_type"), [(9, "uint16"), (70_000, "uint32")])
def test_random_access_to_sequences_is_zero_copy(corpus, tmp_path, pad_id, id_type):
    text = "one two three four five six seven eight nine"
    (ids,) = reference_token_ids([text])
    (entry,) = export(corpus([(1, text)]), tmp_path, TokenFileLayout(END_ID, 4, pad_id))
    sequences = TokenFile(f"{tmp_path}/data/{entry.file}")
    allocated = pa.total_allocated_bytes()
    (middle, full_mask), (last, mask) = sequences[1], sequences[-1]
    assert pa.total_allocated_bytes() == allocated and not last.flags.owndata
    assert len(sequences) == entry.sequences == 3 and last.dtype == id_type
    assert (middle.tolist(), full_mask.to_pylist()) == (ids[4:8], [True] * 4)
    assert last.tolist() == [*ids[8:], pad_id, pad_id]
    assert mask.to_pylist() == [True, True, False, False]
    with pytest.raises(IndexError):
        sequences[3]


def test_sequence_numbering_is_contiguous_across_files_and_tasks(
    spark, corpus, tmp_path
):
    texts = [f"text number {n} " * (n % 7) for n in range(300)]
    small_task_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "20",
    }
    with session_settings(spark, small_task_conf):
        layout = TokenFileLayout(END_ID, sequence_length=16, tokens_per_file=300)
        manifest = export(corpus(enumerate(texts)), tmp_path, layout)
    assert 1 < len({entry.file.split("-")[1] for entry in manifest}) < len(manifest)
    for offset_col, count_col in (
        ("first_token", "tokens"),
        ("first_sequence", "sequences"),
    ):
        end_offsets = accumulate(entry[count_col] for entry in manifest[:-1])
        assert [entry[offset_col] for entry in manifest] == [0, *end_offsets]
    sequences = TokenExport(str(tmp_path))
    actual = [
        token for ids, mask in sequences for token in ids[: mask.true_count].tolist()
    ]
    assert actual == [token for ids in reference_token_ids(texts) for token in ids]
    assert sequences[-1][0].tolist() == sequences[len(sequences) - 1][0].tolist()


def test_orphan_file_is_ignored_and_existing_export_is_not_overwritten(
    spark, corpus, tmp_path
):
    docs = corpus([(1, "only once")])
    (entry,) = export(docs, tmp_path)
    shutil.copy(
        tmp_path / "data" / entry.file,
        tmp_path / "data" / "part-0000000-00000-lost.arrow",
    )
    assert read_documents(spark, str(tmp_path)).count() == 1
    with pytest.raises(FileExistsError):
        export(docs, tmp_path)


def test_empty_input(spark, corpus, tmp_path):
    assert (
        export(corpus([]), tmp_path)
        == read_documents(spark, str(tmp_path)).collect()
        == []
    )
    assert len(TokenExport(str(tmp_path))) == 0
