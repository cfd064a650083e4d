"""End-to-end tests for the four-stage corpus pipeline."""

import os

from pyspark.sql.functions import lit

import corpus_pipeline
from tests.compare import assert_same_rows
from tests.llm.test_packing import validate_and_group_sequences
from tests.llm.texts import CONFLICTING_COLUMN_NAMES, make_dataframe
from tidegauge.llm.queries import read_table
from tidegauge.llm.staging import ScratchSpace
from tidegauge.session import get_shared_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_drops_only_expected_rows(spark, sample):
    samples = (
        read_table(spark, sample(0.001), "documents").filter("n_chars > 2000").collect()
    )
    docs_by_lang = {row.lang: row for row in samples}
    english, french, german, spanish = (
        docs_by_lang[language] for language in ("en", "fr", "de", "es")
    )
    # Synthetic rows: texts without letters, exact duplicates, and a near duplicate (one extra word).
    synthetic_rows = [
        (1001, None, "en"),
        (1002, "404 ... 500", None),
        (1003, english.text, None),
        (None, french.text, "fr"),
        tuple(german),
        (1004, f"{spanish.text} más", "es"),
    ]
    docs = make_dataframe(spark, [*docs_by_lang.values(), *synthetic_rows], SCHEMA)
    docs = docs.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("other")))
    retained_ids = [french.doc_id, german.doc_id, spanish.doc_id, 1003]
    expected = [
        [*retained_ids, 1004, english.doc_id, None, german.doc_id],
        [*retained_ids, 1004],
        retained_ids,
    ]
    with ScratchSpace(spark) as scratch:
        for (name, stage), doc_ids in zip(corpus_pipeline.STAGES, expected):
            input_docs, docs = docs, scratch.table(stage(spark, docs, "unused"), name)
            assert docs.dtypes == input_docs.dtypes
            assert_same_rows(docs.select("doc_id"), zip(doc_ids))
        chunks = corpus_pipeline.STAGES[-1][1](spark, docs, "unused").collect()
    assert {chunk.doc_id for chunk in chunks} == set(
        retained_ids
    ) and validate_and_group_sequences(chunks, 1024)


def test_sample_run_cleans_up_large_intermediate_tables(spark, sample, sample_texts):
    existing_entries = set(os.listdir(get_shared_dir(spark)))
    chunks = corpus_pipeline.run(spark, sample(0.001)).collect()
    texts = [sample_texts(0.001)[chunk.doc_id] for chunk in chunks if chunk.piece == 0]
    assert 160 < len(texts) == len(set(texts)) < 189 and validate_and_group_sequences(
        chunks, 1024
    )
    new_entries = set(os.listdir(get_shared_dir(spark))) - existing_entries
    assert not [
        name
        for name in new_entries
        if name.startswith(("language_id", "signatures", "blocks"))
    ]


def test_empty_input(spark, tmp_path):
    make_dataframe(spark, [], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
