"""Test language identification accuracy on held-out texts."""

import random
import zlib

from pyspark.sql.functions import col, lit, when

from tests.compare import assert_same_rows
from tests.llm.texts import EDGE_CASE_ROWS, make_dataframe
from tidegauge.llm import queries
from tidegauge.llm.language_id import filter_by_language, train_identifier

# Synthetic languages using real language codes. The three Romance languages share most syllables.
SYLLABLES = {
    "es": "la de co ra men te ción",
    "pt": "la de co ra men te ção",
    "it": "la de co ra men te zione",
    "de": "sch ein ung ber ach",
    "xx": "ка ми ро ту",
}


def generate_text(language: str, seed: int, num_words: int = 25) -> str:
    rng = random.Random(f"{language}{seed}")
    syllables = SYLLABLES[language].split()
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(num_words))


def make_labelled_docs(spark, seeds, languages=tuple(SYLLABLES)):
    rows = [
        (generate_text(language, seed), language)
        for language in languages
        for seed in seeds
    ]
    return make_dataframe(spark, rows, "text string, lang string")


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, sample, tmp_path
):
    docs = queries.read_table(spark, sample(0.01), "documents")
    labels = dict(docs.select("doc_id", "lang").collect())
    predictions = queries.document_languages(spark, sample(0.01)).collect()
    held_out_ids = {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    assert {row.doc_id for row in predictions if row.held_out} == held_out_ids and len(
        predictions
    ) == len(labels)
    num_correct = sum(
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    )
    assert num_correct >= 0.98 * len(held_out_ids) and all(
        0 <= row.score <= 1 for row in predictions
    )

    masked_lang = when(col("doc_id").isin(held_out_ids), "xx").otherwise(col("lang"))
    masked_df = docs.withColumns(
        {"lang": masked_lang, "source": lit("other")}
    ).repartition(4)
    masked_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_rows(queries.document_languages(spark, str(tmp_path)), predictions)


def test_distinguishes_similar_languages_within_family(spark):
    duplicates_df = make_labelled_docs(spark, [0] * 500, ["es"])
    identifier = train_identifier(
        make_labelled_docs(spark, range(60)).union(duplicates_df), rows_per_language=40
    )
    assert identifier.families.classes == ["germanic", "romance", "xx"]
    assert len(identifier.languages["romance"].weights) == 3
    predictions = (
        make_labelled_docs(spark, range(100, 130))
        .select("lang", identifier.predict("text"))
        .collect()
    )
    assert all(language == prediction.lang_pred for language, prediction in predictions)


def test_handles_edge_cases(spark, corpus):
    invalid_rows = [(None, "fr"), ("123", "fr"), ("words", None)]
    invalid_df = make_dataframe(spark, invalid_rows, "text string, lang string")
    identifier = train_identifier(
        make_labelled_docs(spark, range(20)).union(invalid_df)
    )
    rows = EDGE_CASE_ROWS + [
        (7, "12 + 3 = ½ 🙂"),
        (8, generate_text("pt", 0, 50_000)),
        (9, generate_text("de", 99)),
    ]
    docs = corpus(rows)
    predictions = docs.select("doc_id", identifier.predict("text").alias("p")).select(
        "doc_id", "p.*"
    )
    predictions = {row.doc_id: row for row in predictions.collect()}
    assert {i for i, row in predictions.items() if row[1:] == ("und", 0, None)} == {
        1,
        2,
        3,
        7,
    }
    assert {row.lang_pred for row in predictions.values()} <= {*SYLLABLES, "und"}
    filtered_df = filter_by_language(
        docs, identifier, languages=["pt", "de"], least_score=0.5
    )
    assert filtered_df.dtypes == docs.dtypes and {
        row.doc_id for row in filtered_df.collect()
    } == {8, 9}


def test_handles_single_language_and_empty_training_sets(spark, corpus):
    docs = corpus([(1, "anything"), (2, "...")])
    monolingual_identifier = train_identifier(
        make_labelled_docs(spark, range(3), ["de"])
    )
    assert_same_rows(
        docs.select(monolingual_identifier.predict("text")["lang_pred"]),
        [("de",), ("und",)],
    )
    assert filter_by_language(corpus([]), monolingual_identifier).collect() == []
    empty_identifier = train_identifier(make_labelled_docs(spark, []))
    assert_same_rows(
        docs.select(empty_identifier.predict("text")["lang_pred"]), [("und",)] * 2
    )
    assert [
        row.doc_id for row in filter_by_language(docs, empty_identifier).collect()
    ] == [1]
