"""Predefined queries that each apply one operator to a whole table with production settings.

They return counts and checksums instead of large outputs, so runs are easy to compare. Where a
query can be expressed in SQL, the adjacent ``<NAME>_SQL`` constant holds the DuckDB equivalent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    inline_outer,
    lit,
    octet_length,
    sha2,
    to_json,
)

from tidegauge.llm import (
    exact_dedup,
    katz,
    language_id,
    licenses,
    near_dedup,
    packing,
    sharding,
    token_files,
    vector_search,
)
from tidegauge.llm.byte_bpe import ByteBpe
from tidegauge.llm.frames import text_or_empty
from tidegauge.llm.minhash import MinHash
from tidegauge.llm.tokenizing import token_count, get_vocabulary_path
from tidegauge.session import new_work_dir

TOKENIZER = "byte_bpe_50k.json"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
END_ID = 2
SEQUENCE_LENGTH = 1024
NUM_SHARDS = 8
HELD_OUT_FOLD = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _is_held_out(folds: int) -> Column:
    """Return whether a document is in the held-out fold when ids are hashed into ``folds`` folds."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(HELD_OUT_FOLD)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using four-word shingles and a 0.8 similarity threshold."""
    docs = read_table(spark, data_dir, "documents")
    return near_dedup.near_duplicates(docs, MinHash(shingle_words=4, threshold=0.8))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding a quarter of the documents out of training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(folds=4)
    identifier = language_id.train_identifier(docs.filter(~held_out))
    predictions = docs.select("doc_id", identifier.predict("text").alias("prediction"))
    return predictions.select("doc_id", held_out.alias("held_out"), "prediction.*")


def katz_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a Katz trigram model, holding a seventh of them out of training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(folds=7)
    model = katz.train_katz(docs.filter(~held_out), new_work_dir(spark, "katz-model"))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.summary.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        F.pow(10, -col("score") / col("n_tokens")).alias("perplexity"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot with eight shards, and its shard after adding a ninth."""
    text_bytes = text_or_empty("text").cast("binary")
    metadata_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("key").alias("law"),
    )
    new_shard = sharding.shard_for_key(col("doc_id"), NUM_SHARDS + 1)
    return sharding.assign_shards(metadata_df, NUM_SHARDS).withColumn(
        "grown_shard", new_shard
    )


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` into 1,024-token sequences and return each chunk's position."""
    chunks = packing.chunk_documents(
        docs, get_vocabulary_path(TOKENIZER), END_ID, SEQUENCE_LENGTH
    )
    checksummed_df = chunks.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return packing.pack_chunks(checksummed_df, SEQUENCE_LENGTH)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents table into 1,024-token sequences and return each chunk's position."""
    return pack_documents(read_table(spark, data_dir, "documents"))


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per license match, or one row with nulls for a document with no matches."""
    scanned_df = licenses.scan_licenses(read_table(spark, data_dir, "documents"))
    return scanned_df.select("doc_id", inline_outer("matches")).select(
        "doc_id",
        "license",
        "coverage",
        col("start").alias("span_start"),
        col("end").alias("span_end"),
        to_json("spans").alias("exact_spans"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to its canonical copy: the one with the same text and the largest id."""
    duplicates = exact_dedup.exact_duplicates(read_table(spark, data_dir, "documents"))
    return duplicates.withColumnRenamed("digest", "text_sha256")


EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's multilingual BPE token ids and of their decoded bytes."""
    bpe = ByteBpe.from_file(get_vocabulary_path(MULTILINGUAL_RANKS))
    docs = read_table(spark, data_dir, "documents")
    return docs.select("doc_id", bpe.encode("text").alias("ids")).select(
        "doc_id",
        token_count("ids").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2(bpe.decode("ids"), 256).alias("decoded_sha256"),
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all documents to Arrow token files, then read back and summarize each document."""
    export_dir = new_work_dir(spark, "tokens")
    docs = read_table(spark, data_dir, "documents")
    layout = token_files.TokenFileLayout(END_ID, SEQUENCE_LENGTH)
    token_files.write_token_files(
        docs, export_dir, get_vocabulary_path(TOKENIZER), layout
    )
    return token_files.read_documents(spark, export_dir).select(
        "doc_id",
        "start",
        token_count("ids").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbors of every 50th embedding by inner product, excluding itself.

    Embeddings are quantized in steps of 1/256.
    """
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", vector_search.quantize("embedding", 256).alias("vector")
    )
    return vector_search.build_index(vectors).top_k(
        vectors.filter(col("vec_id") % 50 == 0), k=5
    )


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * CAST(x AS DOUBLE)) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len(embedding) = len([x FOR x IN embedding IF isfinite(x)])
), scores AS (
    SELECT q.vec_id AS query_id, v.vec_id,
           CAST(list_inner_product(q.vector, v.vector) AS BIGINT) AS score
    FROM vectors q JOIN vectors v ON q.vec_id % 50 = 0 AND v.vec_id <> q.vec_id
)
SELECT query_id,
       CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INT) AS rank,
       vec_id, score
FROM scores
QUALIFY rank <= 5
"""
