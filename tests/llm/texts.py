"""Synthetic test documents and reference tokenization helpers."""

from __future__ import annotations

import random
import re
import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from tidegauge.llm.queries import END_ID, TOKENIZER
from tidegauge.llm.tokenizing import get_vocabulary_path

CONFLICTING_COLUMN_NAMES = (
    "ID row count label part size salt digest kept score length ids tokens place section start"
).split()

# Synthetic rows with nulls, unusual whitespace, duplicates, extreme IDs and one very long text.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, "One"),
    (5, "  It's   12.5  km   to\n\n Zürich \x1c , 東京 <|endoftext|> 🙂\x00 \n"),
    (6, "the same words twice over"),
    (6, "the same words twice over"),
    (None, "a row without an id"),
    (-(2**63), "The SAME words\ttwice  over"),
    (2**63 - 1, " ".join(f"w{n * n % 9973}" for n in range(60_000))),
]

# Synthetic fragments that exercise token boundary edge cases.
TEXT_FRAGMENTS = [*" " * 6, *"\n\t\r\x1c\x85\xa0   　a'sAé1½!▁я語🙂́", "'ll", "the"]

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def make_dataframe(
    spark: SparkSession, rows, schema: str, num_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame with ``num_partitions`` partitions from rows and a DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table).repartition(num_partitions)


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, lowercasing only ASCII letters."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWER))


def random_words(seed: int, count: int, vocab_size: int = 100_000) -> list[str]:
    """Generate random words, deterministically for a given seed."""
    return [f"w{n}" for n in random.Random(seed).choices(range(vocab_size), k=count)]


def reference_token_ids(texts, tokenizer_name: str = TOKENIZER) -> list[list[int]]:
    """Tokenize each text in a single call and append ``END_ID``."""
    tokenizer = Tokenizer.from_file(get_vocabulary_path(tokenizer_name))
    tokenizer.encode_special_tokens = True
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [END_ID]
        for text in texts
    ]


def id_bytes(ids) -> bytes:
    """Serialize token IDs as little-endian unsigned 32-bit integers."""
    return np.array(ids, "<u4").tobytes()
