"""Test the SentencePiece-backed BPE tokenizer against tiktoken."""

import base64
import random
from hashlib import sha256
from pathlib import Path

import pytest
import tiktoken
from pyspark.errors import PythonException
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor

from tests.compare import assert_same_rows
from tests.llm.texts import EDGE_CASE_ROWS, TEXT_FRAGMENTS, id_bytes
from tidegauge.llm import queries
from tidegauge.llm.byte_bpe import WORD_PATTERN, ByteBpe
from tidegauge.llm.tokenizing import get_vocabulary_path

SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def plain(ranks: dict[bytes, int], pattern: str = WORD_PATTERN) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "plain", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def ranks() -> dict[bytes, int]:
    lines = (
        Path(get_vocabulary_path(queries.MULTILINGUAL_RANKS)).read_bytes().splitlines()
    )
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


def assert_matches_tiktoken(docs, rows, ranks, pattern=WORD_PATTERN) -> None:
    bpe = ByteBpe.from_ranks(ranks, pattern)
    encoding = plain(ranks, pattern)
    encoded_df = docs.select("doc_id", bpe.encode("text").alias("ids"))
    filled_rows = [(doc_id, text or "") for doc_id, text in rows]
    expected = [
        (i, id_bytes(encoding.encode_ordinary(text)), text.encode())
        for i, text in filled_rows
    ]
    assert_same_rows(encoded_df.withColumn("decoded", bpe.decode("ids")), expected)


def test_round_trip_matches_tiktoken_on_sample_documents(
    spark, sample, sample_texts, ranks
):
    encoding, expected = plain(ranks), []
    for doc_id, text in sample_texts(0.01).items():
        ids = encoding.encode_ordinary(text)
        digests = (
            sha256(content).hexdigest() for content in (id_bytes(ids), text.encode())
        )
        expected.append((doc_id, len(ids), *digests))
    assert_same_rows(queries.bpe_round_trip(spark, sample(0.01)), expected)


def test_matches_tiktoken_on_edge_cases_and_random_text(corpus, ranks):
    rng = random.Random(0)
    rows = EDGE_CASE_ROWS + [
        (n, "".join(rng.choices(TEXT_FRAGMENTS, k=n % 40))) for n in range(2000)
    ]
    rows += [(0, "a" * 30_001), (0, " " * 5000 + "x"), (0, "語" * 3000)]
    assert_matches_tiktoken(corpus(rows), rows, ranks)


def test_handles_rank_gaps_unreachable_tokens_and_custom_pattern(corpus):
    ranks = SINGLE_BYTE_RANKS | {b"aa": 256, b"a ": 300, b"xyz": 301}
    rows = list(enumerate(["aaa a,xyz", "xyzw", "aaaaa"]))
    assert_matches_tiktoken(corpus(rows), rows, ranks, r"([^,])+|,")


def test_piece_scores_are_negated_ranks():
    bpe = ByteBpe.from_ranks(SINGLE_BYTE_RANKS | {b"ab": 256})
    model = SentencePieceProcessor(model_proto=bpe.model)
    assert [model.get_score(rank) for rank in (1, 256)] == [-1, -256]
    assert model.unk_id() == 257


def test_rejects_invalid_vocabulary_and_token_ids(spark):
    with pytest.raises(ValueError, match="256 single bytes"):
        ByteBpe.from_ranks({b"a": 0})
    with pytest.raises(PythonException, match="no token"):
        decoded = ByteBpe.from_ranks(SINGLE_BYTE_RANKS).decode(lit(id_bytes([256])))
        spark.range(1).select(decoded).first()


def test_handles_empty_input(corpus):
    assert_matches_tiktoken(corpus([]), [], SINGLE_BYTE_RANKS)
