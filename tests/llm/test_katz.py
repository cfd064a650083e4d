"""Test the Katz backoff model against a pure Python reference implementation."""

import gc
import math
import random
import weakref
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_same_rows
from tests.llm.texts import EDGE_CASE_ROWS, split_words
from tidegauge.llm import katz, queries
from tidegauge.llm.katz import FALLBACK_DISCOUNT, RESERVE, KatzModel, train_katz

END = " end "


class ReferenceKatzModel:
    def __init__(self, texts, order: int = 3, least_count: int = 1):
        self.order = order
        ngrams = [ngram for text in texts for ngram in self.grams(text)]
        self.counts = Counter(
            ngram[start:] for ngram in ngrams for start in range(len(ngram))
        )
        self.seen = Counter((len(ngram), count) for ngram, count in self.counts.items())
        self.followers = defaultdict(set)
        self.weights = {}
        for ngram, count in self.counts.items():
            if len(ngram) < 3 or count >= least_count:
                self.followers[ngram[:-1]].add(ngram)
        self.tokens = self.counts[()] = sum(
            self.counts[ngram] for ngram in self.followers[()]
        )

    def grams(self, text):
        tokens = (END, *split_words(text), END)
        return [
            tokens[max(0, end - self.order) : end] for end in range(2, len(tokens) + 1)
        ]

    def discounted(self, ngram) -> float:
        r = self.counts[ngram]
        n = [self.seen[len(ngram), count] for count in range(7)]
        if r > 5:
            return r - RESERVE
        if n[1] > 6 * n[6]:
            ratio = ((r + 1) * n[r + 1] / (r * n[r]) - 6 * n[6] / n[1]) / (
                1 - 6 * n[6] / n[1]
            )
            if 0 < ratio * r <= r - RESERVE:
                return ratio * r
        return r - FALLBACK_DISCOUNT

    def probability(self, ngram) -> float:
        context = ngram[:-1]
        known_ngrams = self.followers[context]
        if ngram in known_ngrams:
            return self.discounted(ngram) / self.counts[context]
        if context not in self.weights:
            lower_order_mass = (
                sum(self.probability(other[1:]) for other in known_ngrams)
                if context
                else 0
            )
            self.weights[context] = (1 - sum(map(self.probability, known_ngrams))) / (
                1 - lower_order_mass
            )
        return self.weights[context] * (self.probability(ngram[1:]) if context else 1)

    def score(self, text) -> tuple:
        ngrams = self.grams(text)
        smoothed_total = self.tokens + len(self.followers[()]) + 1
        unigram_counts = [self.counts[ngram[-1:]] for ngram in ngrams]
        base_score = sum(
            math.log10((count + 1) / smoothed_total) for count in unigram_counts
        )
        score = sum(math.log10(self.probability(ngram)) for ngram in ngrams)
        return len(ngrams), sum(map(bool, unigram_counts)), base_score, score


def generate_markov_text(seed: int) -> str:
    """Generate synthetic text in which each word depends on the previous word."""
    rng, words = random.Random(seed), [0]
    for _ in range(rng.randrange(30)):
        words.append((3 * words[-1] + int(rng.paretovariate(0.9))) % 40)
    return " ".join(f"w{word}" for word in words[1:])


def test_matches_reference_on_sample_documents(spark, sample, sample_texts):
    texts = sample_texts(0.001)
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in texts}
    reference = ReferenceKatzModel(
        [text for doc_id, text in texts.items() if not held_out[doc_id]]
    )
    actual = queries.katz_scores(spark, sample(0.001))
    columns = [
        "doc_id",
        "held_out",
        "train_tokens",
        "n_tokens",
        "n_known",
        "base_score",
        "score",
    ]
    expected = [
        (i, held_out[i], reference.tokens, *reference.score(text))
        for i, text in texts.items()
    ]
    assert_same_rows(actual.select(columns), expected)
    score, base_score = (
        actual.filter("held_out").groupBy().sum("score", "base_score").first()
    )
    assert base_score < score < 0


@pytest.mark.parametrize(("order", "least_count"), [(1, 2), (2, 2), (4, 1)])
def test_matches_reference_on_edge_cases_with_small_blocks(
    spark, corpus, tmp_path, order, least_count
):
    train_rows = EDGE_CASE_ROWS + [(n, generate_markov_text(n)) for n in range(200)]
    train_katz(
        corpus(train_rows), str(tmp_path), order, least_count, block_bytes=20_000
    )
    reference = ReferenceKatzModel([text for _, text in train_rows], order, least_count)
    eval_rows = EDGE_CASE_ROWS + [
        (n, f"{generate_markov_text(n)} unheard of w1") for n in range(190, 230)
    ]
    actual = KatzModel(spark, str(tmp_path)).score(corpus(eval_rows), block_bytes=300)
    assert_same_rows(
        actual, [(doc_id, *reference.score(text)) for doc_id, text in eval_rows]
    )


def test_singleton_trigrams_use_discounted_counts(spark, corpus, tmp_path):
    # Synthetic text in which every trigram and trigram context occurs exactly once.
    corpus([(2, "a b c d b e")]).write.parquet(str(tmp_path / "documents.parquet"))
    (actual,) = queries.katz_scores(spark, str(tmp_path)).collect()
    assert (actual.held_out, actual.n_tokens) == (False, 7)
    assert actual.score == pytest.approx(7 * math.log10(1 - FALLBACK_DISCOUNT))


@pytest.mark.parametrize("least_count", [1, 2])
def test_conditional_probabilities_sum_to_one(corpus, tmp_path, least_count):
    docs = corpus([(n, generate_markov_text(n)) for n in range(300)])
    model = train_katz(docs, str(tmp_path), least_count=least_count)
    contexts = ["", "w1", "w1 w4", "w9 w9", "unknown w2"]
    words = [f"w{n}" for n in range(40)] + ["unknown"]
    # Scores include the end token, so use the reference model to divide out its probability.
    reference = ReferenceKatzModel(
        [generate_markov_text(n) for n in range(300)], least_count=least_count
    )
    texts = contexts + [f"{context} {word}" for context in contexts for word in words]
    scores = dict(
        model.score(corpus(list(enumerate(texts)))).select("doc_id", "score").collect()
    )
    text_probs = {text: 10 ** scores[doc_id] for doc_id, text in enumerate(texts)}
    prefix_probs = {
        text: text_probs[text] / reference.probability(reference.grams(text)[-1])
        for text in texts
    }
    for context in contexts:
        total_prob = text_probs[context] + sum(
            prefix_probs[f"{context} {word}"] for word in words
        )
        assert total_prob / prefix_probs[context] == pytest.approx(1, abs=1e-12)


def test_handles_empty_training_and_scoring_input(corpus, tmp_path):
    model = train_katz(corpus([]), str(tmp_path), order=2)
    assert model.score(corpus([])).collect() == []
    assert_same_rows(model.score(corpus([(1, "two words")])), [(1, 3, 0, 0.0, 0.0)])


def test_model_is_stored_as_parquet_with_one_row_per_ngram(spark, corpus, tmp_path):
    train_katz(corpus([(1, "a b a b")]), str(tmp_path), order=2)
    words, bigrams = (
        spark.read.parquet(str(tmp_path / name)) for name in ("words", "order-2")
    )
    assert (words.columns, words.count()) == (["hash", "word"], 2)
    assert bigrams.columns == ["w1", "w2", "count"]
    assert_same_rows(bigrams.select("count"), [(1,), (1,), (1,), (2,)])


@pytest.mark.parametrize(("order", "least_count"), [(3, 1), (4, 2)])
def test_sharded_multi_pass_scoring_matches_reference(
    corpus, tmp_path, monkeypatch, order, least_count
):
    monkeypatch.setattr(katz, "SHARD_TOKENS", 100)
    rows = [(n, generate_markov_text(n)) for n in range(260)]
    model = train_katz(
        corpus(rows[:200]), str(tmp_path), order, least_count, block_bytes=2000
    )
    reference = ReferenceKatzModel([text for _, text in rows[:200]], order, least_count)
    actual = model.score(corpus(rows), block_bytes=2000)
    assert_same_rows(
        actual, [(doc_id, *reference.score(text)) for doc_id, text in rows]
    )


def test_shuffle_record_count_does_not_scale_with_ngram_count(spark, corpus, tmp_path):
    # Synthetic texts in which nearly all of the 20,000 trigrams are distinct.
    rng, sc = random.Random(1), spark.sparkContext
    docs = corpus(
        [(n, " ".join(map(str, rng.choices(range(150), k=1000)))) for n in range(20)]
    )
    sc.setLocalProperty("spark.jobGroup.id", tmp_path.name)
    try:
        assert train_katz(docs, str(tmp_path)).score(docs).count() == 20
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(tmp_path.name))
    stages = {
        stage for job in jobs for stage in job.stageIds if tracker.getStageInfo(stage)
    }
    assert (
        0
        < sum(store.lastStageAttempt(stage).shuffleWriteRecords() for stage in stages)
        < 2000
    )


def test_multi_pass_scoring_reads_model_about_once(
    spark, corpus, tmp_path, monkeypatch
):
    monkeypatch.setattr(katz, "SHARD_TOKENS", 200)
    monkeypatch.setitem(katz._LAYOUT, "parquet.page.row.count.limit", "100")
    # Skewed synthetic texts: one word makes up 25% of the tokens, far too many for a single shard.
    rng = random.Random(1)
    sc = spark.sparkContext
    words = [*range(450), *[0] * 150]
    rows = [(n, " ".join(map(str, rng.choices(words, k=1000)))) for n in range(22)]
    model = train_katz(corpus(rows[:20]), str(tmp_path))
    num_ngrams = sum(
        spark.read.parquet(str(tmp_path / f"order-{n}")).count() for n in (2, 3)
    )
    sc.setLocalProperty("spark.jobGroup.id", tmp_path.name)
    try:
        actual = model.score(corpus(rows))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    reference = ReferenceKatzModel([text for _, text in rows[:20]])
    assert_same_rows(
        actual, [(doc_id, *reference.score(text)) for doc_id, text in rows]
    )
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(tmp_path.name))
    stages = {
        stage for job in jobs for stage in job.stageIds if tracker.getStageInfo(stage)
    }
    assert (
        num_ngrams
        <= sum(store.lastStageAttempt(stage).inputRecords() for stage in stages)
        < 2 * num_ngrams
    )


def test_serialized_ids_use_minimal_byte_width_and_compress_well():
    ids = np.arange(100_000, 200_000)
    (serialized,) = katz._serialize_arrays(ids, np.array([0, len(ids)])).to_pylist()
    assert len(serialized) < 3.01 * len(ids)
    assert len(pa.compress(serialized, "lz4")) < len(ids) / 10


@pytest.mark.parametrize(
    "last", [0, 255, 256, 2**16, 2**24 - 1, 2**24, 2**32 - 1, 2**32, -1, 0.5]
)
def test_array_serialization_round_trips_across_byte_widths(last):
    arrays = [
        np.array([7, 0, 1, last]),
        np.array([70_000, 3, 300, 9]),
        np.array([1, 2, 3, 4]),
    ]
    serialized = [
        katz._serialize_arrays(values, np.array([0, 1, 1, 4])) for values in arrays
    ]
    assert (
        katz._flatten_column_64bit(pa.table({"own": serialized[0]}), "own").tolist()
        == arrays[0].tolist()
    )
    mixed_table = pa.table(
        {"own": pa.chunked_array([*serialized, pa.nulls(1, pa.binary())])}
    )
    assert (
        katz._flatten_column_64bit(mixed_table.slice(1), "own").tolist()
        == np.concatenate(arrays)[1:].tolist()
    )


def test_worker_gc_skips_frozen_objects_but_collects_new_cycles(spark):
    def probe_gc(_):
        katz._freeze_gc()
        cycle = [np.zeros(1)]
        cycle.append(cycle)
        array_ref = weakref.ref(cycle[0])
        del cycle
        gc.collect()
        return len(gc.get_objects()), array_ref() is None

    ((num_tracked_objects, is_freed),) = (
        spark.sparkContext.parallelize([0], 1).map(probe_gc).collect()
    )
    assert num_tracked_objects < 25_000 and is_freed
