"""An n-gram language model with Katz backoff (Katz, 1987), for scoring documents.

The probability of a seen n-gram is its Good-Turing discounted count divided by its context count.
An unseen n-gram backs off to the next lower order, scaled by a weight that normalizes its context's
distribution. The probability mass discounted from unigrams goes to a single unknown-word class.

Tokens are words (split on ASCII whitespace, with A to Z lower-cased) plus one end token per
document. The model is a folder of Parquet tables. The driver collects only a few dozen values per
shard.

Sharding follows Brants et al., 2007. Tasks pre-aggregate each block of documents into distinct
n-grams, so even the most frequent n-gram yields only one entry per block. N-grams are partitioned
by pivot, the last token of the context. A single group-by on shard therefore co-locates everything
needed for an n-gram's count and its context's backoff weight, unless the pivot is a hot key that
spans several shards. Each shuffled row packs a block's entries for one shard, one array per column.
"""

from __future__ import annotations

import gc
import json
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    explode,
    floor,
    isnull,
    lit,
    pmod,
    posexplode,
    rand,
    shiftleft,
    spark_partition_id,
    xxhash64,
)

from tidegauge.llm.arrays import (
    to_binary_array,
    to_byte_buffer,
    lengths_to_offsets,
    count_distinct_rows,
    distinct_rows,
    find_rows,
    factorize_rows,
    argsort_rows,
    run_starts,
    iter_slices,
    split_words,
)
from tidegauge.llm.frames import select_id_and_text
from tidegauge.llm.staging import ScratchSpace, materialize
from tidegauge.session import new_work_dir, session_settings, get_shuffle_partitions
from tidegauge.sinks.files import Folder

# Counts above this threshold are treated as reliable, as Katz recommends.
MOST_DISCOUNTED = 5

# Minimum discount, applied even to reliable counts so every context reserves mass for unseen words.
RESERVE = 0.01

# Discount used when the corpus is too small or irregular for a Good-Turing estimate.
FALLBACK_DISCOUNT = 0.5

# Bytes of text that a task processes at a time.
BLOCK_BYTES = 6 << 20

# Target number of tokens per shard. A larger corpus gets more shards, not larger ones.
SHARD_TOKENS = 1 << 20

# Large steps run in multiple passes ("turns"), each over a subset of the shards or blocks. Shuffle
# files are cleaned up between passes, which limits peak disk usage.
MOST_TURNS = 6
SHARDS_PER_TURN = 16

# Training has no model or lookup results on disk, so it can afford fewer, larger passes.
MOST_TRAINING_TURNS = 2

# Tokens sampled per shard ("marks") to choose the range boundaries. Does not affect results.
_MARKS_PER_SHARD = 64

# Blocks are hashed into buckets ("lots") before the number of passes is known. Each pass then
# processes a range of buckets.
_LOTS = 60

_UNKNOWN, _END, _FIRST_WORD = range(3)

# Word hashes are non-negative, so this sentinel cannot collide with one.
_END_HASH = -1

# Delta encoding suits sorted ids and small counts. Small row groups bound reader memory when rows
# contain long arrays.
_LAYOUT = {
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(4 << 20),
    "parquet.page.size.row.check.min": "1",
}

# Scratch tables are short-lived, so they use a low compression level.
_SCRATCH_LAYOUT = {**_LAYOUT, "parquet.compression.codec.zstd.level": "1"}

# Tables consist of many files of a few megabytes. A low open cost avoids about one task per file.
_SMALL_FILES = {"spark.sql.files.openCostInBytes": "512k"}

# With any lower byte limit, Spark recomputes the Arrow batch size after every row, which costs more
# than processing the model's narrow rows. Small input splits bound the batch size instead.
_MODEL_SCAN = {
    **_SMALL_FILES,
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1),
    "spark.sql.files.maxPartitionBytes": "16m",
}

# GC freeze threshold. Tasks create far fewer long-lived objects; only library imports exceed it.
_MANY_OBJECTS = 20_000

# Length of the dtype prefix, such as "<f8", of a serialized array.
_TYPE_BYTES = 3

_SCORE_SCHEMA = "id long, n_tokens long, n_known long, base_score double, score double"

_FOLLOWERS = ("followers", "last", "count", "below")
_SHARES = ("count", "taken", "freed", "taken_below", "freed_below")

Entries = dict[str, np.ndarray]


@dataclass(frozen=True)
class ModelSummary:
    """Summary statistics stored alongside a model's tables.

    ``spectra`` holds the frequency spectrum (count of counts) of each order: the number of n-grams
    that occur 0, 1, ... ``MOST_DISCOUNTED + 1`` times, then one overflow bin for higher counts.
    """

    tokens: int
    spectra: list[list[int]]

    def discounted(self, order: int, counts: np.ndarray) -> np.ndarray:
        """Return the discounted counts for n-grams of the given order."""
        return counts - self.discount(order, counts)

    def discount(self, order: int, counts: np.ndarray) -> np.ndarray:
        """Return the amount to subtract from each count for n-grams of the given order."""
        return self._discounts(order).take(counts, mode="clip")

    @property
    def unknown_probability(self) -> float:
        """The unigram probability of the unknown-word class."""
        return (
            float(self._discounts(1) @ self.spectra[0]) / self.tokens
            if self.tokens
            else 1.0
        )

    def _discounts(self, order: int) -> np.ndarray:
        spectrum = self.spectra[order - 1]
        threshold = MOST_DISCOUNTED
        correction = (
            (threshold + 1) * spectrum[threshold + 1] / spectrum[1]
            if spectrum[1]
            else 1
        )
        discounts = [0.0]
        for count in range(1, threshold + 1):
            adjusted = 0.0
            if spectrum[count] and correction < 1:
                good_turing = (count + 1) * spectrum[count + 1] / spectrum[count]
                adjusted = (good_turing - count * correction) / (1 - correction)
            discounts.append(
                count - adjusted
                if 0 < adjusted <= count - RESERVE
                else FALLBACK_DISCOUNT
            )
        return np.array([*discounts, RESERVE, RESERVE])


@dataclass(frozen=True)
class _ShardPlan:
    """The number of shards and passes for a job, derived from its token count."""

    count: int
    turns: int
    tokens: int

    @classmethod
    def for_tokens(
        cls, spark: SparkSession, tokens: int, most_turns: int
    ) -> _ShardPlan:
        min_shards = max(1, math.ceil(tokens / SHARD_TOKENS))
        num_tasks = min(
            get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
        )
        return cls(
            max(min_shards, num_tasks),
            min(most_turns, math.ceil(min_shards / SHARDS_PER_TURN)),
            tokens,
        )

    @property
    def marks_per_token(self) -> float:
        """The fraction of tokens sampled to choose the :class:`_RangePartitioner` boundaries."""
        return _MARKS_PER_SHARD * self.count / max(1, self.tokens)

    def of(self, words: Entries) -> np.ndarray:
        """Return the shard id of each word. Shards cover equal-width hash ranges."""
        return (np.maximum(words["hash"], 0) >> 31) * self.count >> 32

    def turn_of_block(self) -> Column:
        """Return the index of the pass that processes a row's ``block``."""
        return floor(_block_bucket() * self.turns / _LOTS)

    def has_lot_of(self, pass_idx: int) -> Column:
        """Return a filter for a pass's buckets on the stored ``lot`` column, allowing pushdown."""
        start, stop = (
            math.ceil(i * _LOTS / self.turns) for i in (pass_idx, pass_idx + 1)
        )
        return col("lot").between(start, stop - 1)


@dataclass(frozen=True)
class _RangePartitioner:
    """Range-partitions n-grams by pivot. A shard spans from its start to the next greater start.

    A hot key (a word too frequent for one shard) starts several shards and is salted across them
    by an adjacent token. Each pass is also a pivot range, so its scan of a sorted table skips the
    rows of all other passes.
    """

    starts: np.ndarray
    turns: list[range]

    @classmethod
    def from_marks(
        cls, sample_dfs: Sequence[DataFrame], plan: _ShardPlan
    ) -> _RangePartitioner:
        """Build roughly balanced ranges from the sampled word ids in the ``marks`` arrays."""
        samples_df = _union_all(
            df.select(explode("marks").alias("word")) for df in sample_dfs
        )
        word_counts = sorted(samples_df.groupBy("word").count().collect())
        capacity = math.ceil(sum(count for _, count in word_counts) / plan.count)
        starts, load = [_UNKNOWN], 0
        for word, count in word_counts:
            load += count
            if load > capacity and word > starts[-1]:
                starts.append(word)
                load = count
            if count > capacity:
                starts += [word] * ((count - 1) // capacity) + [word + 1]
                load = 0
        pass_starts = {starts[i * len(starts) // plan.turns] for i in range(plan.turns)}
        return cls(
            np.array(starts),
            [range(*bounds) for bounds in pairwise([*sorted(pass_starts), 2**62])],
        )

    @property
    def split_words(self) -> list[int]:
        """The hot keys: ids of words that span multiple shards."""
        return np.unique(self.starts[1:][np.diff(self.starts) == 0]).tolist()

    def is_split(self, shard: int) -> bool:
        """Return whether the shard is one of several that share a hot key."""
        return bool(np.count_nonzero(self.starts == self.starts[shard]) > 1)

    def of(self, pivots: np.ndarray, salts: np.ndarray) -> np.ndarray:
        """Return the shard id of each n-gram. Fastest when equal pivots are contiguous."""
        run_offsets = run_starts([pivots])
        run_lengths = np.diff(run_offsets, append=len(pivots))
        stop = np.searchsorted(self.starts, pivots[run_offsets], "right")
        start = np.searchsorted(self.starts, self.starts)[stop - 1]
        shard_ids = np.repeat(start, run_lengths)
        if (stop - start > 1).any():
            shard_ids += salts % np.repeat(stop - start, run_lengths)
        return shard_ids


class KatzModel:
    """A Katz backoff model loaded from a folder written by :func:`train_katz`.

    The ``words`` table maps each word's 63-bit ``hash`` to its id, ``word``. Each ``order-<n>``
    table holds the n-grams' word ids ``w1`` to ``w<n>``, their ``count`` and, below the highest
    order, their log10 backoff ``weight`` as contexts.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = Folder(spark, folder)
        self.summary = ModelSummary(
            **json.loads(self._folder.read_text("summary.json"))
        )

    def score(
        self,
        docs: DataFrame,
        id_col: str = "doc_id",
        text_col: str = "text",
        block_bytes: int = BLOCK_BYTES,
    ) -> DataFrame:
        """Return the id, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` of each input row.

        ``score`` is the log10 probability of the whole text, and ``base_score`` is the same under
        an add-one smoothed unigram baseline. Both are always finite. Null or empty text is scored
        as a single end token, and other columns are ignored. Null ids and duplicate rows are scored
        normally, empty input returns no rows, and a model trained on an empty corpus scores every
        document as 0.
        """
        spark, summary = docs.sparkSession, self.summary

        def score_block(block: pa.Table, lookups: pa.Table) -> pa.Table:
            return _score_block(summary, partitioner, block, lookups)

        with ScratchSpace(spark) as scratch:
            with ScratchSpace(spark) as tokenize_scratch:
                tokenized_df, tokens = _tokenize_into_blocks(
                    tokenize_scratch, docs, id_col, text_col, block_bytes
                )
                plan = _ShardPlan.for_tokens(
                    spark, max(tokens, summary.tokens), MOST_TURNS
                )
                with session_settings(spark, _MODEL_SCAN):
                    word_lookups_df = _stage_by_pass(
                        scratch, self._look_up_words(tokenized_df, plan), plan
                    )
                block_dfs = _encode_blocks(
                    scratch,
                    tokenized_df,
                    word_lookups_df.drop("count1", "weight1"),
                    plan,
                )
            partitioner = _RangePartitioner.from_marks(
                [_union_all(block_dfs), self._marks(plan)], plan
            )
            with session_settings(spark, _MODEL_SCAN):
                ngram_lookup_dfs = self._look_up_ngrams(
                    _union_all(block_dfs), partitioner
                )
                lookups_df = _union_all(
                    [
                        word_lookups_df,
                        *(_stage_by_pass(scratch, df, plan) for df in ngram_lookup_dfs),
                    ]
                )
            score_dfs = (
                blocks_df.select("block", "codes", "id")
                .groupBy("block")
                .cogroup(lookups_df.filter(col("turn") == pass_idx).groupBy("block"))
                .applyInArrow(score_block, _SCORE_SCHEMA)
                for pass_idx, blocks_df in enumerate(block_dfs)
            )
            with session_settings(spark, _SMALL_FILES):
                scores_df = _write_parts(score_dfs, new_work_dir(spark, "scores"))
            return scores_df.withColumnRenamed("id", id_col)

    def _marks(self, plan: _ShardPlan) -> DataFrame:
        """Sample training tokens so that the model's rows are also balanced across shards."""
        num_samples = floor(col("count") * plan.marks_per_token + rand(0)).cast("int")
        return self._table("order-1").select(
            array_repeat("w1", num_samples).alias("marks")
        )

    def _look_up_words(self, tokenized_df: DataFrame, plan: _ShardPlan) -> DataFrame:
        """Look up the id, count and weight of each block's words. All are 0 for unknown words."""
        value_cols = ["word", "count1", "weight1"]
        weight = col("weight") if len(self.summary.spectra) > 1 else lit(0.0)

        def look_up_shard(requests: pa.Table, model_rows: pa.Table) -> pa.Table:
            words = _to_entries(requests)
            matches = _lookup_entries(
                words, _to_entries(model_rows), ["hash"], value_cols
            )
            # The end token keeps its id even if the model was trained on an empty corpus.
            matches["word"][words["hash"] == _END_HASH] = _END
            return _build_lookup_results(requests, matches)

        vocab_df = (
            self._table("order-1")
            .withColumnRenamed("w1", "word")
            .join(self._table("words"), "word", "left")
            .fillna({"hash": _END_HASH})
            .select("hash", "word", "count", weight)
            .toDF("hash", *value_cols)
        )
        return (
            _partition_words(tokenized_df.select("block", "hash"), plan)
            .groupBy("shard")
            .cogroup(_partition_model_rows(vocab_df, plan.of).groupBy("shard"))
            .applyInArrow(look_up_shard, _schema(["shard", "block"], value_cols))
        )

    def _look_up_ngrams(
        self, blocks_df: DataFrame, partitioner: _RangePartitioner
    ) -> Iterator[DataFrame]:
        """Yield, per pass, the ``count<n>`` of each window and of the n-grams ending at its pivot.

        Only unseen windows back off, so the n-grams' ``weight<n>`` is included only for those.
        """
        max_order = len(self.summary.spectra)
        keys = _context_first_keys(max_order)
        orders = range(2, max_order + 1)
        count_cols = [f"count{n}" for n in orders]
        weight_cols = [f"weight{n}" for n in orders[:-1]]

        def build_requests(pivot_range: range, block: pa.Table) -> pa.Table:
            word_ids = _flatten_column_64bit(block, "word")
            codes, _ = _count_windows(block, max_order, pivot_range)
            windows = {key: word_ids[codes[key]] for key in keys}
            return _partition_entries(
                assign_shards(windows), windows, block=block["block"][0].as_py()
            )

        def assign_shards(ngrams: Entries) -> np.ndarray:
            return partitioner.of(ngrams[keys[0]], ngrams[keys[1]])

        def look_up_shard(requests: pa.Table, model_rows: pa.Table) -> pa.Table:
            windows = {key: _flatten_column(requests, key) for key in keys}
            sort_idx = argsort_rows([windows[key] for key in keys[:2]])
            lookup_keys = [windows[key][sort_idx] for key in keys]
            ngrams, match_idx, counts = {}, {}, {}
            for n, name in zip(orders, count_cols):
                ngrams[n], match_idx[n] = model_rows.filter(
                    pc.equal(model_rows["order"], n)
                ), np.empty_like(sort_idx)
                model_keys = [_flatten_column(ngrams[n], key) for key in keys[:n]]
                match_idx[n][sort_idx] = find_rows(model_keys, lookup_keys[:n])
                counts[name] = np.pad(_flatten_column(ngrams[n], "count"), (0, 1))[
                    match_idx[n]
                ]
            results = _build_lookup_results(requests, counts)
            unseen_idx = np.flatnonzero(counts[count_cols[-1]] == 0)
            bounds = np.searchsorted(
                unseen_idx, lengths_to_offsets(requests["size"].to_numpy())
            )
            for n, name in zip(orders, weight_cols):
                weights = np.pad(_flatten_column(ngrams[n], "weight"), (0, 1))[
                    match_idx[n][unseen_idx]
                ]
                results = results.append_column(
                    name, _serialize_arrays(weights, bounds)
                )
            return results

        def read_ngrams(pivot_range: range, n: int) -> DataFrame:
            ngrams_df = self._table(f"order-{n}")
            # Rename each word column to match its position in the window.
            window_cols = _keys(n) if n == max_order else reversed(keys[:n])
            ngrams_df = ngrams_df.toDF(*window_cols, *ngrams_df.columns[n:])
            in_range_df = ngrams_df.filter(
                col(keys[0]).between(pivot_range.start, pivot_range.stop - 1)
            )
            return _partition_model_rows(in_range_df, assign_shards).withColumn(
                "order", lit(n)
            )

        words_df = blocks_df.select("block", "word", "codes")
        schema = _schema(["shard", "block"], [*count_cols, *weight_cols])
        for pivot_range in partitioner.turns if orders else ():
            requests_df = _map_blocks(
                words_df,
                partial(build_requests, pivot_range),
                _sharded_schema(["block"], keys),
            )
            model_by_shard = _union_all(
                read_ngrams(pivot_range, n) for n in orders
            ).groupBy("shard")
            yield requests_df.groupBy("shard").cogroup(model_by_shard).applyInArrow(
                look_up_shard, schema
            )

    def _table(self, name: str) -> DataFrame:
        return self._folder.spark.read.parquet(self._folder.child(name))


def train_katz(
    docs: DataFrame,
    folder: str,
    order: int = 3,
    least_count: int = 1,
    text_col: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> KatzModel:
    """Count all n-grams in the texts, including duplicates, and write the model to a new folder.

    All n-grams are stored by default. A higher ``least_count`` gives a smaller, coarser model by
    pruning rarer n-grams of order 3 and up. These still affect the discounts but score as unseen.
    """
    if order < 1:
        raise ValueError("the order must be at least 1")
    spark = docs.sparkSession
    target = Folder(spark, folder)
    texts_df = docs.select(lit(0).alias("id"), col(text_col).alias("text"))
    with ScratchSpace(spark) as scratch:
        with ScratchSpace(spark) as encode_scratch:
            with ScratchSpace(spark) as tokenize_scratch:
                tokenized_df, tokens = _tokenize_into_blocks(
                    tokenize_scratch, texts_df, "id", "text", block_bytes
                )
                plan = _ShardPlan.for_tokens(spark, tokens, MOST_TRAINING_TURNS)
                word_ids_df = _stage_by_pass(
                    tokenize_scratch, _assign_word_ids(tokenized_df, plan), plan
                )
                shard_vocab_df = word_ids_df.filter(isnull("block"))
                vocab_df = _explode_arrays(shard_vocab_df.select("hash", "word"))
                _write_parts(
                    [vocab_df.filter(col("word") != _END)], target.child("words")
                )
                spectra = [_collect_spectrum(shard_vocab_df)]
                if order == 1:
                    unigrams_df = _explode_arrays(
                        shard_vocab_df.select("word", "count")
                    ).toDF("w1", "count")
                    _write_parts([unigrams_df], target.child("order-1"))
                    return _finalize_model(target, ModelSummary(tokens, spectra))
                word_lookups_df = word_ids_df.dropna(subset="block").drop(
                    "hash", "seen"
                )
                blocks_df = _union_all(
                    _encode_blocks(encode_scratch, tokenized_df, word_lookups_df, plan)
                )
            partitioner = _RangePartitioner.from_marks([blocks_df], plan)
            with session_settings(spark, _SMALL_FILES):
                counts_df = _union_all(
                    scratch.table(
                        df, "counts", partitionBy="is_split", **_SCRATCH_LAYOUT
                    )
                    for df in _count_ngrams(blocks_df, order, partitioner)
                )
        spectra += [
            _collect_spectrum(_select_order(counts_df, n)) for n in range(2, order + 1)
        ]
        summary, hot_key_counts = ModelSummary(tokens, spectra), {}
        for n in range(1, order + 1):
            if n < order:
                ngrams_df = _compute_backoff_weights(
                    counts_df, n, summary, least_count, partitioner, hot_key_counts
                )
            else:
                ngrams_df = _highest_order_ngrams(counts_df, n)
            if 1 < n < order:
                ngrams_df = ngrams_df.unionByName(_terminal_ngrams(counts_df, n))
            # Filter only when pruning: even a no-op filter copies every row.
            if n > 2 and least_count > 1:
                ngrams_df = ngrams_df.filter(col("count") >= least_count)
            with session_settings(spark, _SMALL_FILES):
                written_df = _write_parts([ngrams_df], target.child(f"order-{n}"))
            if n == 1:
                hot_keys_df = written_df.filter(col("w1").isin(partitioner.split_words))
                hot_key_counts = dict(hot_keys_df.select("w1", "count").collect())
    return _finalize_model(target, summary)


def _finalize_model(target: Folder, summary: ModelSummary) -> KatzModel:
    target.write_text("summary.json", json.dumps(asdict(summary)))
    return KatzModel(target.spark, target.path)


def _tokenize_into_blocks(
    scratch: ScratchSpace, docs: DataFrame, id_col: str, text_col: str, block_bytes: int
) -> tuple[DataFrame, int]:
    """Tokenize documents and return one row per ``block``, along with the total token count.

    Each block holds its documents' ``id`` values and the ``hash`` and ``count`` of each distinct
    token, sorted by hash. ``codes`` dictionary-encodes the tokens as indices into those arrays.
    """

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[span]
            for batch in batches
            for span in iter_slices(batch["text"], block_bytes)
        )
        for block_idx, chunk in enumerate(chunks):
            codes, bounds, hashes = split_words(chunk["text"])
            codes = np.insert(codes, bounds[1:], len(hashes))
            hashes = np.append((hashes >> 1).view(np.int64), _END_HASH)
            hashes, inverse = np.unique(hashes, return_inverse=True)
            codes = inverse.take(codes)
            arrays = _serialize_entries(
                {"hash": hashes, "count": np.bincount(codes), "codes": codes}
            )
            doc_ids = pa.ListArray.from_arrays([0, len(chunk)], chunk["id"])
            yield pa.record_batch(
                {"block": [block_idx], "tokens": [len(codes)], **arrays, "id": doc_ids}
            )
        _freeze_gc()

    schema = _schema(["block", "tokens"], ["hash", "count", "codes"], ["id"])
    partition_offset = shiftleft(spark_partition_id().cast("long"), 32)
    blocks_df = select_id_and_text(docs, id_col, text_col).mapInArrow(tokenize, schema)
    blocks_df = blocks_df.withColumn(
        "block", partition_offset + col("block")
    ).withColumn("lot", _block_bucket())
    blocks_df = scratch.table(blocks_df, "words", **_SCRATCH_LAYOUT)
    return blocks_df, blocks_df.agg(F.sum("tokens")).first()[0] or 0


def _block_bucket() -> Column:
    return pmod(xxhash64("block"), lit(_LOTS))


def _stage_by_pass(
    scratch: ScratchSpace, lookups_df: DataFrame, plan: _ShardPlan
) -> DataFrame:
    """Stage lookup results, partitioned by the pass (``turn``) of the requesting block."""
    lookups_df = lookups_df.withColumn("turn", plan.turn_of_block())
    return scratch.table(lookups_df, "found", partitionBy="turn", **_SCRATCH_LAYOUT)


def _partition_words(words_df: DataFrame, plan: _ShardPlan) -> DataFrame:
    """Partition each block's distinct words into shards by hash."""

    def partition_block(block: pa.Table) -> pa.Table:
        entries = _to_entries(block)
        return _partition_entries(
            plan.of(entries), entries, block=block["block"][0].as_py()
        )

    return _map_blocks(
        words_df, partition_block, _sharded_schema(["block"], words_df.columns[1:])
    )


def _assign_word_ids(tokenized_df: DataFrame, plan: _ShardPlan) -> DataFrame:
    """Return the id and total count of each block's words, plus a vocabulary row per shard.

    Vocabulary rows have a null ``block``. Ids are interleaved across shards and assigned in
    descending frequency order, since small ids compress well.
    """

    def assign_ids(rows: pa.Table) -> pa.Table:
        entries = _to_entries(rows)
        shard = rows["shard"][0].as_py()
        hashes, inverse = np.unique(entries["hash"], return_inverse=True)
        counts = np.zeros(len(hashes), np.int64)
        np.add.at(counts, inverse, entries["count"])
        ranked = np.argsort(-counts, kind="stable")
        ranked = ranked[hashes[ranked] != _END_HASH]
        ids = np.full(len(hashes), _END)
        ids[ranked] = _FIRST_WORD + shard + plan.count * np.arange(len(ranked))
        lookups = _build_lookup_results(
            rows, {"word": ids[inverse], "count": counts[inverse]}
        )
        arrays = _serialize_entries({"word": ids, "count": counts, "hash": hashes})
        vocab = pa.table(
            {"shard": [shard], **arrays, "seen": [_count_frequencies(counts)]}
        )
        return pa.concat_tables([lookups, vocab], promote_options="default")

    schema = _schema(["shard", "block"], ["word", "count", "hash"], ["seen"])
    words_df = _partition_words(tokenized_df.select("block", "hash", "count"), plan)
    return words_df.groupBy("shard").applyInArrow(assign_ids, schema)


def _encode_blocks(
    scratch: ScratchSpace,
    tokenized_df: DataFrame,
    word_lookups_df: DataFrame,
    plan: _ShardPlan,
) -> list[DataFrame]:
    """Join blocks with their word lookup results and return one DataFrame per pass.

    Each block's dictionary is re-sorted by word id, so codes sort in the same order as word ids.
    ``marks`` holds the word ids of a small random sample of the block's tokens.
    """
    value_cols = word_lookups_df.drop("shard", "block", "turn").columns

    def encode_block(block: pa.Table, lookups: pa.Table) -> pa.Table:
        words = _to_entries(lookups.sort_by("shard"))
        unique_idx, inverse = distinct_rows([words["word"]])
        words = _take_entries(words, unique_idx)
        codes = inverse.take(_flatten_column(block, "codes"))
        rng = np.random.default_rng(block["block"][0].as_py())
        sampled_codes = rng.choice(
            codes, int(len(codes) * plan.marks_per_token + rng.random())
        )
        arrays = _serialize_entries({**words, "codes": codes})
        samples = [words["word"][sampled_codes]]
        return pa.table(
            {"block": block["block"], **arrays, "id": block["id"], "marks": samples}
        )

    def encode_pass(pass_idx: int) -> DataFrame:
        blocks_df = tokenized_df.filter(plan.has_lot_of(pass_idx)).select(
            "block", "codes", "id"
        )
        lookups_df = word_lookups_df.filter(col("turn") == pass_idx)
        schema = _schema(["block"], [*value_cols, "codes"], ["id", "marks"])
        return (
            blocks_df.groupBy("block")
            .cogroup(lookups_df.groupBy("block"))
            .applyInArrow(encode_block, schema)
        )

    return [
        scratch.table(encode_pass(i), "ids", **_SCRATCH_LAYOUT)
        for i in range(plan.turns)
    ]


def _count_ngrams(
    blocks_df: DataFrame, order: int, partitioner: _RangePartitioner
) -> Iterator[DataFrame]:
    """Count n-grams of order 2 and up, yielding one DataFrame per pass with one row per shard.

    See :func:`_select_order` for the layout. A hot pivot's n-grams are salted by their last token,
    so each n-gram is counted in a single shard, as is its suffix without the first token.
    """
    keys = _keys(order)

    def count_block(pivot_range: range, block: pa.Table) -> pa.Table:
        word_ids = _flatten_column(block, "word")
        codes, counts = _count_windows(block, order, pivot_range)
        entries = {key: word_ids[codes[key]] for key in keys}
        entries.update(
            count=counts, below=_flatten_column(block, "count")[codes[keys[-1]]]
        )
        return _partition_entries(
            partitioner.of(entries[keys[-2]], entries[keys[-1]]), entries
        )

    def merge_counts(rows: pa.Table) -> pa.Table:
        entries, arrays, spectra = (
            {name: _flatten_column(rows, name) for name in entry_cols},
            {},
            {},
        )
        for n in range(2, order + 1):
            # Sorting by context preserves the existing ordering by lower-order n-gram.
            sort_keys = keys[-2:] if n == 2 else _context_first_keys(order)[: n - 1]
            sort_idx = argsort_rows([entries[key] for key in sort_keys])
            if n > 2:
                # A document's first word has only the end token as context. Drop n-grams that
                # extend past it into the previous document.
                sort_idx = sort_idx[(entries[keys[1 - n]] != _END)[sort_idx]]
            entries = _take_entries(entries, sort_idx)
            starts = run_starts([entries[key] for key in keys[-n:]])
            counts = np.add.reduceat(entries["count"].astype(np.int64), starts)
            *context, last = (entries[key][starts] for key in keys[-n:])
            context_starts = run_starts(context)
            ngrams = {key: column[context_starts] for key, column in zip(keys, context)}
            ngrams.update(
                followers=np.diff(context_starts, append=len(starts)),
                last=last,
                count=counts,
            )
            ngrams.update(below=entries["below"][starts])
            arrays.update(
                _serialize_entries(
                    {f"{name}_{n}": column for name, column in ngrams.items()}
                )
            )
            spectra[f"seen_{n}"] = [_count_frequencies(counts)]
            if n < order:
                entries["below"] = np.repeat(
                    counts, np.diff(starts, append=len(sort_idx))
                )
        is_split = int(partitioner.is_split(rows["shard"][0].as_py()))
        return pa.table({"is_split": [is_split], **arrays, **spectra})

    entry_cols = [*keys, "count", "below"]
    orders = range(2, order + 1)
    array_cols = [
        f"{name}_{n}" for n in orders for name in (*_keys(n - 1), *_FOLLOWERS)
    ]
    schema = _schema(["is_split"], array_cols, [f"seen_{n}" for n in orders])
    words_df = blocks_df.select("word", "count", "codes")
    for pivot_range in partitioner.turns:
        partial_counts_df = _map_blocks(
            words_df, partial(count_block, pivot_range), _sharded_schema([], entry_cols)
        )
        yield partial_counts_df.groupBy("shard").applyInArrow(merge_counts, schema)


def _select_order(counts_df: DataFrame, n: int) -> DataFrame:
    """Select each shard's n-grams of order ``n``, with their frequency spectrum as ``seen``.

    Contexts are sorted by their words from last to first, and ``followers`` is each context's
    number of continuations. Each continuation has its ``last`` word, its ``count`` and ``below``,
    the count of the lower-order n-gram obtained by dropping the first token.
    """
    columns = [*_keys(n - 1), *_FOLLOWERS, "seen"]
    return counts_df.select(
        "is_split", *(col(f"{name}_{n}").alias(name) for name in columns)
    )


def _count_frequencies(counts: np.ndarray) -> np.ndarray:
    return np.bincount(np.minimum(counts, MOST_DISCOUNTED + 2))


def _collect_spectrum(shards_df: DataFrame) -> list[int]:
    spectrum = dict(
        shards_df.select(posexplode("seen")).groupBy("pos").sum("col").collect()
    )
    return [spectrum.get(count, 0) for count in range(MOST_DISCOUNTED + 3)]


def _expand_ngrams(shard: pa.Table) -> pa.Table:
    """Expand a shard into one row per n-gram, with its count."""
    entries = _to_entries(shard)
    num_continuations = entries.pop("followers")
    last = entries.pop("last")
    count = entries.pop("count")
    words = [
        *(np.repeat(column, num_continuations) for column in entries.values()),
        last,
    ]
    return pa.table([*words, count], [*_keys(len(words)), "count"])


def _highest_order_ngrams(counts_df: DataFrame, n: int) -> DataFrame:
    """Return the n-grams and their counts, sorted within each shard so they compress well."""
    shards_df = _select_order(counts_df, n).drop("below", "seen")
    return _map_blocks(shards_df, _expand_ngrams, _schema([*_keys(n), "count"], []))


def _terminal_ngrams(counts_df: DataFrame, n: int) -> DataFrame:
    """Return the n-grams that end a document. They have no continuations, so ``weight`` is 0."""

    def filter_terminal(shard: pa.Table) -> pa.Table:
        ngrams = _expand_ngrams(shard)
        return ngrams.filter(pc.equal(ngrams[f"w{n}"], _END))

    shards_df = _select_order(counts_df, n).drop("below", "seen")
    terminal_df = _map_blocks(
        shards_df, filter_terminal, _schema([*_keys(n), "count"], [])
    )
    return terminal_df.withColumn("weight", lit(0.0))


def _compute_backoff_weights(
    counts_df: DataFrame,
    n: int,
    summary: ModelSummary,
    least_count: int,
    partitioner: _RangePartitioner,
    hot_key_counts: dict[int, int],
) -> DataFrame:
    """Return the n-grams that occur as contexts, with their counts and backoff weights.

    A weight is the probability mass not assigned to a context's stored continuations, divided by
    the mass not assigned to the same continuations under the lower-order context. Bigram contexts
    also need ``hot_key_counts``, the total counts of the words that span multiple shards.
    """
    keys = _keys(n)

    def aggregate_by_context(shard: pa.Table) -> Entries:
        # Sum counts and discounts separately so that small remainders are not lost to rounding.
        entries = _to_entries(shard)
        is_stored = entries["count"] >= (least_count if n > 1 else 1)
        stored = entries["count"] * is_stored
        lower_stored = entries["below"] * is_stored
        discount = summary.discount(n + 1, stored)
        lower_discount = summary.discount(n, lower_stored)
        stats = zip(
            _SHARES, (entries["count"], stored, discount, lower_stored, lower_discount)
        )
        starts = lengths_to_offsets(entries["followers"])[:-1]
        sums = {name: np.add.reduceat(values, starts) for name, values in stats}
        return {key: entries[key] for key in keys} | sums

    def compute_weights(contexts: Entries, lower_count: int | None = None) -> pa.Table:
        count, stored, discount, lower_stored, lower_discount = (
            contexts[name] for name in _SHARES
        )
        if n == 1:
            lower_count = summary.tokens
        elif lower_count is None:
            starts = run_starts([contexts[key] for key in keys[1:]])
            lower_count = np.repeat(
                np.add.reduceat(count, starts), np.diff(starts, append=len(count))
            )
        unseen_mass = (count - stored + discount) / count
        lower_unseen_mass = (lower_count - lower_stored + lower_discount) / lower_count
        words = {key: contexts[key] for key in keys}
        return pa.table(
            {
                **words,
                "count": count,
                "weight": np.log10(unseen_mass / lower_unseen_mass),
            }
        )

    def partition_by_context(shard: pa.Table) -> pa.Table:
        contexts = aggregate_by_context(shard)
        pivots = contexts[keys[-1]]
        return _partition_entries(
            partitioner.of(pivots, contexts[keys[-2]] if n > 1 else pivots), contexts
        )

    def compute_salted_weights(rows: pa.Table) -> pa.Table:
        partials = _to_entries(rows)
        partials = _take_entries(
            partials, argsort_rows([partials[key] for key in reversed(keys)])
        )
        starts = run_starts([partials[key] for key in keys])
        contexts = {key: partials[key][starts] for key in keys}
        contexts |= {name: np.add.reduceat(partials[name], starts) for name in _SHARES}
        return compute_weights(
            contexts, hot_key_counts[contexts["w2"][0]] if n == 2 else None
        )

    schema = _schema([*keys, "count"], []) + ", weight double"
    shards_df = _select_order(counts_df, n + 1).drop("last", "seen")
    unsalted_df, salted_df = (
        shards_df.filter(col("is_split") == flag) for flag in (0, 1)
    )
    partials_df = _map_blocks(
        salted_df, partition_by_context, _sharded_schema([], [*keys, *_SHARES])
    )
    weights_df = _map_blocks(
        unsalted_df, lambda shard: compute_weights(aggregate_by_context(shard)), schema
    )
    return weights_df.union(
        partials_df.groupBy("shard").applyInArrow(compute_salted_weights, schema)
    )


def _pivot_offsets(order: int) -> list[int]:
    """Return each window token's offset from the pivot, in :func:`_context_first_keys` order.

    A block's final end token wraps around to serve as the context of its first document. Models
    never store n-grams with an interior end token, so matches cannot cross document boundaries.
    """
    return [*range(0, 1 - order, -1), 1]


def _count_windows(
    block: pa.Table, order: int, pivot_range: range
) -> tuple[Entries, np.ndarray]:
    """Return the codes and counts of a block's distinct windows for one pass, sorted by context."""
    codes = _flatten_column(block, "codes")
    start, stop = np.searchsorted(
        _flatten_column_64bit(block, "word"), [pivot_range.start, pivot_range.stop]
    ).tolist()
    pivot_idx = np.flatnonzero((codes >= start) & (codes < stop))
    windows, counts = count_distinct_rows(
        [
            codes.take(pivot_idx + offset, mode="wrap")
            for offset in _pivot_offsets(order)
        ]
    )
    return dict(zip(_context_first_keys(order), windows)), counts


def _score_block(
    summary: ModelSummary,
    partitioner: _RangePartitioner,
    block: pa.Table,
    lookups: pa.Table,
) -> pa.Table:
    """Evaluate the backoff recursion for every token in a block and sum the scores by document."""
    codes = _flatten_column(block, "codes")
    max_order = len(summary.spectra)
    lookups = lookups.sort_by("shard")
    unigrams = _to_entries(lookups.select(["word", "count1", "weight1"]))
    ngram_lookups = lookups.drop_columns(["shard", "block", "turn", *unigrams])
    ngram_stats = {
        name: _flatten_column(ngram_lookups, name)
        for name in ngram_lookups.column_names
    }
    word_ids, counts, weights = _take_entries(
        unigrams, distinct_rows([unigrams["word"]])[0]
    ).values()
    unigram_scores = np.full(len(word_ids), np.log10(summary.unknown_probability))
    is_known = counts > 0
    unigram_scores[is_known] = np.log10(
        summary.discounted(1, counts[is_known]) / summary.tokens
    )

    if max_order > 1:
        # Lookup results are in request order: by shard, then by window.
        windows, window_idx = factorize_rows(
            [np.roll(codes, -offset) for offset in _pivot_offsets(max_order)]
        )
        shard_ids = partitioner.of(word_ids[windows[0]], word_ids[windows[1]])
        window_idx = _invert_permutation(_argsort_by_shard(shard_ids)).take(window_idx)
        unseen_offsets = lengths_to_offsets(ngram_stats[f"count{max_order}"] == 0)

    def get_counts(order: int, positions: np.ndarray) -> np.ndarray:
        """Return the counts of the n-grams ending at the given token positions."""
        if order == 1:
            return counts.take(codes[positions])
        return ngram_stats[f"count{order}"][
            window_idx[positions - 1 if order == max_order else positions]
        ]

    def get_weights(order: int, positions: np.ndarray) -> np.ndarray:
        if order == 1:
            return weights.take(codes[positions])
        return ngram_stats[f"weight{order}"][unseen_offsets[window_idx[positions]]]

    scores = np.zeros(len(codes))
    pending_idx = np.arange(len(codes))
    for order in range(max_order, 1, -1):
        ngram_counts = get_counts(order, pending_idx)
        seen_idx = pending_idx.compress(ngram_counts > 0)
        pending_idx = pending_idx.compress(ngram_counts == 0)
        discounted = summary.discounted(order, ngram_counts.compress(ngram_counts > 0))
        scores[seen_idx] += np.log10(discounted / get_counts(order - 1, seen_idx - 1))
        scores[pending_idx] += get_weights(order - 1, pending_idx - 1)
    scores[pending_idx] += unigram_scores.take(codes[pending_idx])

    doc_starts = np.flatnonzero(np.roll((word_ids == _END).take(codes), 1))
    base_scores = np.log10(
        (counts + 1) / (summary.tokens + sum(summary.spectra[0]) + 1)
    )
    return pa.table(
        {
            "id": pc.list_flatten(block["id"]),
            "n_tokens": np.diff(doc_starts, append=len(codes)),
            "n_known": np.add.reduceat(
                is_known.take(codes), doc_starts, dtype=np.int64
            ),
            "base_score": np.add.reduceat(base_scores.take(codes), doc_starts),
            "score": np.add.reduceat(scores, doc_starts),
        }
    )


def _keys(order: int) -> list[str]:
    return [f"w{n}" for n in range(1, order + 1)]


def _context_first_keys(order: int) -> list[str]:
    """Return a window's key columns: the context in reverse (pivot first), then the last token."""
    *context, last = _keys(order)
    return [*reversed(context), last]


def _schema(
    long_cols: Sequence[str], binary_cols: Sequence[str], list_cols: Sequence[str] = ()
) -> str:
    cols_by_type = {"long": long_cols, "binary": binary_cols, "array<long>": list_cols}
    return ", ".join(
        f"{name} {dtype}" for dtype, names in cols_by_type.items() for name in names
    )


def _sharded_schema(label_cols: Sequence[str], binary_cols: Sequence[str]) -> str:
    """Return the output schema of :func:`_partition_entries`."""
    return _schema(["shard", "size", *label_cols], binary_cols)


def _serialize_arrays(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Split ``values`` at ``bounds`` and serialize each slice as a dtype prefix plus its bytes.

    Spark copies a binary value in bulk, whereas it converts an array column element by element.
    Ids and counts use the minimum byte width and are byte-shuffled: all low bytes first, then all
    second bytes, and so on. This layout compresses better and about twice as fast.
    """
    kind, planes = values.dtype.str, [values]
    if values.dtype.kind in "iu" and values.min(initial=0) >= 0:
        if (max_value := int(values.max(initial=1))) < 2**32:
            shifts = range(0, max_value.bit_length(), 8)
            values = values.astype(np.min_scalar_type(max_value), copy=False)
            kind, planes = f"|u{len(shifts)}", [
                (values >> shift).astype(np.uint8) for shift in shifts
            ]
    segments = (to_binary_array(plane, bounds) for plane in planes)
    return pc.binary_join_element_wise(kind.encode(), *segments, b"")


def _deserialize_arrays(arrays: pa.Array, kind: str) -> np.ndarray:
    """Deserialize and concatenate arrays of one dtype produced by :func:`_serialize_arrays`."""
    data, bounds = to_byte_buffer(arrays)
    num_planes = int(kind[2]) if kind.startswith("|") else 1
    lengths = np.full((len(arrays), 1 + num_planes), _TYPE_BYTES)
    lengths[:, 1:] = (np.diff(bounds)[:, None] - _TYPE_BYTES) // num_planes
    segments = to_binary_array(data, lengths_to_offsets(lengths.ravel()))
    first_plane_idx = np.arange(1, len(segments), 1 + num_planes)
    *low_planes, high_plane = (
        to_byte_buffer(segments.take(first_plane_idx + i))[0] for i in range(num_planes)
    )
    if not low_planes:
        return high_plane.view(kind)
    values = high_plane.astype(np.min_scalar_type(256**num_planes - 1))
    for plane in reversed(low_planes):
        values <<= 8
        values |= plane
    return values


def _flatten_column(table: pa.Table, name: str) -> np.ndarray:
    """Deserialize and concatenate a column's arrays, promoting them to the widest dtype."""
    column = table[name].drop_null()
    if not len(column):
        return np.zeros(0, np.int64)
    column = column.chunk(0) if column.num_chunks == 1 else column.combine_chunks()
    prefixes = pc.binary_slice(column, 0, _TYPE_BYTES).dictionary_encode()
    dtypes = [prefix.decode() for prefix in prefixes.dictionary.to_pylist()]
    if len(dtypes) == 1:
        return _deserialize_arrays(column, dtypes[0])
    row_type_ids = prefixes.indices.to_numpy()
    widths = np.array([int(dtype[2]) for dtype in dtypes])
    sizes = (pc.binary_length(column).to_numpy() - _TYPE_BYTES) // widths[row_type_ids]
    entry_type_ids = np.repeat(row_type_ids.astype(np.uint8), sizes)
    parts = [
        _deserialize_arrays(column.filter(row_type_ids == i), dtype)
        for i, dtype in enumerate(dtypes)
    ]
    values = np.empty(len(entry_type_ids), np.result_type(*parts))
    for i, part in enumerate(parts):
        values[entry_type_ids == i] = part
    return values


def _flatten_column_64bit(table: pa.Table, name: str) -> np.ndarray:
    """Deserialize and concatenate a column's arrays as 64-bit values."""
    values = _flatten_column(table, name)
    return values.astype(np.result_type(values, np.int64), copy=False)


def _to_entries(table: pa.Table) -> Entries:
    return {
        f.name: _flatten_column_64bit(table, f.name)
        for f in table.schema
        if not pa.types.is_integer(f.type)
    }


def _take_entries(entries: Entries, indices: np.ndarray) -> Entries:
    return {name: values.take(indices) for name, values in entries.items()}


def _invert_permutation(order: np.ndarray) -> np.ndarray:
    inverse = np.empty_like(order)
    inverse[order] = np.arange(len(order))
    return inverse


def _explode_arrays(df: DataFrame) -> DataFrame:
    return _map_blocks(
        df, lambda row: pa.table(_to_entries(row)), _schema(df.columns, [])
    )


def _serialize_entries(entries: Entries) -> dict[str, pa.Array]:
    return {
        name: _serialize_arrays(values, lengths_to_offsets([len(values)]))
        for name, values in entries.items()
    }


def _argsort_by_shard(shard: np.ndarray) -> np.ndarray:
    return np.argsort(
        shard.astype(np.min_scalar_type(shard.max(initial=0))), kind="stable"
    )


def _partition_entries(shard: np.ndarray, entries: Entries, **labels: int) -> pa.Table:
    """Pack entries into one row per shard, preserving order, and add ``size`` and label columns."""
    if (shard[1:] < shard[:-1]).any():
        sort_idx = _argsort_by_shard(shard)
        shard, entries = shard[sort_idx], _take_entries(entries, sort_idx)
    starts = run_starts([shard])
    bounds = np.append(starts, len(shard))
    arrays = {
        name: _serialize_arrays(values, bounds) for name, values in entries.items()
    }
    label_arrays = {name: np.full(len(starts), label) for name, label in labels.items()}
    return pa.table(
        {"shard": shard[starts], "size": np.diff(bounds), **label_arrays, **arrays}
    )


def _build_lookup_results(requests: pa.Table, matches: Entries) -> pa.Table:
    """Pack the looked-up values into one result row per row of ``requests``."""
    bounds = lengths_to_offsets(requests["size"].to_numpy())
    arrays = {
        name: _serialize_arrays(values, bounds) for name, values in matches.items()
    }
    return pa.table({"shard": requests["shard"], "block": requests["block"], **arrays})


def _lookup_entries(
    requests: Entries, model: Entries, keys: Sequence[str], value_cols: Sequence[str]
) -> Entries:
    """Return the model's values for each requested entry, or 0 if there is no match."""
    match_idx = find_rows([model[key] for key in keys], [requests[key] for key in keys])
    return {name: np.append(model[name], 0)[match_idx] for name in value_cols}


def _freeze_gc() -> None:
    """Freeze long-lived objects so that a worker's GC does not rescan imported libraries.

    Workers run a collection after every task, which would otherwise cost as much as a short task.
    Objects created by later tasks are still collected normally.
    """
    if len(gc.get_objects()) > _MANY_OBJECTS:
        gc.collect()
        gc.freeze()


def _map_blocks(
    blocks_df: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx in range(len(batch)):
                yield from func(pa.table(batch.slice(row_idx, 1))).to_batches()
        _freeze_gc()

    return blocks_df.mapInArrow(map_partition, schema)


def _partition_model_rows(
    model_df: DataFrame, assign_shards: Callable[[Entries], np.ndarray]
) -> DataFrame:
    """Pack a model table's rows into per-shard arrays within each task."""
    columns = model_df.columns

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buffered, num_rows = [batch], len(batch)
            while (
                num_rows < SHARD_TOKENS and (batch := next(batches, None)) is not None
            ):
                buffered.append(batch)
                num_rows += len(batch)
            table = pa.Table.from_batches(buffered)
            entries = {name: table[name].to_numpy() for name in columns}
            yield from _partition_entries(assign_shards(entries), entries).to_batches()

    return model_df.mapInArrow(pack_batches, _sharded_schema([], columns))


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _write_parts(part_dfs: Iterable[DataFrame], path: str) -> DataFrame:
    """Write the DataFrames sequentially to a single table. ``path`` must not already exist."""
    for i, df in enumerate(part_dfs):
        written_df = materialize(df, path, mode="append" if i else "error", **_LAYOUT)
    return written_df
