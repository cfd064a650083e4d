"""Near-duplicate clustering using an inverted index over MinHash signatures.

1. Prefix filtering: each document is indexed by the (position, value) pairs of its signature,
   called tokens. With tokens sorted by ascending frequency, any two documents that meet the match
   threshold share a prefix token. This prunes most documents and most boilerplate.
2. Blocking: each remaining document is assigned to a size-bounded block led by the most central
   document in its posting lists. Within a block, signature collisions are counted and candidate
   pairs are verified against their full shingle sets.
3. Cross-block matching: posting lists whose documents are already connected are skipped. For the
   rest, documents outside the list's largest component are replicated to its other blocks, so no
   candidate pair is missed.
4. Clustering: connected components are computed from the resulting edges.

Candidate pairs are never materialized as rows, and the cost of a duplicate cluster is linear in
its size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    dense_rank,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    max_by,
    octet_length,
    pmod,
    shiftleft,
    struct,
    when,
    xxhash64,
)

from tidegauge.llm.arrays import map_slices
from tidegauge.llm.frames import select_id_and_text, salt_and_replicate
from tidegauge.llm.minhash import MinHash
from tidegauge.llm.staging import ScratchSpace, stage_table
from tidegauge.operators.graph import rewire_to_stars

BLOCK_BYTES = 1 << 20

# Per-document overhead added to the text size; caps the row count of blocks of very short texts.
_DOCUMENT_BYTES = 512

# Signature computation is fastest when a slice's hashes fit in the CPU cache.
_SIGNATURE_SLICE_BYTES = 1 << 19


def near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the id, ``n_shingles``, ``component_id`` and ``kept`` flag for each input row.

    A component is identified by its smallest document id, and that document is kept. Text is split
    on ASCII whitespace, with A to Z lowercased; a text shorter than a shingle is a single shingle.

    Null or blank texts have no shingles and never match. Rows with a null id never match either;
    they get a null component and are kept. Rows that share an id are treated as one document and
    get the same result. Long texts are compared in full, and the threshold is inclusive. Other
    columns are ignored, and empty input returns no rows.
    """
    text_df = select_id_and_text(docs, id_col, text_col)
    signature = map_slices(
        col("text"),
        lambda: minhash.sign,
        "n_shingles long, tokens array<long>",
        _SIGNATURE_SLICE_BYTES,
    )
    block_fraction = least(
        (octet_length("text") + _DOCUMENT_BYTES) / block_bytes, lit(0.5)
    )
    with ScratchSpace(docs.sparkSession) as scratch:
        signatures = text_df.select(
            "id", block_fraction.alias("share"), signature.alias("signature")
        )
        signatures = scratch.table(
            signatures.select("id", "share", "signature.*"), "signatures"
        )
        postings = scratch.table(
            _prefix_postings(scratch, signatures, minhash), "prefixes"
        )
        blocked_df = text_df.join(
            scratch.table(_assign_blocks(scratch, signatures, postings), "seats"), "id"
        )
        blocked_df = blocked_df.withColumn("label", col("id"))
        labeled_df = _label_block_components(
            blocked_df, minhash, ["block"], guests_only=False
        )
        labeled_df = scratch.table(labeled_df, "blocks")
        edges = _labels_to_edges(labeled_df, "id").union(
            _find_cross_block_edges(scratch, labeled_df.filter("at_home"), minhash)
        )
        roots = rewire_to_stars(edges).toDF("root", "id")
        result_df = signatures.join(roots, "id", "left").select(
            col("id").alias(id_col),
            "n_shingles",
            coalesce("root", "id").alias("component_id"),
            col("root").isNull().alias("kept"),
        )
        return stage_table(result_df, "near-copies")


def drop_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that :func:`near_duplicates` keeps, with all their original columns."""
    components = near_duplicates(
        select_id_and_text(docs, id_col, text_col), minhash, "id"
    )
    wrapped_df = docs.select(
        struct("*").alias("row"), col(id_col).cast("long").alias("id")
    )
    return wrapped_df.join(components.filter(~col("kept")), "id", "left_anti").select(
        "row.*"
    )


def _prefix_postings(
    scratch: ScratchSpace, signatures: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return each document's shared tokens, excluding the ``least_matches - 1`` most frequent.

    ``rank`` increases with token frequency, so an original document ranks above its variants.
    """
    postings = signatures.dropna(subset="id").select(
        "id", explode("tokens").alias("token")
    )
    shared_tokens = scratch.table(
        postings.groupBy("token").count().filter("count > 1"), "shared-tokens"
    )
    doc_window = Window.partitionBy("id")
    centrality = F.sum(floor(16 * log2("count"))).over(doc_window)
    return (
        postings.join(shared_tokens, "token")
        .select(
            "id",
            "token",
            (shiftleft(centrality, 40) + pmod(xxhash64("id"), lit(2**40))).alias(
                "rank"
            ),
            dense_rank()
            .over(doc_window.orderBy(desc("count"), "token"))
            .alias("place"),
        )
        .filter(col("place") >= minhash.least_matches)
        .drop("place")
    )


def _assign_blocks(
    scratch: ScratchSpace, signatures: DataFrame, postings: DataFrame
) -> DataFrame:
    """Assign each indexed document a home block, and replicate leaders to their followers' blocks."""
    posting_lists = postings.groupBy("token").agg(
        F.max("rank").alias("leader"), count("*").alias("size")
    )
    members = (
        postings.join(scratch.table(posting_lists.filter("size > 1"), "lists"), "token")
        .groupBy("id", "rank")
        .agg(F.max("leader").alias("leader"), collect_set("token").alias("tokens"))
        .join(signatures.groupBy("id").agg(F.sum("share").alias("share")), "id")
    )
    members = scratch.table(members, "members")
    leaders = members.withColumn("leader", col("rank"))
    leaders, followers = salt_and_replicate(
        scratch, leaders, members, "leader", col("share")
    )
    return (
        followers.withColumn("at_home", lit(True))
        .unionByName(leaders.withColumn("at_home", lit(False)))
        .groupBy(
            "id", "rank", "share", "tokens", xxhash64("leader", "part").alias("block")
        )
        .agg(bool_or("at_home").alias("at_home"))
    )


def _find_cross_block_edges(
    scratch: ScratchSpace, home_df: DataFrame, minhash: MinHash
) -> DataFrame:
    """Find edges between labels that co-occur only in posting lists spanning multiple blocks."""
    postings = home_df.select(
        "id", "share", "block", "label", explode("tokens").alias("token")
    )
    unresolved_tokens = (
        postings.groupBy("token", "label")
        .agg(
            count("*").alias("size"),
            F.min("block").alias("one"),
            F.max("block").alias("other"),
        )
        .groupBy("token")
        .agg(
            max_by("label", "size").alias("main"),
            ((count("*") > 1) & (F.min("one") != F.max("other"))).alias("unsettled"),
        )
        .filter("unsettled")
    )
    postings = postings.join(
        scratch.table(unresolved_tokens, "unsettled-lists"), "token"
    )
    postings = scratch.table(postings, "unsettled-postings")
    in_main_component = col("label") == col("main")
    host_blocks = postings.groupBy("token", col("block").alias("host")).agg(
        bool_or(in_main_component).alias("has_main"),
        when(F.min("label") == F.max("label"), F.min("label")).alias("only_label"),
    )
    # Two documents outside the largest component only need to be compared in one direction.
    needs_comparison = (col("host") > col("block")) | col("has_main") & (
        col("host") < col("block")
    )
    guest_assignments = (
        postings.filter(~in_main_component)
        .join(scratch.table(host_blocks, "stops"), "token")
        .filter(needs_comparison & ~col("label").eqNullSafe(col("only_label")))
        .select("id", "share", col("host").alias("block"))
        .distinct()
    )
    documents = home_df.select(
        "id", "rank", "label", "text", col("label").alias("former")
    )
    hosts, guests = salt_and_replicate(
        scratch,
        home_df.select("id", "block").distinct(),
        scratch.table(guest_assignments, "visits"),
        "block",
        col("share"),
    )
    candidates = hosts.withColumn("at_home", lit(True)).unionByName(
        guests.drop("share").withColumn("at_home", lit(False))
    )
    labeled_df = _label_block_components(
        candidates.join(documents, "id"), minhash, ["block", "part"], guests_only=True
    )
    return _labels_to_edges(labeled_df, "former").distinct()


def _label_block_components(
    df: DataFrame, minhash: MinHash, group_cols: list[str], guests_only: bool
) -> DataFrame:
    """Give each connected component in a block the ``label`` of its highest-ranked document.

    If ``guests_only`` is set, only compare guests (documents replicated from other blocks) against
    ``at_home`` documents.
    """

    def label_block(block: pa.Table) -> pa.Table:
        block = block.sort_by(
            [("rank", "descending"), ("id", "ascending")]
        ).combine_chunks()
        labels = block["label"].to_numpy()
        at_home = block["at_home"].to_numpy()
        _, first_indices, inverse = np.unique(
            labels, return_index=True, return_inverse=True
        )
        side_masks = (
            (~at_home, at_home) if guests_only else (np.ones_like(at_home),) * 2
        )
        root_indices = minhash.link(
            block["text"].chunk(0), first_indices[inverse], *side_masks
        )
        return block.set_column(
            block.column_names.index("label"), "label", [labels[root_indices]]
        )

    return df.groupBy(*group_cols).applyInArrow(label_block, df.schema.toNullable())


def _labels_to_edges(df: DataFrame, node_col: str) -> DataFrame:
    """Return a (``low``, ``high``) edge between each node and its label, excluding self-loops."""
    relabeled_df = df.filter(col(node_col) != col("label"))
    return relabeled_df.select(
        least(node_col, "label"), greatest(node_col, "label")
    ).toDF("low", "high")
