"""Cluster near-duplicates using an exact Jaccard self-join of word shingles over signature trees.

A single tree over the whole corpus would prune nothing: the OR of a few thousand unrelated bitmaps
has every bit set. Documents are therefore distributed over many small trees without losing a pair.

1. Identical texts are deduplicated into one equivalence class.
2. Shingles are counted across the corpus and sorted by ascending frequency. Two similar sets must
   share a shingle among the first few of each (prefix filtering).
3. Each shared shingle in a class's prefix yields a blocking key: the minimum id of the documents
   that contain it. The class is assigned to one candidate group, or *grove*, per distinct key.
   Similar sets therefore share a grove, while texts with mostly unique shingles are in none.
4. Each grove is split into trees of bounded size, and each pair of its trees is one unit of work: a
   dual-tree traversal followed by an exact overlap count for the remaining leaves.

A pair that shares several groves is counted only in the one with the lowest id. In a grove with
many trees, the near-duplicates closest to its centre are linked in bulk by
:mod:`daymark.llm.cliques`, and their trees are not paired with each other. Only the remaining, less
similar members of such a grove incur quadratic cost.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daymark.functions.columns import sql
from daymark.llm import cliques, frames, tally
from daymark.llm import signature_tree as trees
from daymark.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    get_binary_buffers,
    mix64,
    segment_ids,
    concat_ranges,
    run_start_mask,
)
from daymark.llm.forests import FOREST_SCHEMA, forest_from_edges, with_components
from daymark.llm.signature_tree import PackedSets
from daymark.llm.words import CHUNK_BYTES, ROW_BYTES, Words, ngram_hashes
from daymark.operators.distribution import (
    broadcast_if_small,
    join_salted,
    shuffle_partitions,
)
from daymark.session import ship_package

_TREE_SHINGLES = 500_000
_CROWD_TREES = 8


def jaccard_components(
    docs: DataFrame,
    width: int = 5,
    percent: int = 75,
    tree_docs: int = 768,
    block_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Find connected components by linking documents with a Jaccard similarity >= ``percent``.

    A document's shingle set holds its distinct n-grams of ``width`` words, ASCII-lowercased and
    compared by 64-bit hash. A shorter text is a single shingle. A null or blank text has no
    shingles and is never linked. Rows with a null ``doc_id`` are dropped, and rows that share one
    are deduplicated by keeping the text with the greatest SHA-256. Other columns are ignored.
    ``tree_docs`` and ``block_bytes`` only affect task size.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in the component) and
    ``n_links`` (the number of other documents linked directly, including exact duplicates).
    """
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("width must be positive, and percent between 1 and 100")
    ship_package(docs.sparkSession)
    texts = frames.select_texts_with_id(docs).fillna({"text": ""})
    doc_digests = frames.settle(_compute_digests(texts))
    classes = doc_digests.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
    )
    n_blocks = frames.groups_for(
        docs, *frames.collect_sums(doc_digests, "bytes"), block_bytes
    )
    sets = frames.settle(
        _build_shared_shingle_sets(texts, classes, n_blocks, width, percent)
    )
    forests = _build_similarity_forests(sets, percent, tree_docs)
    components = with_components(
        sets.select("node", "digest", "copies", "n_shingles"), forests
    )
    return join_salted(
        doc_digests, components, ["digest"], salt_by="doc_id"
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "IF(n_shingles = 0, doc_id, component_id) AS component_id",
        "IF(n_shingles = 0, 0, links + copies - 1) AS n_links",
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 75
) -> DataFrame:
    """Keep the rows with the minimum id in each component found by :func:`jaccard_components`."""
    duplicates = jaccard_components(docs, width, percent).filter(
        "doc_id != component_id"
    )
    duplicates = broadcast_if_small(duplicates.select("doc_id"))
    return (
        docs.dropna(subset="doc_id")
        .join(duplicates, "doc_id", "left_anti")
        .to(docs.schema)
    )


def _compute_digests(texts: DataFrame) -> DataFrame:
    rows = texts.selectExpr(
        "doc_id",
        "unhex(sha2(text, 256)) AS digest",
        f"octet_length(text) + {ROW_BYTES} AS bytes",
    )
    return rows.groupBy("doc_id").agg(
        F.max("digest").alias("digest"), F.sum("bytes").alias("bytes")
    )


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted distinct shingle hashes, concatenated, and their text indices."""
    words = Words.of(pc.ascii_lower(texts))
    hashes = words.hashes()
    word_counts = words.counts
    starts = words.bounds[:-1]
    ngrams = ngram_hashes(np.append(hashes, np.zeros(width - 1, np.uint64)), width)
    for length in range(1, width):
        short_starts = starts[word_counts == length]
        text_hashes = np.zeros(len(short_starts), np.uint64)
        for offset in range(length):
            text_hashes = text_hashes * GOLDEN_GAMMA + hashes[short_starts + offset]
        ngrams[short_starts] = mix64(text_hashes)
    shingle_counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    shingles = ngrams[concat_ranges(starts, shingle_counts)]
    text_idx = segment_ids(shingle_counts)
    for start, end in pairwise(lengths_to_offsets(shingle_counts).tolist()):
        shingles[start:end].sort()
    distinct_mask = run_start_mask(text_idx, shingles)
    return shingles[distinct_mask], text_idx[distinct_mask]


def _build_shared_shingle_sets(
    texts: DataFrame, classes: DataFrame, n_blocks: int, width: int, percent: int
) -> DataFrame:
    """Compute each class's shingle count, its groves and, if it has any, its shared shingles.

    Shingles are counted by a truncated hash. A collision can only overestimate their frequency.
    """

    def count_shingles(
        key: tuple, block: pa.Table, block_classes: pa.Table
    ) -> pa.Table:
        shingles, text_idx = shingle_sets(_get_class_texts(block_classes, block), width)
        doc_ids = block_classes["doc_id"].to_numpy()[text_idx]
        *aggregates, _ = tally.aggregate_by_key(
            shingles & tally.SHORT_KEY_MASK, np.ones_like(text_idx), doc_ids
        )
        return tally.scatter(key[0].as_py(), n_blocks, *aggregates)

    def build_sets(block: pa.Table, classes_and_totals: pa.Table) -> pa.Table:
        block_classes = classes_and_totals.filter(
            classes_and_totals["doc_id"].is_valid()
        )
        shingles, text_idx = shingle_sets(_get_class_texts(block_classes, block), width)
        counts, min_doc_ids = tally.look_up(
            classes_and_totals["parcel"].drop_null(), 2, shingles & tally.SHORT_KEY_MASK
        )
        sizes = np.bincount(text_idx, minlength=len(block_classes))
        shared_counts = np.bincount(text_idx[counts > 0], minlength=len(block_classes))
        # Shingles unique to a set sort first, so shared shingles fill only the rest of its prefix.
        prefix_lengths = np.maximum(
            shared_counts - -(-sizes * percent // 100) + 1, 0
        ) * (sizes > 0)
        shared_counts *= prefix_lengths > 0
        shared_idx = np.flatnonzero((counts > 0) & (prefix_lengths > 0)[text_idx])
        by_frequency = shared_idx[
            np.lexsort(
                (
                    min_doc_ids[shared_idx],
                    np.frexp(counts[shared_idx])[1],
                    text_idx[shared_idx],
                )
            )
        ]
        prefix = by_frequency[
            concat_ranges(lengths_to_offsets(shared_counts)[:-1], prefix_lengths)
        ]
        prefix = prefix[np.lexsort((min_doc_ids[prefix], text_idx[prefix]))]
        prefix = prefix[run_start_mask(text_idx[prefix], min_doc_ids[prefix])]
        blocking_keys = to_list_array(
            np.bincount(text_idx[prefix], minlength=len(block_classes)),
            min_doc_ids[prefix],
        )
        return pa.table(
            {
                "node": block_classes["doc_id"],
                "digest": block_classes["digest"],
                "copies": block_classes["copies"],
                "n_shingles": sizes,
                "groves": blocking_keys,
                "shared": to_binary_array(
                    lengths_to_offsets(shared_counts), shingles[shared_idx]
                ),
            }
        )

    group_by_block = partial(frames.by_number, number="block", groups=n_blocks)
    texts = tally.assign_blocks(texts, n_blocks)
    classes = tally.assign_blocks(classes, n_blocks)
    partial_counts = (
        group_by_block(texts)
        .cogroup(group_by_block(classes))
        .applyInArrow(count_shingles, tally.MESSAGE_SCHEMA)
    )
    totals = tally.corpus_totals(partial_counts, n_blocks, at_least=2)
    classes_and_totals = classes.unionByName(totals, allowMissingColumns=True)
    base_schema = (
        "node long, digest binary, copies long, n_shingles long, groves array<long>"
    )
    return (
        group_by_block(texts)
        .cogroup(group_by_block(classes_and_totals))
        .applyInArrow(build_sets, f"{base_schema}, shared binary")
    )


def _get_class_texts(classes: pa.Table, block: pa.Table) -> pa.ChunkedArray:
    """Look up the text of each class in the block that contains its minimum ``doc_id``."""
    if pc.count_distinct(block["doc_id"]).as_py() == len(block):
        return block["text"].take(pc.index_in(classes["doc_id"], block["doc_id"]))
    digests = [sha256(text.as_buffer()).digest() for text in block["text"]]
    return block["text"].take(
        pc.index_in(classes["digest"], pa.array(digests, pa.binary()))
    )


@dataclass(frozen=True)
class _Tree:
    """The classes in one tree. ``lesser`` lists the lower-id groves that each also belongs to."""

    nodes: np.ndarray
    copies: np.ndarray
    sizes: np.ndarray
    shared: PackedSets
    lesser: PackedSets

    @classmethod
    def of(cls, members: pa.StructArray) -> _Tree:
        """Sort classes by minimum hash and size to cluster similar sets and tighten node bounds."""
        nodes, copies, sizes, shared, lower_keys = members.flatten()
        offsets, data = get_binary_buffers(shared)
        shared = PackedSets(np.diff(offsets) // 8, np.frombuffer(data, np.int64))
        lower_keys = PackedSets(
            lower_keys.value_lengths().to_numpy(), lower_keys.flatten().to_numpy()
        )
        order = np.lexsort((sizes.to_numpy(), shared.elements[offsets[:-1] // 8]))
        columns = (column.to_numpy()[order] for column in (nodes, copies, sizes))
        return cls(
            *columns,
            trees.reorder_sets(shared, order),
            trees.reorder_sets(lower_keys, order),
        )

    def to_bytes(self) -> bytes:
        columns = [
            self.nodes,
            self.copies,
            self.sizes,
            self.shared.lengths,
            self.lesser.lengths,
        ]
        parts = [
            [len(self.nodes)],
            *columns,
            self.shared.elements,
            self.lesser.elements,
        ]
        return zstandard.compress(np.concatenate(parts).tobytes(), 1)

    @classmethod
    def from_bytes(cls, packed: bytes) -> _Tree:
        values = np.frombuffer(zstandard.decompress(packed), np.int64)
        *columns, shared_lengths, lesser_lengths = values[
            1 : 1 + 5 * values[0]
        ].reshape(5, -1)
        elements = values[1 + 5 * values[0] :]
        split = shared_lengths.sum()
        return cls(
            *columns,
            PackedSets(shared_lengths, elements[:split]),
            PackedSets(lesser_lengths, elements[split:]),
        )


def _build_similarity_forests(
    sets: DataFrame, percent: int, tree_docs: int
) -> DataFrame:
    """Find all links between similar classes and return them as ``FOREST_SCHEMA`` rows."""
    load = F.greatest(F.count("*") / tree_docs, F.sum("n_shingles") / _TREE_SHINGLES)
    n_trees = F.ceil(load).alias("trees")
    candidate_groups = sets.select(
        "n_shingles", F.explode("groves").alias("grove")
    ).groupBy("grove")
    skewed_groups = candidate_groups.agg(n_trees).filter(F.col("trees") > _CROWD_TREES)
    if skewed_groups.isEmpty():
        without_cliques = sets.withColumn("clique", F.lit(None).cast("long"))
        return _join_trees(_partition_into_trees(without_cliques, n_trees), percent)
    clique_members = cliques.find(sets, skewed_groups, percent)
    packed_trees = _partition_into_trees(
        sets.join(clique_members.drop("copies"), "node", "left"), n_trees
    )
    return _join_trees(packed_trees, percent).union(
        cliques.build_forest(clique_members)
    )


def _partition_into_trees(sets: DataFrame, needed: Column) -> DataFrame:
    """Return one row per ``grove`` and ``tree``, with its classes serialised in ``members``.

    Members of a grove in the same clique, or in none, form a subgroup (``stand``). The aggregate
    ``needed`` gives its tree count, ``trees``. Its trees are numbered consecutively from ``first``,
    and ``all_trees`` is the total for the grove.
    """
    assignments = sets.select("*", F.posexplode("groves").alias("rank", "grove"))
    assignments = assignments.withColumn("stand", F.struct("grove", "clique"))
    group_window = Window.partitionBy("stand.grove")
    window_columns = {
        "first": F.sum("trees").over(group_window.orderBy("stand")) - F.col("trees"),
        "all_trees": F.sum("trees").over(group_window),
        "seats": F.sum("seats").over(group_window),
    }
    subgroups = (
        assignments.groupBy("stand")
        .agg(F.count("*").alias("seats"), needed)
        .withColumns(window_columns)
    )
    assignments = join_salted(
        assignments, subgroups.filter("seats > 1"), ["stand"], salt_by="node"
    )
    member = F.struct(
        "node", "copies", "n_shingles", "shared", F.slice("groves", 1, F.col("rank"))
    )
    tree_id = sql(tree="first + pmod(xxhash64(node, grove), trees)")
    tree_members = assignments.groupBy(
        "grove", "clique", "trees", "first", "all_trees", *tree_id
    )
    tree_members = tree_members.agg(F.collect_list(member).alias("members"))

    def pack_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [
                _Tree.of(members.values).to_bytes() for members in batch["members"]
            ]
            yield batch.drop_columns("members").append_column(
                "members", pa.array(packed)
            )

    return tree_members.mapInArrow(
        pack_trees, tree_members.withColumn("members", F.lit(b"")).schema
    )


def _pair_up(grown: DataFrame) -> DataFrame:
    """Return each ``pair`` of trees in a grove, including self-pairs, but none within a clique."""
    replicas = grown.withColumn("skipped", F.expr("IF(clique IS NULL, 0, trees)"))
    replicas = replicas.filter("skipped < all_trees")
    replicas = replicas.withColumn(
        "other", F.expr("explode(sequence(0, all_trees - skipped - 1))")
    )
    other_tree = F.expr("IF(other < first, other, other + skipped)")
    replicas = replicas.withColumns(
        {"low": F.least("tree", other_tree), "high": F.greatest("tree", other_tree)}
    )
    # Near-duplicates compress well but are costly to compare, so never coalesce partitions by size.
    pair_key = ["grove", "low", "high"]
    pairs = replicas.repartition(shuffle_partitions(replicas), *pair_key).groupBy(
        *pair_key
    )
    return pairs.agg(F.collect_list("members").alias("pair")).select("pair")


def _join_trees(grown: DataFrame, percent: int) -> DataFrame:
    def join_tree_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tree_pairs = (
                [_Tree.from_bytes(packed) for packed in pair.as_py()]
                for pair in batch["pair"]
            )
            forests = [
                _link_similar_sets(pair[0], pair[-1], percent) for pair in tree_pairs
            ]
            yield from pa.concat_tables(forests).combine_chunks().to_batches()

    return _pair_up(grown).mapInArrow(join_tree_pairs, FOREST_SCHEMA)


def _link_similar_sets(left: _Tree, right: _Tree, percent: int) -> pa.Table:
    bits = trees.bitmap_bits(max(left.shared.lengths.max(), right.shared.lengths.max()))
    left_leaves = trees.build_leaves(left.shared, left.sizes, bits)
    right_leaves = (
        left_leaves
        if left is right
        else trees.build_leaves(right.shared, right.sizes, bits)
    )
    a, b = trees.traverse(left_leaves, right_leaves, percent)
    shares_lower_key = trees.intersection_sizes(left.lesser, right.lesser, a, b) > 0
    is_candidate = (left.nodes[a] != right.nodes[b]) & ~shares_lower_key
    a, b = a[is_candidate], b[is_candidate]
    overlap = trees.intersection_sizes(left.shared, right.shared, a, b)
    is_similar = trees.is_similar(overlap, left.sizes[a] + right.sizes[b], percent)
    right_offset = 0 if left is right else len(left.nodes)
    nodes = np.append(left.nodes, right.nodes)
    copies = np.append(left.copies, right.copies)
    return forest_from_edges(nodes, copies, a[is_similar], b[is_similar] + right_offset)
