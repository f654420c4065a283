"""Near-duplicate document detection using SimHash fingerprints (Charikar, 2002) and BK-trees.

Fingerprints are deduplicated first, so exact copies become a single node. They are then sharded so
that any two within the Hamming radius share a shard. Each shard is indexed as one or more BK-trees
of bounded size, which are joined to the shard's fingerprints and searched. Sharding gets finer as
the corpus grows to limit chance collisions; this does not affect the resulting groups.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, pairwise, repeat
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barflow.llm.arrays import flat, to_list_array, slice_by_budget
from barflow.llm.bk_trees import BKForest, build_trees
from barflow.llm.rows import row_key, stored, unwrap_docs, wrap_docs
from barflow.llm.skew import salted_join, per_key, with_salt
from barflow.llm.text import null_to_empty
from barflow.operators.components import find_connected_components

SHINGLE_WORDS = 4
RADIUS = 4
TREE_SIZE = 1024
BROADCAST_BYTES = 8 * 1024 * 1024

_HASH_SEED = 42
_SHINGLES_PER_BATCH = 1 << 15
_VISITS_PER_BATCH = 1 << 20
# In-memory size of a tree row in Spark: fixed overhead per row, and bytes per node.
_TREE_BYTES, _NODE_BYTES = 96, 13
# Shuffling a fingerprint to a shard costs about as much as searching this many candidates in it.
_ENTRY_COST = 100


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash: the bitwise strict majority of the word shingles' XXH64 hashes.

    ASCII letters are lowercased. A text with fewer than ``shingle_words`` words is a single shingle.
    Null texts and texts without words have fingerprint 0.
    """

    @F.arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_simhash(value.as_py(), shingle_words) for value in texts],
            pa.int64(),
        )

    return compute_fingerprints(null_to_empty(text).cast("binary"))


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the lowest ID in its group).

    Groups are connected components, with edges between fingerprints within Hamming distance
    ``radius``. Null and empty texts share fingerprint 0 and are matched normally. Duplicate rows
    each get an output row. Null IDs are included, but ``component_id`` is null only if all IDs in
    the group are null.
    Texts are not truncated, empty input returns no rows, and other columns are ignored.
    """
    groups = _assign_groups(docs, shingle_words, radius)
    return groups.select(
        "key.doc_id", "fingerprint", F.col("keeper.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Keep one row with the lowest ID per ``find_near_duplicate_groups`` group, even if duplicated."""
    canonical_keys = _assign_groups(docs, shingle_words, radius).filter(
        F.col("key") == F.col("keeper")
    )
    canonical_docs = wrap_docs(docs, key=row_key("text")).join(
        canonical_keys, "key", "left_semi"
    )
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    return unwrap_docs(
        canonical_docs.withColumn("copy", row_number).filter(F.col("copy") == 1)
    )


def find_hamming_edges(
    fingerprints: DataFrame,
    radius: int = RADIUS,
    tree_size: int = TREE_SIZE,
    broadcast_bytes: int = BROADCAST_BYTES,
    key_blocks: int | None = None,
) -> DataFrame:
    """Return edges (``left``, ``right``) between the distinct values in ``fingerprint``.

    The edges form the same connected components as all pairs within ``radius`` would, but a search
    that finds n connected fingerprints emits only n - 1 edges. Trees hold up to roughly ``tree_size``
    nodes. They are broadcast if their total size is at most ``broadcast_bytes``, and shuffled otherwise.
    ``key_blocks`` controls shard granularity and is derived from the fingerprint count by default.
    """
    if not 0 <= radius < 64:
        raise ValueError("radius must lie between 0 and 63")
    masks = build_shard_masks(
        radius, key_blocks or choose_key_blocks(radius, fingerprints.count())
    )
    trees = stored(_build_shard_trees(fingerprints, masks, tree_size), "bk-trees")
    estimated_bytes = (
        trees.agg(F.sum(_TREE_BYTES + _NODE_BYTES * F.size("nodes"))).first()[0] or 0
    )
    # Distance is symmetric, so nodes only query their own tree and earlier trees in the shard.
    target_tree = F.explode(F.sequence(F.lit(0), "tree")).alias("tree")
    queries = trees.select("shard", F.col("nodes").alias("queries"), target_tree)
    if estimated_bytes <= broadcast_bytes:
        queries = queries.repartition("tree", "queries")
        trees = F.broadcast(trees)
    searches = queries.join(trees, ["shard", "tree"]).select(
        "queries", "nodes", "edges"
    )
    # Materialize the full output, since a retried task may emit different edges for the same groups.
    return stored(
        searches.mapInArrow(partial(_search_trees, radius), "left long, right long"),
        "links",
    )


def build_shard_masks(radius: int, key_blocks: int) -> list[int]:
    """Build bit masks such that any two fingerprints within ``radius`` match under at least one.

    When the bits are split into ``radius + key_blocks`` blocks, at least ``key_blocks`` blocks are
    identical (Manku et al., 2007). There is one mask per combination of ``key_blocks`` blocks.
    """
    num_blocks = radius + key_blocks
    bounds = [64 * block // num_blocks for block in range(num_blocks + 1)]
    blocks = [(1 << end) - (1 << start) for start, end in pairwise(bounds)]
    unsigned_masks = [
        sum(combination) for combination in combinations(blocks, key_blocks)
    ]
    return np.array(unsigned_masks, np.uint64).view(np.int64).tolist()


def choose_key_blocks(radius: int, num_fingerprints: int) -> int:
    """Choose the key block count that best balances shard replication against chance collisions.

    At radius 4, each fingerprint goes to 5 shards with a million fingerprints, and 35 with ten billion.
    """

    def estimate_cost(key_blocks: int) -> float:
        expected_collisions = num_fingerprints / 2 ** (
            64 * key_blocks / (radius + key_blocks)
        )
        return comb(radius + key_blocks, key_blocks) * (
            _ENTRY_COST + expected_collisions
        )

    return min(range(1, 65 - radius), key=estimate_cost)


def _assign_groups(docs: DataFrame, shingle_words: int, radius: int) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``keeper`` (the key of its group's canonical row)."""
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    hashed_docs = with_salt(
        stored(docs.select(row_key("text").alias("key"), fingerprint), "simhash"), "key"
    )
    sort_key = F.struct(F.isnull("key.doc_id"), "key")
    distinct = stored(
        per_key(hashed_docs, ["fingerprint"], F.min(sort_key).alias("own")), "distinct"
    )

    components = find_connected_components(find_hamming_edges(distinct, radius))
    members = distinct.join(components, F.col("fingerprint") == F.col("node"), "left")
    members = members.withColumn("root", F.coalesce("lowest", "fingerprint"))
    members = with_salt(members.withColumnRenamed("salts", "row_salts"), "fingerprint")
    canonical_keys = per_key(members, ["root"], F.min("own")["key"].alias("keeper"))
    assignments = salted_join(members, canonical_keys, ["root"])
    summaries = assignments.select(
        "fingerprint", "keeper", F.col("row_salts").alias("salts")
    )
    return salted_join(hashed_docs, summaries, ["fingerprint"]).drop("salt")


def _build_shard_trees(
    fingerprints: DataFrame, masks: list[int], tree_size: int
) -> DataFrame:
    """Build BK-trees, one per row. Single-fingerprint shards are skipped, as they have no matches."""

    @F.arrow_udf("array<int>")
    def build_edges(trees: pa.Array) -> pa.Array:
        nodes, sizes = flat(trees)
        return to_list_array(build_trees(nodes, sizes).astype(np.int32), sizes)

    mask = F.explode(F.array(*[F.lit(value).cast("long") for value in masks]))
    shard = F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask")))
    entries = fingerprints.select("fingerprint", mask.alias("mask"))
    entries = with_salt(
        entries.select("fingerprint", shard.alias("shard")), "fingerprint"
    )
    shard_sizes = per_key(entries, ["shard"], F.count("*").alias("members")).filter(
        "members > 1"
    )
    tree_id = F.pmod(F.hash("fingerprint"), F.ceil(F.col("members") / tree_size)).cast(
        "int"
    )
    grouped = salted_join(entries, shard_sizes, ["shard"]).groupBy(
        "shard", tree_id.alias("tree")
    )
    trees = grouped.agg(F.sort_array(F.collect_list("fingerprint")).alias("nodes"))
    return trees.withColumn("edges", build_edges("nodes"))


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = [words[offset:] for offset in range(min(shingle_words, len(words)))]
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def _search_trees(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        max_visits = flat(batch["queries"])[1] * flat(batch["nodes"])[1]
        for batch_slice in slice_by_budget(max_visits, _VISITS_PER_BATCH):
            (queries, counts), (nodes, sizes), (edges, _) = map(
                flat, batch[batch_slice].columns
            )
            tree_ids = np.repeat(np.arange(len(counts)), counts)
            pairs = BKForest(nodes, edges, sizes).search(queries, tree_ids, radius)
            yield pa.record_batch(
                list(_compute_spanning_edges(*pairs)), names=["left", "right"]
            )


def _compute_spanning_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return an edge from each value to the minimum of its connected component, excluding self-loops."""
    values, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(values))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = values != values[roots]
    return values[is_non_root], values[roots[is_non_root]]
