"""Near-duplicate clustering with an exact Jaccard join of shingle sets, using parity sketches.

1. Documents with identical sets are deduplicated to one representative.
2. Within a size band, each sketch is split into more blocks than similar sets can differ in. By the
   pigeonhole principle they then share a block, even after each drops its most frequent ones.
3. Each set that shares a block is compared with one central candidate, its anchor. This resolves
   most of a near-duplicate cluster, however large, in linear time.
4. The remaining candidate pairs are compared in tiles of bounded size, first by the Hamming
   distance of their sketches and then exactly. Already connected pairs are skipped, so few edges
   are emitted, but they yield the same connected components as the full edge set.

Step 4 keeps the join exact. Its cost is quadratic, though evenly distributed, for a group in which
most sets fall just below the similarity threshold with their anchor.

Shingles are compared by 64-bit hashes and whole sets by 128-bit digests.
"""

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    expr,
    greatest,
    lit,
    row_number,
    struct,
    when,
)

from billwright.llm.rows import field, with_row_key, keyed_texts, map_texts, unpack_rows
from billwright.llm.shared_tokens import shared_tokens
from billwright.llm.sketches import Similarity, shingle_sets
from billwright.operators.joins import join_summary
from billwright.operators.linking import connected_components
from billwright.session import shuffle_partitions, task_row_limit
from billwright.sources.scratch import materialize

_SETS_PER_CELL = 1024
_CELLS_PER_TASK = 32


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Each document is represented by its set of word shingles. Words are split on ASCII whitespace,
    with A-Z lowercased. A text shorter than a shingle forms a single shingle. Two documents match
    if the Jaccard similarity of their sets is at least `threshold`. A null or wordless text matches
    nothing; other duplicate rows match each other.

    Adds `n_shingles`, `component_id` (the lowest `doc_id` of the component, null only if all are),
    `component_size`, and `is_first`, which is true for exactly one row of each component.

    Texts are not truncated. Rows with null or duplicate ids are processed normally. Other columns
    are preserved unless an output column has the same name. Empty input gives empty output.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    similarity = Similarity(threshold)
    docs = with_row_key(docs)
    text = field("text")
    fingerprint = map_texts(
        partial(_fingerprint_sets, shingle_words), "size bigint, digest binary", text
    )
    fingerprints = docs.select(
        "key", field("doc_id").alias("doc_id"), fingerprint.alias("profile")
    )
    fingerprints = materialize(fingerprints.select("key", "doc_id", "profile.*"))
    representatives = (
        fingerprints.filter("size > 0")
        .groupBy("digest")
        .agg(F.min("key").alias("node"))
    )
    members = materialize(
        join_summary(
            fingerprints.filter("size > 0"), representatives, "digest", "inner"
        ).drop("digest")
    )

    distinct_sets = members.filter("key = node").select("key", "size")
    edges = _spanning_links(keyed_texts(docs), distinct_sets, shingle_words, similarity)
    labelled = (
        join_summary(members, connected_components(edges), "node")
        .selectExpr("key", "doc_id", "size", "coalesce(component, node) AS component")
        .union(fingerprints.filter("size = 0").select("key", "doc_id", "size", "key"))
    )
    components = labelled.groupBy("component").agg(
        F.min("doc_id").alias("lowest"),
        F.min("key").alias("first"),
        count("*").alias("members"),
    )
    return unpack_rows(
        docs.join(join_summary(labelled, components, "component", "inner"), "key"),
        n_shingles=col("size"),
        component_id=col("lowest"),
        component_size=col("members"),
        is_first=col("key") == col("first"),
    )


def _spanning_links(
    texts: DataFrame, distinct_sets: DataFrame, width: int, similarity: Similarity
) -> DataFrame:
    """Return enough key pairs of similar sets to span every connected component."""
    blocks = materialize(_joining_blocks(texts, distinct_sets, width, similarity))
    shingles = map_texts(partial(_packed_sets, width), "binary", col("text"))
    sets = materialize(
        texts.join(_anchors(blocks), "key").select(
            "key", "anchor", shingles.alias("shingles")
        )
    )
    anchor_sets = sets.selectExpr("key AS anchor", "shingles AS anchor_shingles")
    anchor_results = materialize(
        sets.join(anchor_sets, "anchor").mapInArrow(
            partial(_try_anchors, similarity),
            "key bigint, anchor bigint, settled boolean, size bigint",
        )
    )
    tile_edges = _tiles(_line_ups(blocks, anchor_results), sets).mapInArrow(
        partial(_compare_tiles, similarity), "a bigint, b bigint"
    )
    return anchor_results.filter("settled").select("anchor", "key").union(tile_edges)


def _joining_blocks(
    texts: DataFrame, distinct_sets: DataFrame, width: int, similarity: Similarity
) -> DataFrame:
    """Return each set's blocking keys (`token`) after prefix filtering, and their count (`kept`).

    All sets order their blocks by ascending frequency, so the rarest block shared by two similar
    sets is dropped by neither. Blocks unique to one set sort first and produce no candidates.
    """
    (shingle_count,) = distinct_sets.agg(F.sum("size")).first()
    expected_tokens = 3 * similarity.max_distance(shingle_count or 0)
    tokens = shared_tokens(
        texts, partial(_block_tokens, width, similarity), expected_tokens
    )
    tokens = materialize(tokens.join(distinct_sets, "key", "left_semi"))
    token_counts = tokens.groupBy("token").count().filter("count > 1")
    sketch_window = Window.partitionBy("key", col("token").bitwiseAND(1))
    return (
        join_summary(tokens, token_counts, "token", "inner")
        .withColumn(
            "rarity", row_number().over(sketch_window.orderBy("count", "token"))
        )
        .withColumn("kept", count("*").over(sketch_window) - col("note"))
        .filter("rarity <= kept")
        .select("token", "key", "kept")
    )


def _anchors(blocks: DataFrame) -> DataFrame:
    """Anchor each set that has candidates to the one with most shared blocks, possibly itself."""
    best_per_token = blocks.groupBy("token").agg(
        F.max(struct("kept", "key")).alias("best"), count("*")
    )
    shared_buckets = best_per_token.toDF("token", "best", "sets").filter("sets > 1")
    candidates = join_summary(blocks, shared_buckets, "token", "inner")
    return candidates.groupBy("key").agg(F.max("best")["key"].alias("anchor"))


def _line_ups(blocks: DataFrame, anchor_results: DataFrame) -> DataFrame:
    """Return the members of each group (`team`) and the probes (`is_guest`) to compare with them.

    An anchor's sets form two groups: those that matched it and those that did not. A set probes
    every larger group that contains one of its blocks. A large group is therefore compared with all
    its candidates from smaller groups at once, and a set that bridges two groups is replicated
    without the rest of its own. Sets with the same `label` are already connected.
    """
    grouped_sets = anchor_results.selectExpr(
        "key",
        "size",
        "struct(anchor, settled) AS team",
        "IF(settled, anchor, key) AS label",
    )
    group_sizes = grouped_sets.groupBy("team").agg(count("*").alias("members"))
    grouped_sets = materialize(join_summary(grouped_sets, group_sizes, "team", "inner"))
    set_tokens = blocks.join(grouped_sets, "key").select(
        "token", "key", struct("members", "team")
    )
    set_tokens = set_tokens.toDF("token", "key", "own")
    group_tokens = set_tokens.selectExpr("token", "own AS host").distinct()
    probe_targets = join_summary(set_tokens, group_tokens, "token", "inner").filter(
        "own < host"
    )
    probes = (
        probe_targets.select("key", "host.team")
        .distinct()
        .join(grouped_sets.drop("team"), "key")
    )
    columns = ["team", "key", "size", "label"]
    members = grouped_sets.select(*columns, lit(False).alias("is_guest"))
    return materialize(members.union(probes.select(*columns, lit(True))))


def _tiles(candidate_groups: DataFrame, sets: DataFrame) -> DataFrame:
    """Partition and sort the sets by `tile`, with `is_right` marking their side of the comparison.

    A group's members and probes are hashed into cells. A tile pairs a member cell with a probe cell
    or, unless the group matched its anchor, with a member cell. A self-pairing has no right side.
    """
    spark = sets.sparkSession
    is_probe = col("is_guest")
    cell_fraction = greatest(
        col("size") / task_row_limit(spark), lit(1 / _SETS_PER_CELL)
    )
    cell_counts = (
        ceil(F.sum(when(side, cell_fraction).otherwise(0)))
        for side in (~is_probe, is_probe)
    )
    groups = (
        candidate_groups.groupBy("team")
        .agg(*cell_counts, count("*"))
        .toDF("team", "home", "away", "sets")
    )
    groups = materialize(groups.filter("away > 0 OR sets > 1 AND NOT team.settled"))
    # Set the partition count explicitly: the tiles of large groups are far bigger than their input.
    large_groups = groups.filter("greatest(home, away) > 1")
    (shuffled_cells,) = large_groups.selectExpr(
        "sum(home * (2 * away + IF(team.settled, 0, home)))"
    ).first()
    num_partitions = max(
        shuffle_partitions(spark), (shuffled_cells or 0) // _CELLS_PER_TASK
    )

    cell_expr = (
        "IF(is_guest, home + pmod(xxhash64(key), away), pmod(xxhash64(key), home))"
    )
    first_cell = "IF(team.settled AND NOT is_guest, home, 0)"
    last_cell = "IF(is_guest, home, home + away) - 1"
    tile_expr = (
        "struct(team, least(cell, other) AS low, greatest(cell, other) AS high) AS tile"
    )
    return (
        join_summary(candidate_groups, groups, "team", "inner")
        .repartition(num_partitions, "key")
        .join(sets, "key")
        .withColumn("cell", expr(cell_expr))
        .withColumn("other", expr(f"explode(sequence({first_cell}, {last_cell}))"))
        .selectExpr(tile_expr, "cell > other AS is_right", "key", "label", "shingles")
        .repartition(num_partitions, "tile")
        .sortWithinPartitions("tile")
    )


def _fingerprint_sets(width: int, texts: list[bytes]) -> list[tuple[int, bytes]]:
    sets = shingle_sets(texts, width)
    return [
        (len(hashes), hashlib.blake2b(hashes, digest_size=16).digest())
        for hashes in sets
    ]


def _packed_sets(width: int, texts: list[bytes]) -> list[bytes]:
    return [hashes.tobytes() for hashes in shingle_sets(texts, width)]


def _block_tokens(width: int, similarity: Similarity, texts: list[bytes]) -> tuple:
    tokens = [np.empty(0, np.uint64)]
    text_indices = [0]
    drop_counts = [0]
    for text_index, shingles in enumerate(shingle_sets(texts, width)):
        for blocks, drop_count in similarity.blocks(shingles):
            tokens.append(blocks)
            text_indices.append(text_index)
            drop_counts.append(drop_count)
    sizes = [len(blocks) for blocks in tokens]
    return (
        np.concatenate(tokens),
        np.repeat(text_indices, sizes),
        np.repeat(drop_counts, sizes),
    )


def _try_anchors(
    similarity: Similarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        matches_anchor, sizes = [], []
        for pair in zip(batch["shingles"], batch["anchor_shingles"]):
            sets = [np.frombuffer(shingles.as_py(), np.uint64) for shingles in pair]
            matches_anchor.append(any(similarity.spanning_links(sets, 1, np.arange(2))))
            sizes.append(len(sets[0]))
        yield (
            batch.select(["key", "anchor"])
            .append_column("settled", pa.array(matches_anchor, pa.bool_()))
            .append_column("size", pa.array(sizes, pa.int64()))
        )


def _compare_tiles(
    similarity: Similarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_struct_array())
    edges = []
    for _, tile in groupby((row.as_py() for row in rows), itemgetter("tile")):
        sides = [], []
        for member in tile:
            sides[member["is_right"]].append(member)
        smaller_side, larger_side = sorted(sides, key=len)
        members = smaller_side + larger_side
        labels = np.array([member["label"] for member in members])
        sets = [np.frombuffer(member["shingles"], np.uint64) for member in members]
        for i, j in similarity.spanning_links(
            sets, len(smaller_side or larger_side), labels
        ):
            edges.append({"a": members[i]["key"], "b": members[j]["key"]})
        if len(edges) >= _SETS_PER_CELL:
            yield pa.RecordBatch.from_pylist(edges)
            edges = []
    if edges:
        yield pa.RecordBatch.from_pylist(edges)
