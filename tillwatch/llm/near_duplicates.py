"""Near-duplicate clustering with ProbMinHash signatures, LSH banding and exact verification.

1. Exact duplicates are collapsed to one representative document.
2. Documents whose signatures match in a band share a bucket. Buckets with the same minimum
   document id form a candidate *group*, so each text is fetched once for all of them.
3. Each group is verified in *tiles* of bounded size, each producing at most one edge per document.
   Most groups fit in one tile.
4. *Oversized* groups are pruned of documents with too many unique shingles to match any other. The
   rest are partitioned into tiles that all include the group's most typical document, its *hub*.
5. The resulting clusters of an oversized group are assigned to *subgroups* (the ``party`` column).
   These are compared block by block, unless their distances from the hub rule out a match.

Any two similar documents that share a bucket therefore end up in the same cluster. The cost stays
linear in group size for exact duplicates, near duplicates of a few distinct texts, and texts that
share a common passage.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    isnull,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillwatch.llm.arrays import (
    Texts,
    mix64,
    lengths_to_offsets,
    random_bits,
    find_runs,
)
from tillwatch.llm.components import connected_components
from tillwatch.llm.probminhash import EXACT_SLACK, Shingles
from tillwatch.llm.tasks import (
    ARROW_BATCH_BYTES,
    to_column_batches,
    map_batches,
    checkpoint_to_storage,
    make_text_udf,
    text_batch_slices,
    iter_rows,
    sanitise_text,
    with_struct_fields,
)
from tillwatch.operators.joins import null_safe_join, salted_join
from tillwatch.session import get_parallelism

# Fixed load per document, on top of its shingle count. This also bounds the documents per tile.
DOCUMENT_OVERHEAD = 600
SHARD_TEXT_BYTES = 8 << 20
_TILE_KEYS = ("group", "row", "column")


@dataclass(frozen=True)
class MatchConfig:
    """Similarity and search settings for near-duplicate detection.

    Attributes:
        shingle_words: Words per shingle. Words are split on ASCII whitespace and case-sensitive.
        threshold: Minimum probability Jaccard similarity for two documents to match.
        bands, band_registers: LSH banding. The defaults miss 1 in 14,000 pairs at similarity 0.8.
        tile_load: Approximate shingles of one group in a task's memory at once; can be twice this.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 24
    band_registers: int = 5
    tile_load: int = 100_000


def cluster_near_duplicates(
    documents: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return each ``doc_id`` with ``class_id``, the lowest id in its connected component of matches.

    Texts are compared in full. Null texts and texts with no words form singleton clusters. Rows
    that share an id are treated as one document, match through any of their texts, and produce one
    row. Rows with a null id are dropped. Empty input gives empty output. Other columns are ignored.
    """
    texts = documents.select(col("doc_id").cast("long"), sanitise_text().alias("text"))
    texts = texts.filter(col("doc_id").isNotNull())
    sketches = checkpoint_to_storage(_compute_sketches(texts, matching))
    non_empty = sketches.filter(col("load") > DOCUMENT_OVERHEAD)
    representatives = non_empty.groupBy("fingerprint", "load", "buckets")
    representatives = checkpoint_to_storage(
        representatives.agg(F.min("doc_id").alias("doc_id"))
    )
    candidates = checkpoint_to_storage(_find_candidate_groups(representatives))
    texts = checkpoint_to_storage(
        texts.join(candidates, "doc_id", "left_semi").distinct()
    )

    oversized_groups = candidates.groupBy("group").agg(F.sum("load").alias("load"))
    oversized_groups = checkpoint_to_storage(
        oversized_groups.filter(col("load") > matching.tile_load).select("group")
    )
    pruned_groups = _prune_candidates(
        candidates.join(oversized_groups, "group"), texts, matching
    )
    small_groups = candidates.join(oversized_groups, "group", "left_anti").withColumn(
        "row", lit(0)
    )
    tiles = _build_hub_tiles(pruned_groups, matching).unionByName(
        small_groups, allowMissingColumns=True
    )
    tiles = tiles.withColumns({"column": col("row"), "class_id": col("doc_id")})

    representative_ids = representatives.select(
        "fingerprint", col("doc_id").alias("parent")
    )
    exact_edges = sketches.select("fingerprint", col("doc_id").alias("node"))
    exact_edges = checkpoint_to_storage(
        _extract_edges(
            salted_join(exact_edges, representative_ids, ["fingerprint"], "inner")
        )
    )
    checked = _check(tiles, texts, matching)
    components = connected_components(_extract_edges(checked).unionByName(exact_edges))
    cross_tiles = checkpoint_to_storage(
        _build_cross_subgroup_tiles(
            _assign_subgroups(pruned_groups, checked, components, matching), matching
        )
    )
    cross_edges = (
        cross_tiles
        if cross_tiles.isEmpty()
        else _extract_edges(_check(cross_tiles, texts, matching))
    )
    if not cross_edges.isEmpty():
        components = connected_components(components.unionByName(cross_edges))
    return _with_class_id(sketches.select("doc_id").distinct(), components)


def drop_near_duplicates(
    documents: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Keep the document with the lowest id in each cluster, preserving all columns.

    If several rows share that id, keep the one whose text sorts last. Null-id rows are all kept.
    """
    clusters = cluster_near_duplicates(documents, matching)
    duplicate_ids = clusters.filter(col("doc_id") != col("class_id")).select("doc_id")
    keyed_rows = documents.select("doc_id", struct("*").alias("row")).dropna(
        subset="doc_id"
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(desc("row.text"))
    )
    deduplicated = (
        keyed_rows.join(duplicate_ids, "doc_id", "left_anti")
        .withColumn("place", row_number)
        .filter("place = 1")
    )
    return deduplicated.select("row.*").union(documents.filter(col("doc_id").isNull()))


def _compute_sketches(texts: DataFrame, matching: MatchConfig) -> DataFrame:
    def sketch_batch(batch: Texts) -> list:
        shingles = Shingles.of(batch, matching.shingle_words)
        multipliers = (
            random_bits(np.arange(matching.bands), matching.band_registers) | 1
        )
        signatures = mix64(shingles.signatures(multipliers.size)).reshape(
            -1, *multipliers.shape
        )
        buckets = (signatures * multipliers).sum(axis=2).view(np.int64)
        return [
            shingles.fingerprints(),
            np.diff(shingles.offsets) + DOCUMENT_OVERHEAD,
            list(buckets),
        ]

    schema = "fingerprint binary, load long, buckets array<long>"
    sketch_udf = make_text_udf(texts.sparkSession, sketch_batch, schema)
    return with_struct_fields(texts, sketch_udf("text")).drop("text")


def _find_candidate_groups(sketches: DataFrame) -> DataFrame:
    """Return ``group``, ``doc_id`` and ``load`` for documents that share an LSH bucket."""
    doc_buckets = sketches.select("doc_id", "load", explode("buckets").alias("bucket"))
    min_doc_id = F.min("doc_id").alias("group")
    bucket_size = count("*").alias("size")
    buckets = doc_buckets.groupBy("bucket").agg(min_doc_id, bucket_size)
    shared_buckets = checkpoint_to_storage(buckets.filter(col("size") > 1).drop("size"))
    return doc_buckets.join(shared_buckets, "bucket").drop("bucket").distinct()


def _prune_candidates(
    candidates: DataFrame, texts: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Keep the ``candidates`` that could match within their group, and add the group's ``hub``.

    A text's odds are the weight of the shingles unique to it divided by the weight of the rest.
    The similarity of two texts is at most ``1 / (1 + the sum of their odds)``.
    """
    unique_shares = _unique_shingle_shares(
        texts.join(candidates, "doc_id", "left_semi"), matching
    )
    odds = col("share") / greatest(1 - col("share"), lit(EXACT_SLACK))
    scored = checkpoint_to_storage(
        candidates.join(
            unique_shares.groupBy("doc_id").agg(F.min(odds).alias("odds")), "doc_id"
        )
    )

    hubs = checkpoint_to_storage(
        scored.groupBy("group").agg(F.min(struct("odds", "doc_id")).alias("hub"))
    )
    can_match = (
        col("odds") + col("hub.odds") <= 1 / (matching.threshold - 2 * EXACT_SLACK) - 1
    )
    eligible = scored.join(hubs, "group").filter(can_match)
    return checkpoint_to_storage(
        eligible.select("group", "doc_id", "load", col("hub.doc_id").alias("hub"))
    )


def _unique_shingle_shares(texts: DataFrame, matching: MatchConfig) -> DataFrame:
    """Compute, per ``doc_id`` and text, the ``share`` of weight in shingles unique to that text.

    Shingles are sharded by hash and shuffled as one array per shard. Each shard is small enough
    to count in memory.
    """
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_shards = max(
        texts.sparkSession.sparkContext.defaultParallelism,
        total_bytes // SHARD_TEXT_BYTES,
    )

    def shard_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            for row_slice in text_batch_slices(batch["text"], ARROW_BATCH_BYTES):
                shingles = Shingles.of(
                    Texts.of(batch["text"][row_slice]), matching.shingle_words
                )
                hashes = shingles.hashes.view(np.int64)
                _, idx, inverse = np.unique(
                    hashes, return_index=True, return_inverse=True
                )
                # Emit every text's first shingle so texts with no unique shingles still get a row.
                idx = np.union1d(idx, find_runs(shingles.owners)[0])
                idx = idx[np.argsort(hashes[idx] % num_shards)]
                shares = shingles.shares()[idx] * (
                    np.bincount(inverse)[inverse[idx]] == 1
                )
                text_keys = (
                    batch[row_slice]
                    .select(["doc_id", "digest"])
                    .take(shingles.owners[idx])
                )
                shard_starts, shard_sizes = find_runs(hashes[idx] % num_shards)
                columns = (hashes[idx], shares, *text_keys.columns)
                list_arrays = (
                    pa.ListArray.from_arrays(lengths_to_offsets(shard_sizes), values)
                    for values in columns
                )
                yield [hashes[idx[shard_starts]] % num_shards, *list_arrays]

    def sum_unique_shares(shard: pa.Table) -> pa.Table:
        column_names = ["shingle", "share", "doc_id", "digest"]
        flattened = pa.table(
            {name: pc.list_flatten(shard[name]) for name in column_names}
        )
        _, inverse = np.unique(flattened["shingle"], return_inverse=True)
        unique_shares = flattened["share"].to_numpy() * (
            np.bincount(inverse)[inverse] == 1
        )
        by_text = flattened.append_column("own", [unique_shares]).group_by(
            column_names[2:], use_threads=False
        )
        return by_text.aggregate([("own", "sum")])

    texts = texts.withColumn("digest", xxhash64("text"))
    array_fields = "shingle array<long>, share array<double>, doc_id array<long>, digest array<long>"
    by_shard = map_batches(
        texts, shard_shingles, f"shard long, {array_fields}"
    ).groupBy("shard")
    partial_sums = by_shard.applyInArrow(
        sum_unique_shares, "doc_id long, digest long, own_sum double"
    )
    return partial_sums.groupBy("doc_id", "digest").agg(F.sum("own_sum").alias("share"))


def _build_hub_tiles(candidates: DataFrame, matching: MatchConfig) -> DataFrame:
    """Partition groups into tiles, replicating the hub to each. ``hub`` is null for a single tile."""
    block_counts = checkpoint_to_storage(
        candidates.groupBy("group").agg(_block_count(matching))
    )
    all_blocks = sequence(lit(0), col("blocks") - 1)
    assigned_block = array(_block_index())
    tile_row = explode(
        when(col("doc_id") == col("hub"), all_blocks).otherwise(assigned_block)
    ).alias("row")
    hub = when(col("blocks") > 1, col("hub")).alias("hub")
    return candidates.join(block_counts, "group").select(
        "group", tile_row, "doc_id", hub
    )


def _assign_subgroups(
    candidates: DataFrame,
    checked: DataFrame,
    components: DataFrame,
    matching: MatchConfig,
) -> DataFrame:
    """Return members of multi-tile groups with their subgroup (``party``) and hub distances.

    The hub's cluster and each cluster larger than a tile get their own subgroup; the rest share
    the null subgroup. ``near`` and ``far`` differ only for a document with several texts.
    """
    distances = checked.dropna(subset="distance").groupBy(
        "group", col("node").alias("doc_id")
    )
    distances = distances.agg(
        F.min("distance").alias("near"), F.max("distance").alias("far")
    )
    members = checkpoint_to_storage(
        _with_class_id(candidates.join(distances, ["group", "doc_id"]), components)
    )
    needs_own_subgroup = bool_or(col("doc_id") == col("hub")) | (
        F.sum("load") > matching.tile_load
    )
    subgroup = when(needs_own_subgroup, col("class_id")).alias("party")
    clusters = checkpoint_to_storage(members.groupBy("group", "class_id").agg(subgroup))
    return members.join(clusters, ["group", "class_id"])


def _build_cross_subgroup_tiles(members: DataFrame, matching: MatchConfig) -> DataFrame:
    """Build tiles pairing each document with all group members that could still join its cluster.

    ``1 - similarity`` is a metric, so by the triangle inequality two documents cannot match if
    their distances from the hub differ by more than ``1 - threshold``.
    """
    distance_bounds = F.min("near").alias("near"), F.max("far").alias("far")
    subgroups = checkpoint_to_storage(
        members.groupBy("group", "party").agg(_block_count(matching), *distance_bounds)
    )
    other_subgroups = subgroups.select(
        "group", struct("party", "blocks", "near", "far").alias("rival")
    )
    distance_gap = greatest(
        col("near") - col("rival.far"), col("rival.near") - col("far")
    )
    can_match = distance_gap <= 1 - matching.threshold + 4 * EXACT_SLACK
    needs_comparison = coalesce(col("party") != col("rival.party"), lit(True))
    subgroup_pairs = (
        subgroups.join(other_subgroups, "group")
        .filter(needs_comparison & can_match)
        .drop("near", "far")
    )

    paired = null_safe_join(
        members, checkpoint_to_storage(subgroup_pairs), ["group", "party"]
    ).filter(can_match)
    paired = paired.withColumn(
        "partner", explode(sequence(lit(0), col("rival.blocks") - 1))
    )
    block_keys = _block_key("party", _block_index()), _block_key(
        "rival.party", col("partner")
    )
    tile_coords = least(*block_keys).alias("row"), greatest(*block_keys).alias("column")
    return paired.select(
        "group", *tile_coords, "doc_id", "class_id", lit(None).cast("long").alias("hub")
    )


def _check(tiles: DataFrame, texts: DataFrame, matching: MatchConfig) -> DataFrame:
    """Merge similar clusters per tile, mapping each id (``node``) to the lowest one (``parent``).

    A tile with a non-null ``hub`` emits a row for every text, with its ``distance`` from the hub.
    """

    def verify_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for (group, *_), tile_rows in groupby(
            iter_rows(batches), lambda row: row[: len(_TILE_KEYS)]
        ):
            *_, (hub, *_), old_ids, tile_texts = zip(*tile_rows)
            shingles = Shingles.of(Texts.of(tile_texts), matching.shingle_words)
            new_ids = shingles.join_classes(
                np.array(old_ids), matching.threshold
            ).tolist()
            edges = zip(old_ids, new_ids)
            if hub is None:
                yield from {(group, old, new, None) for old, new in edges if old != new}
                continue
            # If the hub has several texts, every tile must measure distances from the same one.
            _, hub_idx = min(
                (tile_texts[idx], idx)
                for idx, class_id in enumerate(old_ids)
                if class_id == hub
            )
            for idx, edge in enumerate(edges):
                yield group, *edge, 1 - shingles.similarity(hub_idx, idx)

    tiles_with_text = tiles.join(texts, "doc_id").select(
        *_TILE_KEYS, "hub", "class_id", "text"
    )
    partitioned = tiles_with_text.repartitionByRange(
        get_parallelism(texts.sparkSession), *_TILE_KEYS
    )
    partitioned = partitioned.sortWithinPartitions(*_TILE_KEYS, "class_id")
    schema = "group long, node long, parent long, distance double"
    return checkpoint_to_storage(
        map_batches(
            partitioned,
            lambda batches: to_column_batches(verify_tiles(batches)),
            schema,
        )
    )


def _extract_edges(checked: DataFrame) -> DataFrame:
    return checked.filter(col("node") != col("parent")).select("node", "parent")


def _with_class_id(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = rows.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("class_id", coalesce("parent", "doc_id")).drop("parent")


def _block_count(matching: MatchConfig) -> Column:
    return ceil(F.sum("load") / matching.tile_load).alias("blocks")


def _block_index() -> Column:
    return pmod(xxhash64("doc_id"), col("blocks"))


def _block_key(subgroup_col: str, block: Column) -> Column:
    return xxhash64(isnull(subgroup_col), subgroup_col, block)
