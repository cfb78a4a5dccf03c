"""Exact Jaccard similarity self-join on word shingles, using PartEnum signatures.

1. Shuffle signatures in packed arrays to find those shared by different texts.
2. Apply prefix filtering: each text keeps just enough of its rarest signatures (*probes*) to match every
   similar text. A text that only shares a passage with others has enough unique signatures to be pruned.
3. Cluster the texts connected by shared probes, and verify each cluster in a single task if it fits.
4. Split larger clusters into blocks. The first pass compares each block with itself and a small sample of
   the cluster. The second compares each text with the blocks it shares a probe with, skipping those in
   its own connected component.

The cost of a duplicate group is therefore linear in its size, and only candidate texts are compared.
Shingles and signatures are 64-bit hashes; barring collisions, there are no false positives or negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barhouse.llm.arrays import (
    chunk_slices,
    partition_with_skew_handling,
    hash_partition,
    rebatch_arrays,
    configure_arrow_batch_size,
    run_start_mask,
    runs,
    make_text_udf,
)
from barhouse.llm.columns import unique_column_name, text_key, text_or_empty
from barhouse.llm.frames import with_lookup
from barhouse.llm.partenum import Similarity
from barhouse.operators.components import connected_components
from barhouse.operators.joins import salted_join
from barhouse.session import group_round_robin, release_shuffles, repartition_by_key
from barhouse.sources.scratch import materialise

BLOCK_BYTES = 2 << 20
CELL_SIGNATURES = 400_000
BLOCKS_PER_SCOUT_BLOCK = 8

# Adding a fixed overhead to each text's size also bounds the number of rows per block.
_TEXT_OVERHEAD = 512
_POSTING_DTYPE = np.dtype([("signature", np.int64), ("holder", np.int64)])
# Sentinel holder for a hot signature routed to other cells, and the frequency assigned to that signature.
_CROWD, _CROWD_FREQUENCY = 0, (1 << 30) - 1


def find_similarity_groups(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return doc_id, n_shingles, component_id and group_size for each (doc_id, text) row.

    ``component_id`` is the smallest id in the row's connected component, and ``group_size`` is the
    component's row count. Null or blank texts match nothing. Duplicate rows are preserved, and rows that
    share an id are matched on their own texts. ``component_id`` is null only if every id in the component
    is null. Empty input returns no rows.
    """
    self_join = _SelfJoin(documents, similarity, block_bytes)
    groups = self_join.groups().select(
        "key", "weight", F.struct("doc_id", "group_size").alias("value")
    )
    rows = with_lookup(
        self_join.rows,
        F.col("key"),
        groups,
        "group",
        F.col("doc_id"),
        may_broadcast=False,
    )
    return rows.select(
        "doc_id",
        "n_shingles",
        F.coalesce("group.doc_id", "doc_id").alias("component_id"),
        F.coalesce("group.group_size", F.lit(1)).alias("group_size"),
    )


def find_similar_pairs(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return all similar pairs of distinct texts as (doc_id, other_doc_id), with the smaller id first.

    Each text is identified by its smallest doc_id. Unlike the groups, this output grows quadratically
    with the number of distinct near-duplicates of a text.
    """
    self_join = _SelfJoin(documents, similarity, block_bytes)
    doc_ids = self_join.members.select("member", "key").join(
        self_join.texts.select("key", "doc_id"), "key"
    )
    pairs = self_join.links(every_link=True).distinct()
    for endpoint in ("a", "b"):
        pairs = pairs.join(
            doc_ids.select(
                F.col("member").alias(endpoint), F.col("doc_id").alias(f"{endpoint}_id")
            ),
            endpoint,
        )
    return pairs.select(
        F.least("a_id", "b_id").alias("doc_id"),
        F.greatest("a_id", "b_id").alias("other_doc_id"),
    )


def without_near_duplicates(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Remove near-duplicates, keeping unmatched rows and the row with the smallest id in each group."""
    groups = _SelfJoin(documents, similarity, BLOCK_BYTES).groups()
    canonical_ids = groups.select(
        "key", "weight", F.struct("doc_id", "is_first").alias("value")
    )
    key_col, canonical_col = (
        unique_column_name(documents, prefix) for prefix in ("key", "keeper")
    )
    rows = with_lookup(
        documents.withColumn(key_col, text_key()),
        F.col(key_col),
        canonical_ids,
        canonical_col,
        F.col("doc_id"),
    )
    is_canonical = F.col(canonical_col)["is_first"] & F.col(canonical_col)[
        "doc_id"
    ].eqNullSafe(F.col("doc_id"))
    deduplicated = rows.where(F.isnull(canonical_col)).unionByName(
        rows.where(is_canonical).dropDuplicates([key_col])
    )
    return deduplicated.drop(key_col, canonical_col)


class _SelfJoin:
    """Intermediate tables of a self-join: all ``rows``, their distinct ``texts`` and the candidate ``members``."""

    def __init__(
        self, documents: DataFrame, similarity: Similarity, block_bytes: int
    ) -> None:
        self.similarity = similarity
        self.block_bytes = block_bytes
        configure_arrow_batch_size(documents.sparkSession)
        text = text_or_empty()
        # Reserve the lowest bit of the node id to distinguish a text's two size bands.
        node_id = F.shiftleft(F.xxhash64(text), 1)
        keyed = documents.select(
            "doc_id", text_key().alias("key"), node_id.alias("node"), text.alias("text")
        )
        stats_udf = make_text_udf(
            partial(_compute_signatures, similarity),
            "n_shingles long, offers long, spare array<long>",
        )
        with_stats = keyed.withColumn("set", stats_udf(F.col("text")))
        self.rows = materialise(
            with_stats.select("doc_id", "key", "node", "set.*"), "shingle-counts"
        )
        self.texts = (
            self.rows.where("n_shingles > 0")
            .groupBy("key", "node", "spare")
            .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("weight"))
        )
        self.probes = materialise(self._probes(keyed), "probes")
        release_shuffles(documents.sparkSession)
        self.members = materialise(self._members(keyed), "candidates")

    def groups(self) -> DataFrame:
        """Return (key, weight, group_size, doc_id, is_first) for each distinct text in a duplicate group.

        ``doc_id`` identifies the group's canonical row, and ``is_first`` flags that row's text.
        """
        nodes = self.members.select(F.col("member").alias("node"), "key")
        components = connected_components(nodes, self.links(every_link=False)).select(
            "key", "component"
        )
        group_key = F.coalesce(F.col("component").cast("string").cast("binary"), "key")
        joined = self.texts.join(components, "key", "left").where(
            F.isnotnull("component") | (F.col("weight") > 1)
        )
        texts = materialise(
            joined.select("key", "doc_id", "weight", group_key.alias("group")),
            "grouped-texts",
        )
        groups = texts.groupBy("group").agg(
            F.min(F.struct(F.isnull("doc_id"), "doc_id", "key")).alias("first"),
            F.sum("weight").alias("group_size"),
        )
        joined = salted_join(texts, groups.where("group_size > 1"), ["group"], ["key"])
        is_first = F.col("key") == F.col("first.key")
        return joined.select(
            "key", "weight", "group_size", "first.doc_id", is_first.alias("is_first")
        )

    def links(self, every_link: bool) -> DataFrame:
        """Return verified edges (a, b) between members: all if ``every_link``, else enough to span each component."""
        members = self.members.select("member", "node", "cluster", "bytes")
        members = materialise(self._with_block(members, F.col("cluster")), "blocks")
        total_bytes, max_blocks = (
            value or 0 for value in members.agg(F.sum("bytes"), F.max("blocks")).first()
        )

        shared_tile = F.pmod(
            F.xxhash64("cluster"), F.lit(total_bytes // self.block_bytes + 1)
        )
        is_sampled = (
            F.pmod(F.hash("member"), F.col("blocks") * BLOCKS_PER_SCOUT_BLOCK) == 0
        )
        block_ids = F.when(
            is_sampled, F.sequence(F.lit(0), F.col("blocks") - 1)
        ).otherwise(F.array("block"))
        block_tiles = F.transform(
            block_ids, lambda block_id: F.xxhash64("cluster", block_id)
        )
        tile = F.explode(
            F.when(F.col("blocks") > 1, block_tiles).otherwise(F.array(shared_tile))
        )
        singleton_labels = {"side": F.col("member"), "component": F.col("member")}
        edges = self._verify(
            members.withColumns(singleton_labels).withColumn("tile", tile), every_link
        )
        if max_blocks <= 1:
            return edges

        multi_block_members = members.where("blocks > 1").withColumnsRenamed(
            {"node": "text_node", "member": "node"}
        )
        labelled = connected_components(
            multi_block_members, edges.where(F.lit(not every_link))
        )
        labelled = labelled.withColumnsRenamed(
            {"node": "member", "text_node": "node"}
        ).drop("block", "blocks")
        return edges.unionByName(
            self._verify(self._visits(materialise(labelled, "labels")), every_link)
        )

    def _probes(self, keyed: DataFrame) -> DataFrame:
        """Return the shared (node, signature) rows that remain after prefix filtering."""
        num_cells = ceil(
            (self.rows.agg(F.sum("offers")).first()[0] or 1) / CELL_SIGNATURES
        )
        # Sorting makes duplicates adjacent and keeps the output deterministic across task retries.
        texts = keyed.select("node", "text").sortWithinPartitions("node")
        postings = texts.mapInArrow(
            partial(_partition_postings, self.similarity, num_cells),
            "cell long, postings binary",
        )
        shared = group_round_robin(postings, "cell")
        shared = shared.applyInArrow(
            lambda cell: _shared(cell, num_cells),
            "holder long, rarity long, signature long",
        )
        holders = shared.groupBy("holder").agg(
            F.collect_list(F.struct("rarity", "signature")).alias("shared"),
            F.count_if(F.col("signature").bitwiseAND(1) == 0).alias("filled"),
        )
        bands = self.texts.select("node", F.posexplode("spare").alias("lower", "spare"))
        num_probes = (F.col("filled") - F.col("spare")).cast("int")
        candidates = holders.join(
            bands, F.col("holder") == F.col("node") + F.col("lower")
        ).where(num_probes > 0)
        rarest = F.slice(F.sort_array("shared"), 1, num_probes)["signature"]
        return candidates.select("node", F.explode(rarest).alias("signature"))

    def _members(self, keyed: DataFrame) -> DataFrame:
        """Return the distinct texts that share a probe, each with a ``member`` id and its ``cluster``."""
        buckets = self.probes.groupBy(F.col("signature").alias("key"))
        buckets = buckets.agg(
            F.count("*").alias("weight"), F.min("node").alias("value")
        ).where("weight > 1")
        star_edges = with_lookup(
            self.probes,
            F.col("signature"),
            buckets,
            "b",
            F.col("node"),
            may_broadcast=False,
        )
        edges = materialise(
            star_edges.select(F.col("node").alias("a"), "b").dropna().distinct(),
            "stars",
        )
        nodes = self.texts.join(edges, F.col("node") == F.col("a"), "left_semi")
        nodes = nodes.groupBy("node").agg(F.sum("weight").alias("weight"))
        clusters = connected_components(nodes, edges).withColumnsRenamed(
            {"node": "key", "component": "value"}
        )
        candidates = with_lookup(
            keyed, F.col("node"), clusters, "cluster", F.col("doc_id")
        )
        distinct_texts = (
            candidates.where(F.isnotnull("cluster")).drop("doc_id").distinct()
        )
        size_bytes = F.octet_length("text").cast("long") + _TEXT_OVERHEAD
        return distinct_texts.withColumns(
            {"member": F.monotonically_increasing_id(), "bytes": size_bytes}
        )

    def _with_block(self, members: DataFrame, pool_key: Column) -> DataFrame:
        """Hash-partition each pool into blocks, adding ``pool``, its block count ``blocks`` and the ``block`` id."""
        pooled = members.withColumn("pool", pool_key)
        block_counts = pooled.groupBy("pool").agg(
            F.ceil(F.sum("bytes") / self.block_bytes).alias("blocks")
        )
        block_id = F.pmod(F.xxhash64("member"), F.col("blocks"))
        return salted_join(pooled, block_counts, ["pool"], ["member"]).withColumn(
            "block", block_id
        )

    def _visits(self, members: DataFrame) -> DataFrame:
        """Assign members of multi-block clusters to the block pairs (tiles) that may yield new edges.

        A large component is flagged ``settled`` and gets dedicated blocks, which need not be compared
        with each other.
        """
        is_large = (F.sum("bytes") * BLOCKS_PER_SCOUT_BLOCK >= self.block_bytes) & (
            F.count("*") > 1
        )
        components = members.groupBy("component").agg(is_large.alias("settled"))
        members = salted_join(members, components, ["component"], ["member"])
        pool_key = F.xxhash64(
            "settled",
            F.when(F.col("settled"), F.col("component")).otherwise(F.col("cluster")),
        )
        assignments = self._with_block(members, pool_key).select(
            "node", "member", "component", "settled", "pool", "block"
        )
        postings = materialise(
            assignments.join(self.probes, "node").drop("node"), "postings"
        )
        signature_blocks = postings.groupBy(
            "signature", F.col("pool").alias("other_pool")
        )
        signature_blocks = signature_blocks.agg(
            F.sort_array(F.collect_set("block")).alias("reached")
        )
        block_pairs = (
            salted_join(
                postings,
                signature_blocks,
                ["signature"],
                ["member"],
                may_broadcast=False,
            )
            .where(~F.col("settled") | (F.col("pool") != F.col("other_pool")))
            .groupBy("member", "component", "pool", "block", "other_pool")
            .agg(F.array_distinct(F.flatten(F.collect_set("reached"))).alias("reached"))
            .withColumn("other_block", F.explode("reached"))
        )
        block_key = F.xxhash64("pool", "block")
        other_key = F.xxhash64("other_pool", "other_block")
        tile = F.xxhash64(
            F.least(block_key, other_key), F.greatest(block_key, other_key)
        )
        return block_pairs.withColumns(
            {
                "tile": tile,
                "side": F.when(block_key == other_key, F.col("member")).otherwise(
                    block_key
                ),
            }
        )

    def _verify(self, assignments: DataFrame, every_link: bool) -> DataFrame:
        """Return verified edges between members of each ``tile`` that differ in both ``side`` and ``component``."""
        similarity = self.similarity

        def verify_tile(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by("member")
            labels = None if every_link else tile["component"].to_numpy()
            pairs = similarity.links(
                tile["text"].combine_chunks(), tile["side"].to_numpy(), labels
            )
            a, b = tile["member"].to_numpy()[np.array(pairs, np.int64).reshape(-1, 2).T]
            return pa.table({"a": a, "b": b})

        texts = self.members.select("member", "text").hint("merge")
        tiles = assignments.select("tile", "member", "side", "component").join(
            texts, "member"
        )
        return materialise(
            repartition_by_key(tiles, "tile")
            .groupBy("tile")
            .applyInArrow(verify_tile, "a long, b long"),
            "links",
        )


def _compute_signatures(similarity: Similarity, texts: pa.Array) -> pa.Array:
    sets = similarity.sets(texts)
    signatures = similarity.signatures(sets)
    signature_counts = np.bincount(signatures.holder >> 1, minlength=len(texts))
    spare_counts = pa.ListArray.from_arrays(
        2 * np.arange(len(texts) + 1), signatures.spare
    )
    return pa.StructArray.from_arrays(
        [sets.sizes, signature_counts, spare_counts], ["n_shingles", "offers", "spare"]
    )


def _partition_postings(
    similarity: Similarity, cells: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Partition batches of (signature, holder) postings into cells, packed as one binary row per cell."""

    def build_postings(chunk: pa.RecordBatch) -> np.ndarray:
        chunk = chunk.filter(run_start_mask(chunk["node"].to_numpy()))
        holder, value, _ = similarity.signatures(similarity.sets(chunk["text"]))
        return np.rec.fromarrays(
            [value, chunk["node"].to_numpy()[holder >> 1] | holder & 1], _POSTING_DTYPE
        )

    posting_chunks = (
        build_postings(batch[part])
        for batch in batches
        for part in chunk_slices(batch["text"])
    )
    for postings in rebatch_arrays(posting_chunks, CELL_SIGNATURES):
        cell, hot_signatures = partition_with_skew_handling(
            postings["signature"], cells
        )
        signature = np.append(postings["signature"], hot_signatures)
        holder = np.append(postings["holder"], np.full(len(hot_signatures), _CROWD))
        cell = np.append(cell, hash_partition(hot_signatures, cells))
        order = np.argsort(cell, kind="stable")
        starts, _ = runs(cell[order])
        packed = [
            signature[part].tobytes() + holder[part].tobytes()
            for part in np.split(order, starts[1:])
        ]
        yield pa.record_batch({"cell": cell[order[starts]], "postings": packed})


def _shared(cell: pa.Table, cells: int) -> pa.Table:
    """Return a cell's postings for shared signatures, with a ``rarity`` sort key that is consistent across cells."""
    parts = [
        np.frombuffer(part.as_buffer(), np.int64).reshape(2, -1)
        for part in cell["postings"]
    ]
    signature, holder = np.hstack(parts)
    order = np.argsort(signature)
    _, counts = runs(signature[order])
    order = order[np.repeat(counts > 1, counts)]
    order = order[np.lexsort((holder[order], signature[order]))]
    order = order[run_start_mask(signature[order], holder[order])]
    signature = signature[order]
    holder = holder[order]

    starts, counts = runs(signature)
    is_rerouted = hash_partition(signature[starts], cells) != cell["cell"][0].as_py()
    is_hot = is_rerouted | np.isin(signature[starts], signature[holder == _CROWD])
    frequency = np.repeat(np.where(is_hot, _CROWD_FREQUENCY, counts), counts)
    postings = pa.table(
        {
            "holder": holder,
            "rarity": (signature & 1) << 31 | frequency,
            "signature": signature,
        }
    )
    return postings.filter((frequency > 1) & (holder != _CROWD))
