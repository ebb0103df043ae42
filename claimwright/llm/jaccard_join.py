"""Exact Jaccard self-join on word shingles, with near duplicates grouped into connected components.

1. Exact duplicate texts are collapsed into one node.
2. PartEnum signatures are counted over the corpus, and each node keeps the few that it may share
   with a match. Most nodes keep none and are pruned.
3. Each remaining node is compared with one representative (``home``): the most typical node that it
   shares a signature with. Each representative has two clusters (``family``), one of matched nodes and
   one of unmatched nodes. A large group of near duplicates is thus connected by one comparison per member.
4. Families that share a signature are compared in tiles of bounded size, and each unmatched family is
   also compared with itself. No match is missed, and pairwise comparisons are never materialized as rows.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bitwise_not,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    lit,
    octet_length,
    pmod,
    sequence,
    sha2,
    size,
    struct,
    unhex,
    when,
    xxhash64,
)

from claimwright.llm.partenum import ShingleSets, Signatures
from claimwright.llm.shards import (
    ROW_BYTES,
    SHARD_BYTES,
    Shards,
    cogroup_shards,
    apply_per_shard,
)
from claimwright.llm.staging import stage, stage_result
from claimwright.llm.tally import ShardKeyCounter, aggregate_counts
from claimwright.llm.words import counts_to_offsets
from claimwright.plans.graphs import connected_components
from claimwright.plans.skew import skew_aware_join

_NODE_SCHEMA = "digest binary, node long, n_shingles long, signatures array<long>, shingles array<long>"
# Minimum weight of a shingle set when sizing tiles, which bounds the number of nodes per tile.
_MIN_TILE_WEIGHT = 128
_SHINGLES_PER_PRODUCT = 4_096

TileFunction = Callable[
    [pa.StructArray, pa.StructArray, np.ndarray], dict[str, np.ndarray]
]


@dataclass(frozen=True)
class JaccardJoin:
    """Self-join that matches texts whose shingle sets have a Jaccard similarity of at least ``min_percent``.

    The input requires ``doc_id`` and ``text``. A shingle set holds the 64-bit hashes of the distinct n-grams
    of ``shingle_words`` words, with ASCII letters lowercased; a shorter text is a single shingle. A null or
    blank text has an empty set and matches nothing. Rows are compared by text only, so repeated rows are
    duplicates of each other, and a null id is matched but never used as a group id. Each text is processed
    by a single task, regardless of length. Other columns are ignored, and empty input gives empty output.
    """

    shingle_words: int = 5
    min_percent: int = 80
    shard_bytes: int = SHARD_BYTES
    tile_shingles: int = 65_536

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "Shingles need at least one word, and the threshold must be from 1 to 100 percent"
            )

    def groups(self, docs: DataFrame, count_links: bool = False) -> DataFrame:
        """Return ``(doc_id, n_shingles, component_id)`` per input row, labelling components by their smallest id.

        ``count_links`` adds ``n_links``, the number of other rows that a row matches directly. This
        requires comparing matched families with themselves, which is quadratic in their size.
        """
        return stage_result(docs.sparkSession, lambda: self._groups(docs, count_links))

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep the row with the smallest id in each group, with all its columns. Rows with null ids are dropped."""
        canonical_ids = (
            self.groups(docs)
            .filter(col("doc_id") == col("component_id"))
            .select("doc_id")
        )
        return docs.join(canonical_ids, "doc_id", "left_semi").dropDuplicates(
            ["doc_id"]
        )

    def _groups(self, docs: DataFrame, count_links: bool) -> DataFrame:
        text = coalesce("text", lit(""))
        texts = docs.select(
            "doc_id", text.alias("text"), unhex(sha2(text, 256)).alias("digest")
        )
        rows = stage(
            texts.select(
                "doc_id", "digest", octet_length("text").cast("long").alias("bytes")
            )
        )
        digest_stats = stage(
            rows.groupBy("digest").agg(
                F.min("doc_id").alias("first_id"),
                count("*").alias("copies"),
                F.sum(col("bytes") + ROW_BYTES).alias("bytes"),
            )
        )
        nodes = stage(self._sign(texts, digest_stats))
        candidates = nodes.filter(size("signatures") > 0)
        families = stage(self._families(candidates))
        node_stats = nodes.select("digest", "node", "n_shingles").join(
            digest_stats.drop("bytes"), "digest"
        )
        members = families.join(candidates.select("node", "shingles"), "node").join(
            node_stats.select("node", "copies"), "node"
        )
        tile_pairs = self._tile_pairs(
            _candidate_family_pairs(candidates, families, count_links),
            families,
            members,
        )

        family_edges = families.filter(col("family") >= 0).select(
            "node", col("family").alias("neighbour")
        )
        edges = family_edges.union(
            self._compare(tile_pairs, _spanning_edges, "node long, neighbour long")
        )
        node_stats = node_stats.join(connected_components(edges), "node", "left")
        node_stats = node_stats.withColumn("component", coalesce("component", "node"))
        if count_links:
            counts = self._compare(
                tile_pairs, _count_matches, "node long, partners long"
            )
            node_stats = node_stats.join(
                counts.groupBy("node").agg(F.sum("partners").alias("partners")),
                "node",
                "left",
            )
        return _label_rows(rows, stage(node_stats))

    def _sign(self, texts: DataFrame, digest_stats: DataFrame) -> DataFrame:
        """Return one node per distinct text. Signatures and shingles are populated only for match candidates."""
        shards = Shards.holding(
            digest_stats.agg(F.sum("bytes")).first()[0] or 0, self.shard_bytes
        )
        # Duplicates hash to the same shard, so deduplicate hot keys first to avoid skew. A shard has a few at most.
        hot_keys = stage(
            digest_stats.filter(
                (col("copies") > 1) & (col("bytes") > self.shard_bytes // 4)
            )
        )
        sharded = (
            skew_aware_join(texts, hot_keys, ["digest"])
            .filter(col("copies").isNull() | col("doc_id").eqNullSafe(col("first_id")))
            .select(shards.of_row("digest"), "digest", "text")
        )

        def build_signatures(
            rows: pa.Table,
        ) -> tuple[pa.Table, ShingleSets, Signatures, ShardKeyCounter]:
            _, unique_idx = np.unique(rows["digest"].to_numpy(), return_index=True)
            rows = rows.take(unique_idx)
            sets = ShingleSets.of(rows["text"], self.shingle_words)
            signatures = Signatures(sets, Fraction(self.min_percent, 100))
            # 48 bits are enough: hash collisions only overcount, which never loses a match.
            return (
                rows,
                sets,
                signatures,
                ShardKeyCounter(signatures.hashes >> 16 << 16),
            )

        def count_signatures(shard: int, rows: pa.Table) -> pa.Table:
            *_, counter = build_signatures(rows)
            return counter.report(shards, shard)

        def select_signatures(
            shard: int, rows: pa.Table, global_counts: pa.Table
        ) -> pa.Table:
            rows, sets, signatures, counter = build_signatures(rows)
            frequencies = counter.totals(global_counts)
            selected = signatures.rarest_shared(frequencies)
            counts = np.array([len(hashes) for hashes in selected])
            # Put rarity in the high bits of the node id so that a group's most typical text has the smallest id.
            rarity = 1023 - np.minimum(
                24 * signatures.commonness(frequencies), 1023
            ).astype(np.int64)
            return pa.table(
                {
                    "digest": rows["digest"],
                    "node": rarity << 52 | np.arange(len(rows)) * shards.count + shard,
                    "n_shingles": sets.sizes,
                    "signatures": _to_list_array(np.concatenate(selected), counts),
                    "shingles": _to_list_array(
                        sets.hashes[np.repeat(counts > 0, sets.sizes)],
                        sets.sizes * (counts > 0),
                    ),
                }
            )

        return cogroup_shards(
            sharded,
            aggregate_counts(shards, apply_per_shard(sharded, count_signatures)),
            select_signatures,
            _NODE_SCHEMA,
        )

    def _families(self, candidates: DataFrame) -> DataFrame:
        """Return ``(node, n_shingles, family)``: the representative's id on a match, otherwise its bitwise NOT."""
        postings = _explode_signatures(candidates)
        min_nodes = postings.groupBy("signature").agg(
            F.min("node").alias("home"), count("*").alias("holders")
        )
        min_nodes = stage(min_nodes.filter(col("holders") > 1).drop("holders"))
        shared_postings = skew_aware_join(postings, min_nodes, ["signature"], "inner")
        representatives = shared_postings.groupBy("node").agg(
            F.min("home").alias("home")
        )
        representative_shingles = candidates.select(
            col("node").alias("home"), col("shingles").alias("home_shingles")
        )
        pairs = skew_aware_join(
            representatives.join(candidates, "node"),
            representative_shingles,
            ["home"],
            "inner",
        )
        overlap = size(array_intersect("shingles", "home_shingles")).cast("long")
        is_match = self._is_link(overlap, col("n_shingles"), size("home_shingles"))
        family = when(is_match, col("home")).otherwise(bitwise_not("home"))
        return pairs.select("node", "n_shingles", family.alias("family"))

    def _tile_pairs(
        self, family_pairs: DataFrame, families: DataFrame, members: DataFrame
    ) -> DataFrame:
        """Expand candidate family pairs into tile pairs, returning each tile's members as ``(ours, theirs)``."""
        paired_families = family_pairs.select(
            explode(array("family", "other")).alias("family")
        ).distinct()
        weight = F.sum(greatest("n_shingles", lit(_MIN_TILE_WEIGHT)))
        tile_counts = families.groupBy("family").agg(
            ceil(weight / self.tile_shingles).alias("tiles")
        )
        tile_counts = stage(tile_counts.join(paired_families, "family"))
        tiles = stage(
            skew_aware_join(members, tile_counts, ["family"], "inner")
            .groupBy("family", pmod(xxhash64("node"), "tiles").alias("tile"))
            .agg(collect_list(struct("node", "copies", "shingles")).alias("ours"))
        )
        return (
            family_pairs.join(tile_counts, "family")
            .join(tile_counts.toDF("other", "other_tiles"), "other")
            .withColumn("tile", explode(sequence(lit(0), col("tiles") - 1)))
            .repartition("family", "other", "tile")
            .withColumn("other_tile", explode(sequence(lit(0), col("other_tiles") - 1)))
            .filter(
                (col("family") != col("other")) | (col("tile") <= col("other_tile"))
            )
            .join(tiles.hint("merge"), ["family", "tile"])
            .join(
                tiles.toDF("other", "other_tile", "theirs").hint("merge"),
                ["other", "other_tile"],
            )
            .select("ours", "theirs")
        )

    def _compare(
        self, tile_pairs: DataFrame, tile_func: TileFunction, schema: str
    ) -> DataFrame:
        """Call ``tile_func(ours, theirs, linked)`` for each tile pair, where ``linked`` is the boolean match matrix."""

        def compare_tiles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                results = []
                for pair in zip(batch["ours"], batch["theirs"]):
                    ours, theirs = (tile.values for tile in pair)
                    left, right = ours.field("shingles"), theirs.field("shingles")
                    left_sizes, right_sizes = (
                        side.value_lengths().to_numpy().astype(np.int64)
                        for side in (left, right)
                    )
                    linked = self._is_link(
                        _count_intersections(left, right),
                        left_sizes[:, None],
                        right_sizes,
                    )
                    results.append(pa.record_batch(tile_func(ours, theirs, linked)))
                yield pa.concat_batches(results)

        return tile_pairs.mapInArrow(compare_tiles, schema)

    def _is_link(
        self,
        overlap: Column | np.ndarray,
        left_size: Column | np.ndarray,
        right_size: Column | np.ndarray,
    ):
        return overlap * 100 >= (left_size + right_size - overlap) * self.min_percent


def _explode_signatures(candidates: DataFrame) -> DataFrame:
    return candidates.select("node", explode("signatures").alias("signature"))


def _candidate_family_pairs(
    candidates: DataFrame, families: DataFrame, self_join_matched: bool
) -> DataFrame:
    """Return the ``(family, other)`` pairs that must be compared."""
    postings = stage(
        _explode_signatures(candidates)
        .join(families, "node")
        .select("signature", "family")
        .distinct()
    )
    cross_pairs = postings.join(
        postings.toDF("signature", "other"), "signature"
    ).filter(col("family") < col("other"))
    multi_node_families = families.groupBy("family").count().filter(col("count") > 1)
    self_pairs = multi_node_families.filter(
        lit(self_join_matched) | (col("family") < 0)
    )
    return stage(
        cross_pairs.select("family", "other")
        .union(self_pairs.select("family", "family"))
        .distinct()
    )


def _label_rows(rows: DataFrame, node_stats: DataFrame) -> DataFrame:
    """Label each component with its smallest document id and join the per-text results back to the rows."""
    component_ids = stage(
        node_stats.groupBy("component").agg(F.min("first_id").alias("component_id"))
    )
    labelled = skew_aware_join(
        rows, skew_aware_join(node_stats, component_ids, ["component"]), ["digest"]
    )
    has_words = col("n_shingles") > 0
    columns = [
        when(has_words, col("component_id"))
        .otherwise(col("doc_id"))
        .alias("component_id")
    ]
    if "partners" in node_stats.columns:
        link_count = coalesce("partners", lit(0)) + col("copies") - 1
        columns.append(when(has_words, link_count).otherwise(0).alias("n_links"))
    return labelled.select("doc_id", "n_shingles", *columns)


def _to_list_array(hashes: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        counts_to_offsets(counts).astype(np.int32), hashes.view(np.int64)
    )


def _count_intersections(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Compute the pairwise intersection sizes of the left and right sets as a product of incidence matrices."""
    values = [side.flatten().to_numpy() for side in (left, right)]
    distinct, codes = np.unique(np.concatenate(values), return_inverse=True)
    codes = np.split(codes, [len(values[0])])
    in_both = np.logical_and(
        *(np.bincount(side, minlength=len(distinct)) for side in codes)
    )
    column_idx = np.where(in_both, np.cumsum(in_both) - 1, -1)

    def build_incidence(
        sets: pa.ListArray, columns: np.ndarray, width: int
    ) -> np.ndarray:
        row_idx = np.repeat(np.arange(len(sets)), sets.value_lengths().to_numpy())
        in_range = (columns >= 0) & (columns < width)
        matrix = np.zeros((len(sets), width), np.float32)
        matrix[row_idx[in_range], columns[in_range]] = 1
        return matrix

    overlap = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, total := int(in_both.sum()), _SHINGLES_PER_PRODUCT):
        width = min(_SHINGLES_PER_PRODUCT, total - start)
        lhs, rhs = (
            build_incidence(sets, column_idx[side] - start, width)
            for sets, side in zip((left, right), codes)
        )
        overlap += (lhs @ rhs.T).astype(np.int64)
    return overlap


def _spanning_edges(
    ours: pa.StructArray, theirs: pa.StructArray, linked: np.ndarray
) -> dict[str, np.ndarray]:
    """Return at most one edge per node, pointing to the smallest node reachable within the two tiles."""
    left = ours.field("node").to_numpy()
    right = theirs.field("node").to_numpy()
    nodes = np.concatenate([left, right])
    sentinel = np.iinfo(np.int64).max
    while True:
        right = np.minimum(right, np.where(linked, left[:, None], sentinel).min(axis=0))
        next_left = np.minimum(left, np.where(linked, right, sentinel).min(axis=1))
        if np.array_equal(next_left, left):
            labels = np.concatenate([left, right])
            return {"node": nodes[labels < nodes], "neighbour": labels[labels < nodes]}
        left = next_left


def _count_matches(
    ours: pa.StructArray, theirs: pa.StructArray, linked: np.ndarray
) -> dict[str, np.ndarray]:
    """Count the rows that each node matches in the other tile, excluding exact duplicates."""
    left = ours.field("node").to_numpy()
    right = theirs.field("node").to_numpy()
    linked = linked & (left[:, None] != right)
    left_counts = linked @ theirs.field("copies").to_numpy()
    right_counts = ours.field("copies").to_numpy() @ linked
    if np.array_equal(left, right):
        return {"node": left, "partners": left_counts}
    return {
        "node": np.concatenate([left, right]),
        "partners": np.concatenate([left_counts, right_counts]),
    }
