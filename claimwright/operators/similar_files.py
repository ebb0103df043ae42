"""Detect duplicate and near-duplicate files by comparing their sets of claim ids."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bit_xor,
    call_function,
    ceil,
    col,
    collect_list,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    shiftright,
    struct,
    when,
    xxhash64,
)

from claimwright.plans.skew import lookup_join
from claimwright.plans.staging import materialize
from claimwright.session import fixed_partition_count

# Number of hash buckets used to break ties between claim ids of equal frequency.
_RARITY_BUCKETS = 64
# Approximate ids per window partition when numbering the ids of a large set.
_SLICE_IDS = 65_536
# Approximate files per tile when expanding identical sets into file pairs.
_TILE_FILES = 256


def near_duplicate_files(
    claims: DataFrame, threshold: Fraction = Fraction(4, 5), min_ids: int = 10
) -> DataFrame:
    """Return all file pairs whose claim id sets meet the Jaccard similarity threshold, with no false negatives.

    Identical sets are deduplicated before comparison and expanded back to files only for the output.
    Candidate pairs are generated from each set's rarest ids (prefix filtering, as in Bayardo, Ma and
    Srikant, 2007), so frequent ids produce candidates only for files that consist mostly of such ids.
    """
    ids = materialize(claims.select("file_id", "claim_id").distinct())
    # Fingerprint each set with two 64-bit hashes, combined with XOR so that aggregation order does not matter.
    fingerprint = struct(
        *(bit_xor(xxhash64(lit(seed), "claim_id")).alias(seed) for seed in ("a", "b"))
    )
    files = ids.groupBy("file_id").agg(
        F.count("*").alias("size"), fingerprint.alias("content")
    )
    files = materialize(files.filter(col("size") >= min_ids))
    per_fingerprint = files.groupBy("content", "size").agg(
        F.min("file_id").alias("set_id"), F.count("*").alias("files")
    )
    file_to_set = materialize(
        lookup_join(files, per_fingerprint, ["content", "size"]).drop("content")
    )

    unique_sets = file_to_set.filter(col("file_id") == col("set_id"))
    shared_ids = _encode_shared_ids(
        ids.withColumnRenamed("file_id", "set_id").join(
            unique_sets.select("set_id", "size"), "set_id"
        )
    )
    similar_pairs = _verify_candidates(
        _find_candidate_pairs(shared_ids, threshold), shared_ids, threshold
    )
    identical_pairs = unique_sets.filter(col("files") > 1).select(
        "set_id", col("set_id").alias("other_id"), "size", lit(1.0)
    )
    return _expand_to_file_pairs(similar_pairs.union(identical_pairs), file_to_set)


def _encode_shared_ids(set_elements: DataFrame) -> DataFrame:
    """Encode each id that occurs in multiple sets as a ``bit`` in a bitmap ``word``, with its ``rarity``.

    Ids are numbered within the first set that contains them, so copies of a file share whole words
    and can be compared 64 ids at a time.
    """
    id_hash = xxhash64("claim_id")
    shared_ids = (
        set_elements.groupBy("claim_id")
        .agg(
            F.count("*").alias("sets"),
            F.min("set_id").alias("owner"),
            F.max("size").alias("largest"),
        )
        .filter(col("sets") > 1)
        .withColumn(
            "rarity",
            col("sets") * _RARITY_BUCKETS + pmod(id_hash, lit(_RARITY_BUCKETS)),
        )
        .withColumn("slice", pmod(id_hash, ceil(col("largest") / _SLICE_IDS)))
        .withColumn(
            "place",
            row_number().over(
                Window.partitionBy("owner", "slice").orderBy("rarity", "claim_id")
            ),
        )
    )
    bit_positions = shared_ids.select(
        "claim_id",
        "rarity",
        struct("owner", "slice", shiftright("place", 6).alias("number")).alias("word"),
        call_function("shiftleft", lit(1).cast("long"), col("place") % 64).alias("bit"),
    )
    return materialize(
        lookup_join(set_elements, bit_positions, ["claim_id"], "inner").drop("claim_id")
    )


def _find_candidate_pairs(shared_ids: DataFrame, threshold: Fraction) -> DataFrame:
    """Return pairs of sets of comparable size whose prefixes (their rarest ids) overlap.

    For threshold t, two similar sets must overlap by at least t / (1 + t) of their combined size, so their
    rarest shared id must be followed by enough more frequent ids in both to reach that overlap. This is at
    least t of the larger set and 2t / (1 + t) of the smaller, whose prefix is therefore much shorter.
    """
    frequency_window = Window.partitionBy("set_id").orderBy(desc("rarity"))
    min_overlap_ratios = {
        "as_smaller": 2 * threshold / (1 + threshold),
        "as_larger": threshold,
    }
    prefix_cutoffs = (
        shared_ids.groupBy("set_id", "size", "rarity")
        .count()
        .withColumn("remaining", F.sum("count").over(frequency_window))
        .groupBy("set_id")
        .agg(
            *(
                F.max(
                    when(
                        _meets_threshold(col("remaining"), col("size"), ratio),
                        col("rarity"),
                    )
                ).alias(role)
                for role, ratio in min_overlap_ratios.items()
            )
        )
    )
    ids_with_cutoffs = lookup_join(
        shared_ids, prefix_cutoffs.dropna(subset="as_larger"), ["set_id"], "inner"
    )
    smaller_prefixes, larger_prefixes = (
        _build_bitmap_words(ids_with_cutoffs.filter(col("rarity") <= col(role)))
        for role in min_overlap_ratios
    )
    size = col("size")
    other_size = col("other_size")
    is_ordered_pair = (size < other_size) | (
        (size == other_size) & (col("set_id") < col("other_id"))
    )
    return (
        smaller_prefixes.join(_alias_as_other(larger_prefixes), "word")
        .filter(
            is_ordered_pair
            & _meets_threshold(size, other_size, threshold)
            & (_count_common_bits() > 0)
        )
        .select("set_id", "other_id")
        .distinct()
    )


def _verify_candidates(
    candidates: DataFrame, shared_ids: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the candidate pairs that meet the threshold, with their exact overlap and Jaccard similarity."""
    words = materialize(_build_bitmap_words(shared_ids))
    overlaps = (
        candidates.join(words, "set_id")
        .join(_alias_as_other(words), ["other_id", "word"])
        .groupBy("set_id", "other_id", "size", "other_size")
        .agg(F.sum(_count_common_bits()).alias("shared_claims"))
    )
    overlap = col("shared_claims")
    union_size = col("size") + col("other_size") - overlap
    return overlaps.filter(_meets_threshold(overlap, union_size, threshold)).select(
        "set_id", "other_id", overlap, (overlap / union_size).alias("similarity")
    )


def _expand_to_file_pairs(set_pairs: DataFrame, file_to_set: DataFrame) -> DataFrame:
    """Expand set pairs into file pairs, using tiles to spread heavily duplicated files across tasks."""
    tile = pmod(xxhash64("file_id"), ceil(col("files") / _TILE_FILES))
    tiles = file_to_set.groupBy("set_id", tile.alias("tile")).agg(
        collect_list("file_id").alias("file_ids")
    )
    return (
        set_pairs.join(tiles, "set_id")
        .join(tiles.toDF("other_id", "other_tile", "other_files"), "other_id")
        .repartition(
            fixed_partition_count(file_to_set.sparkSession),
            "set_id",
            "tile",
            "other_id",
            "other_tile",
        )
        .withColumn("file_id", explode("file_ids"))
        .withColumn("other_file", explode("other_files"))
        .filter(
            (col("set_id") != col("other_id")) | (col("file_id") < col("other_file"))
        )
        .select(
            least("file_id", "other_file").alias("file_id_a"),
            greatest("file_id", "other_file").alias("file_id_b"),
            "shared_claims",
            "similarity",
        )
    )


def _build_bitmap_words(ids: DataFrame) -> DataFrame:
    return ids.groupBy("set_id", "size", "word").agg(bit_or("bit").alias("bits"))


def _alias_as_other(words: DataFrame) -> DataFrame:
    return words.toDF("other_id", "other_size", "word", "other_bits")


def _count_common_bits() -> Column:
    return bit_count(col("bits").bitwiseAND(col("other_bits")))


def _meets_threshold(count: Column, total: Column, threshold: Fraction) -> Column:
    return count * threshold.denominator >= total * threshold.numerator
