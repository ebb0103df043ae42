"""I-Match fingerprints (Chowdhury et al., 2002) with randomised lexicons (Kolcz et al., 2004).

The lexicon holds the terms whose inverse document frequency (IDF) is within a range, which excludes
both stop words and typos. A text's distinct lexicon terms are sorted and hashed, as are its terms in
each of several random subsets of the lexicon. An edit changes the hashes of only the subsets that it
affects. The subsets are arranged in tiers of halving size, so that a text of any length has some
subsets containing only a few of its terms.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_remove,
    array_size,
    array_union,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    get,
    lit,
    log,
    lower,
    pmod,
    posexplode_outer,
    regexp_extract_all,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
    zip_with,
)

from claimwright.llm.staging import stage, stage_result
from claimwright.plans.skew import skew_aware_join

_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# A lexicon of up to this many 8-byte terms is broadcast; a larger one uses a shuffle join.
MAX_BROADCAST_TERMS = 2_000_000
NEAR_DUPLICATE_THRESHOLD = 0.8


@dataclass(frozen=True)
class IMatch:
    """Fingerprints texts using the terms with ``min_idf <= ln(documents / documents with the term) <= max_idf``.

    Terms are lowercased runs of letters and digits. The first tier partitions the lexicon into
    ``subsets_per_tier`` subsets, and each later tier partitions a random half of the previous tier.
    """

    min_idf: float = 3.0
    max_idf: float = 9.0
    tiers: int = 8
    subsets_per_tier: int = 8
    min_terms: int = 5
    seed: int = 0

    def lexicon(self, docs: DataFrame) -> DataFrame:
        """Build the lexicon from the distinct values of ``text``, as a ``term`` column of 64-bit hashes.

        A large cluster of near-duplicates pushes all of its terms below ``min_idf``. The IDF of these common
        terms is therefore recomputed, counting as one document all texts whose fraction of common terms is at
        least ``NEAR_DUPLICATE_THRESHOLD``. Terms that then reach ``min_idf`` are kept; stop words stay below it.

        Regardless of corpus size, the lexicon has at most e**max_idf times as many terms as an average text.
        """
        return stage_result(docs.sparkSession, lambda: self._choose_terms(docs))

    def _choose_terms(self, docs: DataFrame) -> DataFrame:
        distinct_texts = docs.select(coalesce("text", lit("")).alias("text")).distinct()
        hashes = transform(_extract_terms(), lambda term: xxhash64(term))
        texts = stage(
            distinct_texts.select(
                xxhash64("text").alias("content"), hashes.alias("terms")
            )
        )
        doc_freqs = stage(_count_terms(texts))
        n_texts = texts.count()
        idf = log(lit(n_texts) / col("count"))
        common_terms = stage(doc_freqs.filter(idf < self.min_idf))

        near_duplicates = stage(
            _filter_by_common_terms(texts, common_terms.select("term"))
        )
        duplicate_freqs = _count_terms(
            texts.join(near_duplicates, "content", "left_semi")
        ).toDF("term", "copies")
        n_deduplicated = n_texts - near_duplicates.count() + 1
        adjusted_idf = log(lit(n_deduplicated) / (col("count") - col("copies") + 1))
        restored = common_terms.join(duplicate_freqs, "term").filter(
            adjusted_idf >= self.min_idf
        )
        return (
            doc_freqs.filter(idf.between(self.min_idf, self.max_idf))
            .select("term")
            .union(restored.select("term"))
        )

    def fingerprints(self, docs: DataFrame, lexicon: DataFrame) -> DataFrame:
        """Return ``(doc_id, n_terms, fingerprint)``, with the full-lexicon hash and subset hashes joined by colons.

        A subset with none of the text's terms leaves its position empty. If a text has fewer than ``min_terms``
        lexicon terms, the first hash covers the text itself, so unrelated short texts do not match, and the
        subsets are drawn from all of its terms, so its near-duplicates still do. Null text is treated as an
        empty string, and texts are never truncated. Rows with the same id, including null, form one document
        with all their terms. Other columns are ignored, and empty input gives empty output.
        """
        text_hash = xxhash64(coalesce("text", lit(""))).alias("whole_text")
        terms = docs.select("doc_id", text_hash, "text").select(
            "doc_id",
            "whole_text",
            posexplode_outer(_extract_terms()).alias("place", "term"),
        )
        lexicon_terms = lexicon.select("term", lit(True).alias("listed"))
        terms = terms.withColumn("term", xxhash64("term"))
        if lexicon.count() <= MAX_BROADCAST_TERMS:
            joined = terms.join(broadcast(lexicon_terms), "term", "left")
        else:
            joined = skew_aware_join(terms, lexicon_terms, ["term"])
        # A text without terms explodes to a single row with a null position.
        term_hash = when(col("place").isNotNull(), F.hash(lit(self.seed), "term"))
        selected = when(col("n_terms") >= self.min_terms, col("codes")).otherwise(
            array_union("codes", "others")
        )
        per_document = (
            joined.groupBy("doc_id")
            .agg(
                F.min("whole_text").alias("whole_text"),
                array_distinct(collect_list(when(col("listed"), term_hash))).alias(
                    "codes"
                ),
                collect_list(when(col("listed").isNull(), term_hash)).alias("others"),
            )
            .withColumn("n_terms", size("codes").cast("long"))
            .withColumn("tier0", sort_array(selected))
        )
        return self._hash_subsets(per_document)

    def _hash_subsets(self, documents: DataFrame) -> DataFrame:
        def sample_half(tier: int) -> Column:
            return F.filter(
                f"tier{tier - 1}", lambda term: F.hash(term, lit(-tier)) >= 0
            )

        def assign_subsets(tier: int) -> Column:
            return transform(
                f"tier{tier}",
                lambda term: pmod(F.hash(term, lit(tier)), self.subsets_per_tier),
            )

        def get_subset(tier: int, subset_id: int) -> Column:
            return F.filter(
                f"tier{tier}",
                lambda _, index: get(f"numbers{tier}", index) == subset_id,
            )

        def hash_subset(terms: Column) -> Column:
            return when(
                size(terms) > 0, F.hex(shiftrightunsigned(xxhash64(terms), 32))
            ).otherwise("")

        for tier in range(1, self.tiers):
            documents = documents.withColumn(f"tier{tier}", sample_half(tier))
        documents = documents.withColumns(
            {f"numbers{tier}": assign_subsets(tier) for tier in range(self.tiers)}
        )
        subsets = array(
            *(
                get_subset(tier, n)
                for tier in range(self.tiers)
                for n in range(self.subsets_per_tier)
            )
        )
        hashes = transform(subsets, hash_subset)
        full_hash = when(col("n_terms") >= self.min_terms, xxhash64("tier0")).otherwise(
            col("whole_text")
        )
        return documents.select(
            "doc_id",
            "n_terms",
            concat_ws(":", F.hex(full_hash), hashes).alias("fingerprint"),
        )


def fingerprint_similarity(fingerprint: Column, other: Column) -> Column:
    """Return the fraction of matching hashes over the positions non-empty in either fingerprint (1 if identical)."""
    hash_arrays = split(fingerprint, ":"), split(other, ":")
    matches = zip_with(
        *hash_arrays, lambda left, right: when(concat(left, right) != "", left == right)
    )
    compared = array_compact(matches)
    return array_size(array_remove(compared, False)) / array_size(compared)


def _count_terms(texts: DataFrame) -> DataFrame:
    return texts.select(explode("terms").alias("term")).groupBy("term").count()


def _filter_by_common_terms(texts: DataFrame, common_terms: DataFrame) -> DataFrame:
    """Return ``(content)`` for texts whose fraction of common terms is at least ``NEAR_DUPLICATE_THRESHOLD``."""
    terms = texts.withColumn("size", size("terms")).select(
        "content", "size", explode("terms").alias("term")
    )
    match_counts = (
        skew_aware_join(terms, common_terms, ["term"], "left_semi")
        .groupBy("content", "size")
        .count()
    )
    return match_counts.filter(
        col("count") / col("size") >= NEAR_DUPLICATE_THRESHOLD
    ).select("content")


def _extract_terms() -> Column:
    return array_distinct(regexp_extract_all(lower("text"), lit(_TERM_PATTERN), 0))
