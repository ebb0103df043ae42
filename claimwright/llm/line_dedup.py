"""Remove per-site boilerplate: lines that occur on too large a fraction of a site's pages.

The threshold applies per site, so a footer is removed from the site that repeats it but kept on a page
elsewhere that quotes it. Lines are counted by hash, with partial aggregation before the shuffle, and
each text is shuffled only once, to join with the indices of the lines to drop.

A frequently duplicated text is not boilerplate, so its duplicates count once. Near duplicates are detected
by line prefixes and suffixes, since an edit within a long line leaves at least one of the two unchanged.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    array_size,
    array_union,
    bool_or,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    get,
    length,
    lit,
    posexplode,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from claimwright.llm.staging import stage, stage_result
from claimwright.plans.skew import skew_aware_join

MAX_PAGE_FRACTION = 0.01
MIN_PAGES = 5
NEAR_DUPLICATE_PERCENT = 80
AFFIX_CHARS = 24


def drop_boilerplate_lines(
    pages: DataFrame,
    host: Column,
    max_share: float = MAX_PAGE_FRACTION,
    min_pages: int = MIN_PAGES,
    id_column: str = "doc_id",
) -> DataFrame:
    """Remove from ``text`` each line that appears on more than ``max_share`` of its host's pages.

    Returns all rows and columns, and sets ``n_lines`` and ``n_dropped``. Lines are split on line feeds
    and compared after trimming whitespace. A line counts once per page and must appear on at least
    ``min_pages`` pages, or a small site would lose all its content. Lines exactly at ``max_share`` are kept.

    Identical texts on a host count as one page. A page is a near duplicate if at least
    ``NEAR_DUPLICATE_PERCENT`` of its characters are in lines whose first or last ``AFFIX_CHARS`` characters
    pass the same thresholds. All near duplicates together add one page to a line's count, so they keep
    their body and lose only lines that other pages also repeat. As a result, a template that makes up that
    much of every page it appears on is treated as body text.

    Blank lines and null texts are preserved, and a page containing only boilerplate becomes empty. Null
    and empty texts have no lines but count as one page each. Null hosts are grouped as one site. Each text
    is processed by a single task, regardless of length, and empty input gives empty output.
    """
    keyed = pages.select(
        struct("*").alias("row"),
        xxhash64(host).alias("site"),
        xxhash64(id_column).alias("page"),
        xxhash64(host, "text").alias("content"),
    )
    lines_to_drop = stage_result(
        pages.sparkSession, lambda: _find_boilerplate_lines(keyed, max_share, min_pages)
    )
    # Force a sort-merge join: this table has a row per page and grows with the corpus, so it must not be broadcast.
    joined = keyed.join(lines_to_drop.hint("merge"), ["page", "content"], "left")
    joined = joined.withColumn("lines", _split_lines(col("row.text")))

    retained_indices = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    cleaned_text = array_join(
        transform(retained_indices, lambda index: get("lines", index)), "\n"
    )
    cleaned_row = (
        col("row")
        .withField(
            "text",
            when(col("dropped").isNull(), col("row.text")).otherwise(cleaned_text),
        )
        .withField("n_lines", size("lines").cast("long"))
        .withField("n_dropped", coalesce(array_size("dropped"), lit(0)).cast("long"))
    )
    return joined.select(cleaned_row.alias("row")).select("row.*")


def _find_boilerplate_lines(
    keyed: DataFrame, max_share: float, min_pages: int
) -> DataFrame:
    """Return ``(page, content, dropped)`` with the boilerplate line indices of each page that has any."""
    line_hashes = transform(
        transform(_split_lines(col("row.text")), _trim_whitespace), _hash_line
    )
    hashed = stage(keyed.select("site", "page", "content", line_hashes.alias("lines")))
    non_blank_lines = F.filter("lines", lambda line: line["chars"] > 0)
    texts = stage(
        hashed.select("site", "content", non_blank_lines.alias("lines")).dropDuplicates(
            ["content"]
        )
    )
    site_sizes = stage(texts.groupBy("site").agg(count("*").alias("site_pages")))

    def find_frequent_keys(
        occurrences: DataFrame, key: str, pages: Column
    ) -> DataFrame:
        counts = (
            occurrences.groupBy("site", key)
            .agg(pages.alias("pages"))
            .filter(col("pages") >= min_pages)
        )
        fraction = col("pages") / col("site_pages")
        return stage(
            skew_aware_join(counts, site_sizes, ["site"])
            .filter(fraction > max_share)
            .select("site", key)
        )

    affixes = texts.select(
        "site", explode(array_union("lines.head", "lines.tail")).alias("end")
    )
    duplicate_flags = _flag_near_duplicates(
        texts, find_frequent_keys(affixes, "end", count("*"))
    )
    lines = (
        texts.select("site", "content", array_distinct("lines.line").alias("lines"))
        .join(duplicate_flags.hint("merge"), "content", "left")
        .select(
            "site",
            col("is_copy").eqNullSafe(True).alias("is_copy"),
            explode("lines").alias("line"),
        )
    )
    boilerplate = find_frequent_keys(
        lines, "line", count_if(~col("is_copy")) + bool_or("is_copy").cast("long")
    )
    indexed_lines = hashed.select(
        "site", "page", "content", posexplode("lines.line").alias("number", "line")
    )
    return (
        skew_aware_join(indexed_lines, boilerplate, ["site", "line"], "left_semi")
        .groupBy("page", "content")
        .agg(collect_set("number").alias("dropped"))
    )


def _flag_near_duplicates(texts: DataFrame, frequent_affixes: DataFrame) -> DataFrame:
    """Return ``(content, is_copy)`` for each text with a line prefix or suffix that is frequent on its site."""
    total_chars = aggregate("lines.chars", lit(0), lambda acc, chars: acc + chars)
    affixes = (
        texts.withColumn("total", total_chars)
        .select("site", "content", "total", posexplode("lines").alias("number", "line"))
        .withColumn("end", explode(array("line.head", "line.tail")))
        .select("site", "content", "total", "number", "line.chars", "end")
    )
    matched = (
        skew_aware_join(affixes, frequent_affixes, ["site", "end"], "left_semi")
        .drop("site", "end")
        .distinct()
    )
    return matched.groupBy("content").agg(
        (100 * F.sum("chars") / F.max("total") >= NEAR_DUPLICATE_PERCENT).alias(
            "is_copy"
        )
    )


def _split_lines(text: Column) -> Column:
    return when(text != "", split(text, "\n")).otherwise(array())


def _trim_whitespace(line: Column) -> Column:
    return btrim(line, lit(" \t\r\x0b\x0c"))


def _hash_line(line: Column) -> Column:
    return struct(
        xxhash64(line).alias("line"),
        xxhash64(substring(line, 1, AFFIX_CHARS)).alias("head"),
        xxhash64(substring(line, -AFFIX_CHARS, AFFIX_CHARS)).alias("tail"),
        length(line).alias("chars"),
    )
