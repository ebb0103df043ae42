from pyspark.sql.functions import col

from claimwright.llm import queries
from claimwright.llm.line_dedup import drop_boilerplate_lines
from claimwright.llm.urls import extract_host, extract_section
from tests.compare import assert_same_rows, run_sql
from tests.llm.corpus import make_near_duplicates, random_text, with_conflicting_columns

PAGES_SCHEMA = "doc_id long, url string, text string"


def run_line_dedup(spark, rows, **options):
    pages_df = with_conflicting_columns(spark.createDataFrame(rows, PAGES_SCHEMA))
    cleaned_df = drop_boilerplate_lines(pages_df, extract_host(col("url")), **options)
    assert cleaned_df.columns == [*pages_df.columns, "n_lines", "n_dropped"]
    return [
        (row.doc_id, row.text, row.n_lines, row.n_dropped)
        for row in cleaned_df.sort("doc_id", "text").collect()
    ]


def test_line_frequency_threshold_applies_per_site(spark):
    rows = [
        (0, "https://www.shop.example/a", "menu\nhalf\n\nfirst\nmenu"),
        (1, "http://SHOP.example:80/b", "  menu\r\nhalf\n\nsecond"),
        (2, "https://shop.example/c", "menu"),
        (3, "https://shop.example/d", "own\nown\nown\n"),
        (4, "https://blog.example/", "menu"),
    ]
    assert run_line_dedup(spark, rows, max_share=0.5, min_pages=2) == [
        (0, "half\n\nfirst", 5, 2),
        (1, "half\n\nsecond", 4, 1),
        (2, "", 1, 1),
        (3, "own\nown\nown\n", 4, 0),
        (4, "menu", 1, 0),
    ]


def test_handles_nulls_duplicates_long_texts_and_empty_input(spark):
    body = [f"line {i}" for i in range(50_000)]
    rows = [
        (None, None, "x\na"),
        (1, None, "b\nx"),
        (1, None, "b\nx"),
        (1, "junk", "x\nc"),
    ]
    rows += [(2, None, None), (3, None, "")]
    assert run_line_dedup(
        spark, [*rows, (4, None, "\nx\n".join(body))], max_share=0.5, min_pages=2
    ) == [
        (None, "a", 2, 1),
        (1, "b", 2, 1),
        (1, "b", 2, 1),
        (1, "c", 2, 1),
        (2, None, 0, 0),
        (3, "", 0, 0),
        (4, "\n".join(body), 99_999, 49_999),
    ]
    assert run_line_dedup(spark, []) == []


def test_removes_long_footer_but_preserves_body_of_duplicate_pages(spark):
    bodies = [
        *["short\nnotice"] * 10,
        *make_near_duplicates(f"{random_text(100, 150)}\n{random_text(101, 40)}", 10),
    ]
    bodies += [random_text(seed, 20) for seed in range(10)]
    rows = [
        (i, "https://shop.example/", f"{body}\n{random_text(102, 50)}")
        for i, body in enumerate(bodies)
    ]
    assert [
        (text, n_dropped) for _, text, _, n_dropped in run_line_dedup(spark, rows)
    ] == [(body, 1) for body in bodies]


def test_extracts_host_and_section_from_url(spark):
    urls = [
        "https://me@WWW.A.example:8080/en/1.html?x=/y/",
        "//b.example",
        "http://[::1]/top",
        "no url",
        None,
    ]
    url_col = col("value")
    rows = (
        spark.createDataFrame(urls, "string")
        .select(extract_host(url_col), extract_section(url_col))
        .collect()
    )
    assert rows == [
        ("a.example", "en"),
        ("b.example", ""),
        ("[::1]", ""),
        (None, ""),
        (None, None),
    ]


def test_query_matches_reference_sql(spark, data_root):
    expected = run_sql(queries.LINE_DEDUP_SQL, f"{data_root}/sf0.01")
    assert sum(expected["n_dropped"].to_pylist()) > 100
    assert_same_rows(queries.line_dedup(spark, f"{data_root}/sf0.01"), expected)
