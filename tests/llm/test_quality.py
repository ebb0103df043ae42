import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, lit

from claimwright.llm.quality import QualityModel
from claimwright.llm.tables import read_table
from claimwright.llm.text_features import FEATURES, measure
from claimwright.llm.toxic_words import ToxicWords
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    read_table_rows,
    with_conflicting_columns,
)

# Toy model that penalizes uppercase letters: "AB" scores low, "ab" scores high, and "Abcd" is neutral.
UPPERCASE_PENALTY_MODEL = QualityModel(
    tuple(-16.0 * (name == "capitals") for name in FEATURES),
    bias=8.0,
    label_log_odds=0.0,
)


def test_features_are_square_roots_of_ratios_over_full_text():
    features, blank_features, null_features = measure(
        pa.array(["Éé 1+ go go!", " ", None])
    ).to_pylist()
    assert [value**2 for value in features] == pytest.approx(
        [n / 12 for n in (1, 5, 1, 1, 1, 3, 4, 12, 0, 3)]
    )
    assert blank_features is None and null_features is None


def test_held_out_accuracy_with_capped_training_set(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    docs_df = read_table(spark, data_dir, "documents")
    labels_df = read_table(spark, data_dir, "labels")
    model = QualityModel.fit(
        docs_df, labels_df.filter("doc_id % 2 = 0"), max_training_rows=180
    )
    predictions = dict(
        model.score(docs_df, col("source"), col("lang"))
        .select("doc_id", col("score") >= 0.5)
        .collect()
    )
    correct = [
        predictions[row["doc_id"]] == row["quality"]
        for row in read_table_rows(data_dir, "labels")
        if row["doc_id"] % 2
    ]
    assert sum(correct) / len(correct) > 0.97


def test_drops_toxic_and_keeps_clean_held_out_documents(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    docs_df = read_table(spark, data_dir, "documents")
    labels_df = read_table(spark, data_dir, "labels")
    scored_df = QualityModel.fit(docs_df, labels_df.filter("doc_id % 2 = 0")).score(
        docs_df, col("source"), col("lang")
    )
    held_out_df = scored_df.join(
        labels_df.filter("doc_id % 2 = 1 AND quality = 1"), "doc_id"
    )
    retention_rates = dict(
        held_out_df.groupBy("toxic").agg(avg(col("keep").cast("int"))).collect()
    )
    assert retention_rates[0] > 0.995 and retention_rates[1] < 0.2


def test_learns_toxic_word_without_overfitting_to_duplicates(spark):
    # "Grobnik" is a fictional insult used as the toxic word.
    duplicated_text = random_text(0, 30)
    toxic = [f"{random_text(seed, 30)} Grobnik!" for seed in range(1, 31)] + [
        f"{duplicated_text} grobnik"
    ] * 12
    clean = [random_text(seed, 30) for seed in range(100, 400)]
    train_df = make_documents_df(spark, toxic + clean).withColumn(
        "toxic", (col("doc_id") < len(toxic)).cast("double")
    )
    model = ToxicWords.fit(train_df)
    expected = {
        f"{random_text(7, 200_000)} «GROBNIK»": True,
        "grobnik": True,
        "grobniks": False,
        duplicated_text: False,
    }
    expected |= dict.fromkeys(EDGE_CASE_TEXTS, False)
    predictions_df = make_documents_df(spark, list(expected)).select(
        "text", model.log_odds(col("text")) > 0
    )
    assert dict(predictions_df.collect()) == expected


def test_site_prior_decides_borderline_texts_and_is_smoothed_for_sparse_sites(spark):
    sites = {("good", "a"): (40, 0), ("good", "b"): (40, 1), ("good", "spam"): (0, 30)}
    sites |= {("bad", "a"): (1, 40), ("new", "a"): (0, 1)}
    pages = [
        (*site, text)
        for site, (n_good, n_bad) in sites.items()
        for text in ["ab"] * n_good + ["AB"] * n_bad + ["Abcd"]
    ]
    rows = [(doc_id, *page) for doc_id, page in enumerate(pages)]
    docs_df = spark.createDataFrame(
        rows, "doc_id long, h string, p string, text string"
    )
    scored = {
        pages[row.doc_id]: row
        for row in UPPERCASE_PENALTY_MODEL.score(docs_df, col("h"), col("p")).collect()
    }
    assert [scored[(*site, "Abcd")].keep for site in list(sites)[:4]] == [
        True,
        True,
        False,
        False,
    ]
    assert scored["bad", "a", "ab"].keep and not scored["good", "b", "AB"].keep
    assert (
        scored["bad", "a", "Abcd"].host_prior
        < 0.1
        < 0.3
        < scored["new", "a", "Abcd"].host_prior
        < 0.53
    )


def test_handles_nulls_duplicates_long_texts_and_empty_input(spark):
    texts = [*EDGE_CASE_TEXTS, random_text(1, 200_000), "twice", "twice", "unnamed"]
    docs_df = with_conflicting_columns(
        make_documents_df(
            spark, texts, [*range(len(EDGE_CASE_TEXTS)), 50, 51, 51, None]
        )
    )
    null_col = lit(None).cast("string")
    labels_df = spark.createDataFrame(
        [(3, 1), (3, 1), (4, None), (0, 0), (None, 0)], "doc_id long, quality int"
    )
    filtered_df = QualityModel.fit(docs_df, labels_df).filter(
        docs_df, null_col, null_col
    )
    assert filtered_df.columns == docs_df.columns
    assert sorted(row.text for row in filtered_df.collect()) == sorted(texts[3:])
    assert (
        QualityModel.fit(docs_df.limit(0), labels_df)
        .score(docs_df.limit(0), null_col, null_col)
        .collect()
        == []
    )
