from claimwright.sources.folders import open_folder
from tests.builders import collect_sorted_rows
from tests.compare import physical_plan


def test_joins_records_to_file_metadata_without_shuffle(spark, tmp_path, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "64k"})
    (tmp_path / "one.csv").write_text("claim_id\nA\nB\n")
    (tmp_path / "two.csv").write_text("claim_id\nC\n")
    source = open_folder(spark, str(tmp_path))
    joined_df = source.rows.join(source.files, "file_id")
    assert "Exchange hashpartitioning" not in physical_plan(joined_df)
    assert collect_sorted_rows(joined_df, "claim_id", "size_bytes") == [
        ("A", 13),
        ("B", 13),
        ("C", 11),
    ]
