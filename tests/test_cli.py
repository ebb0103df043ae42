import pytest

from claimwright import cli
from claimwright.jobs.outputs import read_events
from tests.builders import make_claim, file, collect_sorted_rows, write_tables


@pytest.fixture
def folder(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    return write_tables(
        tmp_path / "in", claim_files=[file(1)], claim_rows=[make_claim(1)]
    )


def test_job_applies_path_environment_and_as_of_options(spark, folder, out):
    options = ["--environment", "prod", "--as-of", "2024-03-19"]
    cli.main(["job", "claims-etl", "--input", folder, "--output", out, *options])
    assert collect_sorted_rows(
        spark.read.parquet(f"{out}/processed/claims"), "days_since_service"
    ) == [(10,)]
    assert '"environment":"prod"' in read_events(spark, out).first().payload


def test_sanitization_requires_secret_file(spark, folder, tmp_path, out):
    command = ["job", "claim-sanitizing", "--input", folder, "--output", out]
    with pytest.raises(SystemExit):
        cli.main(command)
    with pytest.raises(SystemExit):
        cli.main(["query", "sanitize_claims", "--input", folder])
    # Dummy secret for the test.
    (tmp_path / "secret").write_bytes(b"s" * 20)
    cli.main([*command, "--secret-file", str(tmp_path / "secret")])
    assert spark.read.parquet(f"{out}/sanitized_claims").count() == 1


def test_validation_report_reflects_rules_file(spark, folder, tmp_path, out):
    write_tables(
        folder,
        claim_rows=[
            make_claim(2, service_date="01/15/2024", status="void", amount="7.00")
        ],
    )
    (tmp_path / "rules.toml").write_text("""
        date_formats = ["MM/dd/yyyy"]
        statuses = ["approved", "void"]
        custom_rules = [{name = "Tiny", field = "amount", violated = "parsed_amount < 10", severity = "warning"}]
        """)
    cli.main(
        [
            "job",
            "file-validation",
            "--input",
            folder,
            "--output",
            out,
            "--rules",
            str(tmp_path / "rules.toml"),
        ]
    )
    results = spark.read.json(f"{out}/validation-reports").first().validation_results
    assert results.is_valid and results.data_quality.warnings == [(2, ["Tiny"])]


def test_query_prints_or_saves_results(spark, folder, out, capsys):
    cli.main(["query", "monthly_summary", "--input", folder])
    assert "Respiratory" in capsys.readouterr().out
    cli.main(["query", "provider_claim_stats", "--input", folder, "--save", out])
    assert collect_sorted_rows(spark.read.parquet(out), "provider_claim_count") == [
        (1,)
    ]


def test_stream_processes_new_data_incrementally(spark, folder, out):
    command = ["stream", "claims-ingest", "--input", folder, "--output", out]
    cli.main(command)
    write_tables(folder, claim_files=[file(2)], claim_rows=[make_claim(1, 2)])
    cli.main(command)
    assert collect_sorted_rows(
        spark.read.parquet(f"{out}/processed/claims"), "file_id", "batch_id"
    ) == [(1, 0), (2, 1)]


@pytest.mark.parametrize("kind", ["job", "stream", "query"])
def test_help(kind, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([kind, "--help"])
    assert exc_info.value.code == 0 and "log" in capsys.readouterr().out
