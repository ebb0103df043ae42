from datetime import timedelta

from pyspark.sql.functions import col

from claimwright.operators import alarms, logs, metrics
from claimwright.operators.alarms import Alarm
from tests.builders import (
    AS_OF,
    ago,
    collect_as_dict,
    make_df,
    make_log,
    make_metric_point,
    collect_sorted_rows,
)


def series(metric, dimension, values, seconds=300):
    """Build one metric point per bin, ending at AS_OF. A None value leaves its bin empty."""
    bin_starts = (
        ago(seconds=seconds * bins_ago) for bins_ago in range(len(values), 0, -1)
    )
    return [
        make_metric_point(metric, dimension, ts, value)
        for ts, value in zip(bin_starts, values)
    ]


def states(spark, points, *definitions):
    evaluated = alarms.evaluate_alarms(
        make_df(spark, "metric_points", points), AS_OF, *definitions
    )
    return "".join(
        state[0]
        for state in collect_as_dict(evaluated, "bin_start", "alarm_state").values()
    )


def test_missing_data_yields_insufficient_data_state(spark):
    assert (
        states(spark, series("4xxErrors", "data", [11, 11, 10, 11, None, 11, 11, None]))
        == "IAOOIIAI"
    )


def test_duration_alarm_treats_missing_data_as_not_breaching(spark):
    breaching_ms = 240_001
    assert (
        states(
            spark,
            series(
                "Duration",
                "trigger",
                [
                    breaching_ms,
                    breaching_ms,
                    breaching_ms,
                    None,
                    breaching_ms,
                    breaching_ms,
                    240_000,
                ],
            ),
        )
        == "IIAOOOO"
    )


def test_low_volume_alarm_treats_missing_data_as_breaching(spark):
    assert (
        states(
            spark,
            series("Invocations", "trigger", [50, 10, 9, None, None], seconds=3_600),
        )
        == "IOOAA"
    )


def test_alarm_states_are_independent_of_series_partitioning(spark, monkeypatch):
    monkeypatch.setattr(alarms, "_STRETCH_BINS", 2)
    definitions = [Alarm("quiet", "Queue", "main", "maximum", 60, 3, "<=", 0)]
    points = series(
        "Queue", "main", [0, 0, 0, 0, 1, 0, 0, 0, None, 0, 0, 0], seconds=60
    )
    assert states(spark, points, definitions) == "IIAAOOOAIIIA"
    transitions = alarms.transitions(
        alarms.evaluate_alarms(
            make_df(spark, "metric_points", points), AS_OF, definitions
        )
    )
    assert transitions.count() == 5


def test_incident_includes_errors_logged_within_its_bins(spark):
    points = make_df(spark, "metric_points", series("FailedTasks", "etl", [1, 2, 0, 1]))
    log_records = [
        make_log(1, "ERROR", ago(minutes=20)),
        make_log(2, "ERROR", ago(minutes=11)),
        make_log(3, "ERROR", ago(minutes=10)),
    ]
    incidents = alarms.find_incidents(
        alarms.evaluate_alarms(points, AS_OF),
        make_df(spark, "log_records", log_records * 2),
        AS_OF,
    )
    assert collect_sorted_rows(incidents.drop("deployment", "alarm")) == [
        (ago(minutes=20), ago(minutes=10), 2, "OK", 2, 1),
        (ago(minutes=5), AS_OF, 1, None, 0, None),
    ]


def test_extracts_metrics_from_both_timing_formats_and_counts_with_commas(spark):
    messages = [
        "[INFO] Processing complete in 1.5 seconds",
        "ETL job completed successfully in 3 seconds",
        "Processed 1,234,567 records",
        "[WARNING] Processed 5 records",
        "Processed many records",
    ]
    points = logs.metric_points(
        make_df(
            spark, "log_records", [make_log(n, text) for n, text in enumerate(messages)]
        )
    )
    assert collect_sorted_rows(points, "metric", "metric_value") == [
        ("ProcessingTimeSeconds", 1.5),
        ("ProcessingTimeSeconds", 3.0),
        ("RecordsProcessed", 1_234_567.0),
    ]


def test_masking_covers_entire_message_and_is_idempotent(spark):
    padding = "ü\n" * 50_000
    masked = logs.mask_ids(
        make_df(
            spark,
            "log_records",
            [make_log(1, f"xclm123456789 PRV1234 {padding}Pat00000")],
        )
    )
    assert collect_sorted_rows(masked, "message", "masked_ids") == [
        (f"xclm*** PRV1234 {padding}Pat***", 2)
    ]
    assert collect_sorted_rows(logs.mask_ids(masked), "message") == collect_sorted_rows(
        masked, "message"
    )


def test_anomaly_bands_flag_spikes_and_drops_missed_by_static_thresholds(spark):
    values = [100 + hour * 7 % 11 for hour in range(60)]
    values[30], values[31], values[50] = 160, 160, 40
    points = series("Invocations", "trigger", values, seconds=3_600) + series(
        "Errors", None, [0] * 20, seconds=3_600
    )
    bands = metrics.anomaly_bands(make_df(spark, "metric_points", points))
    flagged = bands.filter(col("verdict").isin("high", "low"))
    expected_flags = {
        ago(hours=30): "high",
        ago(hours=29): "high",
        ago(hours=10): "low",
    }
    assert collect_as_dict(flagged, "bin_start", "verdict") == expected_flags
    assert bands.filter(col("verdict") == "learning").count() == 2 * 12

    for bin_start, expected in collect_sorted_rows(
        bands.filter("metric = 'Invocations'").dropna(), "bin_start", "expected"
    ):
        bin_index = 60 - (AS_OF - bin_start) // timedelta(hours=1)
        lookback_values = sorted(values[max(0, bin_index - 48) : bin_index])
        assert expected == lookback_values[(len(lookback_values) - 1) // 2]


def test_anomaly_bands_flag_missing_data_except_in_usual_idle_hours(spark):
    active_hours = [
        hours for hours in range(1, 169) if hours % 24 < 12 and hours not in (5, 6)
    ]
    points = [
        make_metric_point("Invocations", "trigger", ago(hours=hours), 100)
        for hours in active_hours
        if hours > 1
    ]
    bands = metrics.anomaly_bands(make_df(spark, "metric_points", points), until=AS_OF)
    flagged = bands.filter(
        (col("verdict") != "normal") & (col("bin_start") >= ago(days=2))
    )
    assert collect_as_dict(flagged, "bin_start", "verdict") == {
        ago(hours=hours): "low" for hours in (1, 5, 6)
    }
