"""Config loading and end-to-end CLI tests, from the initial build to forecast verification."""

from dataclasses import replace
from pathlib import Path

import pytest

from gustline.cli import main
from gustline.config import PLAUSIBLE_RANGES, RunConfig, Years, load_config
from gustline.queries.definitions import resolve_definition
from gustline.sources.warehouse import DeliveryWarehouse
from tests import awkward, rows
from tests.support import assert_same_rows, run_sql, to_sorted_tuples, values

EXAMPLES = Path(__file__).parents[1] / "examples"


def write_toml(tmp_path, text, filename="settings.toml"):
    (tmp_path / filename).write_text(text)
    return str(tmp_path / filename)


def test_shared_example_config_matches_defaults():
    local_config = load_config(EXAMPLES / "local.toml")
    assert (
        load_config(EXAMPLES / "shared.toml", EXAMPLES / "local.toml") == local_config
    )


def test_later_config_files_override_earlier_ones_per_key(tmp_path):
    shared_path = write_toml(
        tmp_path,
        'output_root = "a"\nyears = {first = 2000, last = 2010}',
        "shared.toml",
    )
    override_path = write_toml(
        tmp_path, "years.last = 2005\nquality.ranges.wind_speed_ms = [0, 50]"
    )
    config = load_config(shared_path, override_path)
    assert config.quality.ranges == PLAUSIBLE_RANGES | {"wind_speed_ms": (0, 50)}
    assert config == replace(
        RunConfig("a", years=Years(2000, 2005)), quality=config.quality
    )


@pytest.mark.parametrize(
    "text, complaint",
    [
        ("air_density = 1.0", "does not set output_root"),
        ("stations.box.top = 50", "unknown settings: stations.box.top"),
        ("years = 2019", "years has the wrong shape"),
        ('development.states = "TX"', "development.states has the wrong shape"),
        ("years.first = 2030", "run backwards"),
        ('archive_root = "a"\nobservations = "b"', "not both"),
    ],
)
def test_invalid_config_raises_descriptive_error(tmp_path, text, complaint):
    with pytest.raises(ValueError, match=complaint):
        load_config(write_toml(tmp_path, text))


def test_cli_workflow_end_to_end(spark, warehouse, tmp_path, capsys):
    input_dir = awkward.write(tmp_path / "tables")
    config_path = write_toml(
        tmp_path,
        f"""
        output_root = "{warehouse.root.uri}"
        station_history = "{input_dir}/station_history.parquet"
        observations = "{input_dir}/observations.parquet"
        forecast.forest.tree_count = 2
        forecast.boosted.tree_count = 2
        """,
    )

    def run_command(name, **options):
        flags = [
            f"--{option.replace('_', '-')}={value}" for option, value in options.items()
        ]
        main([name, "-c", config_path, *flags])
        return capsys.readouterr().out

    assert '"features"' in run_command("run", goal="features")
    run_command("backfill", year=2019)
    run_command("rebuild-features", year=2019)
    assert "boosted" in run_command("train")
    run_command("forecast", version=2)
    assert set(values(warehouse.latest_forecasts.read(), "model_version")) == {2}

    log_path = f"{input_dir}/issued_forecasts.parquet"
    versions_path = f"{input_dir}/model_versions.parquet"
    run_command("publish", number=1, log=log_path, model_versions=versions_path)
    run_command("verify")
    expected_metrics = run_sql(input_dir, resolve_definition("forecast_error_metrics"))
    assert_same_rows(warehouse.published_metrics.read(), expected_metrics)

    landing_dir = str(tmp_path / "inbox")
    rows.reports(spark, [rows.report(0)]).write.parquet(landing_dir)
    run_command("correct", reports=landing_dir)
    run_command("stream-reports", into="latest", reports=landing_dir)
    assert (
        spark.read.parquet(f"{warehouse.root.uri}/streams/latest_wind/stations").count()
        == 1
    )

    release_path = f"{input_dir}/station_history_next.parquet"
    assert "removed" in run_command("refresh-stations", release=release_path)


def test_deliveries_continue_after_backfill_with_new_quality_policy(
    spark, config, tmp_path
):
    input_dir = rows.write_inputs(tmp_path / "tables", station_history=rows.LISTINGS)
    config_path = write_toml(
        tmp_path,
        f"""
        output_root = "{config.output_root}"
        station_history = "{input_dir}/station_history.parquet"
        """,
    )
    lenient_config_path = write_toml(
        tmp_path, 'quality.accepted_flags = ["1", "A"]', "lenient.toml"
    )

    def run_delivery(run_number, *reports):
        delivery_dir = str(tmp_path / f"delivery_{run_number}")
        rows.reports(spark, reports).write.parquet(delivery_dir)
        main(
            [
                "deliver",
                "-c",
                config_path,
                f"--number={run_number}",
                "--reports",
                delivery_dir,
                "--retry-delay=0",
            ]
        )

    flagged_wind = "180,1,N,0080,A"
    main(["stations", "-c", config_path])
    run_delivery(
        1,
        rows.report(0, 1),
        *(rows.report(hour, wnd=flagged_wind) for hour in (-24, 0, 24)),
    )
    main(["backfill", "-c", config_path, "-c", lenient_config_path, "--year=2019"])
    run_delivery(2, rows.report(0, 3))

    daily_df = DeliveryWarehouse(spark, config.output_root).station_daily.read()
    assert to_sorted_tuples(daily_df, "year", "last_run", "mean_speed_ms") == [
        (2019, 1, 8.0),
        (2019, 2, 4.0),
    ]


def test_catalog_queries_can_be_listed_and_results_saved(spark, tmp_path, capsys):
    main(["queries"])
    assert "stations_per_state" in capsys.readouterr().out
    input_dir = awkward.write(tmp_path / "tables")
    output_dir = str(tmp_path / "result")
    main(["query", "stations_per_state", "--data", input_dir, "--save", output_dir])
    assert_same_rows(
        spark.read.parquet(output_dir),
        run_sql(input_dir, resolve_definition("stations_per_state")),
    )
