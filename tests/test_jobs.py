"""End-to-end jobs: restartable refresh, report command, registered views and profile side outputs."""

from __future__ import annotations

import os
from dataclasses import replace

import pytest
from helpers import data_dir, rows_of
from pyspark.sql import functions as F

from xgscope.plans import analyses, pipeline, reports, views
from xgscope.sources import warehouse
from xgscope.sources.feeds import FEEDS, feed_path


def test_refresh_after_a_stopped_run_equals_one_clean_run(spark, tmp_path):
    feeds = data_dir("odd")
    clean_root = str(tmp_path / "clean")
    expected = rows_of(pipeline.refresh_warehouse(spark, feeds, clean_root))

    root = str(tmp_path / "restarted")
    staged = pipeline.clean_and_write(spark, pipeline.read_feeds(spark, feeds), os.path.join(root, "_processed"))
    # A run stopped before it published: tables written, nothing committed.
    assert pipeline.stage_load(spark, root, staged).warehouse.shots.count() > 0
    assert warehouse.current_version(spark, root) is None
    assert all(df.count() == 0 for df in warehouse.read_warehouse(spark, root).tables().values())

    assert rows_of(pipeline.refresh_warehouse(spark, feeds, root)) == expected
    assert rows_of(pipeline.refresh_warehouse(spark, feeds, root)) == expected
    first = warehouse.read_warehouse(spark, clean_root)
    again = warehouse.read_warehouse(spark, root)
    for table in warehouse.TABLES:
        assert rows_of(getattr(first, table)) == rows_of(getattr(again, table))


@pytest.fixture(scope="module")
def odd_wh(spark):
    return pipeline.warehouse_from_feeds(spark, data_dir("odd"))


def test_report_command_selects_and_rejects(spark, odd_wh):
    assert rows_of(reports.run_report_command(odd_wh, "team-summary", ["2023/24"])) == rows_of(
        reports.report_team_summary(odd_wh, "2023/24")
    )
    assert rows_of(reports.run_report_command(odd_wh, "players", ["2023/24", "3"])) == rows_of(
        reports.report_player_ranking(odd_wh, "2023/24", 3)
    )
    team = analyses.busiest_team(odd_wh).first()["team_name"]
    assert rows_of(reports.run_report_command(odd_wh, "form", [team, "2023/24"])) == rows_of(
        reports.report_rolling_form(odd_wh, team, "2023/24")
    )
    for command, args in (("standings", ["2023/24"]), ("team-summary", []), ("lucky", []), ("form", [])):
        with pytest.raises(reports.UsageError):
            reports.run_report_command(odd_wh, command, args)


def test_registered_views_answer_sql(spark, odd_wh):
    counts = {r["view"]: r["rows"] for r in views.register_views(spark, odd_wh).collect()}
    assert set(counts) == set(views.VIEWS)
    for name, build in views.VIEWS.items():
        assert counts[name] == build(odd_wh).count()
    lucky = spark.sql("SELECT * FROM v_match_shadow WHERE verdict LIKE '%lucky%'")
    assert rows_of(lucky) == rows_of(views.v_match_shadow(odd_wh).filter("verdict LIKE '%lucky%'"))


def test_profile_writes_its_side_outputs(spark, tmp_path):
    folder = str(tmp_path / "profile")
    columns = pipeline.profile_raw_feeds(pipeline.read_feeds(spark, data_dir("odd")), folder)
    assert {r["dataset"] for r in columns.collect()} == {"matches", "shots", "players", "team_stats"}
    for name in ("distinct_values", "value_counts", "xg_ranges", "multi_team_players", "dict_keys", "sample_shots"):
        assert spark.read.parquet(os.path.join(folder, name)).count() > 0


def test_command_line_refreshes_and_reports(spark, tmp_path, capsys):
    from xgscope.cli import main

    root = str(tmp_path / "warehouse")
    assert main(["refresh", data_dir("sf0.001"), root]) == 0
    assert warehouse.current_version(spark, root) == 1
    assert main(["report", root, "situations", "2023/24"]) == 0
    assert "avg_xg_per_shot" in capsys.readouterr().out
    assert main(["report", root, "standings"]) == 2
    assert "unknown command" in capsys.readouterr().err


def test_a_figure_too_large_for_its_column_refuses_the_load(spark, tmp_path):
    staged = pipeline.clean_and_write(spark, pipeline.read_feeds(spark, data_dir("odd")), str(tmp_path / "processed"))
    matches = staged.matches.withColumn("home_xg", F.lit(123.4))
    with pytest.raises(pipeline.ConstraintViolation, match="matches.precision_home_xg"):
        pipeline.load_warehouse(spark, str(tmp_path / "warehouse"), replace(staged, matches=matches))
    assert warehouse.current_version(spark, str(tmp_path / "warehouse")) is None


def test_situations_report_defaults_to_one_season_and_ranks_must_be_numbers(odd_wh):
    assert rows_of(reports.run_report_command(odd_wh, "situations")) == rows_of(reports.report_situations(odd_wh, "2023/24"))
    with pytest.raises(reports.UsageError):
        reports.run_report_command(odd_wh, "players", ["2023/24", "abc"])


def test_changed_feeds_are_loaded_again(spark, tmp_path):
    feeds = str(tmp_path / "feeds")
    for name in FEEDS:
        spark.read.parquet(feed_path(data_dir("sf0.001"), name)).write.parquet(feed_path(feeds, name))
    before = pipeline.warehouse_from_feeds(spark, feeds).shots.count()
    extra = spark.read.parquet(feed_path(feeds, "shot_feed")).withColumn("id", F.col("id") + 10**12)
    extra.write.mode("append").parquet(feed_path(feeds, "shot_feed"))
    assert pipeline.warehouse_from_feeds(spark, feeds).shots.count() == 2 * before


def test_analyses_in_a_row_share_their_sums(spark, odd_wh, tmp_path):
    folder = str(tmp_path / "analyses")
    counts = {r["query"]: r["rows"] for r in pipeline.run_analysis_scripts(spark, odd_wh, folder).collect()}
    assert set(counts) == set(analyses.ANALYSES)
    for name in ("team_xg_summary", "consistent_finishers", "verdict_distribution", "peak_form"):
        written = rows_of(spark.read.parquet(os.path.join(folder, name)))
        assert written == rows_of(analyses.ANALYSES[name](odd_wh)) and len(written) == counts[name]

    # With the sums written, these read neither the shots nor the finer sums again.
    summed = views.write_sums(odd_wh, str(tmp_path / "sums"))
    for name in ("team_xg_summary", "worst_finishers", "verdict_distribution", "form_volatility"):
        assert not [f for f in analyses.ANALYSES[name](summed).inputFiles() if "/shots/" in f or "/shot_totals/" in f]
