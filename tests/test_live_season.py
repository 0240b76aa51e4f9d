"""A warehouse updated fetch by fetch equals one loaded from all fetches at once."""

from __future__ import annotations

from helpers import data_dir, rows_of

from xgscope.operators import load
from xgscope.plans import live_season, pipeline
from xgscope.sources.warehouse import empty_warehouse, read_warehouse


def _tables(wh):
    """Rows per table, with season ids replaced by what they stand for."""
    names = wh.seasons.select("season_id", "season_name", "league")
    tables = {**wh.tables(), "seasons": wh.seasons.drop("season_id")}
    tables["matches"] = wh.matches.join(names, "season_id").drop("season_id")
    return {name: rows_of(df) for name, df in tables.items()}


def test_split_fetches_give_the_tables_of_one_load(spark, tmp_path):
    cut = "2025-12-15 00:00:00"
    feeds = pipeline.read_feeds(spark, data_dir("odd"))
    whole = str(tmp_path / "whole")
    pipeline.load_warehouse(spark, whole, pipeline.clean_and_write(spark, feeds, str(tmp_path / "processed")))
    expected = _tables(read_warehouse(spark, whole))

    root = str(tmp_path / "live")
    early = _tables(live_season.update_warehouse(spark, root, live_season.fetched(feeds, before=cut)))
    assert early["matches"] != expected["matches"]
    late = live_season.fetched(feeds, since=cut)
    assert _tables(live_season.update_warehouse(spark, root, late)) == expected
    assert _tables(live_season.update_warehouse(spark, root, late)) == expected


def test_shots_reduced_to_one_row_each_are_not_shuffled_again(spark):
    shots = pipeline.clean_feeds(pipeline.read_feeds(spark, data_dir("odd"))).shots
    none = empty_warehouse(spark)
    table = load.load_shots(none.shots, shots.select(*load.SHOT_SOURCE), none.teams, none.matches, none.players, reduced=True).table
    plan = table._jdf.queryExecution().optimizedPlan().toString()
    assert [step for step in ("Aggregate", "Repartition", "Join") if step in plan] == []
