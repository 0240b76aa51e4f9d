"""Match odds against every possible outcome of a few shots, and their laws on whole feeds."""

from __future__ import annotations

from itertools import product
from math import prod

import pytest
from helpers import data_dir

from xgscope.plans import feed_queries, season_tables
from xgscope.sources.warehouse import Warehouse, empty_warehouse


def odds(spark, shots: list[tuple[int, float]]) -> dict[int, tuple]:
    """Odds of match 1 (team 10 at home to team 20) with shots of (team, xG), by match."""
    wh = empty_warehouse(spark).tables()
    rows = [(i, 1, 5, team, xg) for i, (team, xg) in enumerate(shots)]
    wh["shots"] = spark.createDataFrame(rows, "shot_id long, match_id long, player_id long, team_id long, xg_value double")
    wh["matches"] = spark.createDataFrame(
        [(1, 10, 20, 2, 1)], "match_id long, home_team_id long, away_team_id long, home_goals int, away_goals int"
    )
    return {r["match_id"]: (r["home_win"], r["draw"], r["away_win"]) for r in season_tables.match_outcome_odds(Warehouse(**wh)).collect()}


def test_odds_equal_the_sum_over_all_outcomes(spark):
    shots = [(10, 0.3), (20, 0.76), (10, 0.05), (20, 0.1), (10, 1.2), (20, -0.5), (30, 0.9)]
    sides = [(t, min(1, max(0, p))) for t, p in shots if t != 30]
    expected = [0.0, 0.0, 0.0]
    for scored in product([0, 1], repeat=len(sides)):
        lead = sum(s if t == 10 else -s for s, (t, _) in zip(scored, sides, strict=True))
        expected[1 - (lead > 0) + (lead < 0)] += prod(p if s else 1 - p for s, (_, p) in zip(scored, sides, strict=True))
    assert odds(spark, shots)[1] == pytest.approx(expected, abs=1e-12)


def test_odds_of_a_side_without_shots_and_of_strangers_only(spark):
    assert odds(spark, [(20, 0.25)])[1] == pytest.approx((0, 0.75, 0.25))
    assert odds(spark, [(30, 0.25)]) == {}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_odds_sum_to_one(spark, folder):
    found = feed_queries.match_outcome_odds(spark, data_dir(folder))
    assert found.count() > 0
    assert found.where("home_win is null or abs(home_win + draw + away_win - 1) > 1e-9").count() == 0
