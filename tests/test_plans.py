"""Plan checks: no Python UDF, no nested-loop or cartesian join, filters reach the scan."""

from __future__ import annotations

from helpers import data_dir
import pytest

from xgscope.plans import feed_queries

QUERIES = [
    "team_xg_summary", "top_finishers_per_season", "consistent_finishers", "match_shadow_reported",
    "verdict_distribution", "situation_danger", "penalty_takers", "team_form_timeline", "peak_form",
    "form_volatility", "v_match_shadow", "v_rolling_form", "report_rolling_form", "team_match_xg_gap",
    "audit_match_scores", "derive_gameweeks", "expected_points_table", "player_xg_vs_provider", "match_outcome_odds",
    "check_constraints", "clean_matches", "build_teams", "profile_dict_keys", "approx_column_profile",
]
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "PythonUDF", "BroadcastNestedLoopJoin", "CartesianProduct"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", QUERIES)
def test_plan_stays_in_the_jvm_without_pairwise_joins(spark, name):
    plan = _plan(getattr(feed_queries, name)(spark, data_dir("odd")))
    assert [f for f in FORBIDDEN if f in plan] == []


def test_penalty_filter_reaches_the_scan(spark):
    plan = _plan(feed_queries.penalty_takers(spark, data_dir("odd")))
    assert "PushedFilters: [IsNotNull(situation), EqualTo(situation,Penalty)" in plan


def test_game_states_read_the_shot_feed_once(spark):
    plan = _plan(feed_queries.game_state_xg(spark, data_dir("odd")))
    assert len([line for line in plan.splitlines() if "FileScan" in line and "fetched_at" in line]) == 1
