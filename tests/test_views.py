"""Views and the analyses built on them, on a small warehouse whose results were worked out by hand.

Two teams share a name, a side has no shots, a match has equal xG, one has no date and one no shots at all, and
groups lie on both sides of the thresholds of 20, 30 and 50 shots. All of it is made up for the tests.
"""

from __future__ import annotations

from decimal import Decimal

import pytest
from helpers import frame, ts

from xgscope.plans import analyses, views
from xgscope.sources.warehouse import TABLE_SCHEMAS, Warehouse

OPEN, CORNER, SET, PENALTY = ("OpenPlay", "RightFoot"), ("FromCorner", "Head"), ("SetPiece", "Head"), ("Penalty", "RightFoot")
# match, team, player, kind, shots, xG of each, goals
SHOTS = [
    (1, 1, 10, OPEN, 20, "0.1", 2), (1, 2, 20, OPEN, 19, "0.2", 1),
    (2, 2, 20, PENALTY, 1, "0.5", 0),
    (3, 1, 11, CORNER, 10, "0.05", 1), (3, 3, 30, CORNER, 10, "0.05", 0),
    (5, 1, 10, OPEN, 20, "0.1", 2), (5, 1, 11, OPEN, 20, "0.1", 2), (5, 2, 20, SET, 30, "0.2", 0),
    *[(10 + i, 3, 30, ("OpenPlay", "LeftFoot"), 1, f"0.{i + 1}", 0) for i in range(6)],
]
# match, season, home, away, day, home goals, away goals
MATCHES = [
    (1, 1, 1, 2, "2023-08-01", 2, 1), (2, 1, 2, 1, "2023-08-08", 0, 0), (3, 1, 1, 3, None, 1, 0), (4, 1, 3, 1, "2023-08-20", 0, 0),
    (5, 2, 1, 2, "2024-08-01", 4, 0), *[(10 + i, 3, 3, 1, f"2025-08-{i + 1:02}", 0, 0) for i in range(6)],
]


@pytest.fixture(scope="module")
def wh(spark):
    shots = [
        {"match_id": m, "team_id": t, "player_id": p, "situation": kind[0], "body_part": kind[1], "xg_value": Decimal(xg), "is_goal": i < goals}
        for m, t, p, kind, n, xg, goals in SHOTS for i in range(n)
    ]
    rows = {
        "seasons": [{"season_id": i, "season_name": s, "league": "L"} for i, s in ((1, "2023/24"), (2, "2024/25"), (3, "2025/26"))],
        "teams": [{"team_id": 1, "team_name": "Alpha"}, {"team_id": 2, "team_name": "Beta"}, {"team_id": 3, "team_name": "Beta"}],
        "players": [{"player_id": p, "full_name": f"Player {p}", "position": "FW"} for p in (10, 11, 20, 30)],
        "matches": [
            {"match_id": m, "season_id": s, "home_team_id": h, "away_team_id": a, "match_date": day and ts(day), "home_goals": hg, "away_goals": ag}
            for m, s, h, a, day, hg, ag in MATCHES
        ],
        "shots": [{"shot_id": i, **s} for i, s in enumerate(shots)],
        "team_match_stats": [],
    }
    return Warehouse(**{t: frame(spark, ddl, rows[t]) for t, ddl in TABLE_SCHEMAS.items()})


def values(df, *columns: str) -> list[tuple]:
    """Rows in order, decimals as text."""
    return [tuple(str(v) if isinstance(v, Decimal) else v for v in r) for r in df.select(*columns).collect()]


def test_team_seasons_merge_namesakes(wh):
    columns = ["team_name", "season_name", "total_shots", "total_xg", "actual_goals", "xg_delta", "conversion_ratio"]
    assert values(analyses.team_xg_summary(wh), *columns) == [
        ("Alpha", "2023/24", 30, "2.50", 3, "0.50", "1.200"), ("Beta", "2023/24", 30, "4.80", 1, "-3.80", "0.208"),
        ("Alpha", "2024/25", 40, "4.00", 4, "0.00", "1.000"), ("Beta", "2024/25", 30, "6.00", 0, "-6.00", "0.000"),
        ("Beta", "2025/26", 6, "2.10", 0, "-2.10", "0.000"),
    ]
    assert values(analyses.best_conversion_per_season(wh), "season_name", "team_name") == [
        ("2023/24", "Alpha"), ("2024/25", "Alpha"), ("2025/26", "Beta")
    ]


def test_finishers_of_twenty_shots_are_ranked_with_ties(wh):
    ranked = values(views.v_player_finishing(wh).orderBy("season_name", "player_id"), "season_name", "player_id", "shots", "goals", "xg_delta", "season_rank")
    assert ranked == [
        ("2023/24", 10, 20, 2, "0.00", 1), ("2023/24", 20, 20, 1, "-3.30", 2),
        ("2024/25", 10, 20, 2, "0.00", 1), ("2024/25", 11, 20, 2, "0.00", 1), ("2024/25", 20, 30, 0, "-6.00", 3),
    ]
    assert [r[0] for r in values(analyses.top_finishers_per_season(wh, max_rank=2), "full_name")] == ["Player 10", "Player 20", "Player 10", "Player 11"]
    assert values(analyses.worst_finishers(wh, k=1), "full_name", "season_name", "xg_delta") == [("Player 20", "2024/25", "-6.00")]


def test_match_verdicts_with_equal_and_missing_xg(wh):
    shadow = {r[0]: r[1:] for r in values(views.v_match_shadow(wh), "match_id", "home_xg", "away_xg", "actual_winner", "xg_winner", "verdict")}
    assert sorted(shadow) == [1, 2, 3, 5, *range(10, 16)]
    assert shadow[1] == ("2.00", "3.80", "home", "away", "home_lucky_win")
    assert shadow[2] == ("0.50", None, "draw", "draw", "draw_matched_xg")
    assert shadow[3] == ("0.50", "0.50", "home", "draw", "draw_matched_xg")
    assert shadow[5] == ("4.00", "6.00", "home", "away", "home_lucky_win")
    assert values(analyses.lucky_wins_by_team(wh), "team_name", "lucky_wins") == [("Alpha", 2)]
    assert values(analyses.verdict_distribution(wh), "verdict", "matches", "pct") == [("draw_matched_xg", 8, "80.0"), ("home_lucky_win", 2, "20.0")]


def test_situations_from_thirty_and_fifty_shots_on(wh):
    columns = ["situation", "body_part", "season_name", "shots", "goals", "avg_xg_per_shot", "actual_conv_rate", "verdict"]
    assert values(views.v_shot_situations(wh).orderBy("situation", "season_name"), *columns) == [
        ("OpenPlay", "RightFoot", "2023/24", 39, 3, "0.1487", "0.0769", "under_expected"),
        ("OpenPlay", "RightFoot", "2024/25", 40, 4, "0.1000", "0.1000", "on_expected"),
        ("SetPiece", "Head", "2024/25", 30, 0, "0.2000", "0.0000", "under_expected"),
    ]
    assert values(analyses.situation_body_part(wh), "situation", "shots", "avg_xg_per_shot", "actual_conv_rate") == [("OpenPlay", 79, "0.1241", "0.0886")]


def test_form_runs_over_seasons_and_puts_undated_matches_last(wh):
    form = views.v_rolling_form(wh).orderBy("team_id", "season_name", "match_num")
    rolling = {(r[0], r[1]): r[2:] for r in values(form, "team_id", "match_id", "match_xg", "rolling_5_xg", "rolling_5_goals", "rolling_5_shots", "match_num")}
    assert {m: r for (t, m), r in rolling.items() if t == 1} == {
        1: ("2.000", "2.000", 2, 20, 1), 5: ("4.000", "6.000", 6, 60, 1), 3: ("0.500", "6.500", 7, 70, 2)
    }
    assert [rolling[3, m][1] for m in (10, 11, 12, 13, 14, 15, 3)] == ["0.100", "0.300", "0.600", "1.000", "1.500", "2.000", "2.300"]
    assert values(analyses.peak_form(wh), "team_name", "season_name", "match_num", "rolling_5_xg", "rolling_5_goals") == [
        ("Beta", "2025/26", 6, "2.00", 0), ("Beta", "2025/26", 5, "1.50", 0)
    ]
