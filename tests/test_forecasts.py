"""Season projections, the xG model and similar shooters; teams, players and figures are made up for the tests."""

from __future__ import annotations

import itertools
import math
import random
import threading
from collections import Counter, defaultdict
from dataclasses import replace
from decimal import Decimal

import pytest
from helpers import frame
from pyspark.sql import functions as F

from xgscope.plans import forecasts, scouting, xg_model
from xgscope.sources.warehouse import TABLE_SCHEMAS, empty_warehouse

RATING_DDL = "league string, season_name string, team_id long, attack double, leak double, base double, home_edge double"


def result_odds(home: float, away: float) -> list[float]:
    """Chances of a home win, a draw and an away win of independent Poisson goals."""
    goals = range(60)
    chance = {(h, a): math.exp(-home - away) * home**h * away**a / math.factorial(h) / math.factorial(a) for h in goals for a in goals}
    return [sum(p for (h, a), p in chance.items() if wanted(h, a)) for wanted in (lambda h, a: h > a, lambda h, a: h == a, lambda h, a: h < a)]


def test_projection_equals_all_ends_of_the_season(spark):
    ratings = {1: (0.5, -0.2), 2: (-3.0, 0.1), 3: (0.1, 0.3)}
    played = [(1, 2, 1, 0), (2, 1, 2, 2), (3, 4, 0, 1), (4, 3, 1, 1)]
    to_play = [(1, 3), (1, 3), (2, 1), (2, 4), (4, 1)]
    matches = [{"season_id": 1, "home_team_id": h, "away_team_id": a, "home_goals": x, "away_goals": y} for h, a, x, y in played]
    matches += [{"season_id": 1, "home_team_id": h, "away_team_id": a, "home_goals": 1 if h == 2 else None} for h, a in to_play]
    # Season 2 is over, season 3 has no ratings, and in season 4 nobody can catch team 1.
    matches += [{"season_id": 2, "home_team_id": 1, "away_team_id": 2, "home_goals": 1, "away_goals": 1}, {"season_id": 3, "home_team_id": 1, "away_team_id": 2}]
    matches += [{"season_id": 4, "home_team_id": 1, "away_team_id": 2, "home_goals": 1, "away_goals": 0}] * 2 + [{"season_id": 4, "home_team_id": 2, "away_team_id": 3}]
    seasons = [{"season_id": i, "season_name": f"S{i}", "league": "L"} for i in range(1, 5)]
    wh = replace(
        empty_warehouse(spark), matches=frame(spark, TABLE_SCHEMAS["matches"], matches), seasons=frame(spark, TABLE_SCHEMAS["seasons"], seasons),
        teams=frame(spark, TABLE_SCHEMAS["teams"], [{"team_id": i, "team_name": "Twins"} for i in range(1, 5)]),
    )
    rated = [("L", s, team, *figures, 1.2, 0.3) for s in ("S1", "S2", "S4") for team, figures in ratings.items()]
    found = {(r["season_name"], r["team_id"]): r for r in forecasts.project_final_table(wh, spark.createDataFrame(rated, RATING_DDL)).collect()}

    points, left = Counter({1: 4, 2: 1, 3: 1, 4: 4}), Counter(t for pair in to_play for t in pair)
    odds = []
    for home, away in to_play:
        (attack, leak), (their_attack, their_leak) = ratings.get(home, (0, 0)), ratings.get(away, (0, 0))
        odds.append(result_odds(max(0, 1.5 + attack + their_leak), max(0, 1.2 + their_attack + leak)))
    expected, titles = Counter(), Counter()
    for results in itertools.product(range(3), repeat=len(to_play)):
        chance, end = math.prod(o[r] for o, r in zip(odds, results, strict=True)), Counter(points)
        for (home, away), result in zip(to_play, results, strict=True):
            end[home] += (3, 1, 0)[result]
            end[away] += (0, 1, 3)[result]
        first = [team for team in end if end[team] == max(end.values())]
        for team in end:
            expected[team] += chance * end[team]
            titles[team] += chance * (team in first) / len(first)
    assert {key for key in found if key[0] != "S4"} == {("S1", team) for team in points}
    for team in points:
        row = found["S1", team]
        assert (row["points"], row["matches_left"], row["team_name"]) == (points[team], left[team], "Twins")
        assert row["expected_points"] == pytest.approx(expected[team], abs=1e-9)
        assert row["title_chance"] == pytest.approx(titles[team], abs=0.01)
    assert {team: found["S4", team]["title_chance"] for team in (1, 2, 3)} == {1: 1, 2: 0, 3: 0}


def made_up_shots(spark, count: int = 4000):
    """Shots whose chance of scoring falls with the distance; every tenth lacks its place, and some lack everything."""
    rng, rows = random.Random(4), []
    for i in range(count):
        x = rng.uniform(0.7, 0.99)
        place = {"x_coord": Decimal(str(round(x, 4))), "y_coord": Decimal("0.5000"), "minute": i % 90} if i % 10 else {}
        how = {"situation": "OpenPlay", "body_part": rng.choice(["Head", "RightFoot"]), "last_action": rng.choice(["Pass", None])} if i % 100 else {}
        rows.append({"shot_id": i, "match_id": i // 20, "is_goal": rng.random() < math.exp(-(1 - x) * 12), "xg_value": Decimal("0.1000"), **place, **how})
    return rows, frame(spark, TABLE_SCHEMAS["shots"], rows)


def test_xg_model_scores_each_shot_without_its_match(spark, tmp_path):
    rows, shots = made_up_shots(spark)
    found = {r["shot_id"]: r["xg_model"] for r in xg_model.train_xg_model(shots, str(tmp_path / "a")).collect()}
    assert len(found) == len(rows) and all(0 < p < 1 for p in found.values())

    def loss(chance) -> float:
        return -sum(math.log(chance(r) if r["is_goal"] else 1 - chance(r)) for r in rows) / len(rows)

    share = sum(r["is_goal"] for r in rows) / len(rows)
    assert loss(lambda r: found[r["shot_id"]]) < 0.85 * loss(lambda r: share)
    assert sum(found.values()) == pytest.approx(share * len(rows), rel=0.05)

    turned = shots.withColumn("is_goal", F.when(F.col("match_id") == 7, ~F.col("is_goal")).otherwise(F.col("is_goal")))
    again = {r["shot_id"]: r["xg_model"] for r in xg_model.train_xg_model(turned, str(tmp_path / "b")).collect()}
    assert [again[i] for i in range(140, 160)] == pytest.approx([found[i] for i in range(140, 160)], abs=1e-9)
    assert again != found

    new = {r["shot_id"]: r["xg_model"] for r in xg_model.score_new_shots(shots.drop("is_goal").where("match_id = 7"), str(tmp_path / "a")).collect()}
    assert [new[i] for i in range(140, 160)] == pytest.approx([found[i] for i in range(140, 160)], abs=0.1)


def test_xg_model_of_a_single_match_or_no_shots(spark, tmp_path):
    _, shots = made_up_shots(spark, 20)
    assert {round(r["xg_model"], 3) for r in xg_model.train_xg_model(shots, str(tmp_path / "one")).collect()} == {0.1}
    assert xg_model.train_xg_model(shots.limit(0), str(tmp_path / "none")).count() == 0


def test_xg_model_keeps_no_shots_in_memory_while_it_is_fitted(spark, tmp_path):
    _, shots = made_up_shots(spark, 400)
    kept, done = set(), threading.Event()

    def watch():
        while not done.wait(0.01):
            kept.update(spark.sparkContext._jsc.getPersistentRDDs().keySet())

    before = set(spark.sparkContext._jsc.getPersistentRDDs().keySet())
    watcher = threading.Thread(target=watch)
    watcher.start()
    try:
        xg_model.train_xg_model(shots, str(tmp_path / "m"))
    finally:
        done.set()
        watcher.join()
    assert kept <= before


@pytest.fixture(scope="module")
def shooters(spark):
    """Players with their own habits, one of them with far more shots, one with too few, and two alike."""
    rng, rows = random.Random(8), []
    for player in range(121):
        habit = random.Random(player // 2 if player < 4 else player)
        favourites = [(habit.choice(["OpenPlay", "SetPiece", None]), habit.choice(["Head", None]), habit.randint(6, 9), habit.randint(3, 6)) for _ in range(6)]
        for i in range(5000 if player == 9 else 19 if player == 120 else 24 + player % 40):
            situation, part, x, y = favourites[i % 6] if player < 4 else rng.choice(favourites)
            rows.append({"player_id": player, "situation": situation, "body_part": part, "x_coord": Decimal(x) / 10 + Decimal("0.0500") if part else None, "y_coord": Decimal(y) / 10})
    return rows, replace(empty_warehouse(spark), shots=frame(spark, TABLE_SCHEMAS["shots"], rows))


def true_similarities(rows: list[dict]) -> dict:
    profiles = defaultdict(Counter)
    for r in rows:
        profiles[r["player_id"]][r["situation"], r["body_part"], r["x_coord"] and int(r["x_coord"] * 10), int(r["y_coord"] * 10)] += 1
    profiles = {p: cells for p, cells in profiles.items() if cells.total() >= 20}
    size = {p: math.sqrt(sum(n * n for n in cells.values())) for p, cells in profiles.items()}
    return {p: {q: sum(n * theirs[c] for c, n in ours.items()) / size[p] / size[q] for q, theirs in profiles.items() if q != p} for p, ours in profiles.items()}


@pytest.mark.parametrize(("group_size", "probes", "enough"), [(1000, 12, 1.0), (10, 8, 0.95)])
def test_similar_shooters_equal_brute_force(shooters, group_size, probes, enough):
    rows, wh = shooters
    truth, close = true_similarities(rows), []
    found = scouting.find_similar_shooters(wh, group_size=group_size, probes=probes).collect()
    assert {(r["player_id"], r["rank"]) for r in found} == {(p, rank) for p in truth for rank in range(1, 11)}
    assert len({(r["player_id"], r["similar_id"]) for r in found}) == len(found)
    for r in found:
        others = truth[r["player_id"]]
        assert r["similarity"] == pytest.approx(others[r["similar_id"]], abs=1e-12)
        close.append(r["similarity"] >= sorted(others.values(), reverse=True)[r["rank"] - 1] - (0.02 if enough < 1 else 1e-12))
    assert sum(close) >= enough * len(close)


def test_similar_shooters_of_few_players(shooters, spark):
    rows, wh = shooters
    few = replace(wh, shots=wh.shots.where("player_id in (0, 1, 120)"))
    assert {(r["player_id"], r["rank"], r["similar_id"]) for r in scouting.find_similar_shooters(few).collect()} == {(0, 1, 1), (1, 1, 0)}
    assert scouting.find_similar_shooters(empty_warehouse(spark)).count() == 0
