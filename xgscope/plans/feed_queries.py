"""Every job and query as a function of ``(spark, feeds_dir)``.

``feeds_dir`` is a folder holding the five raw feeds as Parquet tables
(season_calendar, match_feed, shot_feed, player_feed, team_payloads).
Analyses run on the warehouse those feeds load into, built once per session
by :func:`xgscope.plans.pipeline.warehouse_from_feeds`. Jobs that write
(stage CSV, processed datasets, warehouse versions, result tables) write to
fresh folders under the session's checkpoint directory.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from xgscope.functions import pydict, seasons
from xgscope.operators import clean, load, profile
from xgscope.plans import (
    analyses, feed_history, forecasts, live_season, performance, pipeline, reports, scouting, season_tables, views, xg_model,
)
from xgscope.sources import payloads, stage_csv, warehouse
from xgscope.sources.feeds import FEEDS, read_feed
from xgscope.streaming import shots as shots_stream


def _wh(spark: SparkSession, feeds_dir: str) -> warehouse.Warehouse:
    return pipeline.warehouse_from_feeds(spark, feeds_dir)


def _processed(spark: SparkSession, feeds_dir: str) -> pipeline.Processed:
    return pipeline.clean_feeds(pipeline.read_feeds(spark, feeds_dir))


# -- cleaning ---------------------------------------------------------------


def parse_dict_columns(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The match feed's five dict-text columns parsed into string maps."""
    raw = read_feed(spark, feeds_dir, "match_feed").select("id", "fetched_at", *clean.DICT_COLUMNS)
    return pydict.parse_dict_columns(raw, clean.DICT_COLUMNS)


def simplify_position(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Each raw player position with its primary role and row count."""
    return clean.simplify_positions(read_feed(spark, feeds_dir, "player_feed"))


def resolve_last_team(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Each raw team text with the last club it names and its row count."""
    return clean.resolve_last_teams(read_feed(spark, feeds_dir, "player_feed"))


def label_seasons(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Every season value of the five feeds with its label and display name."""
    values = reduce(
        DataFrame.union,
        [read_feed(spark, feeds_dir, name).select("season") for name in FEEDS],
    ).distinct()
    return values.select(
        "season", seasons.season_label("season").alias("season_label"),
        seasons.season_name("season").alias("season_name"),
    )


def clean_shots(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Processed shots."""
    return clean.clean_shots(read_feed(spark, feeds_dir, "shot_feed"))


def clean_players(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Processed players."""
    return clean.clean_players(read_feed(spark, feeds_dir, "player_feed"))


def clean_matches(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Processed matches."""
    return clean.clean_matches(read_feed(spark, feeds_dir, "match_feed"))


def clean_team_stats(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Processed team stats from the flattened team payloads."""
    history = payloads.ingest_team_history(read_feed(spark, feeds_dir, "team_payloads"))
    return clean.clean_team_stats(history)


def build_teams(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Team dimension from cleaned matches."""
    matches = clean.clean_matches(read_feed(spark, feeds_dir, "match_feed"))
    return clean.build_teams(matches, read_feed(spark, feeds_dir, "season_calendar"))


def build_seasons(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Season dimension from the season calendar."""
    return clean.build_seasons(read_feed(spark, feeds_dir, "season_calendar"))


def ingest_team_history(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """One row per team history entry and fetch of the landed team payloads."""
    return payloads.ingest_team_history(read_feed(spark, feeds_dir, "team_payloads"))


def clean_raw_feeds(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Write the six processed datasets (replacing earlier output); return the processed shots."""
    folder = warehouse.new_folder(spark, "processed")
    return pipeline.clean_and_write(spark, pipeline.read_feeds(spark, feeds_dir), folder).shots


def write_stage_csv(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Write processed shots as stage CSV twice into one folder and read it back."""
    shots = clean.clean_shots(read_feed(spark, feeds_dir, "shot_feed"))
    folder = warehouse.new_folder(spark, "stage-csv")
    stage_csv.write_stage_csv(shots, folder)
    stage_csv.write_stage_csv(shots, folder)
    return stage_csv.read_stage_csv(spark, folder, shots.schema)


# -- loading ----------------------------------------------------------------


def load_seasons(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Seasons loaded into an empty season table."""
    empty = warehouse.empty_warehouse(spark)
    incoming = clean.build_seasons(read_feed(spark, feeds_dir, "season_calendar"))
    return load.load_seasons(empty.seasons, incoming).table


def load_teams(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Teams loaded into an empty team table."""
    p = _processed(spark, feeds_dir)
    return load.load_teams(warehouse.empty_warehouse(spark).teams, p.teams).table


def latest_players(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Each player's latest season row."""
    return load.latest_players(clean.clean_players(read_feed(spark, feeds_dir, "player_feed")))


def load_players(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Players upserted into an empty player table."""
    latest = load.latest_players(clean.clean_players(read_feed(spark, feeds_dir, "player_feed")))
    return load.load_players(warehouse.empty_warehouse(spark).players, latest).table


def load_matches(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The warehouse match table after a first load."""
    return _wh(spark, feeds_dir).matches


def load_shots(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The warehouse shot table after a first load."""
    return _wh(spark, feeds_dir).shots


def load_team_match_stats(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The warehouse team-match-stats table after a first load."""
    return _wh(spark, feeds_dir).team_match_stats


def load_warehouse(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Load the feeds into a new, empty warehouse; return the load report of that run."""
    root = warehouse.new_folder(spark, "warehouse")
    staged = pipeline.clean_and_write(spark, pipeline.read_feeds(spark, feeds_dir), os.path.join(root, "_processed"))
    return pipeline.load_warehouse(spark, root, staged)


def load_report(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Report of a second load of the same feeds into the warehouse a first load built."""
    root = warehouse.new_folder(spark, "warehouse")
    staged = pipeline.clean_and_write(spark, pipeline.read_feeds(spark, feeds_dir), os.path.join(root, "_processed"))
    pipeline.load_warehouse(spark, root, staged)
    return pipeline.load_warehouse(spark, root, staged)


def refresh_warehouse(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Clean and load the feeds into a warehouse; return each table's row count afterwards."""
    return pipeline.refresh_warehouse(spark, feeds_dir, warehouse.new_folder(spark, "warehouse"))


def update_live_season(spark: SparkSession, feeds_dir: str, cut: str = "2025-12-15 00:00:00") -> DataFrame:
    """Load what was fetched before ``cut``, then bring the warehouse up to date with the rest; return match totals."""
    root = warehouse.new_folder(spark, "warehouse")
    feeds = pipeline.read_feeds(spark, feeds_dir)
    live_season.update_warehouse(spark, root, live_season.fetched(feeds, before=cut))
    return live_season.match_totals(
        live_season.update_warehouse(spark, root, live_season.fetched(feeds, since=cut))
    )


def check_constraints(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Constraint audit of the tables that a first load is about to publish."""
    return pipeline.staged_from_feeds(spark, feeds_dir)[1].audit()


# -- profiling --------------------------------------------------------------


def profile_columns(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Column types, row count and NULL counts of the shot feed."""
    return profile.profile_columns(read_feed(spark, feeds_dir, "shot_feed"))


def profile_distinct_values(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Distinct values of the shot and player feeds' categorical columns."""
    return profile.profile_distinct_values(pipeline.categorical_columns(pipeline.read_feeds(spark, feeds_dir)))


def profile_value_counts(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Value frequencies of the feeds' key categorical columns."""
    return profile.profile_value_counts(pipeline.counted_columns(pipeline.read_feeds(spark, feeds_dir)))


def profile_ranges(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Smallest and largest xG of the shot and player feeds."""
    return profile.profile_ranges(pipeline.xg_columns(pipeline.read_feeds(spark, feeds_dir)))


def multi_team_players(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Player rows naming more than one club."""
    return profile.multi_team_players(read_feed(spark, feeds_dir, "player_feed"))


def profile_dict_keys(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Keys of the match feed's dict columns and their parse failures."""
    return profile.profile_dict_keys(read_feed(spark, feeds_dir, "match_feed"), clean.DICT_COLUMNS)


def profile_sample(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The first three shot-feed rows by id, then fetch time."""
    return profile.profile_sample(read_feed(spark, feeds_dir, "shot_feed"), ["id", "fetched_at"], 3)


def profile_raw_feeds(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Column profiles of the raw datasets; the side profiles are written beside them."""
    return pipeline.profile_raw_feeds(
        pipeline.read_feeds(spark, feeds_dir), warehouse.new_folder(spark, "profile")
    )


def approx_column_profile(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Approximate distinct counts per shot-feed column."""
    return profile.approx_column_profile(read_feed(spark, feeds_dir, "shot_feed"))


def approx_xg_quantiles(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Approximate xG quartiles per situation and body part of warehouse shots."""
    return profile.approx_quantiles(_wh(spark, feeds_dir).shots, ["situation", "body_part"], "xg_value")


# -- views ------------------------------------------------------------------


def v_team_season_xg(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return views.v_team_season_xg(_wh(spark, feeds_dir))


def v_player_finishing(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return views.v_player_finishing(_wh(spark, feeds_dir))


def v_match_shadow(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return views.v_match_shadow(_wh(spark, feeds_dir))


def v_shot_situations(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return views.v_shot_situations(_wh(spark, feeds_dir))


def v_rolling_form(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return views.v_rolling_form(_wh(spark, feeds_dir))


def register_views(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Register the five views for SQL; return their row counts."""
    return views.register_views(spark, _wh(spark, feeds_dir))


# -- analyses ---------------------------------------------------------------


def team_xg_summary(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return analyses.team_xg_summary(_wh(spark, feeds_dir))


def team_overperformers(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return analyses.team_overperformers(_wh(spark, feeds_dir))


def team_underperformers(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return analyses.team_underperformers(_wh(spark, feeds_dir))


def best_conversion_per_season(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return analyses.best_conversion_per_season(_wh(spark, feeds_dir))


def top_finishers_per_season(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return analyses.top_finishers_per_season(_wh(spark, feeds_dir))


def worst_finishers(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return analyses.worst_finishers(_wh(spark, feeds_dir))


def consistent_finishers(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return analyses.consistent_finishers(_wh(spark, feeds_dir))


def match_shadow_reported(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return analyses.match_shadow_reported(_wh(spark, feeds_dir))


def lucky_wins_by_team(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return analyses.lucky_wins_by_team(_wh(spark, feeds_dir))


def verdict_distribution(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return analyses.verdict_distribution(_wh(spark, feeds_dir))


def situation_body_part(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return analyses.situation_body_part(_wh(spark, feeds_dir))


def situation_danger(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return analyses.situation_danger(_wh(spark, feeds_dir))


def penalty_takers(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return analyses.penalty_takers(_wh(spark, feeds_dir))


def situation_trend(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return analyses.situation_trend(_wh(spark, feeds_dir))


def team_form_timeline(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return analyses.team_form_timeline(_wh(spark, feeds_dir))


def peak_form(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return analyses.peak_form(_wh(spark, feeds_dir))


def form_volatility(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return analyses.form_volatility(_wh(spark, feeds_dir))


def team_match_xg_gap(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return analyses.team_match_xg_gap(_wh(spark, feeds_dir))


def run_analysis_scripts(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Write all seventeen analyses as tables; return each one's row count."""
    return pipeline.run_analysis_scripts(
        spark, _wh(spark, feeds_dir), warehouse.new_folder(spark, "analyses")
    )


# -- reports ----------------------------------------------------------------


def report_team_summary(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return reports.report_team_summary(_wh(spark, feeds_dir))


def report_player_ranking(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return reports.report_player_ranking(_wh(spark, feeds_dir))


def report_lucky_matches(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return reports.report_lucky_matches(_wh(spark, feeds_dir))


def report_rolling_form(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return reports.report_rolling_form(_wh(spark, feeds_dir))


def report_situations(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return reports.report_situations(_wh(spark, feeds_dir))


def run_report_command(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The ``situations 2023/24`` command."""
    return reports.run_report_command(_wh(spark, feeds_dir), "situations", ["2023/24"])


# -- season tables and feed checks -------------------------------------------


def audit_match_scores(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Whether each match's delivered shots account for its reported score."""
    return season_tables.audit_match_scores(
        read_feed(spark, feeds_dir, "match_feed"), read_feed(spark, feeds_dir, "shot_feed")
    )


def derive_gameweeks(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The gameweek of every match, which the feeds leave out."""
    return season_tables.derive_gameweeks(_wh(spark, feeds_dir))


def expected_points_table(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """League tables by points and by expected points."""
    return season_tables.expected_points_table(_wh(spark, feeds_dir))


def player_xg_vs_provider(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Each player's season xG from shots beside the provider's."""
    return season_tables.player_xg_vs_provider(_wh(spark, feeds_dir), clean_players(spark, feeds_dir))


def match_outcome_odds(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """How likely each match's win, draw and loss were."""
    return season_tables.match_outcome_odds(_wh(spark, feeds_dir))


def game_state_xg(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Each team's shots and xG for and against while leading, level or trailing."""
    return performance.game_state_xg(_wh(spark, feeds_dir), read_feed(spark, feeds_dir, "shot_feed"))


def finishing_luck(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """How likely each player's goal count was, given the xG of their shots."""
    return performance.finishing_luck(_wh(spark, feeds_dir))


def credit_chance_creators(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """What each passer created per club and season."""
    players = read_feed(spark, feeds_dir, "player_feed").withColumn("season_name", seasons.season_name("season"))
    return performance.credit_chance_creators(_wh(spark, feeds_dir), clean_shots(spark, feeds_dir), players)


def rate_teams(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Attack and defence ratings per team and season, corrected for opponents."""
    return performance.rate_teams(_wh(spark, feeds_dir))


def project_final_table(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Expected final points and title chances of the seasons still running."""
    wh = _wh(spark, feeds_dir)
    return forecasts.project_final_table(wh, performance.rate_teams(wh))


def train_xg_model(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Fit and save an xG model; every shot's chance by a model that has not seen its match."""
    return xg_model.train_xg_model(_wh(spark, feeds_dir).shots, warehouse.new_folder(spark, "xg-model"))


def find_similar_shooters(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The ten players whose shots are most like each player's."""
    return scouting.find_similar_shooters(_wh(spark, feeds_dir))


def keep_feed_history(spark: SparkSession, feeds_dir: str, cut: str = "2024-01-01 00:00:00") -> DataFrame:
    """Keep all delivered shots and fixtures, those fetched since ``cut`` first, and return the shots' versions."""
    root = warehouse.new_folder(spark, "feed-history")
    feeds = {name: read_feed(spark, feeds_dir, name) for name in ("shot_feed", "match_feed")}
    late = F.col("fetched_at") >= F.lit(cut).cast("timestamp_ntz")
    feed_history.keep_deliveries(spark, root, {name: df.where(late) for name, df in feeds.items()})
    feed_history.keep_deliveries(spark, root, {name: df.where(~late) for name, df in feeds.items()})
    return feed_history.feed_versions(spark, root, "shot_feed").select(
        "id", "version", "valid_from", "valid_to", "changed", "match_id", "player_id", "result", "xG", "h_goals", "a_goals"
    )


# -- streaming --------------------------------------------------------------


def _stream_shot_feed(spark: SparkSession, feeds_dir: str) -> tuple[warehouse.Warehouse, str]:
    """Stream the whole shot feed into fresh shot and match logs; return the warehouse and log root."""
    wh = _wh(spark, feeds_dir)
    root = warehouse.new_folder(spark, "shot-stream")
    schema = read_feed(spark, feeds_dir, "shot_feed").schema
    # A one-character class turns the file name into a glob, which the file stream source needs.
    source = os.path.join(feeds_dir, "shot_feed.parque[t]")
    stream = shots_stream.read_shot_stream(spark, source, schema)
    shots_stream.start_shot_stream(spark, stream, wh, root).awaitTermination()
    return wh, root


def stream_shot_ingest(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The shot table kept by the stream once the whole shot feed has streamed."""
    wh, root = _stream_shot_feed(spark, feeds_dir)
    return shots_stream.current_shots(spark, root, wh)


def stream_match_xg(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Per-match shot-xG verdicts kept by the stream once the whole shot feed has streamed."""
    wh, root = _stream_shot_feed(spark, feeds_dir)
    return shots_stream.current_match_shadow(spark, root, wh)
