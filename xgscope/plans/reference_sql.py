"""Reference SQL for DuckDB that states, independently of Spark, what queries return.

Each ``sql/<name>.sql`` file holds one query over the raw feed tables
(registered under their own names). Files ending ``.part.sql`` are shared
prefixes that rebuild the warehouse from the feeds; a query file may start
with ``-- uses: warehouse`` to be prefixed by them.
"""

from __future__ import annotations

from importlib import resources

_PREFIX_MARK = "-- uses: "


def _read(name: str) -> str:
    return resources.files("xgscope.plans").joinpath("sql", name).read_text(encoding="utf-8")


ANALYSIS_NAMES = [
    "team_xg_summary", "team_overperformers", "team_underperformers", "best_conversion_per_season",
    "top_finishers_per_season", "worst_finishers", "consistent_finishers", "match_shadow_reported",
    "lucky_wins_by_team", "verdict_distribution", "situation_body_part", "situation_danger",
    "penalty_takers", "situation_trend", "team_form_timeline", "peak_form", "form_volatility",
]
VIEW_NAMES = ["v_team_season_xg", "v_player_finishing", "v_match_shadow", "v_shot_situations", "v_rolling_form"]

# Jobs that return one row count per query they run: (their label column, the queries).
COUNTED = {
    "run_analysis_scripts": ("query", ANALYSIS_NAMES),
    "register_views": ("view", VIEW_NAMES),
}


def _counts(label: str, names: list[str], sql: dict[str, str]) -> str:
    parts = [f"SELECT '{n}' AS {label}, CAST(count(*) AS BIGINT) AS rows FROM (\n{sql[n]}\n)" for n in names]
    return "\nUNION ALL\n".join(parts)


def reference_sql() -> dict[str, str]:
    """Query name → complete DuckDB SQL text."""
    out = _file_sql()
    for name, (label, names) in COUNTED.items():
        out[name] = _counts(label, names, out)
    return out


def _file_sql() -> dict[str, str]:
    out = {}
    folder = resources.files("xgscope.plans").joinpath("sql")
    for entry in sorted(folder.iterdir(), key=lambda p: p.name):
        if not entry.name.endswith(".sql") or entry.name.endswith(".part.sql"):
            continue
        text = entry.read_text(encoding="utf-8")
        if text.startswith(_PREFIX_MARK):
            first, _, body = text.partition("\n")
            parts = [_read(f"{p.strip()}.part.sql") for p in first[len(_PREFIX_MARK):].split(",")]
            prefix = "WITH " + ",\n".join(p.strip().rstrip(",") for p in parts)
            body = body.strip()
            joiner = "\n" if body.upper().startswith("SELECT") else ",\n"
            text = prefix + joiner + body
        out[entry.name[: -len(".sql")]] = text
    return out
