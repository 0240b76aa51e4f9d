"""Feed history against a replay of each id's deliveries; the rows are made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict

from helpers import data_dir, frame, rows_of, ts

from xgscope.plans import feed_queries
from xgscope.plans.feed_history import feed_as_of, feed_versions, keep_deliveries

DDL = "id bigint, fetched_at timestamp_ntz, xG double, Y double, result string"


def deliveries() -> list[dict]:
    rng = random.Random(9)
    rows = {}
    for _ in range(300):
        key = (rng.randint(1, 40), ts(f"2024-01-{rng.randint(1, 28):02}"))
        rows[key] = {"id": key[0], "fetched_at": key[1], "xG": rng.choice([0.1, 0.2, None]), "Y": 0.5, "result": rng.choice(["Goal", None])}
    return [*rows.values(), *list(rows.values())[:20]]


def replay(rows: list[dict]) -> set[tuple]:
    by_id = defaultdict(dict)
    for r in rows:
        by_id[r["id"]][r["fetched_at"]] = r
    out = set()
    for key, times in by_id.items():
        versions, before = [], None
        for time in sorted(times):
            row = times[time]
            changed = () if before is None else tuple(c for c in ("Y", "result", "xG") if row[c] != before[c])
            if before is None or changed:
                versions.append((time, changed, row))
            before = row
        for i, (time, changed, row) in enumerate(versions):
            end = versions[i + 1][0] if i + 1 < len(versions) else None
            out.add((key, i + 1, time, end, changed, row["Y"], row["result"], row["xG"]))
    return out


def test_versions_do_not_depend_on_runs_or_order(spark, tmp_path):
    rows = deliveries()
    expected = replay(rows)
    random.Random(1).shuffle(rows)
    for runs in (1, 3):
        root = str(tmp_path / str(runs))
        for i in range(runs):
            keep_deliveries(spark, root, {"shots": frame(spark, DDL, rows[i::runs])})
        found = feed_versions(spark, root, "shots").collect()
        assert {(*r[:4], tuple(r[4]), *r[5:]) for r in map(tuple, found)} == expected and len(found) == len(expected)
    now = {(r[0], r[5], r[6], r[7]) for r in expected if r[2] <= ts("2024-01-15") and (r[3] is None or r[3] > ts("2024-01-15"))}
    assert {(r["id"], r["Y"], r["result"], r["xG"]) for r in feed_as_of(spark, root, "shots", "2024-01-15").collect()} == now


def test_history_of_the_feeds_has_no_gaps(spark):
    found = feed_queries.keep_feed_history(spark, data_dir("odd"))
    assert found.where("(version = 1) != (size(changed) = 0) or valid_to <= valid_from").count() == 0
    starts = found.where("version > 1").select("id", "valid_from")
    assert starts.count() > 0
    assert rows_of(starts) == rows_of(found.where("valid_to is not null").select("id", "valid_to"))
