"""Column functions against brute-force Python."""

from __future__ import annotations

import ast
import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
from helpers import data_dir
from pyspark.sql import functions as F

from xgscope.functions.dates import parse_kickoff
from xgscope.functions.numeric import round_float, round_ratio
from xgscope.functions.pydict import parse_pydict
from xgscope.functions.seasons import season_label, season_name
from xgscope.functions.text import last_team, null_if_missing, simplify_position, strip

# Made-up dict texts for the test, covering escapes, quotes, None, numbers and broken input.
DICT_TEXTS = [
    "{'id': '1', 'title': 'A\\xa0B', 'short_title': 'AB'}",
    "{'h': None, 'a': '1.0'}",
    "{'a': True, 'b': 1.5, 'c': -2, 'd': False}",
    "{'n': 1, 'm': 0, 'e': 1e-3, 'p': +4}",
    "{'a': [1]}",
    "{1: 'x'}",
    "{'a': 'it\\'s'}",
    "{'a': \"St. Mary's\"}",
    "{'a': 'x \"q\" y'}",
    "{'a': 'tab\\tend'}",
    "{ 'spaced' : ' keep  spaces ' , }",
    "{}",
    "junk",
    "",
    None,
    "{'id': '1', 'title': 'Ash",
    "{'a': null}",
    "{'a': nan}",
    "['not', 'a', 'dict']",
]


def _expected(text):
    """The map a dict text denotes: quoted-string keys; string, number, None, True or False values.

    Numbers keep their written text; anything else (lists, names, bare-number
    keys, broken text) makes the whole text unparseable, giving an empty map.
    """
    try:
        node = ast.parse(text, mode="eval").body if text else None
    except SyntaxError:
        return {}
    if not isinstance(node, ast.Dict):
        return {}
    out = {}
    for k, v in zip(node.keys, node.values):
        if not (isinstance(k, ast.Constant) and isinstance(k.value, str)):
            return {}
        number = v.operand if isinstance(v, ast.UnaryOp) and isinstance(v.op, (ast.UAdd, ast.USub)) else v
        if isinstance(v, ast.Constant) and (v.value is None or isinstance(v.value, (str, bool))):
            out[k.value] = None if v.value is None else str(v.value)
        elif isinstance(number, ast.Constant) and type(number.value) in (int, float):
            out[k.value] = ast.get_source_segment(text, v)
        else:
            return {}
    return out


def test_dict_parser_agrees_with_python(spark):
    feed = spark.read.parquet(data_dir("odd") + "/match_feed.parquet")
    texts = [r[0] for r in feed.select(F.explode(F.array("h", "a", "goals", "xG", "forecast"))).distinct().collect()]
    texts += DICT_TEXTS
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_pydict("t").alias("m"))
    wrong = [(t, m) for t, m in df.collect() if m != _expected(t)]
    assert wrong == []


def test_float_rounding_matches_numpy(spark):
    rng = random.Random(7)
    values = [rng.uniform(-2, 2) for _ in range(3000)] + [0.00005, 0.00015, 1.23445, -0.00005, 2.5e-5]
    values += [round(rng.uniform(0, 1), 5) for _ in range(3000)]
    df = spark.createDataFrame([(v,) for v in values], "x double").select("x", round_float("x").alias("r"))
    wrong = [(x, r) for x, r in df.collect() if r != float(np.round(x, 4))]
    assert wrong == []


def _half_away(n: int, d: int, k: int) -> Decimal:
    return (Decimal(n) / Decimal(d)).quantize(Decimal(1).scaleb(-k), rounding=ROUND_HALF_UP) if d else None


def test_ratio_rounding_is_exact(spark):
    rng = random.Random(11)
    pairs = [(rng.randint(-10**9, 10**9), rng.randint(-10**6, 10**6)) for _ in range(4000)]
    pairs += [(1, 8), (5, 2), (-5, 2), (7, 0), (0, 3), (1234995, 10**7), (-1234995, 10**7)]
    df = spark.createDataFrame(pairs, "n bigint, d bigint").select(
        "n", "d", round_ratio(F.col("n"), F.col("d"), 3, 20).alias("r")
    )
    wrong = []
    for n, d, r in df.collect():
        expected = None if d == 0 else (Decimal(n) / Decimal(d)).quantize(Decimal("0.001"), rounding=ROUND_HALF_UP)
        if r != expected:
            wrong.append((n, d, r, expected))
    assert wrong == []


def test_season_labels(spark):
    rows = [("2023",), ("1999",), ("2009",), ("23",), ("20x3",), (None,), (" 2023",)]
    df = spark.createDataFrame(rows, "s string").select("s", season_label("s"), season_name("s"))
    got = {r[0]: (r[1], r[2]) for r in df.collect()}
    assert got["2023"] == ("2023_24", "2023/24")
    assert got["1999"] == ("1999_00", "1999/00")
    assert got["2009"] == ("2009_10", "2009/10")
    assert got["23"] == got["20x3"] == got[None] == got[" 2023"] == (None, None)


def test_positions_clubs_and_missing_tokens(spark):
    rows = [("F M S",), (" d s",), ("GK",), ("S",), ("",), (None,), ("\tm\n",), ("Gk S",)]
    df = spark.createDataFrame(rows, "p string").select("p", simplify_position("p"))
    assert dict(df.collect()) == {
        "F M S": "FW", " d s": "DF", "GK": "GK", "S": "Unknown", "": "Unknown", None: "Unknown",
        "\tm\n": "MF", "Gk S": "GK",
    }
    clubs = spark.createDataFrame([("Old Club,New Club ",), ("One",), ("",), (None,), ("A, B ,\tC\t",)], "t string")
    assert dict(clubs.select("t", last_team("t")).collect()) == {
        "Old Club,New Club ": "New Club", "One": "One", "": "", None: None, "A, B ,\tC\t": "C",
    }
    tokens = spark.createDataFrame([(v,) for v in ["", "None", "NA", "null", "nan", "NaN", " ", "x"]], "v string")
    assert dict(tokens.select("v", null_if_missing("v")).collect()) == {
        "": None, "None": None, "NA": None, "null": None, "nan": None, "NaN": "NaN", " ": " ", "x": "x",
    }
    assert spark.range(1).select(strip(F.lit(" \t a b \n"))).first()[0] == "a b"


def test_kickoff_parsing(spark):
    rows = ["2023-02-30 12:00:00", "2023-03-26 01:30:00", "2023-01-01", "TBC", "", "2025-10-23T", None]
    df = spark.createDataFrame([(r,) for r in rows], "d string").select("d", parse_kickoff("d"))
    got = dict(df.collect())
    assert got["2023-03-26 01:30:00"] == dt.datetime(2023, 3, 26, 1, 30)
    assert got["2023-01-01"] == dt.datetime(2023, 1, 1)
    assert [got[k] for k in ("2023-02-30 12:00:00", "TBC", "", "2025-10-23T", None)] == [None] * 5


def test_only_one_flat_dict_parses_and_escaped_backslashes_stay(spark):
    # Made-up dict texts: trailing text, a brace too many, a nested dict, and an escaped backslash before x41.
    texts = ["{'a': '1'} x", "{'a': '1'}}", "{'a': {'b': 1}}", r"{'a': '\\x41'}", r"{'a': '\x41 {b}'}"]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, t string").select("i", parse_pydict("t").alias("m")).collect()
    assert {r["i"]: r["m"] for r in rows} == {0: {}, 1: {}, 2: {}, 3: {"a": "\\x41"}, 4: {"a": "A {b}"}}


def test_ratio_of_very_large_totals_is_exact(spark):
    units = 240_000_000_000 * 10_000
    row = spark.range(1).select(round_ratio(F.lit(units), F.lit(7 * 10**12), 4, 20).alias("r")).first()
    assert row["r"] == (Decimal(units) / (7 * 10**12)).quantize(Decimal("0.0001"), ROUND_HALF_UP)


def test_long_dicts_are_read_in_one_go(spark):
    # Made up for the test: one text of plain members, and one that an escape keeps from being plain.
    members = {f"k{i}": str(i) for i in range(8000)}
    texts = [repr(members), repr(members | {"title": "it's \\ \"so\""})]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, t string").select("i", parse_pydict("t").alias("m"))
    assert {r["i"]: len(r["m"]) for r in rows.collect()} == {0: 8000, 1: 8001}
    # Rewriting one token must not split the whole text again.
    plan = spark.createDataFrame([("{}",)], "t string").select(parse_pydict("t").alias("m"))._jdf.queryExecution().optimizedPlan().toString()
    assert "regexp_extract_all" not in plan[plan.index("lambdafunction("):]


def test_plain_numbers_and_odd_commas_read_as_python_does(spark):
    texts = ["{'a': 0}", "{'a': 10, 'b': 'x'}", "{'a': 007}", "{'a': '1', }", "{'a': 1,}", "{'a': '1',, 'b': '2'}", "{'a': 'x'}\n", "{'a': '', '': 'b'}", "{'a': 12345678901234567890123}"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_pydict("t").alias("m"))
    expected = {t: _expected(t) for t in texts if "007" not in t}
    assert {t: m for t, m in df.collect() if "007" not in t} == expected
