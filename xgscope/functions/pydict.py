"""Parse Python-literal dict text, such as ``{'id': '105', 'title': "St. Mary's"}``, into a map.

The provider's match feed stores nested objects as the ``repr`` of a Python
dict. Spark's JSON reader almost reads them, but ``None``, ``True``, a
``\\xNN`` escape or a quote inside a name would spoil the whole value, and
swapping quotes globally would break names with apostrophes. The text is
therefore split into tokens (quoted strings, words, single characters), each
token is rewritten into its JSON form, and the re-joined text is parsed as
``map<string,string>``. Most texts hold only plainly quoted strings and whole
numbers; these are JSON once their quotes are swapped, and need no tokens.
Everything runs as JVM-side expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TOKENS = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|[A-Za-z0-9_.+\-]+|\S"""
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_INVALID = "#"
"""Stand-in for a token Python would reject, so that the JSON parse fails too."""

_FLAT = r"""(?s)^\s*\{(?:'(?:[^'\\]|\\.)*+'|"(?:[^"\\]|\\.)*+"|[^'"{}])*+\}\s*$"""
"""One pair of braces around the whole text; others only inside quotes."""

_PLAIN_STRING = r"""'[^'"\\]*+'"""
_PLAIN_MEMBER = rf"{_PLAIN_STRING}: (?:{_PLAIN_STRING}|0|[1-9][0-9]*+)"
_PLAIN = rf"^\{{(?:{_PLAIN_MEMBER}, )*+{_PLAIN_MEMBER}\}}$"
"""A dict of strings without escapes or double quotes and of whole numbers."""

MAP_TYPE = "map<string,string>"


def _inner(t: Column) -> Column:
    return F.substring(t, F.lit(2), F.length(t) - 2)


def _hex_escapes(s: Column) -> Column:
    # Only an odd number of backslashes before the x escapes it.
    return F.regexp_replace(s, r"(?<!\\)((?:\\\\)*)\\x([0-9a-fA-F]{2})", r"$1\\u00$2")


def _json_token(t: Column) -> Column:
    inner = _inner(t)
    plain = ~inner.contains("\\") & ~inner.contains('"')
    single = F.when(plain, inner).otherwise(
        F.regexp_replace(F.regexp_replace(_hex_escapes(inner), r"\\'", "'"), r'(?<!\\)"', r'\\"')
    )
    double = F.when(~inner.contains("\\"), inner).otherwise(F.regexp_replace(_hex_escapes(inner), r"\\'", "'"))
    quoted = F.length(t) >= 2
    return (
        F.when(t.startswith("'") & t.endswith("'") & quoted, F.concat(F.lit('"'), single, F.lit('"')))
        .when(t.startswith('"') & t.endswith('"') & quoted, F.concat(F.lit('"'), double, F.lit('"')))
        .when(t.isin("{", "}", ":", ","), t)
        .when(t == "None", F.lit("null"))
        .when(t.isin("True", "False"), F.concat(F.lit('"'), t, F.lit('"')))
        .when(t.rlike(_NUMBER), F.concat(F.lit('"'), t, F.lit('"')))
        .otherwise(F.lit(_INVALID))
    )


def pydict_to_json(col: Column | str) -> Column:
    """Rewrite Python-literal dict text as JSON text (NULL for NULL input)."""
    c = F.col(col) if isinstance(col, str) else col
    tokens = F.regexp_extract_all(c, F.lit(_TOKENS), 0)

    def rewrite(pair: Column) -> Column:
        t, following = pair["0"], pair["1"]
        # Python allows a comma before the closing brace; JSON does not.
        trailing = (t == ",") & (following == "}")
        # Keys must be quoted strings; a bare number before a colon is a key.
        number_key = t.rlike(_NUMBER) & (following == ":")
        return F.when(trailing, F.lit("")).when(number_key, F.lit(_INVALID)).otherwise(_json_token(t))

    # Each token is paired with the next one, so that no token's rewriting has to look through the text again.
    pairs = F.arrays_zip(tokens, F.slice(tokens, 2, F.greatest(F.size(tokens), F.lit(1))))
    rewritten = F.array_join(F.transform(pairs, rewrite), "")
    return F.when(c.rlike(_PLAIN), F.translate(c, "'", '"')).when(c.rlike(_FLAT), rewritten).when(c.isNotNull(), F.lit(_INVALID))


def parse_pydict(col: Column | str) -> Column:
    """Python-literal dict text as ``map<string,string>``.

    Strings lose their quotes and have escapes decoded, numbers keep their
    written text, True/False become 'True'/'False', None becomes a NULL value.
    NULL, blank or unparseable text gives an empty map, never NULL.
    """
    parsed = F.from_json(pydict_to_json(col), MAP_TYPE)
    return F.coalesce(parsed, F.create_map().cast(MAP_TYPE))


def parses(col: Column | str) -> Column:
    """True when the text is a dict literal that parses (an empty dict included)."""
    return F.from_json(pydict_to_json(col), MAP_TYPE).isNotNull()


def parse_dict_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """Replace each named dict-text column by its parsed map."""
    return df.withColumns({c: parse_pydict(c) for c in cols})
