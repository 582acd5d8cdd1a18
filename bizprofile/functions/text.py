"""Generic string expressions (Unicode-aware stripping, entity decoding, CSV cells)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.strip() removes: Unicode white space plus the
# information separators U+001C..U+001F.
_WS = r"[\s\x{1c}-\x{1f}]"
_STRIP = r"(?U)^" + _WS + r"+|" + _WS + r"+$"


def ustrip(c: Column) -> Column:
    """Strip leading and trailing Unicode white space (U+00A0 included)."""
    return F.regexp_replace(c, _STRIP, "")


def computed_once(c: Column, use: Callable[[Column], Column]) -> Column:
    """``use(c)``, with ``c`` computed once however often ``use`` mentions it.

    Inside higher-order functions and conditions Spark computes every mention anew.
    """
    return F.get(F.transform(F.array(c), use), 0)


def empty_to_null(c: Column) -> Column:
    return F.nullif(c, F.lit(""))


# Character references of HTML 5 for ASCII signs, which the HTML 4 decoder lacks.
HTML5_SIGNS = {
    "apos": "'", "ast": "*", "bsol": "\\", "colon": ":", "comma": ",", "commat": "@", "dollar": "$", "equals": "=",
    "excl": "!", "grave": "`", "Hat": "^", "lbrace": "{", "lbrack": "[", "lcub": "{", "lowbar": "_", "lpar": "(",
    "lsqb": "[", "NewLine": "\n", "num": "#", "percnt": "%", "period": ".", "plus": "+", "quest": "?", "rbrace": "}",
    "rbrack": "]", "rcub": "}", "rpar": ")", "rsqb": "]", "semi": ";", "sol": "/", "Tab": "\t", "verbar": "|",
}


def decode_entities(c: Column) -> Column:
    """Decode HTML character references (``&amp;``, ``&#233;``, ``&eacute;``...).

    Runs in the JVM through commons-text. NULL stays NULL and text without an
    ampersand is returned unchanged without the reflective call.
    """
    return computed_once(c, lambda text: F.when(text.contains("&"), _decoded(text)).otherwise(text))


def _decoded(c: Column) -> Column:
    # A sign's reference is split off together with what follows it, up to the next one.
    parts = F.split(c, "&(?=(?:" + "|".join(HTML5_SIGNS) + ");)")
    signs = F.create_map(*[F.lit(x) for pair in HTML5_SIGNS.items() for x in pair])
    fixed = F.array_join(F.transform(parts, lambda part, i: F.when(i == 0, part).otherwise(F.concat(
        F.element_at(signs, F.substring_index(part, ";", 1)),
        F.regexp_replace(part, "(?s)^[A-Za-z]+;", "")))), "")
    return F.call_function(
        "reflect", F.lit("org.apache.commons.text.StringEscapeUtils"), F.lit("unescapeHtml4"),
        F.when(c.rlike("&(?:" + "|".join(HTML5_SIGNS) + ");"), fixed).otherwise(c))


# One CSV cell: a double-quoted cell (with doubled quotes inside, possibly
# followed by stray text) or a run of anything but commas. Possessive loops keep
# the Java regex from recursing on long cells.
_CSV_CELL = r'(?s),((?:"(?:[^"]++|"")*+"[^,]*+)|[^,]*+)'


def csv_cells(record: Column) -> Column:
    """Split one CSV record (comma separated, ``"``-quoted) into its cells.

    Quotes are removed and doubled quotes inside a quoted cell become one. A
    record that is the empty string has no cells.
    """
    raw = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_CSV_CELL), 1)
    cells = F.transform(raw, lambda cell: F.when(
        cell.startswith('"'),
        F.replace(F.regexp_replace(cell, r'(?s)^"((?:[^"]++|"")*+)"(.*)\z', "$1$2"),
                  F.lit('""'), F.lit('"')),
    ).otherwise(cell))
    return F.when(record == "", F.array().cast("array<string>")).otherwise(cells)


def is_json_object(text: Column) -> Column:
    """Whether the text is one valid JSON object with nothing after it."""
    # Inside brackets the parser must also read what follows the object.
    listed = F.concat(F.lit("["), text, F.lit("]"))
    return F.coalesce(text.rlike(r"^\s*\{") & F.get_json_object(listed, "$").isNotNull()
                      & F.get_json_object(listed, "$[1]").isNull(), F.lit(False))


def is_missing(c: Column, dtype: str) -> Column:
    """Missing means NULL, NaN (floating columns) or the empty string (strings)."""
    if dtype in ("double", "float"):
        return c.isNull() | F.isnan(c)
    if dtype == "string":
        return c.isNull() | (c == "")
    return c.isNull()
