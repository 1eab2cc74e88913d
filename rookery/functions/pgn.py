"""Column expressions over game text (PGN movetext).

Everything is done with Spark's regular-expression and array built-ins, so a
game's text is parsed inside the JVM, one row at a time, with no Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A clock tag: hours, two-digit minutes and seconds, an optional single tenth.
CLOCK_TAG = r"\[%clk (\d+:\d{2}:\d{2}(?:\.\d)?)\]"

# Move-number markers: 'N. ' for White's plies and 'N... ' for Black's.
WHITE_MARKER = r"(\d+)\. "
BLACK_MARKER = r"(\d+)\.\.\. "

# Result tokens that close the movetext.
RESULT_TOKENS = ("1-0", "0-1", "1/2-1/2", "*")


def clock_texts(pgn: Column) -> Column:
    """All clock readings, left to right, as 'H:MM:SS[.d]' text; an empty array when there are none."""
    return F.coalesce(F.regexp_extract_all(pgn, F.lit(CLOCK_TAG), 1), F.array().cast("array<string>"))


def clock_seconds(text: Column) -> Column:
    """Seconds from 'H:MM:SS[.d]'."""
    parts = F.split(text, ":")
    return (parts.getItem(0).cast("double") * 3600
            + parts.getItem(1).cast("double") * 60
            + parts.getItem(2).cast("double"))


def _max_marker(pgn: Column, pattern: str) -> Column:
    found = F.regexp_extract_all(pgn, F.lit(pattern), 1)
    nums = F.transform(found, lambda x: x.cast("long"))
    return F.coalesce(F.array_max(nums), F.lit(0).cast("long"))


def written_plies(pgn: Column) -> Column:
    """Plies the movetext announces: the last 'N. ' number plus the last 'N... ' number, 0 when absent."""
    return _max_marker(pgn, WHITE_MARKER) + _max_marker(pgn, BLACK_MARKER)


def _outside_variations(tokens: Column) -> Column:
    """The tokens outside all parentheses, by the depth of nesting at each token."""
    def read(state: Column, token: Column) -> Column:
        depth = state["depth"] + F.when(token == "(", 1).when(token == ")", -1).otherwise(0)
        keep = (state["depth"] == 0) & ~token.isin("(", ")")
        kept = F.when(keep, F.concat(state["kept"], F.array(token))).otherwise(state["kept"])
        return F.struct(F.greatest(depth, F.lit(0)).alias("depth"), kept.alias("kept"))

    start = F.struct(F.lit(0).alias("depth"), F.array().cast("array<string>").alias("kept"))
    return F.aggregate(tokens, start, read, lambda state: state["kept"])


def move_tokens(pgn: Column) -> Column:
    """Main-line plies as written, in order, with '+' and '#' removed.

    Header lines, brace comments (which may wrap over lines), parenthesised
    variations of any depth, move-number markers and the result token are
    dropped; every remaining token is one ply. The headers above the moves go
    first, since their text may hold a brace.
    """
    body = F.regexp_replace(pgn, r"\A(?:\s*+\[[^\n]*+)++", " ")
    body = F.regexp_replace(body, r"\{[^}]*\}", " ")
    body = F.regexp_replace(body, r"(?m)^\[[^\n]*$", " ")
    body = F.regexp_replace(body, r"\d+\.(\.\.)?", " ")
    body = F.regexp_replace(body, r"([()])", " $1 ")
    tokens = F.split(F.trim(F.regexp_replace(body, r"\s+", " ")), " ")
    tokens = F.when(body.contains("("), _outside_variations(tokens)).otherwise(tokens)
    tokens = F.filter(tokens, lambda t: (F.length(t) > 0) & ~t.isin(*RESULT_TOKENS))
    return F.transform(tokens, lambda t: F.regexp_replace(t, r"[+#]+$", ""))
