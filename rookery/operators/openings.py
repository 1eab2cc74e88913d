"""Opening book hierarchy and naming each game's opening.

A book line is a space-separated move string; its ancestors are its prefixes.
The hierarchy names, for each line and each of ``levels`` plies, the deepest
named ancestor. Games follow the book's prefix trees (see ``book_tree``). The
book is a fixed, bounded table (a few thousand lines), so it is broadcast after
its size is checked; games are never shuffled for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT, Params
from ..functions.labels import surrogate_key
from ..functions.pgn import move_tokens
from ..sources.games import INGESTED
from ..sql import with_ctes
from .book_tree import add_book_line
from .joins import broadcast_if_small
from .games import PROCESSABLE
from .plies import PLY_CHAIN


def level_columns(levels: int) -> list[str]:
    return [f"uci_hierarchy_level_{i}_name" for i in range(1, levels + 1)]


def prefix_columns(levels: int) -> list[str]:
    return [f"opener_{n}_moves" for n in range(1, levels + 1)]


def in_both_notations(book: DataFrame) -> DataFrame:
    """Every book line twice: by its squares (``e2e4 e7e5``) and by its moves as written in games (``e4 e5``).

    No move reads the same in both, so a game matches the lines of its own notation only.
    """
    written = F.array_join(move_tokens(F.col("pgn")), " ")
    lines = book.select("uci", "eco", "name")
    return lines.unionByName(book.select(written.alias("uci"), "eco", "name").filter("uci != ''"))


def build_opening_hierarchy(book: DataFrame, levels: int = 10, params: Params = DEFAULT,
                            book_rows: int | None = None) -> DataFrame:
    """One row per book line with the name of its deepest named ancestor at each level.

    Level i takes the name of the book line equal to the first k moves, for
    the greatest k <= min(i, depth) that exists; missing intermediate lines
    and levels past the line's end inherit. Where several lines share a move
    string, the least name is used. Matching is exact text. ``book_rows``, the
    book's row count when known, bounds the broadcast name lookup.
    """
    lines = book.select("uci", "eco", "name").withColumn("_line", F.monotonically_increasing_id())
    lines = lines.withColumn("_moves", F.split(F.col("uci"), " "))
    lines = lines.withColumn("uci_moves_depth", F.size("_moves"))
    names = book.groupBy("uci").agg(F.min("name").alias("_prefix_name")).withColumnRenamed("uci", "_book_uci")
    prefixes = lines.select(
        "_line", "uci", "eco", "name", "uci_moves_depth", "_moves",
        F.explode(F.sequence(F.lit(1), F.least(F.lit(levels), F.col("uci_moves_depth")))).alias("_k"))
    prefixes = prefixes.withColumn("_prefix", F.array_join(F.slice("_moves", 1, F.col("_k")), " "))
    matched = prefixes.join(broadcast_if_small(names, params, book_rows), F.col("_prefix") == F.col("_book_uci"), "left")
    out = matched.groupBy("_line").agg(
        F.first("uci").alias("uci"), F.first("eco").alias("eco"), F.first("name").alias("name"),
        F.first("uci_moves_depth").alias("uci_moves_depth"),
        *[F.max_by("_prefix_name", F.when((F.col("_k") <= i) & F.col("_prefix_name").isNotNull(), F.col("_k")))
          .alias(name) for i, name in enumerate(level_columns(levels), start=1)])
    return out.select("uci", "eco", "name", F.col("uci_moves_depth").cast("int"), *level_columns(levels))


def opening_plies(levels: int = 10) -> Column:
    """Aggregate: a view's plies numbered 1..levels as sorted ``(move_number, move)`` structs."""
    early = F.when(F.col("move_number") <= levels, F.struct("move_number", "move"))
    return F.array_sort(F.collect_list(early))


def prefix_exprs(plies: str, levels: int = 10) -> list[Column]:
    """``opener_n_moves`` for n = 1..levels from a column made by ``opening_plies``: the plies numbered
    up to n joined by spaces, NULL when no ply is that early."""
    def upto(n: int):
        return lambda p: p["move_number"] <= n

    cols = []
    for n in range(1, levels + 1):
        kept = F.filter(plies, upto(n))
        cols.append(F.when(F.size(kept) > 0, F.array_join(F.transform(kept, lambda p: p["move"]), " "))
                    .alias(f"opener_{n}_moves"))
    return cols


def game_opening_prefixes(moves: DataFrame, levels: int = 10) -> DataFrame:
    """First 1..levels plies of each view as space-separated strings; NULL when no ply is that early."""
    seq = moves.groupBy("uuid", "username").agg(opening_plies(levels).alias("_plies"))
    return seq.select("uuid", "username", *prefix_exprs("_plies", levels))


def match_game_openings(views: DataFrame, lines: DataFrame, levels: int = 10, params: Params = DEFAULT,
                        book_rows: int | None = None) -> DataFrame:
    """Name each view's opening after each of ``levels`` plies, by the deepest book line its moves have followed so far.

    ``views`` carry ``opener_{levels}_moves``; their other columns pass through
    and rows keep their partitioning. ``lines`` has ``uci``, ``eco`` and
    ``name``; of lines with the same moves the least name counts. A ply beyond
    the last book move keeps the name before it.
    """
    split = lines.select(F.split("uci", " ").alias("moves"), "name", "eco").filter("uci != ''")
    found = add_book_line(views, F.split(prefix_columns(levels)[-1], " "), split, params, book_rows)
    names = F.col("book_line.names")
    return found.select(*views.columns, *[F.get(names, F.least(F.lit(i), F.size(names)) - 1).alias(name)
                                          for i, name in enumerate(level_columns(levels), start=1)])


def dim_games_openings(moves: DataFrame, lines: DataFrame, as_of, levels: int = 10,
                       params: Params = DEFAULT, book_rows: int | None = None) -> DataFrame:
    """Opening dimension: keys, the ten move prefixes and the ten level names of each view."""
    out = match_game_openings(game_opening_prefixes(moves, levels), lines, levels, params, book_rows)
    out = out.withColumns({
        "games_sk": surrogate_key("uuid", "username"),
        "players_sk": surrogate_key("username"),
        "run_timestamp": F.lit(as_of).cast("timestamp"),
    })
    return out.select("games_sk", "players_sk", "uuid", "username", *prefix_columns(levels),
                      *level_columns(levels), "run_timestamp")


def movetext_openings(games: DataFrame, book: DataFrame, scored: DataFrame, params: Params = DEFAULT,
                      book_rows: int | None = None) -> DataFrame:
    """The longest book line that each game's written moves begin with, and whether the engine has scored the game.

    Works from the game text alone, so games waiting for the engine are named
    too. Games without moves, and those that leave the book with their first
    move, have no line.
    """
    lines = book.select(move_tokens(F.col("pgn")).alias("moves"), "name", "eco")
    named = add_book_line(games.select("uuid", "username", "pgn"), move_tokens(F.col("pgn")), lines, params, book_rows)
    known = scored.select("uuid").distinct().withColumn("scored", F.lit(True))
    return named.join(known, "uuid", "left").select("uuid", "username", F.col("book_line.plies").alias("book_plies"), "book_line.eco",
                                                    "book_line.name", F.coalesce("scored", F.lit(False)).alias("scored"))


# Reference SQL (DuckDB dialect) over the raw tables registered as views under their own
# names; the tests compare the Spark jobs with it.

HIERARCHY = r"""
book_names AS (SELECT uci, min(name) AS name FROM opening_book GROUP BY uci),
book_lines AS (
    SELECT uci, eco, name, string_split(uci, ' ') AS mv, len(string_split(uci, ' ')) AS depth,
           row_number() OVER () AS line
    FROM opening_book
),
line_prefixes AS (
    SELECT line, k, array_to_string(mv[1:k], ' ') AS prefix
    FROM (SELECT line, mv, unnest(range(1, least(depth, 10) + 1)) AS k FROM book_lines)
),
named_prefixes AS (
    SELECT lp.line, lp.k, bn.name FROM line_prefixes lp JOIN book_names bn ON bn.uci = lp.prefix
),
hierarchy AS (
    SELECT b.uci, b.eco, b.name, CAST(b.depth AS INTEGER) AS uci_moves_depth,
           (SELECT arg_max(n.name, n.k) FROM named_prefixes n WHERE n.line = b.line AND n.k <= 1) AS uci_hierarchy_level_1_name,
           (SELECT arg_max(n.name, n.k) FROM named_prefixes n WHERE n.line = b.line AND n.k <= 2) AS uci_hierarchy_level_2_name,
           (SELECT arg_max(n.name, n.k) FROM named_prefixes n WHERE n.line = b.line AND n.k <= 3) AS uci_hierarchy_level_3_name,
           (SELECT arg_max(n.name, n.k) FROM named_prefixes n WHERE n.line = b.line AND n.k <= 4) AS uci_hierarchy_level_4_name,
           (SELECT arg_max(n.name, n.k) FROM named_prefixes n WHERE n.line = b.line AND n.k <= 5) AS uci_hierarchy_level_5_name,
           (SELECT arg_max(n.name, n.k) FROM named_prefixes n WHERE n.line = b.line AND n.k <= 6) AS uci_hierarchy_level_6_name,
           (SELECT arg_max(n.name, n.k) FROM named_prefixes n WHERE n.line = b.line AND n.k <= 7) AS uci_hierarchy_level_7_name,
           (SELECT arg_max(n.name, n.k) FROM named_prefixes n WHERE n.line = b.line AND n.k <= 8) AS uci_hierarchy_level_8_name,
           (SELECT arg_max(n.name, n.k) FROM named_prefixes n WHERE n.line = b.line AND n.k <= 9) AS uci_hierarchy_level_9_name,
           (SELECT arg_max(n.name, n.k) FROM named_prefixes n WHERE n.line = b.line AND n.k <= 10) AS uci_hierarchy_level_10_name
    FROM book_lines b
)"""

PREFIXES = r"""
prefixes AS (
    SELECT uuid, username,
           string_agg(move, ' ' ORDER BY move_number) FILTER (WHERE move_number <= 1) AS opener_1_moves,
           string_agg(move, ' ' ORDER BY move_number) FILTER (WHERE move_number <= 2) AS opener_2_moves,
           string_agg(move, ' ' ORDER BY move_number) FILTER (WHERE move_number <= 3) AS opener_3_moves,
           string_agg(move, ' ' ORDER BY move_number) FILTER (WHERE move_number <= 4) AS opener_4_moves,
           string_agg(move, ' ' ORDER BY move_number) FILTER (WHERE move_number <= 5) AS opener_5_moves,
           string_agg(move, ' ' ORDER BY move_number) FILTER (WHERE move_number <= 6) AS opener_6_moves,
           string_agg(move, ' ' ORDER BY move_number) FILTER (WHERE move_number <= 7) AS opener_7_moves,
           string_agg(move, ' ' ORDER BY move_number) FILTER (WHERE move_number <= 8) AS opener_8_moves,
           string_agg(move, ' ' ORDER BY move_number) FILTER (WHERE move_number <= 9) AS opener_9_moves,
           string_agg(move, ' ' ORDER BY move_number) FILTER (WHERE move_number <= 10) AS opener_10_moves
    FROM moves GROUP BY uuid, username
)"""

# The opening of every analysable game by its written moves, scored or not.
MOVETEXT_OPENINGS_SQL = with_ctes(INGESTED, PROCESSABLE) + r"""
, parsed AS (
    SELECT *, list_filter(string_split_regex(trim(regexp_replace(regexp_replace(regexp_replace(pgn,
        '^(\s*\[[^\n]*(\n|$))*', ''), '\{[^}]*\}', ' ', 'g'), '\d+\.(\.\.)?', ' ', 'g')), '\s+'),
        lambda x: x NOT IN ('', '1-0', '0-1', '1/2-1/2', '*')) AS tokens
    FROM (SELECT uuid, username, NULL AS eco, NULL AS name, pgn FROM processable
          UNION ALL SELECT NULL, NULL, eco, name, pgn FROM opening_book)
),
lined AS (
    SELECT * EXCLUDE (tokens), len(tokens) AS plies, array_to_string(list_transform(tokens, lambda x: rtrim(x, '+#')), ' ') || ' ' AS line FROM parsed
),
fitting AS (
    SELECT g.uuid, g.username, min({'depth': -b.plies, 'name': b.name, 'eco': b.eco}) AS book
    FROM lined g JOIN lined b ON g.uuid IS NOT NULL AND b.uuid IS NULL AND b.plies > 0 AND starts_with(g.line, b.line)
    GROUP BY g.uuid, g.username
)
SELECT g.uuid, g.username, CAST(-book.depth AS BIGINT) AS book_plies, book.eco AS eco, book.name AS name,
       g.uuid IN (SELECT uuid FROM scored_plies) AS scored
FROM lined g LEFT JOIN fitting f ON f.uuid = g.uuid AND f.username = g.username WHERE g.uuid IS NOT NULL"""

LEVELS = range(1, 11)

# A view's prefixes become rows; each level takes the name found by the longest of them.
MATCHED = f"""
probes AS (
    SELECT uuid, username, unnest([{", ".join(f"opener_{n}_moves" for n in LEVELS)}]) AS prefix, unnest(range(1, 11)) AS plies
    FROM prefixes
),
named AS (
    SELECT p.uuid, p.username, {", ".join(f"arg_max(uci_hierarchy_level_{i}_name, plies) AS uci_hierarchy_level_{i}_name" for i in LEVELS)}
    FROM probes p
    LEFT JOIN (SELECT DISTINCT ON (uci) * FROM hierarchy ORDER BY uci, name) b ON b.uci = p.prefix
    GROUP BY p.uuid, p.username
),
matched AS (SELECT * FROM prefixes JOIN named USING (uuid, username))"""

OPENING_CHAIN = PLY_CHAIN + (HIERARCHY, PREFIXES, MATCHED)

BUILD_OPENING_HIERARCHY_SQL = with_ctes(HIERARCHY) + """
SELECT * FROM hierarchy"""

GAME_OPENING_PREFIXES_SQL = with_ctes(*PLY_CHAIN, PREFIXES) + """
SELECT * FROM prefixes"""

MATCH_GAME_OPENINGS_SQL = with_ctes(*OPENING_CHAIN) + """
SELECT uuid, username, uci_hierarchy_level_1_name, uci_hierarchy_level_2_name, uci_hierarchy_level_3_name,
       uci_hierarchy_level_4_name, uci_hierarchy_level_5_name, uci_hierarchy_level_6_name,
       uci_hierarchy_level_7_name, uci_hierarchy_level_8_name, uci_hierarchy_level_9_name,
       uci_hierarchy_level_10_name FROM matched"""
