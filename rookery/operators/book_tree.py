"""The opening book as prefix trees, which name a game's opening in one walk over its moves.

There is one tree for each first move of the book. A game meets the tree of its
own first move in one join and follows its moves from node to node until none
fits. The node where it ends knows the longest book line on the way, however
deep that is, and the name that was valid after each ply.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT, Params
from .joins import broadcast_if_small

NODE = pa.struct([("moves", pa.list_(pa.string())), ("nodes", pa.list_(pa.int32())), ("plies", pa.int64()),
                  ("eco", pa.string()), ("name", pa.string()), ("names", pa.list_(pa.string()))])
TREES = ("first_move string, depth int, tree array<struct<moves: array<string>, nodes: array<int>, plies: bigint, "
         "eco: string, name: string, names: array<string>>>")


def grow(lines: list[tuple[list[str], str, str]]) -> list[dict]:
    """The nodes of the lines (moves, name, eco) that share a first move, parents before children."""
    nodes: list[dict] = [{"moves": [], "nodes": []}]
    for moves, name, eco in sorted(lines):
        at = 0
        for move in moves[1:]:
            node = nodes[at]
            if move not in node["moves"]:
                node["moves"].append(move)
                node["nodes"].append(len(nodes))
                nodes.append({"moves": [], "nodes": []})
            at = node["nodes"][node["moves"].index(move)]
        # Of lines with the same moves, the least name and then the least code comes first.
        nodes[at].setdefault("line", (len(moves), eco, name))
    nodes[0]["before"] = []
    for node in nodes:
        plies, eco, name = node.setdefault("line", node.get("inherited", (None, None, None)))
        node |= {"plies": plies, "eco": eco, "name": name, "names": [*node["before"], name]}
        for child in node["nodes"]:
            nodes[child] |= {"inherited": node["line"], "before": node["names"]}
    return nodes


def book_trees(lines: DataFrame) -> DataFrame:
    """One tree per first move, from book lines with ``moves`` (array), ``name`` and ``eco``; lines without moves are left out."""
    def build(table: pa.Table) -> pa.Table:
        rows = [(row["moves"], row["name"] or "", row["eco"] or "") for row in table.to_pylist()]
        depth = max(len(moves) for moves, _, _ in rows)
        return pa.table({"first_move": [rows[0][0][0]], "depth": pa.array([depth], pa.int32()), "tree": pa.array([grow(rows)], pa.list_(NODE))})

    usable = lines.select("moves", "name", "eco").filter(F.size("moves") > 0)
    return usable.groupBy(F.col("moves")[0].alias("first_move")).applyInArrow(build, TREES)


def _last_node(tree: Column, moves: Column) -> Column:
    """The node that these moves lead to, from the tree's root on; the last one that fits."""
    def step(state: Column, move: Column) -> Column:
        node = F.get(tree, state["node"])
        place = F.coalesce(F.array_position(node["moves"], move), F.lit(0)).cast("int")
        on = state["on"] & (place > 0)
        return F.struct(F.when(on, F.get(node["nodes"], place - 1)).otherwise(state["node"]).alias("node"), on.alias("on"))

    start = F.struct(F.lit(0).alias("node"), F.lit(True).alias("on"))
    return F.aggregate(moves, start, step, lambda state: F.get(tree, state["node"]))


def add_book_line(games: DataFrame, moves: Column, lines: DataFrame, params: Params = DEFAULT, book_rows: int | None = None) -> DataFrame:
    """Add ``book_line`` to games: ``plies``, ``eco`` and ``name`` of the longest book line that their moves begin with,
    and ``names``, the name valid after each ply in the book; NULL when the first move is in no line.

    The trees hold every line once, so ``book_rows``, the rows of the book, bounds what is broadcast.
    """
    trees = broadcast_if_small(book_trees(lines), params, book_rows)
    found = games.withColumn("_moves", moves).join(trees, F.get("_moves", F.lit(0)) == F.col("first_move"), "left")
    walked = F.slice("_moves", F.lit(2), F.greatest(F.col("depth") - 1, F.lit(0)))
    return found.withColumn("book_line", F.when(F.col("tree").isNotNull(), _last_node(F.col("tree"), walked))) \
        .select(*games.columns, F.col("book_line"))
