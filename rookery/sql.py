"""Assembling the reference SQL that states what the jobs return.

Each job's module carries a DuckDB query over the raw tables, registered as
views under their own names (``archive_games``, ``scored_plies``,
``opening_book``, ``username_aliases``, ``archive_listings``,
``checked_archives``). The queries are written in another shape than the
Spark code (row_number instead of aggregates, a window per colour, one join
per opening level), so agreement between the two is evidence. Parameters are
the job defaults: as of 2027-01-01 UTC, 30 recent games, 10 games to qualify.

Stages are common-table-expression fragments defined beside the code that
computes them; ``with_ctes`` chains them into one ``WITH`` clause.
"""

from __future__ import annotations


def with_ctes(*parts: str) -> str:
    return "WITH " + ",".join(parts) + "\n"
