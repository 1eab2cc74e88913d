"""Chess performance analytics on Spark.

From monthly game archives, per-ply engine scores and an opening book, the
library extracts clocks and moves, grades mistakes and blunders by phase and
context, names openings, builds a star schema of game and move facts, and
compares each player's overall and recent form with similar peers.
"""
