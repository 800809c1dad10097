"""Reusable DataFrame operators: keyed sequences, windows, sessions, ranking,
joins, lateness, episodes and exact id sets."""
