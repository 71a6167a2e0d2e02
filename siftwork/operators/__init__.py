"""Reusable DataFrame operators: joins, aggregates, reshaping, ranking, ordered windows,
hierarchies and laid-out copies."""
