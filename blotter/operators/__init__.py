"""Relational building blocks: strategy joins, ranking, nearest facility."""
