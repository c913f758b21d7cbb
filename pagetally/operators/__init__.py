"""Filters, aggregates, joins, ordering, nesting and keyed merges."""
