"""DataFrame operators: change-log replay, joins, aggregates, running and window operators."""
