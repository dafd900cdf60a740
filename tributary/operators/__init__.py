"""DataFrame -> DataFrame operators: records, aggregates, windows, joins, sketches."""
