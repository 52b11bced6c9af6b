"""DataFrame-to-DataFrame building blocks: filters, joins, aggregates, ranking,
quarantine rules and change merges."""
