"""DataFrame operators: cleaning, joins, keys, profiling, quality, pricing and dimensions."""
