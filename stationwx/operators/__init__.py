"""DataFrame operators: statistics, filters, joins, outlier removal, sampling,
validation, nearest-place lookup, reading-feed reduction and forests."""
