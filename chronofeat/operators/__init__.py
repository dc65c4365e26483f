"""DataFrame operators: as-of and interval joins, newest-per-key selection, time bounds."""
