"""Clean raw rows and unparsed records into standardised, typed tables deduplicated by key."""
