"""Generic DataFrame operators: percentiles, trimming, deduplication, keys,
dimensional modelling and profiling. None of them knows the listing schema."""
