"""The listing pipeline: cleaning, star schema, market metrics, exploration
and the jobs that run them over stored tables."""
