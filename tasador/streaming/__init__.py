"""Structured Streaming jobs: refresh the warehouse as landing files arrive."""
