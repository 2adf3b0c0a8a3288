"""Column-level building blocks: text parsing, rule matching, hashing.

Each function takes and returns a Spark ``Column`` built from built-in
expressions, so it stays inside whole-stage code generation.
"""
