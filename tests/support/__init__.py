"""Test helpers, synthetic tables and pure-Python reference implementations."""
