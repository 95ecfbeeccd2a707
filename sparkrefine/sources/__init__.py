"""Readers, writers and persistent tables. Paths may be on any file system that Spark can access."""
