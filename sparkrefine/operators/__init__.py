"""DataFrame operators. Each takes a DataFrame as its first argument, so they chain with ``DataFrame.transform``."""
