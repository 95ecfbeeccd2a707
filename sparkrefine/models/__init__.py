"""Taggers and classifiers. Training runs on Spark, and every model is bounded in size."""
