"""Fitted classifiers and the Spark ML training code that produces them."""
