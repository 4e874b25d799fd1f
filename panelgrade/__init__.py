"""Train, tune, serve and evaluate classifiers that grade lab samples, on Apache Spark."""
