"""Statistical models over the fact tables. Spark aggregates rows; only parameters are collected."""
