"""DataFrame operators: history preparation, matching, features, models and metrics."""
