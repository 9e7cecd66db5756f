"""DataFrame operators: rules, features, sampling, profiling, evaluation, drift, retrieval, models."""
