"""Table-level operators: TF-IDF, pair features, similarity joins, eras,
models, sampling, evaluation and skew-safe joins."""
