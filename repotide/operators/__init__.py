"""Table operators: flattening, incremental-load building blocks, metrics and data-quality checks."""
