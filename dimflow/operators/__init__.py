"""Generic DataFrame operators: skew-safe joins, surrogate keys, list encoding,
merge updates, data-quality checks and top-k.  They know nothing about films."""
