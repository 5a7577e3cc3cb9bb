"""Jobs built from the operators: normalization, warehouse, reports, quality, increments."""
