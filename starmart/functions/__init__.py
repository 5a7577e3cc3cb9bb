"""Column expressions: date parsing, calendar attributes and text folds."""
