"""Row-level transformations: Spark column expressions and a lightweight HTML parser for page extraction."""
