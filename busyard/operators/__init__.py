"""Table operators: ``DataFrame -> DataFrame`` functions grouped by subject."""
