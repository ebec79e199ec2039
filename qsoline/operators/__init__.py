"""Table transformations: DataFrame in, DataFrame out, lazy, never collected."""
