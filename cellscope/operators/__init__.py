"""Table operators: DataFrame in, DataFrame out, no driver-side data."""
