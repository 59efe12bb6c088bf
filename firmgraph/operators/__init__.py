"""Table-level operators: DataFrame in, DataFrame out, parameters as keywords."""
