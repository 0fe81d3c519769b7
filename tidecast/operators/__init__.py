"""Panel operators: DataFrame in, DataFrame out, all expressed with built-in Spark operators."""
