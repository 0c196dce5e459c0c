"""DataFrame -> DataFrame operators: cleaning, profiling, reports and the change feed."""
