"""Query plans built from the operators: the five reports and their variants, monitoring, loading,
kernel selection, and the ``(spark, base_path)`` job functions that run them over stored tables."""
