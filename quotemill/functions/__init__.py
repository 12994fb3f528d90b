"""Spark SQL expression builders and NumPy kernels that run on executors."""
