"""Forecasting models: NumPy kernels trained across Spark executors."""
