"""tidecast: preparing, forecasting and scoring panels of daily time series on Spark.

Every operator takes and returns Spark DataFrames, so a whole job is one lazy plan
that Catalyst optimizes and executors run; only model weights and a handful of
scalars ever reach the Spark driver.
"""

__version__ = "0.1.0"
