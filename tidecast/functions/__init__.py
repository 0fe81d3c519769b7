"""Column expressions: symbol rules, forecast-error aggregates and report labels."""
