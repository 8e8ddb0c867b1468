"""Model training, persistence, scoring and explanation. Data stays on the executors; only parameters are sent."""
