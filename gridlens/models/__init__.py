"""Model jobs: input preparation, regression, sequences, clustering, anomalies."""
