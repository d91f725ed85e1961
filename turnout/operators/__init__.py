"""DataFrame -> DataFrame jobs: layers, gold datasets, reports and checks."""
