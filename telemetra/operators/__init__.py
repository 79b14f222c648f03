"""DataFrame operators: ingestion, temperature and oil detectors, reports."""
