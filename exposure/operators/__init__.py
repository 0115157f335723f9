"""DataFrame -> DataFrame jobs: normalisation, table maintenance, reconciliation, reports."""
