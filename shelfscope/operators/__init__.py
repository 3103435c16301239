"""DataFrame operators: staging, enrichment, marts, reports and data checks."""
