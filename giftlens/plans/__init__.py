"""End-to-end plans: donation features, enrichment, incremental refresh."""
