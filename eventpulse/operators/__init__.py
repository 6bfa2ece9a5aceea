"""DataFrame operators: cleaning, aggregation, merging, reports, audits and analytics."""
