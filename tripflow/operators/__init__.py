"""DataFrame operators: schema merging, validity rules, zone enrichment, aggregates and checks."""
