"""The marketplace model: contracts, layers, reports, warehouse schema, jobs and reference SQL."""
