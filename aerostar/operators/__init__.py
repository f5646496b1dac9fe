"""DataFrame to DataFrame transforms: curation, models, reports and checks."""
