"""DataFrame-to-DataFrame operators: dedup, lookups, cleaning, tagging, quarantine."""
