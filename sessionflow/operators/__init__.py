"""DataFrame-to-DataFrame operators: sessionizing, merging, validating and reporting."""
