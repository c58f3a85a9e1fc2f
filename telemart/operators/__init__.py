"""DataFrame-to-DataFrame operators: staging, metrics, quality, merges,
watermarks, reports, estimates and models."""
