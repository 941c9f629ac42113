"""DataFrame operators: flow cleaning, profiling, encoding, sampling, scoring and metrics."""
