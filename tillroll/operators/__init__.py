"""DataFrame operators: cleaning, profiling, reports and derived analytics."""
