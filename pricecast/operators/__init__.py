"""DataFrame operators: roll-ups, window features, cleaning, profiling, evaluation."""
