"""DataFrame operators: token expansion, counts and sums by key, projections,
sketches, top-k, and operators that run shipped user code on the workers."""
