"""Column functions: the token rule, line breaking, and pair line layouts."""
