"""Column expressions: tokens, epoch-time conversion and user-defined functions."""
