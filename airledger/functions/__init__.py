"""Column expressions and scalar helpers that perform no I/O or shuffles."""
