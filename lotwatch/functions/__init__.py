"""Column expressions and a per-page HTML parser."""
