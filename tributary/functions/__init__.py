"""Column expressions shared by the jobs: parsing, tokens, rendering, analysis."""
