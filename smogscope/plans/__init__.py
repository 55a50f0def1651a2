"""The analyses: one function per result table, built from the operators."""
