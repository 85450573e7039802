"""Readers of legacy extracts, the run workspace and the append-only tables jobs write."""
