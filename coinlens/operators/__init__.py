"""Reusable DataFrame operators: dedupe, snapshots, upserts, top-k, sequences, as-of."""
