"""Structured Streaming versions of the sales load, the monthly totals and the customer upsert."""
