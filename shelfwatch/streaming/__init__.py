"""Structured Streaming jobs that keep warehouse tables up to date.

Each ``start_*`` function takes a streaming DataFrame and a warehouse, stores its checkpoint in
that warehouse and returns the running query. Without an ``interval``, the query processes all
available data and stops; restarting it resumes from the checkpoint. No job drops late data,
because reports can arrive years late and must still be counted.
"""
