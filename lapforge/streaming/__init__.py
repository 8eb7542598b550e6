"""Structured Streaming jobs that keep warehouse tables up to date.

Laps may arrive days late and must still be processed, so no job sets a watermark. Every job produces
the same tables regardless of input order, batch boundaries or restarts.
"""
