"""Data sources and sinks: input files and warehouse tables."""
