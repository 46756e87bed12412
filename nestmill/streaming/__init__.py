"""Streaming jobs that incrementally update warehouse tables as input files arrive."""
