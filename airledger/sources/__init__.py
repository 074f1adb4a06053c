"""Readers and writers: station files, saved pages, the play log and the warehouse tables."""
