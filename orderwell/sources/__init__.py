"""Readers of the landed inputs and writers of warehouse tables."""
