"""Structured Streaming jobs: landing trip files, monthly KPIs as files land,
and merging weather documents into the daily weather table."""
