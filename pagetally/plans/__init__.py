"""End-to-end jobs: ingest, daily-file loads, reports, the dump manifest and
approximate summaries."""
