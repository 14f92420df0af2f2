"""End-to-end jobs: raw tables in, result tables out."""
