"""The daily jobs: ingest, silver, gold, publishing, and the refresh that runs them all."""
