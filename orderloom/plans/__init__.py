"""End-to-end pipelines, from file ingestion to report publishing, composed from the other packages."""
