"""Ingestion jobs for operational data: validated loads, catalog uploads and database copies."""
