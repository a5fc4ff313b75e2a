"""The star schema and the batch jobs that build and update it."""
