"""Batch jobs that take paths, execute eagerly and publish their output as a new version."""
