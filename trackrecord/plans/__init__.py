"""Batch jobs that read inputs and maintain stores."""
