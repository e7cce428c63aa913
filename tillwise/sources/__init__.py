"""Readers and writers: input tables, CSV exports, the typed lines table and model stores."""
