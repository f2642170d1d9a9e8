"""Readers and writers: employment CSV, JSON request envelopes, saved models, the employment store."""
