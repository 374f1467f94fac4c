"""Readers and writers: landing extracts, lake layers and the model history."""
