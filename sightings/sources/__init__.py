"""Readers and writers: landed inputs, state tables, JSON payloads and captured pages."""
