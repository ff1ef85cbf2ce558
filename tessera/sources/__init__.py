"""Readers and writers: text lines, headerless CSV, the stored delay table, centroid files."""
