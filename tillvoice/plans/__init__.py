"""Batch jobs that read a source, apply a layer's transformations and commit the result."""
