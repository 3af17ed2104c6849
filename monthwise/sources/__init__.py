"""Readers and writers for panels, uploads, result logs and the model registry."""
