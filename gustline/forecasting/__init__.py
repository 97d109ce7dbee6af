"""Labelled examples, the three model families, the model registry and evaluation studies."""
