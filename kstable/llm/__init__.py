"""Preparation of text for language-model training: one module per operation.

The rest of the library does not import this package.
"""
