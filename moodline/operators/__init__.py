"""Lazy DataFrame transformations. None of them writes output."""
