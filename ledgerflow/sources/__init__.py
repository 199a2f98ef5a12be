"""Readers for topic dumps and consumer offset commits."""
