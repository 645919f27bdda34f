"""Schemas, readers, decoders and file formats for the feeds and tables."""
