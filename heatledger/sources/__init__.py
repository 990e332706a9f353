"""Readers and decoders: the register extract, the landed JSON feeds and the dimensions."""
