"""Tokenization: token counting, sequence packing and binary shard storage."""
