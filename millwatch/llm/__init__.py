"""Text preprocessing for LLM training: filtering, deduplication, data mixing, sequence packing and web archives."""
