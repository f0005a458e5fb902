"""Lightweight fallback models trained on past enrichments, for when the LLM budget runs out."""
