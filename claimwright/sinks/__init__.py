"""Idempotent writers that neither lose nor duplicate rows on reruns and restarts."""
