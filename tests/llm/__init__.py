"""Tests for the corpus operators. All texts, chat turns and toxic examples are synthetic."""
