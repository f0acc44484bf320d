"""Tests for the covisit package."""
