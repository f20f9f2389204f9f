"""Tests for the examtally package."""
