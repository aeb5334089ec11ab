"""Readers for landing files, the event topic and stored tables."""
