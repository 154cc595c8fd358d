"""Readers and writers of the sync tables."""
