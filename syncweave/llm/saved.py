"""Intermediate tables in the shared work folder."""

from __future__ import annotations

from syncweave.session import saved

__all__ = ["saved"]
