"""Readers for the raters' exports, the meeting log, the manual sheet and the registry."""
