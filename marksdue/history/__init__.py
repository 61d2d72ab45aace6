"""Tracking of sessions and rosters over time."""
