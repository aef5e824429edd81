"""Scalar column expressions and snapshot calendars."""
