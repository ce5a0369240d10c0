"""Whole jobs over warehouse folders: normalising loads, audits, reports, event
analytics and synthetic seeds."""
