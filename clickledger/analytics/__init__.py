"""Reports over the typed event log, implemented as DataFrame transformations.

All reports compare strings exactly and count duplicate rows as separate events. Time-based
reports exclude events whose `event_time` cannot be parsed.
"""
