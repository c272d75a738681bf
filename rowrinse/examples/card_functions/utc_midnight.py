from datetime import datetime, time, timezone


def utc_midnight(date):
    """Convert a date to a timestamp at midnight UTC."""
    return None if date is None else datetime.combine(date, time.min, timezone.utc)
