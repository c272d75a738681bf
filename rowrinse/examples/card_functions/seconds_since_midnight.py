import re

_TIME_PATTERN = re.compile("([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])")


def seconds_since_midnight(text):
    """Convert HH:MM:SS to seconds since midnight. Raise ValueError if it is missing or invalid."""
    time_match = _TIME_PATTERN.fullmatch(text or "")
    if not time_match:
        raise ValueError("not a time of day written as HH:MM:SS")
    hours, minutes, seconds = map(int, time_match.groups())
    return 3600 * hours + 60 * minutes + seconds
