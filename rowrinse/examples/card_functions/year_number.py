def year_number(sanitized_date):
    """Parse the four-digit year of a sanitized date. Non-ASCII digits are accepted."""
    return int(sanitized_date.partition("-")[0])
