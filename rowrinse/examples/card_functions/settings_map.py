def settings_map(text):
    """Parse ``key=value;key=value``, skipping malformed items and keeping each key's last value."""
    if text is None:
        return None
    items = (item.partition("=") for item in text.split(";"))
    return {key: value for key, separator, value in items if key and separator}
