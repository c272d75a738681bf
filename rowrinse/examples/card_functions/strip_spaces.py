def strip_spaces(text):
    """Strip leading and trailing spaces, preserving tabs and line breaks."""
    return None if text is None else text.strip(" ")
