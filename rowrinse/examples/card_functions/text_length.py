def text_length(text):
    """Return the length in code points as a floating-point feature."""
    return None if text is None else float(len(text))
