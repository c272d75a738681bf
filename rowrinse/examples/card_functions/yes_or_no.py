def yes_or_no(flag):
    """Map True to ``Y`` and False to ``N``."""
    return {True: "Y", False: "N"}.get(flag)
