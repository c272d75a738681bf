def is_female(gender):
    """Return whether the gender is exactly ``F``."""
    return None if gender is None else gender == "F"
