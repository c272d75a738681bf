def unchanged(value):
    """Return the value unchanged, so only the spec entry's ``returnType`` conversion applies."""
    return value
