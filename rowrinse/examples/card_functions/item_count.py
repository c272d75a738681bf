def item_count(items):
    """Return the number of items in a list, including nulls."""
    return None if items is None else len(items)
