def name_parts(name):
    """Split a name on spaces, dropping empty parts."""
    return None if name is None else [part for part in name.split(" ") if part]
