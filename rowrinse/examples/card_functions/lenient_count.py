import re

_STRIP_FORMATTING = str.maketrans("", "", " ,$")
_COUNT_PATTERN = re.compile("-?[0-9]{1,9}")


def lenient_count(text):
    """Parse an integer, ignoring spaces, commas and dollar signs. Return None if invalid."""
    stripped = (text or "").translate(_STRIP_FORMATTING)
    return int(stripped) if _COUNT_PATTERN.fullmatch(stripped) else None
