import re

_STRIP_FORMATTING = str.maketrans("", "", " ,$")
_AMOUNT_PATTERN = re.compile("-?[0-9]{1,10}(?:[.][0-9]{1,2})?")


def lenient_amount(text):
    """Parse an amount, ignoring spaces, commas and dollar signs. Return None if invalid."""
    stripped = (text or "").translate(_STRIP_FORMATTING)
    return float(stripped) if _AMOUNT_PATTERN.fullmatch(stripped) else None
