import re

_AMOUNT_PATTERN = re.compile("-?[0-9]{1,10}(?:[.][0-9]{1,2})?")


def required_amount(text):
    """Parse a plain decimal amount. Raise ValueError if it is missing or invalid."""
    if text is None or not _AMOUNT_PATTERN.fullmatch(text):
        raise ValueError("not a plain amount with at most two decimals")
    return float(text)
