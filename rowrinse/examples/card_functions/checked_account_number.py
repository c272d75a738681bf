import re

ACCOUNT_NUMBER_LENGTH = 12


def checked_account_number(text):
    """Return the digits zero-padded to 12 if they pass the Luhn check, else MISSING or INVALID."""
    digits = re.sub("[^0-9]", "", text or "")
    if not digits:
        return "MISSING"
    return (
        digits.zfill(ACCOUNT_NUMBER_LENGTH)
        if len(digits) <= ACCOUNT_NUMBER_LENGTH and _passes_luhn(digits)
        else "INVALID"
    )


def _passes_luhn(digits):
    undoubled_sum = sum(map(int, digits[::-2]))
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (undoubled_sum + doubled_sum) % 10 == 0
