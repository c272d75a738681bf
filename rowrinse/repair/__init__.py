"""Repair values that the standard cleansing rules would clear, drop or leave inconsistent."""
