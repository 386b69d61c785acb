"""Reference implementation of phone number splitting and normalization, using Python's ``re`` module."""

import re


def pieces(number):
    return [None] if number is None else re.split(r",\s*", number)


def keys(number):
    digit_strings = (re.sub("[^0-9]", "", piece) for piece in pieces(number or ""))
    return list(
        dict.fromkeys(digits for digits in digit_strings if 7 <= len(digits) <= 15)
    )
