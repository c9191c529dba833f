"""Code-to-label mappings for the shop database."""

from __future__ import annotations

from pyspark.sql import Column

from tidemark.functions.codes import decode, prefix

# Labels for `users.gender` codes, and the fallback for any other value.
GENDERS = {"m": "male", "f": "female"}
UNKNOWN_GENDER = "unknown"

# Payment providers keyed by the two-character checkout code prefix, and the fallback for any other prefix.
PAYMENT_METHODS = {"AM": "Amazon", "PP": "PayPal", "OO": "Ogone", "AY": "Adyen"}
OTHER_PAYMENT_METHOD = "Other"


def gender_label(code: Column) -> Column:
    return decode(code, GENDERS, UNKNOWN_GENDER)


def provider_code(checkout_code: Column) -> Column:
    return prefix(checkout_code, 2)


def payment_method(checkout_code: Column) -> Column:
    return decode(provider_code(checkout_code), PAYMENT_METHODS, OTHER_PAYMENT_METHOD)
