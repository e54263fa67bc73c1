"""Normalisation of payloads, names and email addresses."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_EMAIL_PATTERN = r"(?U)^[^@\s]++@[^@\s.]++(?:\.[^@\s.]++)++\z"


def payload_text(payload: Column | str) -> Column:
    """Serialise a map's non-null entries as `key=value`, sorted by key and joined by '|'."""
    entries = F.sort_array(F.map_entries(payload))
    return F.concat_ws(
        "|", F.transform(entries, lambda e: F.concat(e.key, F.lit("="), e.value))
    )


def normal_name(name: Column) -> Column:
    """Normalise a name to lowercase Unicode NFC, collapsing and trimming ASCII whitespace.

    Spark has no function for NFC, so this calls the ICU library that it ships for collations.
    """
    nfc_name = F.reflect(
        F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), name, F.lit(False)
    )
    return F.when(
        name.isNotNull(), F.trim(F.regexp_replace(F.lower(nfc_name), r"\s+", " "))
    )


def normal_email(email: Column) -> Column:
    """Trim spaces from an email address and lowercase everything after the first '@'."""
    parts = F.split(F.trim(email), "@", 2)
    return F.when(
        email.isNotNull(), F.concat_ws("@", F.get(parts, 0), F.lower(F.get(parts, 1)))
    )


def is_email(email: Column) -> Column:
    """Check that a string is `local@domain` with no whitespace and at least two domain labels."""
    return F.coalesce(email.rlike(_EMAIL_PATTERN), F.lit(False))
