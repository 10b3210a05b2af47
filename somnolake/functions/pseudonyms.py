"""Pseudonymization with salted one-way hashes."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def require_salt(salt: str) -> None:
    """Raise ``ValueError`` if the salt is empty, since unsalted id hashes can be brute-forced."""
    if not salt:
        raise ValueError("the pseudonym salt must not be empty")


def salted_hash(column: str, salt: str) -> Column:
    """Return the lowercase hex SHA-256 of the column value with the salt appended. Nulls are preserved.

    The salt appears as a literal in the query plan, so treat plans and event logs as secrets too.
    """
    require_salt(salt)
    return F.sha2(F.concat(F.col(column), F.lit(salt)), 256)


def patient_key(salt: str) -> Column:
    """Pseudonymize ``patient_id`` into the ``patient_key`` column used by analytic tables."""
    return salted_hash("patient_id", salt).alias("patient_key")
