"""Identifiers: contact addresses and person references."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default alias domain of the school's mail system and the main domain it stands for.
ALIAS_DOMAIN = "@my.campus.example.edu"
MAIN_DOMAIN = "@campus.example.edu"


def normalize_address(col: Column, alias: str = ALIAS_DOMAIN, main: str = MAIN_DOMAIN) -> Column:
    """Lower-case an address and map the alias domain to the main one. Nothing is trimmed."""
    return F.replace(F.lower(col), F.lit(alias), F.lit(main))


def parse_person_ref(col: Column) -> Column:
    """Person id from free text: surrounding spaces removed, a whole number fitting 64 bits, else NULL."""
    trimmed = F.trim(col)
    return F.when(trimmed.rlike(r"^[+-]?[0-9]+$"), trimmed.try_cast("bigint"))
