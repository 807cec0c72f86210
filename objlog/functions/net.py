"""Host and client-address normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def domain(host: Column) -> Column:
    """Host header as a domain: lower-cased, a trailing ``:port`` removed."""
    return F.regexp_replace(F.lower(host), r":[0-9]+$", "")


def strip_space(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def client_address(forwarded_for: Column, real_ip: Column) -> Column:
    """First address of the ``X-Forwarded-For`` chain, else ``X-Real-Ip``."""
    first = strip_space(F.substring_index(forwarded_for, ",", 1))
    return F.when(first != "", first).otherwise(F.coalesce(real_ip, F.lit("")))
