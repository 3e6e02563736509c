"""Column functions for daily device-profile rows.

A device is identified by its advertising id.  The same device shows up padded with blanks
or in another letter case depending on the SDK, and the all-zero id means "tracking off",
shared by many real devices, so it never identifies one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions.text import ascii_lower

# The advertising id sent when the user turned tracking off.
ZERO_DEVICE_ID = "00000000-0000-0000-0000-000000000000"
UUID_PATTERN = "\\A[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}\\z"
OCTET = "(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])"
IPV4_PATTERN = f"\\A{OCTET}\\.{OCTET}\\.{OCTET}\\.{OCTET}\\z"
KNOWN_OS = ("android", "ios")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalized_id(device_id: Column | str = "device_id") -> Column:
    """Id with blanks trimmed and ASCII letters lower-cased (null stays null)."""
    return ascii_lower(F.trim(_col(device_id)))


def device_key(device_id: Column | str = "device_id") -> Column:
    """The device key, or null for a missing, empty or all-zero id."""
    k = normalized_id(device_id)
    return F.when((k != "") & (k != ZERO_DEVICE_ID), k)


def is_zero_id(device_id: Column | str = "device_id") -> Column:
    return F.coalesce(F.trim(_col(device_id)) == ZERO_DEVICE_ID, F.lit(False))


def is_valid_uuid(device_id: Column | str = "device_id") -> Column:
    return F.coalesce(F.trim(_col(device_id)).rlike(UUID_PATTERN), F.lit(False))


def is_valid_ipv4(ip: Column | str = "ip") -> Column:
    """Four decimal numbers 0-255 joined by '.', no blanks (null is not valid)."""
    return F.coalesce(_col(ip).rlike(IPV4_PATTERN), F.lit(False))


def ip_prefix24(ip: Column | str = "ip") -> Column:
    """First three numbers of a valid IPv4 address as written, else null."""
    c = _col(ip)
    return F.when(is_valid_ipv4(c), F.regexp_extract(c, "\\A([0-9]+\\.[0-9]+\\.[0-9]+)\\.", 1))


def os_name(os: Column | str = "os") -> Column:
    """Operating system in lower case."""
    return F.lower(_col(os))


def load_date(data_date: Column | str = "data_date") -> Column:
    """``yyyyMMdd`` integer to a calendar date."""
    return F.to_date(_col(data_date).cast("string"), "yyyyMMdd")


def norm_city(city: Column | str = "city") -> Column:
    """City trimmed and lower-cased; empty becomes null."""
    c = F.lower(F.trim(_col(city)))
    return F.when(c != "", c)
