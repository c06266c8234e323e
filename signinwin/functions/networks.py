"""Networks of client addresses as sources spell them."""

from __future__ import annotations

import re
import sys
from ipaddress import IPv4Address, IPv6Address, ip_address, ip_network

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

UNKNOWN = "unknown"
_PORT = re.compile(r":[0-9]{1,5}\Z")


def _address(text: str) -> IPv4Address | IPv6Address | None:
    try:
        return None if "%" in text else ip_address(text)  # a zone is no part of an address
    except ValueError:
        return None


def network(sent: str | None) -> str:
    """The /24 or /48 of the first address in a forwarding chain; ``unknown`` if that is none.

    A port after the address and square brackets around it are dropped. An IPv4 address in IPv6
    form counts as the IPv4 address.
    """
    client = (sent or "").split(",")[0].strip()
    found = _address(client)
    if found is None:
        client = _PORT.sub("", client)
        found = _address(client[1:-1] if client.startswith("[") and client.endswith("]") else client)
    if found is None:
        return UNKNOWN
    if isinstance(found, IPv6Address) and found.ipv4_mapped:
        found = found.ipv4_mapped
    return str(ip_network((int(found) if found.version == 4 else found.packed, 24 if found.version == 4 else 48), strict=False))


@F.pandas_udf(T.StringType())
def network_of(addresses: pd.Series) -> pd.Series:
    return addresses.map(network)


# Ship the helper to Python workers by value, so they need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
