"""Readers and writers: the landing zone, the layer tables and the catalog."""

from barlake.sources.landing import (
    Landing,
    normalise_vendor_columns,
    open_landing,
    read_fetch_runs,
    read_landed,
    read_watch_symbols,
)
from barlake.sources.layers import (
    concat_parts,
    read_bronze,
    read_layer,
    read_parts,
    recover_partition_column,
    register_gold,
    scan_prefix,
    write_bronze,
    write_gold_daily,
    write_gold_monthly,
    write_quarantine,
    write_silver,
)

__all__ = [
    "Landing",
    "normalise_vendor_columns",
    "open_landing",
    "read_landed",
    "read_fetch_runs",
    "read_watch_symbols",
    "read_bronze",
    "read_layer",
    "read_parts",
    "scan_prefix",
    "recover_partition_column",
    "register_gold",
    "concat_parts",
    "write_bronze",
    "write_silver",
    "write_gold_daily",
    "write_gold_monthly",
    "write_quarantine",
]
