"""Look up the country of an IP address in a table of possibly nested IP ranges."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    try_element_at,
)

from logsieve.execution import compute_once, materialize_lookup
from logsieve.functions.text import parse_ipv4

# IP prefixes that are treated as private networks.
VPN_PREFIXES = ("10.", "172.16.", "192.168.")

_LAST_ADDRESS = 2**32 - 1
_BLOCK_BITS = 12


def build_geo_index(ranges: DataFrame) -> DataFrame:
    """Build a lookup index from ``ranges`` for :func:`with_geo`, reusable across batches.

    Ranges are split into non-overlapping segments, so a lookup matches at most one row. Where
    ranges overlap, the one with the highest start takes precedence. Segments are keyed by blocks
    of 4,096 addresses, which turns the range join into an equi-join.
    """
    first_ip = greatest("ip_start", lit(0))
    last_ip = least("ip_end", lit(_LAST_ADDRESS))
    block_ids = sequence(
        shiftright(first_ip, _BLOCK_BITS), shiftright(last_ip, _BLOCK_BITS)
    )
    sorted_ranges = sort_array(collect_list(struct("ip_start", "ip_end", "country")))
    blocks = (
        ranges.filter(first_ip <= last_ip)
        .withColumn("_geo_block", explode(block_ids))
        .groupBy("_geo_block")
        .agg(sorted_ranges.alias("ranges"))
    )

    exclusive_ends = transform(
        "ranges.ip_end", lambda end: least(end, lit(_LAST_ADDRESS)) + 1
    )
    boundaries = blocks.withColumn(
        "cuts", sort_array(array_union("ranges.ip_start", exclusive_ends))
    )
    start = col("_geo_start")
    covering_ranges = F.filter(
        "ranges", lambda r: start.between(r["ip_start"], r["ip_end"])
    )
    segments = boundaries.select(
        "*", posexplode("cuts").alias("position", "_geo_start")
    ).select(
        "_geo_block",
        start,
        get("cuts", col("position") + 1).alias("_geo_stop"),
        try_element_at(covering_ranges, lit(-1))["country"].alias("country"),
    )
    return materialize_lookup(segments.filter(col("country").isNotNull()))


def is_vpn(ip: Column, prefixes: Sequence[str] = VPN_PREFIXES) -> Column:
    """Return whether ``ip`` starts with a private prefix; false for null."""
    is_private = lit(False)
    for prefix in prefixes:
        is_private |= ip.startswith(prefix)
    return coalesce(is_private, lit(False))


def with_geo(records: DataFrame, geo_index: DataFrame) -> DataFrame:
    """Add ``country`` and ``is_vpn`` from ``ip`` without dropping or duplicating records."""
    address = col("_address")
    join_condition = (
        (shiftright(address, _BLOCK_BITS) == col("_geo_block"))
        & (address >= col("_geo_start"))
        & (address < col("_geo_stop"))
    )
    return (
        compute_once(records.drop("country"), _address=parse_ipv4(col("ip")))
        .join(geo_index, join_condition, "left")
        .drop("_address", "_geo_block", "_geo_start", "_geo_stop")
        .withColumn("is_vpn", is_vpn(col("ip")))
    )
