"""Client addresses and the ranges that they lie in."""

from __future__ import annotations

import ipaddress
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.sources.scratch import checkpoint_root

#: Prefix lengths in bits, from single addresses to the widest ranges.
IPV4_BITS = (32, 24, 16, 8)
IPV6_BITS = (128, 64, 48, 32)


def address_digits(host: str) -> str | None:
    """An IPv4 address as 8, an IPv6 address as 32 hexadecimal digits; None for all else."""
    if "%" in host or not (":" in host or host[-1:].isdigit()):  # a zone is not part of an address
        return None
    try:
        return ipaddress.ip_address(host).packed.hex()
    except ValueError:
        return None


def _with_digits(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        batch["digits"] = batch["host"].map(address_digits)
        yield batch[["digits", "hits"]].dropna()


def range_text(digits: Column, bits: int, v6: bool) -> Column:
    """A range as its first address, ``/`` and its prefix length, from the digits of its prefix."""
    full = F.rpad(digits, 32 if v6 else 8, "0")
    if v6:
        address = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(29), F.lit(4)), lambda i: F.substring(full, i, 4)), ":")
    else:
        address = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(7), F.lit(2)), lambda i: F.conv(F.substring(full, i, 2), 16, 10)), ".")
    return F.concat(address, F.lit(f"/{bits}"))


def heavy_ranges(hits: DataFrame, share: float = 0.01) -> DataFrame:
    """(address_range, hits, own_hits): ranges with a ``share`` of all hits that no heavy range inside them explains.

    ``hits`` has (host, hits), hosts in any notation; those that are no addresses don't count.  Each
    step sums up the ranges of the one before, so rows only get fewer.
    """
    if not 0 < share <= 1:
        raise ValueError("share must be above 0 and at most 1")
    checkpoint_root(hits.sparkSession)
    known = hits.mapInPandas(_with_digits, "digits string, hits bigint")
    ranges = known.groupBy("digits").agg(F.sum("hits").alias("hits")).select("digits", "hits", F.col("hits").alias("own"), (F.length("digits") > 8).alias("v6"))
    ranges = ranges.checkpoint(eager=True)
    total = ranges.agg(F.sum("hits")).first()[0] or 1
    is_heavy = F.col("own") / F.lit(total) >= share
    reported = None
    for v4_bits, v6_bits in zip(IPV4_BITS, IPV6_BITS):
        prefix = F.when(F.col("v6"), F.substring("digits", 1, v6_bits // 4)).otherwise(F.substring("digits", 1, v4_bits // 4))
        ranges = ranges.groupBy("v6", prefix.alias("digits")).agg(F.sum("hits").alias("hits"), F.sum("own").alias("own")).checkpoint(eager=True)
        text = F.when(F.col("v6"), range_text(F.col("digits"), v6_bits, True)).otherwise(range_text(F.col("digits"), v4_bits, False))
        heavy = ranges.where(is_heavy).select(text.alias("address_range"), "hits", F.col("own").alias("own_hits"))
        reported = heavy if reported is None else reported.union(heavy)
        ranges = ranges.withColumn("own", F.when(is_heavy, 0).otherwise(F.col("own")))
    return reported
