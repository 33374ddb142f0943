"""Copies the published serving tables to a relational store, and reads them back."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from zonecast.plans.forecast import earliest_published_year
from zonecast.sources.sinks import read_jdbc_table, read_published, replace_jdbc_table

#: Published tables that dashboards read from the store, in the order they are replaced.
SERVED = ("detail", "monthly", "forecast")


def connection_properties(path: str) -> dict[str, str]:
    """``name=value`` lines of a file (user, password, driver); empty lines and those that begin with ``#`` are left out."""
    lines = [line.strip() for line in Path(path).read_text(encoding="utf-8").splitlines()]
    return {name.strip(): value.strip() for name, _, value in (line.partition("=") for line in lines if line and not line.startswith("#"))}


def copy_to_store(spark: SparkSession, serving_dir: str, url: str, properties: dict[str, str] | None = None, prefix: str = "") -> list[str]:
    """Replaces the store's tables by the newest published versions, each in one transaction; returns their names.

    Every table is looked up before the first one is replaced, so a refresh
    that has not published all of them changes nothing in the store.
    """
    tables = {f"{prefix}{name}": read_published(spark, f"{serving_dir.rstrip('/')}/{name}") for name in SERVED}
    for name, rows in tables.items():
        replace_jdbc_table(spark, rows, url, name, properties)
    return list(tables)


def earliest_stored_year(spark: SparkSession, url: str, properties: dict[str, str] | None = None, prefix: str = "") -> DataFrame:
    """The earliest year of the monthly table as the store has it, to check a refresh from the reader's side."""
    return earliest_published_year(read_jdbc_table(spark, url, f"{prefix}monthly", properties))
