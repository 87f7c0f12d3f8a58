"""Readers for policy exports and warehouse tables, and writers for results."""

from lapselens.sources.policy_raw import RAW_SCHEMA, read_policy_raw
from lapselens.sources.tables import read_table

__all__ = ["RAW_SCHEMA", "read_policy_raw", "read_table"]
