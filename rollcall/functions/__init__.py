"""Column expressions used by the reconciliation operators."""

from rollcall.functions.entries import json_array, json_entry, raw_entry

__all__ = ["json_array", "json_entry", "raw_entry"]
