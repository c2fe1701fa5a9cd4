"""Column-level functions: timestamp casts, UTC days, JSON capture and contributor identity."""

from repotide.functions.columns import contributor_key, to_instant, utc_day

__all__ = ["contributor_key", "to_instant", "utc_day"]
