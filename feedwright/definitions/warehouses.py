"""Configuration for an external SQL database used as a dataset target or a report source."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any


@dataclass(frozen=True)
class Warehouse:
    """A database at a JDBC ``url``. ``properties``, such as user and password, are passed to every connection.

    Databases differ in how they treat case and trailing spaces, so strings are compared in Spark, by exact match.
    The exception is columns given a maximum length in ``text_widths``, which are stored as VARCHAR and compared in the
    database. This allows predicate pushdown on codes and dates, and is required for string key columns.
    """

    url: str = field(repr=False)
    properties: tuple[tuple[str, str], ...] = field(default=(), repr=False)
    text_widths: tuple[tuple[str, int], ...] = ()
    connections: int = 8

    @classmethod
    def from_dict(cls, config: Mapping[str, Any]) -> "Warehouse":
        """Build a definition from a mapping in which ``properties`` and ``text_widths`` are nested mappings."""
        pairs = {
            name: tuple((config.get(name) or {}).items())
            for name in ("properties", "text_widths")
        }
        return cls(**{**config, **pairs})
