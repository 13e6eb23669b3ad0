"""Column names: lookup, breakdown canonical order and storage names.

A breakdown is the list of columns a frequency table is counted by. Its
canonical form sorts the names by code point (so ``(a, b)`` and ``(b, a)``
are one breakdown) and keeps a repeated name.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

# The 22 columns of a crime-incident export: (table column, export header name),
# in export order.
CRIME_COLUMNS: tuple[tuple[str, str], ...] = (
    ("id", "ID"),
    ("case_number", "Case Number"),
    ("incident_date", "Date"),
    ("block", "Block"),
    ("iucr", "IUCR"),
    ("primary_type", "Primary Type"),
    ("description", "Description"),
    ("location_description", "Location Description"),
    ("arrest", "Arrest"),
    ("domestic", "Domestic"),
    ("beat", "Beat"),
    ("district", "District"),
    ("ward", "Ward"),
    ("community_area", "Community Area"),
    ("fbi_code", "FBI Code"),
    ("x_coordinate", "X Coordinate"),
    ("y_coordinate", "Y Coordinate"),
    ("incident_year", "Year"),
    ("updated_on", "Updated On"),
    ("latitude", "Latitude"),
    ("longitude", "Longitude"),
    ("location", "Location"),
)

CRIME_TABLE_COLUMNS: tuple[str, ...] = tuple(c for c, _ in CRIME_COLUMNS)
CRIME_HEADER_NAMES: tuple[str, ...] = tuple(h for _, h in CRIME_COLUMNS)
HEADER_TO_COLUMN: dict[str, str] = {h: c for c, h in CRIME_COLUMNS}
COLUMN_TO_HEADER: dict[str, str] = {c: h for c, h in CRIME_COLUMNS}

# Storage table names must be plain lower-case identifiers; 54 bytes leaves room
# for the "_category" suffix within the usual 63-byte identifier limit.
STORAGE_NAME_PATTERN = re.compile(r"[a-z_][a-z0-9_]*")
MAX_STORAGE_NAME_BYTES = 54


def canonical(names: Sequence[str]) -> tuple[str, ...]:
    """Sort breakdown names by code point, keeping repeats."""
    if not names:
        raise ValueError("a breakdown needs at least one column")
    return tuple(sorted(names))


def canonical_breakdowns(breakdowns: Iterable[Sequence[str]]) -> list[tuple[str, ...]]:
    """Canonicalise breakdowns and drop repeats, keeping first-seen order."""
    seen: dict[tuple[str, ...], None] = {}
    for b in breakdowns:
        seen.setdefault(canonical(list(b)), None)
    return list(seen)


def check_columns(available: Sequence[str], names: Iterable[str]) -> None:
    """Raise ValueError unless every name is exactly (case-sensitively) a column."""
    cols = set(available)
    for n in names:
        if n not in cols:
            raise ValueError(f"unknown column {n!r}; columns are {list(available)}")


def output_names(names: Sequence[str]) -> list[str]:
    """Result column names for a canonical breakdown: a repeat gets ``_2``, ``_3``..."""
    out: list[str] = []
    seen: dict[str, int] = {}
    for n in names:
        seen[n] = seen.get(n, 0) + 1
        out.append(n if seen[n] == 1 else f"{n}_{seen[n]}")
    return out


def storage_name(names: Sequence[str]) -> str:
    """Storage table name of a breakdown: sorted names, spaces to ``_``, joined by ``_``, lower case."""
    return "_".join(n.replace(" ", "_") for n in canonical(names)).lower()


def check_storage_name(name: str) -> str:
    if not STORAGE_NAME_PATTERN.fullmatch(name) or len(name.encode("utf-8")) > MAX_STORAGE_NAME_BYTES:
        raise ValueError(f"storage table name {name!r} is not a plain identifier of at most "
                         f"{MAX_STORAGE_NAME_BYTES} bytes")
    return name


def quote(name: str) -> str:
    """Back-quote a column name so dots and spaces are taken literally."""
    return "`" + name.replace("`", "``") + "`"
