"""Column layout of the mart. A warehouse starts with the default layout and can extend it."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field, replace

from seriesmart import settings
from seriesmart.schemas import MART, VALUE_DECIMAL, TableSpec, optional

_RESERVED_COLUMNS = ("ref_date", "load_ts", "series_count")


@dataclass(frozen=True)
class MartLayout:
    """Mart column definitions, each keyed by output column name.

    Attributes:
        series: The series ID behind each column, or None for an all-null column.
        sums: The source column of each rolling sum.
        fills: The source column of each forward-filled column in the filled view.
    """

    series: Mapping[str, int | None] = field(default_factory=dict)
    sums: Mapping[str, str] = field(default_factory=dict)
    fills: Mapping[str, str] = field(default_factory=dict)

    @property
    def measures(self) -> list[str]:
        """The measure columns of the mart table: each series, followed by its rolling sums."""
        sums = self.sums.items()
        return [
            c
            for name in self.series
            for c in (name, *(s for s, src in sums if src == name))
        ]

    @property
    def spec(self) -> TableSpec:
        """The mart table spec with this layout's measures."""
        date_field, *_, ts_field = MART.fields
        return replace(
            MART,
            fields=(
                date_field,
                *(optional(m, VALUE_DECIMAL) for m in self.measures),
                ts_field,
            ),
        )

    def extended(self, other: MartLayout) -> MartLayout:
        """Return this layout merged with ``other``. Shared columns must be defined identically."""
        base, added = asdict(self), asdict(other)
        merged = MartLayout(**{kind: base[kind] | added[kind] for kind in base})
        names = [*_RESERVED_COLUMNS, *merged.series, *merged.sums, *merged.fills]
        has_conflict = any(
            base[k].get(name, src) != src
            for k in base
            for name, src in added[k].items()
        )
        if has_conflict or len(set(names)) < len(names):
            raise ValueError("a new column has the name of another")
        if not all(re.fullmatch("[a-z][a-z0-9_]*", name) for name in names):
            raise ValueError(
                "column names may hold only small letters, digits and underscores"
            )
        if not all(
            isinstance(series_id, int | None) for series_id in merged.series.values()
        ):
            raise ValueError("series ids must be whole numbers")
        if {*merged.sums.values()} - {*merged.series} or {*merged.fills.values()} - {
            *merged.measures
        }:
            raise ValueError("a sum or a fill names a column that the mart lacks")
        return merged


DEFAULT_LAYOUT = MartLayout(
    {name: series_id for series_id, name in settings.SERIES_COLUMNS.items()},
    {
        settings.YEARLY_INFLATION_COLUMN: settings.SERIES_COLUMNS[
            settings.INFLATION_SERIES_ID
        ]
    },
    {filled_name: name for name, filled_name in settings.FORWARD_FILL_COLUMNS.items()},
)
