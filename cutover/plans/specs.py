"""Job definitions as plain values: links, translations, join edges, column mappings, shapes."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field

MAPPED = "Mapped"
RETIRED = "Retired"
TRANSIENT = "Transient"
HISTORICAL = "Historical"
# Column statuses a view mapping may carry; only Retired changes what is computed.
COLUMN_STATUSES = (MAPPED, RETIRED, TRANSIENT, HISTORICAL)
JOIN_TYPES = ("inner", "left")


@dataclass(frozen=True)
class TranslationRef:
    """One immutable version of a translation table."""

    table: str
    version: int


@dataclass(frozen=True)
class ColumnLink:
    """Copy ``source`` into ``target``, translating it through ``translation`` when given."""

    source: str
    target: str
    translation: TranslationRef | None = None


@dataclass(frozen=True)
class JoinEdge:
    """``left_table.left_column = right_table.right_column``; the type applies to the table joined in."""

    left_table: str
    left_column: str
    right_table: str
    right_column: str
    join_type: str = "inner"
    name: str | None = None

    def __post_init__(self):
        if self.join_type not in JOIN_TYPES:
            raise ValueError(f"unknown join type {self.join_type!r}")


@dataclass(frozen=True)
class ColumnMapping:
    """Where one legacy column comes from.

    With ``source_table`` set, ``source`` is a column of that table; without it, ``source`` is a
    Spark SQL expression over the joined tables (qualified by table name), ``NULL`` included.
    """

    legacy_column: str
    source_table: str | None
    source: str | None
    status: str = MAPPED
    translation: TranslationRef | None = None

    @property
    def live(self) -> bool:
        return self.status != RETIRED


@dataclass(frozen=True)
class LegacyColumn:
    """One column of a captured legacy shape: name, legacy SQL type text, nullability."""

    name: str
    sql_type: str
    nullable: bool = True


@dataclass(frozen=True)
class ViewDefinition:
    """A compatibility view: the legacy shape it rebuilds, its join graph and column map."""

    name: str
    legacy_table: str
    shape: tuple[LegacyColumn, ...]
    mappings: tuple[ColumnMapping, ...]
    edges: tuple[JoinEdge, ...] = field(default_factory=tuple)

    @property
    def retired_columns(self) -> set[str]:
        return {m.legacy_column for m in self.mappings if m.status == RETIRED}

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> ViewDefinition:
        """The definition that ``to_json`` wrote."""
        stored = json.loads(text)
        mappings = [
            ColumnMapping(**m | {"translation": TranslationRef(**m["translation"]) if m["translation"] else None})
            for m in stored["mappings"]
        ]
        return cls(stored["name"], stored["legacy_table"], tuple(LegacyColumn(**c) for c in stored["shape"]),
                   tuple(mappings), tuple(JoinEdge(**e) for e in stored["edges"]))
