"""Declarative description of a Data Vault: stages, hubs, links and satellites.

A model is plain data.  The loaders in :mod:`vaultweave.operators.loaders`
turn any stage, hub, link or satellite spec into DataFrame transformations, so
a vault of many tables needs three generic load functions and one spec per
table rather than one hand-written statement per table.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date, datetime, timezone

# Validity end of a version that has not been superseded.
OPEN_END = datetime(9999, 12, 31, 0, 0, 0, tzinfo=timezone.utc)

# Record source stamped on every row loaded from the order-management extracts.
SOURCE_NAME = "erp"


@dataclass(frozen=True)
class RunContext:
    """One load run: one extract batch, loaded with one load time.

    ``load_ts`` is the batch's extract time, so a rerun of the same batch
    stamps the same rows with the same time.  ``load_date`` is set only for a
    load restricted to one order date.
    """

    run_id: int
    load_ts: datetime
    load_date: date | None = None
    open_end: datetime = OPEN_END
    src_name: str = SOURCE_NAME


@dataclass(frozen=True)
class StageSpec:
    """How one raw table becomes a staged table of keys and fingerprints.

    ``renames`` maps staged column names to raw column names, in published
    order.  ``hub_keys`` maps hash columns to the raw business-key column they
    hash.  ``link_keys`` lists ``(hash column, parent hash columns, dependent
    staged columns)``.  ``hashdiffs`` maps a fingerprint column to the staged
    attributes it covers, in hash order.  ``key`` is the hash column naming one
    entity; ``keep_order`` breaks ties between rows of one entity in one batch
    (raw foreign keys are referred to as ``src_<raw name>``).
    """

    name: str
    source: str
    key: str
    renames: tuple[tuple[str, str], ...]
    hub_keys: tuple[tuple[str, str], ...]
    hashdiffs: tuple[tuple[str, tuple[str, ...]], ...]
    output: tuple[str, ...]
    link_keys: tuple[tuple[str, tuple[str, ...], tuple[str, ...]], ...] = ()
    keep_order: tuple[str, ...] = ()
    business_keys: tuple[str, ...] = field(default=())


@dataclass(frozen=True)
class HubSpec:
    name: str
    stage: str
    key: str
    business_key: str


@dataclass(frozen=True)
class LinkSpec:
    """A link over ordered parent keys; ``dependent`` adds keys such as a line number."""

    name: str
    stage: str
    key: str
    parents: tuple[str, ...]
    dependent: tuple[str, ...] = ()
    parent_tables: tuple[str, ...] = ()


@dataclass(frozen=True)
class SatelliteSpec:
    """Insert-only history of ``attributes`` of ``parent``, fingerprinted by ``hashdiff``.

    ``personal`` names the attributes that an erasure of personal data removes.
    """

    name: str
    stage: str
    parent: str
    hashdiff: str
    attributes: tuple[str, ...]
    parent_table: str = ""
    personal: tuple[str, ...] = ()


@dataclass(frozen=True)
class VaultModel:
    stages: tuple[StageSpec, ...]
    hubs: tuple[HubSpec, ...]
    links: tuple[LinkSpec, ...]
    satellites: tuple[SatelliteSpec, ...]

    def stage(self, name: str) -> StageSpec:
        return next(s for s in self.stages if s.name == name)

    def stage_of_source(self, source: str) -> StageSpec:
        return next(s for s in self.stages if s.source == source)

    @property
    def table_names(self) -> tuple[str, ...]:
        return tuple(t.name for t in (*self.hubs, *self.links, *self.satellites))

    def tables_of_stage(self, stage: str) -> list[HubSpec | LinkSpec | SatelliteSpec]:
        return [t for t in (*self.hubs, *self.links, *self.satellites) if t.stage == stage]

    def spec(self, table: str) -> HubSpec | LinkSpec | SatelliteSpec:
        return next(t for t in (*self.hubs, *self.links, *self.satellites) if t.name == table)
