"""Declarative description of the staging import and the five catalog tables.

Every operator in the package is driven by these specs: column order and
types, primary keys, natural keys behind generated ids, text length limits,
mandatory columns and the references between tables.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# The eight staging fields a row needs before it can be loaded, in the order
# used when naming missing fields.
REQUIRED_FIELDS = (
    "specimen_id",
    "taxon_id",
    "specimen_cost",
    "gathering_date",
    "gathering_responsible",
    "latitude",
    "longitude",
    "site_description",
)

# The seven flat taxonomy ranks, from kingdom down to species.
RANKS = (
    "kingdom_name",
    "phylum_division_name",
    "class_name",
    "order_name",
    "family_name",
    "genus_name",
    "species_name",
)

TAXON_NAMES = RANKS + ("scientific_name",)

# Column length limits of the catalog, in characters without trailing spaces.
RANK_LIMIT = 50
TEXT_LIMIT = 250

STAGING_SCHEMA = T.StructType(
    [
        T.StructField("specimen_id", T.LongType()),
        T.StructField("specimen_description", T.StringType()),
        T.StructField("specimen_cost", T.StringType()),
        T.StructField("taxon_id", T.LongType()),
        *[T.StructField(c, T.StringType()) for c in TAXON_NAMES],
        T.StructField("gathering_date", T.DateType()),
        T.StructField("gathering_responsible", T.StringType()),
        T.StructField("site_id", T.LongType()),
        T.StructField("latitude", T.StringType()),
        T.StructField("longitude", T.StringType()),
        T.StructField("site_description", T.StringType()),
        T.StructField("import_batch", T.IntegerType()),
        T.StructField("imported_at", T.TimestampNTZType()),
    ]
)

STAGING_COLUMNS = tuple(f.name for f in STAGING_SCHEMA.fields)
# The eighteen data columns: everything but the import bookkeeping.
STAGING_DATA_COLUMNS = STAGING_COLUMNS[:-2]


@dataclass(frozen=True)
class Reference:
    """A foreign key: child.column must hold a value of parent.parent_column."""

    child: str
    column: str
    parent: str
    parent_column: str

    @property
    def name(self) -> str:
        return f"{self.child}.{self.column}"


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    primary_key: str
    not_null: tuple[str, ...]
    lengths: dict[str, int] = field(default_factory=dict)
    natural_key: tuple[str, ...] = ()
    generated_key: bool = False

    @property
    def columns(self) -> tuple[str, ...]:
        return tuple(f.name for f in self.schema.fields)


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in cols])


TAXON = TableSpec(
    name="taxon",
    schema=_schema(("taxon_id", T.LongType()), *[(c, T.StringType()) for c in TAXON_NAMES]),
    primary_key="taxon_id",
    not_null=("taxon_id",),
    lengths={**{c: RANK_LIMIT for c in RANKS}, "scientific_name": TEXT_LIMIT},
)

GATHERING_RESPONSIBLE = TableSpec(
    name="gathering_responsible",
    schema=_schema(("gathering_responsible_id", T.LongType()), ("name", T.StringType())),
    primary_key="gathering_responsible_id",
    not_null=("gathering_responsible_id", "name"),
    lengths={"name": TEXT_LIMIT},
    natural_key=("name",),
    generated_key=True,
)

SITE = TableSpec(
    name="site",
    schema=_schema(
        ("site_id", T.LongType()),
        ("latitude", T.StringType()),
        ("longitude", T.StringType()),
        ("site_description", T.StringType()),
    ),
    primary_key="site_id",
    not_null=("site_id", "latitude", "longitude", "site_description"),
    lengths={"latitude": TEXT_LIMIT, "longitude": TEXT_LIMIT},
)

GATHERING = TableSpec(
    name="gathering",
    schema=_schema(
        ("gathering_id", T.LongType()),
        ("gathering_date", T.DateType()),
        ("gathering_responsible_id", T.LongType()),
        ("site_id", T.LongType()),
    ),
    primary_key="gathering_id",
    not_null=("gathering_id", "gathering_date", "gathering_responsible_id", "site_id"),
    natural_key=("gathering_date", "gathering_responsible_id", "site_id"),
    generated_key=True,
)

SPECIMEN = TableSpec(
    name="specimen",
    schema=_schema(
        ("specimen_id", T.LongType()),
        ("specimen_description", T.StringType()),
        ("specimen_cost", T.StringType()),
        ("taxon_id", T.LongType()),
        ("gathering_id", T.LongType()),
    ),
    primary_key="specimen_id",
    not_null=("specimen_id", "taxon_id", "gathering_id"),
    lengths={"specimen_cost": TEXT_LIMIT},
)

# Parents first: the order in which loads append.
CATALOG: dict[str, TableSpec] = {
    t.name: t for t in (TAXON, GATHERING_RESPONSIBLE, SITE, GATHERING, SPECIMEN)
}
LOAD_ORDER = tuple(CATALOG)

REFERENCES = (
    Reference("specimen", "taxon_id", "taxon", "taxon_id"),
    Reference("specimen", "gathering_id", "gathering", "gathering_id"),
    Reference("gathering", "gathering_responsible_id", "gathering_responsible", "gathering_responsible_id"),
    Reference("gathering", "site_id", "site", "site_id"),
)

# How each entity's columns are taken from a staging row: target name -> staging column.
ENTITY_COLUMNS: dict[str, dict[str, str]] = {
    "taxon": {"taxon_id": "taxon_id", **{c: c for c in TAXON_NAMES}},
    "responsible": {"name": "gathering_responsible"},
    "site": {c: c for c in ("site_id", "latitude", "longitude", "site_description")},
    "gathering": {c: c for c in ("gathering_date", "gathering_responsible", "site_id")},
    "specimen": {c: c for c in ("specimen_id", "specimen_description", "specimen_cost", "taxon_id")},
}

# Staging columns whose text feeds a length-limited catalog column.
STAGING_LENGTHS: dict[str, int] = {
    **{c: RANK_LIMIT for c in RANKS},
    "scientific_name": TEXT_LIMIT,
    "gathering_responsible": TEXT_LIMIT,
    "latitude": TEXT_LIMIT,
    "longitude": TEXT_LIMIT,
    "specimen_cost": TEXT_LIMIT,
}
