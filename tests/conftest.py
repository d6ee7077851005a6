import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from herbarium.model import STAGING_SCHEMA


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("herbarium-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="herbarium-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def odd(data_root):
    return f"{data_root}/odd"


def staging_row(specimen_id, **overrides):
    """A complete staging row (invented values) with the given changes."""
    row = {
        "specimen_id": specimen_id,
        "specimen_description": f"specimen {specimen_id}",
        "specimen_cost": "10.00",
        "taxon_id": 10,
        "kingdom_name": "Plantae",
        "phylum_division_name": "Magnoliophyta",
        "class_name": "Magnoliopsida",
        "order_name": "Rosales",
        "family_name": "Rosaceae",
        "genus_name": "Rubus",
        "species_name": "Rubus rosifolius",
        "scientific_name": "Rubus rosifolius Sm.",
        "gathering_date": dt.date(1991, 1, 13),
        "gathering_responsible": "Ana Mora",
        "site_id": 2216,
        "latitude": "10.4500",
        "longitude": "-84.0100",
        "site_description": "Bosque nuboso",
        "import_batch": 1,
        "imported_at": dt.datetime(2007, 1, 5, 8, 0, 0),
    }
    row.update(overrides)
    return tuple(row[f.name] for f in STAGING_SCHEMA.fields)


def staging_frame(spark, rows):
    return spark.createDataFrame(rows, STAGING_SCHEMA)
