import os
from pathlib import Path

import pytest

from tests.odd_rows import write_tables_with_edge_cases
from wiretone.operators.scoring import Scorer
from wiretone.session import build_session
from wiretone.sources.tables import SCHEMAS, create_table_from_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Use a time zone far from UTC to expose results that depend on the session time zone.
    session = build_session(
        "wiretone-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of unmodified sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.", 4
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def data_dir(sample_dir, tmp_path_factory):
    """Return a directory of sample tables with edge-case rows added."""
    output_dir = tmp_path_factory.mktemp("tables")
    write_tables_with_edge_cases(Path(sample_dir), output_dir, SCHEMAS)
    return str(output_dir)


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that creates a small DataFrame from a schema and rows."""
    return lambda schema, *rows: create_table_from_rows(spark, schema, rows)


@pytest.fixture(scope="session")
def lexicon(table):
    positive = [(word, 1) for word in ("gain", "good", "sharp", "strong", "well-known")]
    negative = [(word, -1) for word in ("drop", "loss", "weak")]
    return table("word string, weight int", *positive, *negative)


@pytest.fixture(scope="session")
def scorer(lexicon):
    return Scorer(lexicon)
