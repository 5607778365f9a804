import pytest

# Texts of all tests in this folder are made up for the tests.
DOCUMENTS = "doc_id long, text string, node string, label int"


@pytest.fixture()
def documents(spark):
    """Build a documents table with extra columns whose names the operators use themselves."""
    return lambda rows: spark.createDataFrame([(*row, "clash", 1) for row in rows], DOCUMENTS)
