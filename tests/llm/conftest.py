import pytest
from pyspark.sql import DataFrame

from lapforge.llm.queries import read_table


@pytest.fixture(scope="session")
def corpus_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def corpus(spark, corpus_dir) -> DataFrame:
    return read_table(spark, corpus_dir, "documents")


@pytest.fixture(autouse=True)
def forget_cached_tables(spark):
    yield
    spark.catalog.clearCache()
