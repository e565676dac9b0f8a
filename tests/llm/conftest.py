import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="package")
def spark(spark: SparkSession) -> SparkSession:
    """Create a session with automatic broadcast joins disabled, so tiny tables are shuffled like large ones."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 3)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session
