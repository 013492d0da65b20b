import pytest

from comptoir.session import PARTITION_SIZE, SMALL_PARTITIONS
from comptoir.sources.tables import Tables


@pytest.mark.parametrize("own, used", [(None, SMALL_PARTITIONS), ("32m", "32m")])
def test_shop_tables_are_shuffled_in_small_partitions(spark, tmp_path, own, used):
    session = spark.newSession()
    assert session.conf.get(PARTITION_SIZE, None) is None
    if own:
        session.conf.set(PARTITION_SIZE, own)
    Tables(session, str(tmp_path))
    assert session.conf.get(PARTITION_SIZE) == used
