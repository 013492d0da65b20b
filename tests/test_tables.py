"""Tables can come from a folder of parquet datasets or from the session catalog."""

from comptoir.plans import reports
from comptoir.sources.tables import SHOP_TABLES, Tables


def _key(row):
    return tuple((v is None, v if v is not None else 0) for v in row)


def test_catalog_tables_give_the_same_result(spark, sf001):
    t = Tables(spark, sf001)
    for name in SHOP_TABLES:
        t.table(name).createOrReplaceTempView(name)
    a = sorted(map(tuple, reports.branch_dashboard(spark, sf001).collect()), key=_key)
    b = sorted(map(tuple, reports.branch_dashboard(spark, "catalog:").collect()), key=_key)
    assert a == b and len(a) > 1
