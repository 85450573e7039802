"""Times leave the jobs as timestamps that do not depend on the session's time zone."""

import datetime as dt

from cutover.operators import runs
from cutover.plans import bank


def test_utc_instants_in_any_session_zone(spark):
    stored = spark.createDataFrame([(dt.datetime(2024, 1, 2, 3, 4, 5),)], "at timestamp_ntz")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for name in ("UTC", "America/New_York", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", name)
            got = runs.utc_instants(stored).selectExpr("typeof(at) kind", "unix_seconds(at) s").first()
            assert tuple(got) == ("timestamp", 1704164645)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_retirement_returns_the_audit_tables_own_type(spark, sf001):
    assert dict(bank.account_retirement_execute(spark, sf001).dtypes)["retired_at"] == "timestamp_ntz"
    assert dict(bank.customer_retirement_joined(spark, sf001).dtypes)["retired_at"] == "timestamp"
