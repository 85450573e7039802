"""Compare a Spark result with a DuckDB reference result as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = [
    "enum_code", "code_translation", "branch", "bank_customer", "bank_account", "bank_transaction",
    "retirement_audit", "legacy_loan_application", "loan_application", "loan_applicant", "loan_collateral",
    "application_xml",
]


def duck(base_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def key(row):
    return tuple((x is None, str(x)) for x in row)


def same_rows(spark_df, names, expected, ordered: bool = False) -> tuple[bool, str]:
    got_names = spark_df.columns
    if [n.lower() for n in got_names] != [n.lower() for n in names]:
        return False, f"columns differ: {got_names} vs {names}"
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    exp = [tuple(_norm(v) for v in r) for r in expected]
    if not ordered:
        got, exp = sorted(got, key=key), sorted(exp, key=key)
    if got == exp:
        return True, ""
    missing = [r for r in exp if r not in got][:3]
    extra = [r for r in got if r not in exp][:3]
    return False, f"{len(got)} rows vs {len(exp)}; missing {missing}; extra {extra}"
