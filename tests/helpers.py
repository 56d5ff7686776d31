import datetime
import decimal

import duckdb

TABLES = ("products", "brand_aliases", "purchases", "feed_lines")


def norm(v):
    if isinstance(v, float):
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def sort_key(row):
    return tuple((x is None, str(x)) for x in row)


def rows_of(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=sort_key)


def duck_rows(tables_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    rel = con.sql(sql)
    return rel.columns, sorted((tuple(norm(x) for x in r) for r in rel.fetchall()), key=sort_key)
