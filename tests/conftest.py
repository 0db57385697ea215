import math
import os
import tempfile
from collections import Counter

import pytest

from recurra.session import local_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def folder(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    s = local_session(cores=8, shuffle_partitions=8,
                      checkpoint_dir=tempfile.mkdtemp(prefix="recurra-test-", dir="/tmp"))
    yield s
    s.stop()


TABLES = ["expense_history", "expense_responses", "prediction_requests", "batch_requests",
          "history_files", "model_terms"]


def duck(folder_path: str):
    import duckdb
    con = duckdb.connect()
    for t in TABLES:
        p = os.path.join(folder_path, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{p}'")
    return con


def _norm(v):
    if v is None:
        return None
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, int):
        return v
    if hasattr(v, "isoformat"):
        return v.isoformat()[:10] if hasattr(v, "year") else v.isoformat()
    return v


def spark_rows(df, cols=None):
    cols = cols or df.columns
    return [tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()]


def duck_rows(con, sql, cols):
    rel = con.sql(sql)
    names = rel.columns
    out = []
    for row in rel.fetchall():
        d = dict(zip(names, row))
        out.append(tuple(_norm(d[c]) for c in cols))
    return out


def assert_same_rows(a, b, ordered=False):
    if ordered:
        assert a == b
        return
    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:5]
    only_b = list((cb - ca).elements())[:5]
    assert ca == cb, f"{len(a)} vs {len(b)} rows; only in Spark: {only_a}; only in SQL: {only_b}"
