"""Helpers shared by the tests: hand-built incident rows and row comparison."""

from pyspark.sql import Row

from blotter.sources.schemas import INCIDENT_NAMES, INCIDENT_SCHEMA


def incident(**values):
    """One incident row; unspecified columns are null."""
    return Row(**{n: values.get(n) for n in INCIDENT_NAMES})


def incidents(spark, rows):
    return spark.createDataFrame([incident(**r) for r in rows], INCIDENT_SCHEMA)


def normalise(rows, digits=9):
    def cell(v):
        if isinstance(v, float):
            return round(v, digits)
        if isinstance(v, list):
            return tuple(v)
        return v
    return sorted((tuple(cell(v) for v in r) for r in rows), key=repr)


def assert_same_rows(got, want, tol=1e-9):
    """Equal as multisets, floats within ``tol`` (engines may differ in the last bits)."""
    def key(r):
        return tuple(repr(round(v, 5)) if isinstance(v, float) else repr(v) for v in r)

    def plain(r):
        return tuple(tuple(v) if isinstance(v, list) else v for v in r)

    a = sorted((plain(r) for r in got), key=key)
    b = sorted((plain(r) for r in want), key=key)
    assert len(a) == len(b), (len(a), len(b))
    for x, y in zip(a, b):
        assert len(x) == len(y), (x, y)
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert abs(u - v) <= tol * max(1.0, abs(v)), (x, y)
            else:
                assert u == v, (x, y)
