"""Versions of table rows, representatives and unknown columns against the plain-Python model."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import brute_force as bf
from reportflow import queries
from reportflow.plans.history import representatives

COLS = queries.TABLE_COLUMNS


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/odd"


@pytest.fixture(scope="module")
def model(folder):
    return bf.Model(folder)


def versions(m):
    """(row with its table, from, to, replaced by), keeping what each job replaces."""
    open_, closed = [(t, r, None) for t, rows in m.tables().items() for r in rows], []
    tables = m.tables()
    for job in m.loadable():
        table, source, at = m.route[job]["table"], m.source(job), m.last[job]["received_at"]
        if m.apply(tables, table, source) != "applied":
            continue
        new = {s["Name"]: s for s in source if s["Name"] is not None}
        old = [v for v in open_ if v[0] == table and v[1]["Name"] in new]
        held = {r["Name"] for _, r, _ in old}
        closed += [(*v, at, job) for v in old]
        open_ = [v for v in open_ if not (v[0] == table and v[1]["Name"] in new)]
        open_ += [(table, new[r["Name"]], at) for _, r, _ in old] + [(table, s, at) for s in source if s["Name"] not in held]
    return [(t, *(r[c] for c in bf.SCHEMA), a, *end) for t, r, a, *end in closed + [(*v, None, None) for v in open_]]


def test_versions_of_rows(spark, folder, model):
    found = queries.table_history(spark, folder).collect()
    zone = lambda v: v.replace(tzinfo=None) if hasattr(v, "tzinfo") else v
    rows, want = ([tuple(map(zone, r)) for r in x] for x in (found, versions(model)))
    assert Counter(bf.canonical(rows)) == Counter(bf.canonical(want)) and any(r[-1] for r in rows)
    assert Counter(bf.canonical(r[: len(COLS)] for r in rows if r[-2] is None)) == Counter(bf.canonical(bf.table_rows(model.import_once()[0])))


def test_unknown_columns_are_kept(spark, folder, model):
    def added(job):
        """By name, the cells of a job's rows in columns that no table has."""
        out = {}
        for f in model.selected[job]:
            head, lines = model.lines[f][0][1].split("\t"), model.lines[f][1:]
            for _, text in lines:
                row = dict(reversed(list(zip(head, map(bf.unwrap, text.split("\t"))))))
                out[row.get("Name")] = {c: v for c, v in row.items() if c and c not in bf.SCHEMA and v is not None}
        return out

    rows = queries.import_every_column(spark, folder).collect()
    assert Counter(bf.canonical(tuple(r)[:-1] for r in rows)) == Counter(bf.canonical(bf.table_rows(model.import_once()[0])))
    old = {r["cts_job_id"] for r in model.current}
    fresh = [r for r in rows if r.cts_job_id in model.last and r.cts_job_id not in old and r.Name is not None]
    repeated = {j for j in model.last if len({n for s in model.source(j) for n in [s["Name"]]}) < len(model.source(j))} if fresh else set()
    assert fresh and all(r.added == added(r.cts_job_id)[r.Name] for r in fresh if r.cts_job_id not in repeated)


def test_best_genome_of_each_genus(spark):
    nan = float("nan")
    quality = [("u.q", "b", "j1", 90.0, 1.0), ("u.q", "b", "j1", 90.0, 1.0), ("u.q", "a", "j2", 90.0, 1.0), ("u.q", "c", "j", nan, 0.0), ("u.q", "d", "j", 99.0, None), ("v.q", "a", None, 5.0, 9.0), ("u.q", None, "j", 99.0, 0.0)]
    taxa = [("u.t", "a", "g__X"), ("u.t", "a", "g__X; g__Y"), ("u.t", "b", "d__B; g__X"), ("u.t", "b", "g__Y"), ("u.t", "c", "g__Z"), ("u.t", "d", "g__X"), ("v.t", "a", "g__X"), ("v.t", "b", "g__"), ("u.t", None, "g__X")]
    q = spark.createDataFrame(quality, "table_name string, Name string, cts_job_id string, Completeness float, Contamination float")
    found = representatives(q, spark.createDataFrame(taxa, "table_name string, genome string, lineage string"))
    assert {tuple(r) for r in found.collect()} == {("u", "X", 2, "a", 90.0, 1.0, "j2"), ("u", "Y", 1, "b", 90.0, 1.0, "j1"), ("v", "X", 1, "a", 5.0, 9.0, None)}
    assert representatives(q.where(F.lit(False)), spark.createDataFrame(taxa, "table_name string, genome string, lineage string")).isEmpty()
