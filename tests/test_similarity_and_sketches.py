"""Approximate jobs against brute-force exact answers on the sample tables."""

import itertools
import os
import re

import duckdb

from caresight.plans import clinical
from tests.oracle import duckdb_rows


def test_similar_patients_against_all_pairs(spark, sf_dir):
    got = clinical.similar_patients(spark, sf_dir).collect()
    sql = f"""
    WITH cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY encounter_id ORDER BY updated_at DESC) rn FROM visits) WHERE rn = 1),
    d AS (SELECT DISTINCT c.patient_id, regexp_replace(upper(trim(d.code)), '^([A-Z][0-9]{{2}})([0-9])$', '\\1.\\2') AS code
          FROM diagnoses d JOIN cur c ON c.encounter_id = d.encounter_id WHERE d.code IS NOT NULL AND c.patient_id IS NOT NULL),
    s AS (SELECT patient_id, list(code) AS codes FROM d GROUP BY 1),
    p AS (SELECT a.patient_id, b.patient_id AS neighbour_id,
            len(list_intersect(a.codes, b.codes)) / len(list_distinct(a.codes || b.codes)) AS jaccard
          FROM s a JOIN s b ON a.patient_id <> b.patient_id),
    r AS (SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY jaccard DESC, neighbour_id) AS rank FROM p WHERE jaccard >= 0.5)
    SELECT patient_id, neighbour_id, jaccard FROM r WHERE rank <= 5
    """
    _, exact = duckdb_rows(sql, sf_dir)
    exact_pairs = {(a, b): j for a, b, j in exact}
    per_patient = {}
    for r in got:
        per_patient[r.patient_id] = per_patient.get(r.patient_id, 0) + 1
        assert r.jaccard >= 0.5
    assert max(per_patient.values(), default=0) <= 5
    found = sum(1 for r in got if (r.patient_id, r.neighbour_id) in exact_pairs)
    assert exact_pairs and found >= 0.9 * len(exact_pairs)
    for r in got:
        if (r.patient_id, r.neighbour_id) in exact_pairs:
            assert abs(exact_pairs[(r.patient_id, r.neighbour_id)] - r.jaccard) < 1e-9


def shingles(body):
    tokens = [t for t in re.split("[ \t\r\n]+", body.lower()) if t]
    if len(tokens) < 3:
        return {" ".join(tokens)}
    return {" ".join(tokens[i : i + 3]) for i in range(len(tokens) - 2)}


def test_approximate_quantiles_are_real_values_near_their_rank(spark, sf_dir):
    got = {r.test_code: r for r in clinical.approx_lab_quantiles(spark, sf_dir).collect()}
    _, rows = duckdb_rows(
        "WITH l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY result_id ORDER BY reported_at DESC) rn FROM lab_results) WHERE rn = 1), "
        "v AS (SELECT test_code, CASE WHEN regexp_full_match(trim(value_text), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') "
        "THEN CAST(trim(value_text) AS DOUBLE) END AS v FROM l) "
        "SELECT test_code, list_sort(list(v)) FROM v WHERE v IS NOT NULL GROUP BY 1",
        sf_dir,
    )
    for code, values in rows:
        r = got[code]
        n = len(values)
        assert r.n == n
        for q, v in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, f"{code}: {v} is not a value of the test"
            assert min(abs(k - q * n) for k in ranks) <= max(1, 0.01 * n) + 1
