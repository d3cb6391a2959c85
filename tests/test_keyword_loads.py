"""Keyword files and the whole keyword load, against plain Python; small JSON texts are made up for these tests."""

from __future__ import annotations

import json

import pyarrow.parquet as pq
import pytest

from quarry.operators import literature as lit
from quarry.plans import literature as plans
from quarry.sources import json_arrays
from quarry.sources.releases import published
from tests.conftest import multiset

FILES = {
    "plain": '[{"PMID": " 1\\t", "OT": ["a", "a", null, "é"]}, {"OT": "x", "PMID": 22}]',
    "windows": '\r\n[\r\n  {"PMID": "3"},\r\n  null,\r\n  "text",\r\n  {"PMID": "4", "PMID": "5"},\r\n  {"PMID": 6.50, "OT": null}\r\n]\r\n',
    "kinds": '[{"PMID": true}, {"PMID": ""}, {"PMID": "7", "OT": [1, 2.0, {"k": "v"}, false]}, {"PMID": "8", "more": {"a": 1, "a": 2}}, [1]]',
    "string": '["{\\"PMID\\": \\"9\\"}"]',
    "none": "[]",
    "cut": '[{"PMID": "1"}, {"PMID": "2"',
    "object": '{"PMID": "1"}',
    "two": "[] []",
    "tail": '[{"PMID": "1"}]]',
    "comma": '[{"PMID": "1"},]',
    "blank": "  \n",
    "half": '[{"PMID": "\\ud800x"}]',
    "big": "[" + ", ".join(f'{{"PMID": {i}}}' for i in range(20_000)) + "]",
}


def test_elements_are_judged_one_by_one(spark, tmp_path):
    for name, text in FILES.items():
        (tmp_path / name).write_bytes(text.encode())
    files = json_arrays.read_files(spark, str(tmp_path)).selectExpr("content", "element_at(split(file, '/'), -1) AS name")
    rows = json_arrays.keyword_records(files, "name").collect()
    got = {(r.name, r.position): (r.pmid, r.ot, r.reason) for r in rows if r.name != "big"}
    assert got == {
        ("plain", 0): ("1", ["a", "a", None, "é"], None), ("plain", 1): ("22", ["x"], None),
        ("windows", 0): ("3", [], None), ("windows", 1): (None, None, "not_object"), ("windows", 2): (None, None, "not_object"),
        ("windows", 3): (None, None, "repeated_key"), ("windows", 4): ("6.5", [], None),
        ("kinds", 0): (None, None, "missing_pmid"), ("kinds", 1): (None, None, "missing_pmid"), ("kinds", 2): ("7", ["1", "2", '{"k": "v"}', "false"], None),
        ("kinds", 3): (None, None, "repeated_key"), ("kinds", 4): (None, None, "not_object"),
        ("string", 0): (None, None, "not_object"), ("half", 0): ("?x", [], None), ("object", None): (None, None, "not_array"),
        **{(name, None): (None, None, "invalid_json") for name in ("cut", "two", "tail", "comma", "blank")},
    }
    assert [r.pmid for r in rows if r.name == "big"] == [str(i) for i in range(20_000)]
    assert next(r.json for r in rows if r.reason == "repeated_key") in FILES["windows"] + FILES["kinds"]


def test_loaded_files_are_published_with_their_rejects(spark, tmp_path):
    for i, name in enumerate(("windows", "cut")):
        (tmp_path / f"in/n={i}").mkdir(parents=True)
        (tmp_path / f"in/n={i}/{name}").write_text(FILES[name])
    root = str(tmp_path / "out")
    assert published(spark, root) is None
    kept = plans.load_keyword_files(spark, str(tmp_path / "in"), root, "n")
    assert multiset(kept.collect()) == multiset([(0, 0, "3", []), (0, 4, "6.5", [])])
    stored = spark.read.parquet(published(spark, root)["elements"])
    assert multiset(stored.where("rejected = 'true'").select("n", "position", "reason").collect()) == multiset(
        [(0, 1, "not_object"), (0, 2, "not_object"), (0, 3, "repeated_key"), (1, None, "invalid_json")]
    )


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_keyword_load_equals_search_and_latest_records(spark, data_root, tmp_path, folder):
    from tests.test_literature import python_records

    base, root = f"{data_root}/{folder}", str(tmp_path / "load")
    got = plans.literature_keyword_load(spark, base, "the", 2024, root=root)
    records = [r for r in python_records(base) if r["pmid"]]
    hits = {r["pmid"] for r in records if r["year"] == 2024 and any("the" in (t or "").lower() for t in [r["title"], r["abstract"], *r["keywords"]])}
    latest = {}
    for r in sorted(records, key=lambda r: (r["fetched_at"], r["record_id"])):
        latest[r["pmid"]] = r["keywords"]
    assert multiset(got.collect()) == multiset((p, latest[p]) for p in hits)
    assert got.count() == plans.search_hit_count(spark, base, "the", 2024).first().hits
    outputs = published(spark, root)
    assert spark.read.json(outputs["records"]).count() == len(hits)
    text = "".join(r.value + "\n" for r in spark.read.text(outputs["statements"], wholetext=True).collect())
    assert text.count("CAST('") == len(hits)


def test_failed_load_publishes_nothing(spark, odd_dir, tmp_path, monkeypatch):
    root = str(tmp_path / "load")
    first = multiset(plans.literature_keyword_load(spark, odd_dir, "the", root=root).collect())
    outputs = published(spark, root)

    def stop(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(lit, "insert_statements", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        plans.literature_keyword_load(spark, odd_dir, "a", root=root)
    assert published(spark, root) == outputs and multiset(spark.read.parquet(outputs["table"]).collect()) == first
    monkeypatch.undo()
    assert plans.literature_keyword_load(spark, odd_dir, "no such phrase", root=root).count() == 0


def test_keyword_records_are_stored_once_with_reasons(spark, data_root):
    base = f"{data_root}/odd"
    lines = pq.read_table(f"{base}/keyword_records.parquet").num_rows
    judged = lit.judge_keyword_json(spark.read.parquet(f"{base}/keyword_records.parquet"))
    assert judged.count() == lines
    assert judged.where("reason IS NULL").count() == plans.keyword_etl(spark, base).count()
    assert json.loads(judged.where("reason = 'missing_pmid'").first().json) is not None
