"""Literature jobs against plain-Python versions of the same rules, on the stored test tables."""

from __future__ import annotations

import json
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Row

from quarry.operators import literature as lit
from quarry.plans import literature as plans
from quarry.sources.medline import parse_records
from tests.conftest import multiset

TAG_LINE = re.compile(r"^([A-Z]{1,4}) *-(.*)$")


def parse_one(text: str) -> dict:
    """Brute-force MEDLINE parse: fields in order, continuation lines joined by one space."""
    fields: list[list] = []
    for line in text.replace("\r\n", "\n").split("\n"):
        if line.startswith("      ") and fields:
            fields[-1][1] = fields[-1][1].rstrip(" \t") + " " + line.lstrip(" \t")
            continue
        m = TAG_LINE.match(line)
        if m:
            fields.append([m.group(1), m.group(2)])
    values: dict[str, list[str]] = {}
    for tag, value in fields:
        values.setdefault(tag, []).append(value.strip())

    def first(tag):
        v = values.get(tag, [None])[0]
        return v if v else None

    dp = first("DP") or ""
    year = int(dp[:4]) if re.match(r"^\d{4}", dp) else None
    return {
        "pmid": first("PMID"),
        "title": first("TI"),
        "abstract": first("AB"),
        "year": year,
        "authors": values.get("AU", []),
        "keywords": values.get("OT", []),
    }


def python_records(base_dir):
    rows = pq.read_table(f"{base_dir}/medline_records.parquet").to_pylist()
    out = []
    for r in rows:
        rec = parse_one(r["medline"])
        rec["record_id"] = r["record_id"]
        rec["fetched_at"] = r["fetched_at"]
        out.append(rec)
    return out


def _reject_duplicates(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("duplicate key")
    return dict(pairs)


def python_keywords(base_dir):
    kept = []
    for r in pq.read_table(f"{base_dir}/keyword_records.parquet").to_pylist():
        try:
            obj = json.loads(r["json"], object_pairs_hook=_reject_duplicates)
        except ValueError:
            continue
        if not isinstance(obj, dict):
            continue
        pmid = obj.get("PMID")
        if isinstance(pmid, bool) or pmid is None:
            continue
        if isinstance(pmid, (int, float)):
            pmid = str(pmid)
        elif isinstance(pmid, str):
            pmid = pmid.strip(" \t\r\n")
        else:
            continue
        if not pmid:
            continue
        ot = obj.get("OT")
        if ot is None:
            ot = []
        elif not isinstance(ot, list):
            ot = [ot]
        kept.append((r["line_no"], pmid, ot))
    return kept


@pytest.fixture(params=["odd", "sf0.01"])
def table_dir(request, data_root):
    return f"{data_root}/{request.param}"


def test_parse_matches_python(spark, table_dir):
    want = [
        (r["record_id"], r["pmid"], r["title"], r["abstract"], r["year"], r["authors"], r["keywords"])
        for r in python_records(table_dir)
        if r["pmid"] is not None
    ]
    got = plans.medline_ingest(spark, table_dir).collect()
    assert multiset(got) == multiset(want)


def test_keyword_projection(spark, table_dir):
    want = [(r["record_id"], r["pmid"], r["keywords"]) for r in python_records(table_dir) if r["pmid"]]
    assert multiset(plans.medline_keywords(spark, table_dir).collect()) == multiset(want)


def test_keyword_etl_matches_python(spark, table_dir):
    got = plans.keyword_etl(spark, table_dir).collect()
    assert multiset(got) == multiset(python_keywords(table_dir))


def test_sql_export_matches_python(spark, table_dir):
    kept = sorted(python_keywords(table_dir))
    want = []
    for b in range(0, len(kept), 100):
        batch = kept[b : b + 100]
        values = []
        for _, pmid, ot in batch:
            ot_json = json.dumps(ot, ensure_ascii=False).replace("\\", "\\\\").replace("'", "''")
            p = pmid.replace("\\", "\\\\").replace("'", "''")
            values.append(f"('{p}', CAST('{ot_json}' AS JSON))")
        stmt = "INSERT INTO pubmed_raw (PMID, OT) VALUES\n" + ",\n".join(values) + ";\n"
        want.append((b // 100, len(batch), stmt))
    got = plans.keyword_sql_export(spark, table_dir).collect()
    assert multiset(got) == multiset(want)


def test_keyword_frequency(spark, table_dir):
    counts: dict[str, list] = {}
    for _, pmid, ot in python_keywords(table_dir):
        for k in set(ot):
            c = counts.setdefault(k, [0, set()])
            c[0] += 1
            c[1].add(pmid)
    want = [(k, n, len(p)) for k, (n, p) in counts.items()]
    assert multiset(plans.keyword_frequency(spark, table_dir).collect()) == multiset(want)


def test_search_batches_latest_years(spark, table_dir):
    recs = [r for r in python_records(table_dir) if r["pmid"]]
    phrase, year = "ledger graph", 2024

    def hit(r):
        texts = [r["title"] or "", r["abstract"] or "", *r["keywords"]]
        return r["year"] == year and any(phrase in t.lower() for t in texts)

    hits = {r["pmid"] for r in recs if hit(r)}
    assert multiset(plans.literature_search(spark, table_dir).collect()) == multiset([(p,) for p in hits])
    assert plans.search_hit_count(spark, table_dir).collect() == [Row(phrase=phrase, year=year, hits=len(hits))]

    ids = sorted({r["pmid"] for r in recs}, key=lambda p: (int(p), p))
    want = [(p, i // 100) for i, p in enumerate(ids)]
    assert multiset(plans.search_id_batches(spark, table_dir).collect()) == multiset(want)

    latest: dict[str, tuple] = {}
    copies: dict[str, int] = {}
    for r in recs:
        key = (r["fetched_at"], r["record_id"])
        copies[r["pmid"]] = copies.get(r["pmid"], 0) + 1
        if r["pmid"] not in latest or key > latest[r["pmid"]]:
            latest[r["pmid"]] = key
    want = [(p, k[1], copies[p]) for p, k in latest.items()]
    assert multiset(plans.medline_latest_records(spark, table_dir).collect()) == multiset(want)

    years: dict = {}
    for r in recs:
        years.setdefault(r["year"], set()).add(r["pmid"])
    want = [(y, len(p)) for y, p in years.items()]
    assert multiset(plans.publication_year_counts(spark, table_dir).collect()) == multiset(want)


def test_small_records(spark):
    # Invented records: a continued title, a quote in a keyword, a record without keywords or PMID.
    text1 = "PMID- 1\r\nTI  - A title that continues\r\n      on a second line\r\nOT  - graph database\r\nOT  - Crohn's disease\r\n"
    text2 = "PMID- 2\nTI  - No keywords\n"
    text3 = "PMID-   \nTI  - Lost id\n"
    df = spark.createDataFrame([(1, text1), (2, text2), (3, text3)], "record_id long, medline string")
    rows = {r.record_id: r for r in parse_records(df).collect()}
    assert rows[1].title == "A title that continues on a second line"
    assert rows[1].keywords == ["graph database", "Crohn's disease"]
    assert rows[2].keywords == [] and rows[2].abstract is None and rows[2].year is None
    assert rows[3].pmid is None


def test_keyword_json_cases(spark):
    # Invented export lines covering each PMID and OT shape.
    lines = [
        (1, '{"PMID": "1", "OT": ["Crohn\'s disease"]}'),
        (2, '{"PMID": "2"}'),
        (3, '{"PMID": " 3 ", "OT": "Königsberg"}'),
        (4, '{"PMID": " ", "OT": ["x"]}'),
        (5, '{"PMID": null}'),
        (6, '{"PMID": 66, "OT": null}'),
        (7, '{"PMID": "7", "PMID": "8"}'),
        (8, '{"PMID": "9", "OT": ["a"'),
        (9, '["not", "an", "object"]'),
        (10, '  {"OT": ["tab\\tinside", "quote \\" and \\\\"], "PMID": "\\t10\\n"}  '),
    ]
    df = spark.createDataFrame(lines, "line_no long, json string")
    kept, rejects = lit.clean_keyword_json(df)
    got = {r.line_no: (r.pmid, r.ot) for r in kept.collect()}
    assert got == {
        1: ("1", ["Crohn's disease"]),
        2: ("2", []),
        3: ("3", ["Königsberg"]),
        6: ("66", []),
        10: ("10", ["tab\tinside", 'quote " and \\']),
    }
    reasons = {r.line_no: r.reason for r in rejects.collect()}
    assert reasons == {4: "missing_pmid", 5: "missing_pmid", 7: "invalid_json", 8: "invalid_json", 9: "not_object"}


def test_json_array_text_matches_python(spark):
    # Invented keyword lists with quotes, backslashes, control characters and non-ASCII text.
    arrays = [["a"], [], ['q"uote', "back\\slash", "tab\tnew\nline"], ["\x01\x1f\x0b", "Königsberg ✓"], ["x", None]]
    df = spark.createDataFrame([(i, a) for i, a in enumerate(arrays)], "i int, ot array<string>")
    got = {r.i: r.j for r in df.select("i", lit.json_string_array(df.ot).alias("j")).collect()}
    for i, a in enumerate(arrays):
        assert got[i] == json.dumps(a, ensure_ascii=False)


def test_batches_of_250_ids(spark):
    df = spark.createDataFrame([(str(40000000 + i),) for i in range(250)], "pmid string")
    sizes = sorted(
        (r["count"] for r in lit.id_batches(df, 100).groupBy("batch_no").count().collect()), reverse=True
    )
    assert sizes == [100, 100, 50]


def test_medline_files_split_on_blank_lines(spark, tmp_path):
    # Invented export file with two records separated by a blank line.
    text = "PMID- 1\nTI  - First title\n      continued\nOT  - graph database\n\nPMID- 2\nTI  - Second\n"
    path = tmp_path / "export.txt"
    path.write_text(text, encoding="utf-8")
    from quarry.sources.medline import read_medline_files

    rows = {r.pmid: r for r in parse_records(read_medline_files(spark, str(path)), "medline", ["record_file"]).collect()}
    assert set(rows) == {"1", "2"}
    assert rows["1"].title == "First title continued" and rows["1"].keywords == ["graph database"]
    assert rows["2"].keywords == []


def test_values_keep_unusual_separators_and_lose_edge_space(spark):
    # A made-up record with tabs around values and line separators other than LF inside them.
    text = "PMID-\t12\t\r\nTI  - one\u2028two\u0085three\rfour \r\nOT  - \tkey word\t"
    row = parse_records(spark.createDataFrame([(1, text)], "record_id long, medline string")).first()
    assert (row.pmid, row.title, row.keywords) == ("12", "one\u2028two\u0085three\rfour", ["key word"])


def test_keyword_lines_must_be_one_json_object(spark):
    # Made-up lines: text after the object, two objects, and numeric ids.
    lines = ['{"PMID":"1"} junk', '{"PMID":"2"}{"PMID":"3"}', '{"PMID":1.5e3}', ' {"PMID":7, "OT":["__LOWER__A"]} ']
    kept, rejects = lit.clean_keyword_json(spark.createDataFrame(list(enumerate(lines)), "line_no long, json string"))
    assert {(r.line_no, r.pmid) for r in kept.collect()} == {(2, "1500"), (3, "7")}
    assert {(r.line_no, r.reason) for r in rejects.collect()} == {(0, "invalid_json"), (1, "invalid_json")}
    assert "__LOWER__A" in lit.insert_statements(kept, "line_no").first().statement


def test_keyword_pairs_count_publications_once(spark):
    rows = [("1", ["B ", "a", "A", None, " "]), ("1", ["c"]), ("2", ["b", "\tA"]), ("3", ["a"])]
    got = lit.keyword_pairs(spark.createDataFrame(rows, "pmid string, ot array<string>")).collect()
    assert sorted(map(tuple, got)) == [("a", "b", 2), ("a", "c", 1), ("b", "c", 1)]
