"""Ingestion of made-up CSV exports."""

import datetime as dt

from patitas.operators.store import VersionedTable
from patitas.sources.csv_ingest import Bronze, ingest_csv_folder, ingest_exports
from patitas.sources.raw import RAW_COLUMNS

from test_csv_records import one_by_one


def test_quoted_line_breaks_stay_in_their_record(spark, tmp_path):
    folder = tmp_path / "exports"
    folder.mkdir()
    text = 'NOTE,Id\n"two\nlines, ""quoted""",1\nshort\nplain,2\n"a\n\nb",3,extra\n"last\n",4\n'
    (folder / "sites.csv").write_bytes(text.encode())
    (folder / "crlf.csv").write_bytes(b'id,"no\r\nte"\r\n1,"x\r\ny"\r\n2,z\r\n')
    tables = {"sites": ["id", "note"], "crlf": ["id"]}
    report = ingest_csv_folder(spark, str(folder), str(tmp_path / "raw"), dt.datetime(2026, 1, 1), tables).collect()
    assert {(r.table_name, r.status, r.rows_loaded, r.rows_rejected) for r in report} == {("SITES", "loaded", 3, 2), ("CRLF", "loaded", 2, 0)}
    rows = VersionedTable(spark, str(tmp_path / "raw/SITES")).read().collect()
    assert {(r.id, r.note) for r in rows} == {("1", 'two\nlines, "quoted"'), ("2", "plain"), ("4", "last\n")}


def test_an_export_in_parts_is_one_table(spark, tmp_path):
    folder = tmp_path / "exports"
    (folder / "sites.csv").mkdir(parents=True)
    for i in range(3):
        (folder / f"sites.csv/part-{i}").write_text(f"NOTE,id\nx,{i}\nbad\n")
    report = ingest_csv_folder(spark, str(folder), str(tmp_path / "raw"), dt.datetime(2026, 1, 1), {"sites": ["id", "note"]}).collect()
    assert [tuple(r) for r in report] == [("sites.csv", "SITES", "loaded", 3, 3, None)]


def test_each_part_has_its_own_header(spark, tmp_path):
    (tmp_path / "exports/sites.csv").mkdir(parents=True)
    (tmp_path / "exports/sites.csv/a").write_text("ID,note\n1,x\n")
    (tmp_path / "exports/sites.csv/b").write_text("Note,more,id\ny,,2\nz,3\n")
    ingest_csv_folder(spark, str(tmp_path / "exports"), str(tmp_path / "raw"), dt.datetime(2026, 1, 1), {"sites": ["id", "note"]})
    rows = Bronze(spark, str(tmp_path / "raw")).table("SITES").read().collect()
    assert sorted((r.id, r.note) for r in rows) == [("1", "x"), ("2", "y")]


def test_a_failed_export_says_why(spark, tmp_path):
    (tmp_path / "exports/empty.csv").mkdir(parents=True)
    (tmp_path / "exports/other.csv").write_text("a\n1\n")
    (tmp_path / "exports/sites.csv").write_text("")
    report = ingest_csv_folder(spark, str(tmp_path / "exports"), str(tmp_path / "raw"), dt.datetime(2026, 1, 1), {"sites": ["id"], "empty": ["id"]})
    rows = {r.file_name: (r.status, r.rows_loaded, bool(r.reason)) for r in report.collect()}
    assert rows == {"empty.csv": ("failed", 0, True), "other.csv": ("failed", 0, True), "sites.csv": ("loaded", 0, False)}


def test_rejected_records_are_kept_apart_with_their_reason(spark, medium, tmp_path):
    files = spark.read.parquet(f"{medium}/csv_exports.parquet")
    for _ in range(2):  # a second load adds nothing
        rejected = ingest_exports(files, str(tmp_path / "raw"), dt.datetime(2026, 1, 1)).collect()
    bronze = Bronze(spark, str(tmp_path / "raw"))
    loaded = sum(bronze.table(name.upper()).read().count() for name in RAW_COLUMNS)
    expected, good = [], 0
    for row in files.collect():
        name = row.file_path.rsplit("/", 1)[-1]
        table = name.removesuffix(".csv").upper()
        if not name.endswith(".csv") or table.lower() not in RAW_COLUMNS:
            continue
        header, *records = one_by_one(row.content) or [("", [], False)]
        for record, values, is_open in records:
            more = len(values) - len(header[1])
            problem = "open_quote" if is_open else "too_few_fields" if more < 0 else "too_many_fields" if more else None
            good += problem is None
            if problem:
                expected.append((row.file_path, table, record, problem))
    assert expected and sorted(map(tuple, rejected)) == sorted(expected)
    assert loaded == good
