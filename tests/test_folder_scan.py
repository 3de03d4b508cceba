"""From a folder of Markdown files to the daily table. All files are made up for the test."""

import os
import tempfile

from journal_fixture import AS_OF, NOTES, journal, tables
from trainbook.plans.journal import Journal
from trainbook.sources.notes import note_date_errors, scan_notes


def _write(root, folder, name, content):
    os.makedirs(f"{root}/1/{folder}", exist_ok=True)
    with open(f"{root}/1/{folder}/{name}", "wb") as f:
        f.write(content)


def test_names_and_contents_survive(spark):
    root = tempfile.mkdtemp(prefix="vault-")
    files = {"2026-10-05+pm.md": b"plus", "2026-10-05 am.md": b"space", "2026-10-05 50%25.md": b"percent",
             "2026-10-06.md": b"", "2026-10-07.md": b"bad \xff\xfe"}
    for name, content in files.items():
        _write(root, "Days", name, content)
    notes = scan_notes(spark, root)
    got = {r.file: r.text for r in notes.collect()}
    assert got == {n: None if b"\xff" in c else c.decode() for n, c in files.items()}
    assert {(r.file, r.reason) for r in note_date_errors(notes).collect()} == {("2026-10-07.md", "no_text")}


def test_only_names_of_people_pass_through_the_driver(spark, monkeypatch):
    root, passed, create = tempfile.mkdtemp(prefix="vault-"), [], spark.createDataFrame
    for i in range(40):
        _write(root, "Days", f"{i}.md", b"text")
    _write(root, "Days/More.md", "1.md", b"too deep")
    monkeypatch.setattr(spark, "createDataFrame", lambda rows, *a: passed.extend(rows) or create(rows, *a))
    assert scan_notes(spark, root).count() == 40
    assert passed == [("1",)]
    assert scan_notes(spark, f"{root}/none").count() == 0


def test_files_give_the_same_daily_table(spark):
    root = tempfile.mkdtemp(prefix="vault-")
    for folder, name, text in NOTES:
        _write(root, folder, name, text.encode())
    files, plan, goals, food, subjects = tables(spark)
    scanned = Journal(spark, files.limit(0), plan, goals, food, subjects, as_of=AS_OF).using(notes=scan_notes(spark, root))
    assert sorted(map(str, scanned.daily.collect())) == sorted(map(str, journal(spark).daily.collect()))
