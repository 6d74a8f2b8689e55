"""CSV extracts: row order from the files, fields as they were delivered, however the rows are split."""

import csv
import os

from pharmasig.plans import cleaning
from pharmasig.sources.extract import read_ordered_extract
from pharmasig.sources.stored import read_table, store
from pharmasig.sources.tables import KEYWORD_SCHEMA, table_path

HEADER = [" SafetyReportID ", "ReceiveDate", "DrugName", "reactionmeddrapt", "PrimarySourceCountry", "seriousnessdeath", "patientsex"]
# Made-up reports: repeated triples, padded and quoted names, line breaks, and texts that look like missing values.
ROWS = [
    ["007", "20200101", "alpha", "rash", "NA", "1", "1"],
    ["007", "20210101", " ALPHA\n", "Rash", "US", "2", ""],
    ["008", "2020-02-02", 'be"ta, "x"', "a\r\nb", "null", " 1 ", "NaN"],
    ["008", "", 'BE"TA, "X"', "A B", "FR", "", "2"],
    ["009", "20200303", "", "cough", "None", "Y", "1.0"],
    ["009", "20200404", "", "cough", "DE", "Y", "2"],
] + [[f"1{n:02}", "20200505", f"drug {n}", "fever", "na", "0", "2"] for n in range(30)]


def deliver(folder, rows, size, header=HEADER):
    os.makedirs(folder)
    for n, start in enumerate(range(0, len(rows), size)):
        with open(os.path.join(folder, f"part-{n:03}.csv"), "w", newline="", encoding="utf-8") as file:
            writer = csv.writer(file, lineterminator="\n")
            writer.writerow(header)
            writer.writerows(rows[start : start + size])
    return folder


def test_fields_come_as_text_in_order(spark, scratch_dir):
    got = read_ordered_extract(spark, deliver(os.path.join(scratch_dir, "x"), ROWS, 4)).orderBy("line_no").collect()
    assert [list(r)[:-1] for r in got] == [[v or None for v in row] for row in ROWS]
    assert got[0].__fields__[:2] == ["safetyreportid", "receivedate"]


def test_first_copy_is_kept_however_the_extract_is_split(spark, scratch_dir):
    keywords = spark.createDataFrame([("ALPH", "core")], KEYWORD_SCHEMA)
    keywords.write.parquet(table_path(scratch_dir, "biologic_keywords"))
    results = []
    for size in (1, 5, 100):
        clean = cleaning.clean_extract(spark, deliver(os.path.join(scratch_dir, f"by{size}"), ROWS, size), scratch_dir)
        results.append(sorted((tuple(r) for r in clean.collect()), key=repr))
    assert results[0] == results[1] == results[2] and len(results[0]) == 33
    found = {r.report_id: r for r in clean.collect()}
    assert (found["007"].country, found["007"].outcome, found["007"].is_biologic) == ("NA", "DE", True)
    assert (found["008"].drug, found["008"].reaction, found["008"].country, found["008"].outcome) == ('BE"TA, "X"', "A B", "NULL", "DE")
    assert (found["009"].drug, found["009"].country) == (None, "NONE")
    assert "line_no" not in clean.columns


def test_a_delivery_without_rows(spark, scratch_dir):
    spark.createDataFrame([], KEYWORD_SCHEMA).write.parquet(table_path(scratch_dir, "biologic_keywords"))
    folder = deliver(os.path.join(scratch_dir, "none"), [], 1)
    deliver_empty = os.path.join(folder, "part-000.csv")
    with open(deliver_empty, "w", encoding="utf-8") as file:
        file.write(",".join(HEADER) + "\n")
    assert cleaning.clean_extract(spark, folder, scratch_dir).count() == 0


def test_stored_csv_comes_back_as_it_was(spark, scratch_dir):
    rows = [(" a\nb ", "NA", 1), ('say "x", y', "", 2), ("\r\n", None, 3), ("null", "nan", None), ("back\\slash\\", "\t", 4)]
    table = spark.createDataFrame(rows, "name string, country string, n long")
    back = store(table, os.path.join(scratch_dir, "t"), "csv")
    # CSV has no empty text beside a missing one.
    assert sorted(map(tuple, back.collect())) == sorted(((a, b or None, n) for a, b, n in rows), key=lambda r: r[0])
    again = read_table(spark, os.path.join(scratch_dir, "absent"), table.schema, "csv", missing_ok=True)
    assert again.count() == 0
