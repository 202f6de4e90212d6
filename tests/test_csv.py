"""CSV files whose headers differ."""

from aidmart.sources.csv import csv_scan_raw


def test_csv_columns_follow_each_header(spark, tmp_path):
    # Made-up files; one name has a space, which file addresses encode.
    (tmp_path / "a b.csv").write_text('id,note\n1,"two\nlines"\n')
    (tmp_path / "c.csv").write_text("note,id,more\nplain,2,x\n")
    rows = csv_scan_raw(spark, str(tmp_path)).select("id", "note", "more").collect()
    assert sorted(map(tuple, rows)) == [("1", "two\nlines", None), ("2", "plain", "x")]
