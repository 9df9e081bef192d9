import pytest

from candlewick.sources.feed import read_feed_csv


def test_columns_are_bound_by_name_in_every_file(spark, tmp_path):
    # Made-up vendor files with their columns in different places.
    (tmp_path / "a.csv").write_text(",Ticker,Date,Open,High,Low,Close,Volume\n0,AAA,2024-01-02,1,5,1,4,10\n")
    (tmp_path / "b.csv").write_text(",Date,Close,Note,Ticker,Open,High,Low,Volume\n7,2024-01-03,4,x,AAA,1,5,1,10\n")
    rows = read_feed_csv(spark, f"{tmp_path}/*.csv").orderBy("date").collect()
    assert [(r["_c0"], r["ticker"], r["open"], r["close"], r["source_file"]) for r in rows] == [
        ("0", "AAA", "1", "4", "a.csv"), ("7", "AAA", "1", "4", "b.csv")]


def test_a_file_without_a_header_is_named_and_not_lost(spark, tmp_path):
    # Made-up vendor files; the second lacks its header line, the third is empty.
    (tmp_path / "a.csv").write_text(",Ticker,Date,Open,High,Low,Close,Volume\n0,AAA,2024-01-02,1,5,1,4,10\n")
    (tmp_path / "b.csv").write_text("0,BBB,2024-01-02,1,5,1,4,10\n1,BBB,2024-01-03,1,5,1,4,10\n")
    (tmp_path / "c.csv").write_text("")
    with pytest.raises(ValueError, match="b.csv"):
        read_feed_csv(spark, f"{tmp_path}/*.csv")
    assert read_feed_csv(spark, [f"{tmp_path}/a.csv", f"{tmp_path}/c.csv"]).count() == 1
