"""Text exports with preamble lines, other column orders and old encodings."""

import pytest
from kassaflow.sources.text import read_delimited


def test_every_file_has_its_own_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text("Report\nof today\na;b;c\n1;2;3\n4\n")
    (tmp_path / "b.csv").write_text('Report\nof today\nc;b;a\n7;"8;8";9\n1;2;3;4\n')
    rows = read_delimited(spark, str(tmp_path), ";", skip_lines=2).select("a", "b", "c").collect()
    assert {tuple(r) for r in rows} == {("1", "2", "3"), ("4", None, None), ("9", "8;8", "7")}


def test_missing_header_is_an_error(spark, tmp_path):
    (tmp_path / "a.csv").write_text("only a title\n")
    with pytest.raises(ValueError, match="no header line"):
        read_delimited(spark, str(tmp_path), ";", skip_lines=3)
