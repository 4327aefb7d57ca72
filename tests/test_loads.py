"""Loads keep every row: what is not loaded is set aside, and late parts of a file still arrive."""

from kassaflow.plans import workforce
from kassaflow.sources.text import read_delimited
from kassaflow.streaming.file_ingest import batch_writer, loaded_files, read_target, run_file_stream


def test_invoice_report_names_a_location(spark, data_root):
    assert workforce.invoice_report_read(spark, f"{data_root}/odd").where("location_internal_id is null").count() == 0


def test_report_in_two_parts_loads_whole_and_once(spark, tmp_path):
    lines = spark.createDataFrame([(f, i) for f in "ab" for i in range(4)], "source_file string, line_no int")
    landing, work = f"{tmp_path}/landing", f"{tmp_path}/work"

    def land(rows):
        rows.coalesce(1).write.mode("append").parquet(landing)
        run_file_stream(spark, landing, lines.schema, lambda new, batch: new, ["source_file", "line_no"], work, max_files_per_trigger=1)

    land(lines.where("line_no < 2"))
    land(lines.where("source_file = 'a'"))  # the rest of a, with the first part delivered again
    land(lines)
    assert sorted(map(tuple, read_target(spark, work, lines.columns).collect())) == [(f, i) for f in "ab" for i in range(4)]
    assert sorted(map(tuple, loaded_files(spark, work).collect())) == [("a", 4), ("b", 4)]


def test_batch_saves_only_the_keys_it_adds(spark, tmp_path):
    lines = spark.createDataFrame([("a", i) for i in range(4)], "source_file string, line_no int")
    lines.write.parquet(f"{tmp_path}/landing")
    provider = spark.conf.get("spark.sql.streaming.stateStore.providerClass", None)
    run_file_stream(spark, f"{tmp_path}/landing", lines.schema, lambda new, batch: new, ["source_file", "line_no"], f"{tmp_path}/work")
    assert list(tmp_path.glob("work/checkpoint/state/**/*.changelog"))
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) == provider


def test_batch_after_a_failure_adds_nothing(spark, tmp_path):
    lines = spark.createDataFrame([("a", i) for i in range(4)], "source_file string, line_no int")
    write = batch_writer(lambda new, batch: new, "source_file", str(tmp_path))
    write(lines, 0)
    write(lines, 0)
    assert read_target(spark, str(tmp_path), ["line_no"]).count() == 4


def test_lines_with_too_many_fields_are_skipped(spark, tmp_path):
    (tmp_path / "x.csv").write_text('a;b;c\n1;2;3\n4;5;6;\n7;8;9;;10\n"1;1";2;3\n5\n')
    rows = read_delimited(spark, str(tmp_path), ";").select("a", "b", "c").collect()
    assert sorted(map(tuple, rows), key=str) == sorted([("1", "2", "3"), ("1;1", "2", "3"), ("5", None, None)], key=str)
