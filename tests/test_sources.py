from datetime import datetime
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from pricecast.session import tune_session
from pricecast.sources import filesystem
from pricecast.sources.formats import FORMATS
from pricecast.sources.inputs import read_lines, read_location, read_table
from pricecast.sources.outputs import OutputTable, publish
from pricecast.sources.schemas import DOUBLE, LONG, TEXT, TIME, struct_of
from pricecast.sources.scratch import materialize, get_checkpoint_dir
from tests.builders import make_df, collect_sorted_tuples

TAGGED_SCHEMA = struct_of(value=LONG, tag=TEXT)


@pytest.mark.parametrize("name", FORMATS)
def test_values_round_trip_through_each_format(spark, tmp_path, name):
    strings = [
        None,
        "",
        " a ",
        'a,"b"',
        "x\ny",
        "x\r\ny",
        "\\N",
        "\\",
        '""',
        "#x",
        "é😀",
        "\t",
        "null",
    ]
    schema = struct_of(first=TEXT, time=TIME, number=DOUBLE, last=TEXT)
    timestamp = datetime(2021, 3, 14, 2, 30, 0, 1)
    df = make_df(
        spark,
        [
            {},
            *(
                {"first": s, "time": timestamp, "number": 0.1 + 0.2, "last": s}
                for s in strings
            ),
        ],
        schema,
    )
    assert collect_sorted_tuples(
        publish(df, str(tmp_path), FORMATS[name]), "*"
    ) == collect_sorted_tuples(df, "*")


def test_external_csv_columns_are_matched_by_name(spark, tmp_path):
    # The file is synthetic test data, including its malformed count value.
    (tmp_path / "old.csv").write_text(
        'extra,count,time\n"[1, 2]",240.0,2021-03-14 02:30:00.5\nx,soon,2021-01-01\n'
    )
    df = read_location(
        spark,
        str(tmp_path),
        struct_of(time=TIME, absent=DOUBLE, count=LONG),
        FORMATS["csv"],
    )
    assert collect_sorted_tuples(df, "*") == [
        (datetime(2021, 1, 1), None, None),
        (datetime(2021, 3, 14, 2, 30, 0, 500000), None, 240),
    ]


def test_write_overwrites_table_without_affecting_existing_readers(spark, tmp_path):
    table = OutputTable(spark, str(tmp_path))
    snapshot_df = table.write(spark.range(3)).read()
    table.write(snapshot_df.select((col("id") + 10).alias("id")))
    assert collect_sorted_tuples(snapshot_df, "id") == [(0,), (1,), (2,)]
    assert collect_sorted_tuples(table.read(), "id") == [(10,), (11,), (12,)]
    assert len(table.superseded_folders()) == 1


def test_partitioned_write_overwrites_only_affected_partitions(spark, tmp_path):
    table = OutputTable(spark, str(tmp_path / "with space"), TAGGED_SCHEMA, ("tag",))
    assert table.read().count() == 0
    table.write(
        spark.createDataFrame([(1, "007"), (2, "a/b=* é"), (3, None)], TAGGED_SCHEMA)
    )
    table.write(spark.createDataFrame([(4, "007")], TAGGED_SCHEMA))
    assert collect_sorted_tuples(table.read(), "*") == [
        (2, "a/b=* é"),
        (3, None),
        (4, "007"),
    ]
    assert collect_sorted_tuples(
        read_location(spark, table.path, TAGGED_SCHEMA), "*"
    ) == collect_sorted_tuples(table.read(), "*")
    assert collect_sorted_tuples(
        table.read_matching(spark.createDataFrame([(0, None)], TAGGED_SCHEMA), "tag"),
        "*",
    ) == [(3, None)]
    assert [path.rpartition("/")[2] for path in table.superseded_folders()] == [
        "tag=007"
    ]


def test_failed_write_preserves_table_and_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not the table's")
    table = OutputTable(spark, str(tmp_path)).write(spark.range(2))
    with pytest.raises(PySparkException):
        table.write(
            spark.range(100).select(
                when(col("id") < 99, "id").otherwise(raise_error("stop"))
            )
        )
    assert table.read().count() == 2
    assert table.write(spark.range(5)).read().count() == 5
    assert (tmp_path / "notes.txt").exists()


def test_read_and_write_do_not_list_table_versions(spark, tmp_path, monkeypatch):
    table = OutputTable(spark, str(tmp_path), TAGGED_SCHEMA, ("tag",))
    patterns = []
    original_glob = filesystem.glob
    table.write(spark.sql("SELECT 1L, 'a'").toDF(*TAGGED_SCHEMA.names))
    # Simulate a truncated manifest left by an interrupted write.
    (tmp_path / "_manifests" / "0000000001.json").write_text('[1, {"a": "ver')
    monkeypatch.setattr(
        filesystem,
        "glob",
        lambda spark, pattern: patterns.append(pattern)
        or original_glob(spark, pattern),
    )
    assert collect_sorted_tuples(
        table.write(spark.sql("SELECT 2L, 'b'").toDF(*TAGGED_SCHEMA.names)).read(), "*"
    ) == [(1, "a"), (2, "b")]
    assert not any("version=*" in pattern for pattern in patterns)


def test_read_lines_assigns_unique_ordered_line_ids(spark, tmp_path):
    (tmp_path / "a1_0101.json").write_text("one\n\nthree\n")
    (tmp_path / "b1_0101.json").write_text("é\r\n")
    lines_df = read_lines(spark, [str(tmp_path)])
    assert [
        line
        for _, _, line in collect_sorted_tuples(
            lines_df, "file_name", "line_id", "line"
        )
    ] == ["one", "", "three", "é"]
    assert lines_df.select("line_id").distinct().count() == 4


def test_materialize_writes_to_checkpoint_dir(spark):
    (file_path,) = materialize(spark.range(0, 3, 1, 1)).inputFiles()
    assert get_checkpoint_dir(spark).removeprefix("file:") in file_path


def test_tune_session_preserves_explicit_config(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.openCostInBytes", "4m")
    assert tune_session(session).conf.get("spark.sql.files.openCostInBytes") == "4m"
    assert session.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
    assert (
        get_checkpoint_dir(
            SimpleNamespace(
                sparkContext=context, conf={"spark.checkpoint.dir": "/shared"}
            )
        )
        == "/shared"
    )


def test_reading_quotes_lowers_max_partition_bytes_unless_configured(spark, empty_dir):
    config_key = "spark.sql.files.maxPartitionBytes"
    default_session = spark.newSession()
    configured_session = spark.newSession()
    configured_session.conf.set(config_key, "1g")
    for session in (default_session, configured_session):
        read_table(session, empty_dir, "quotes_a")
    assert [
        session.conf.get(config_key)
        for session in (default_session, configured_session)
    ] == ["16m", "1g"]
