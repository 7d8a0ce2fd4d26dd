"""Tests for table I/O and for jobs whose main output is files."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F
from reelforge.errors import MissingInputError
from reelforge.plans.ingest import ingest_catalog_csv, ingest_ratings_csv
from reelforge.plans.ratings import merge_chunk_stats, movie_rating_stats
from reelforge.sources import files
from reelforge.sources.csv_records import read_records
from reelforge.sources.dataset import Dataset
from reelforge.sources.deliveries import read_lines
from reelforge.sources.growing import KeyedTable, MergedTable
from tests.odd_tables import EDGE_CASE_TITLES
from tests.support import assert_rows, session_settings, write_tables


def test_csv_round_trip_preserves_strings(spark, tmp_path):
    rows = [
        (i, title, title)
        for i, title in enumerate(
            [*EDGE_CASE_TITLES, '"', '""', "a\r\nb", "a\rb", "\\"]
        )
    ]
    df = spark.createDataFrame(rows, "movie_id long, title string, genres string")
    assert_rows(files.write_csv(df, str(tmp_path / "movies.csv")), rows)


@pytest.mark.parametrize("write", [files.write_csv, files.write_parquet])
def test_overwrite_commits_only_on_success_and_archives_previous_table(
    spark, tmp_path, write
):
    table_path = tmp_path / "numbers"
    original_df = write(spark.range(3), str(table_path))
    (table_path / "_notes.txt").write_text("by hand")
    with pytest.raises(files.READ_ERRORS):
        write(
            original_df.filter(F.assert_true(F.col("id") < 2).isNull()), str(table_path)
        )
    assert_rows(original_df, [(0,), (1,), (2,)])

    assert_rows(
        write(original_df.withColumn("id", F.col("id") + 10), str(table_path)),
        [(10,), (11,), (12,)],
    )
    (archive_dir,) = (tmp_path / files.REPLACED).glob("*-numbers")
    assert (archive_dir / "_notes.txt").read_text() == "by hand" and any(
        archive_dir.glob("part-*")
    )


def test_large_csv_is_split_even_with_multiline_fields(spark, tmp_path):
    rows = [(i, f' A "{i}", The', None if i % 2 else "") for i in range(200)]
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 500}):
        for name, file_rows in {
            "plain.csv": rows,
            "spanning.csv": [*rows, (-1, "two\nlines", None)],
        }.items():
            df = spark.createDataFrame(
                file_rows, "movie_id long, title string, genres string"
            ).coalesce(1)
            written_df = files.write_csv(df, str(tmp_path / name))
            assert_rows(written_df, file_rows)
            assert written_df.select(F.spark_partition_id()).distinct().count() > 1


def test_csv_records_stay_intact_across_split_boundaries(spark, tmp_path, either_plan):
    rng = random.Random(4)
    tokens = ['"', '"', ",", "\n", "\n", "\r\n", "\r", "é", " "]

    def generate_text() -> str:
        return "".join(rng.choices(tokens, k=rng.randint(1, 6)))

    def escape_field(value: str) -> str:
        is_plain = not value.startswith('"') and not set(value) & set(",\r\n")
        return value if is_plain else '"' + value.replace('"', '""') + '"'

    rows = [(i, generate_text(), generate_text()) for i in range(300)]
    rows[70] = (70, 'a line that looks like a record\n7,"",Drama\n' * 40, "x")
    for name, line_sep, prefix, file_rows in [
        ("a.csv", "\n", "\n", rows[:200]),
        ("b.csv", "\r\n", "", rows[200:]),
    ]:
        records = [
            ",".join(escape_field(str(value)) for value in row)
            for row in [("id", "the\ntitle", "genres"), *file_rows]
        ]
        (tmp_path / name).write_bytes(
            (prefix + line_sep.join(records) + 2 * line_sep).encode()
        )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 600}):
        assert_rows(
            files.read_csv(
                spark, str(tmp_path), "id long, title string, genres string"
            ),
            rows,
        )


def test_unclosed_quote_does_not_affect_other_lines_or_files(spark, tmp_path):
    # The unclosed quotes are synthetic test data.
    for name in "ab":
        (tmp_path / name).write_text(f'id,title\n1,"{name}\nb"\n2,"Open\n3,C\n')
    (tmp_path / "empty").touch()
    assert_rows(
        read_records(spark, str(tmp_path)),
        zip(['1,"a\nb"', '1,"b\nb"', *['2,"Open', "3,C"] * 2]),
    )


def test_missing_or_malformed_csv_numbers_become_null(spark, tmp_path):
    lines = [
        "movieId,title,genres,runtime,cast,genres2",
        "1,A,,NaN,,",
        "2,B,,long,Bo Vik,",
        "3,C,,0,,",
    ]
    (tmp_path / "enriched_movies.csv").write_text("\n".join(lines))
    movies_df = Dataset(spark, tmp_path).table(
        "enriched_movies", ["movie_id", "runtime", "cast_names"]
    )
    assert_rows(movies_df, [(1, None, None), (2, None, "Bo Vik"), (3, 0.0, None)])


def test_dataset_reads_table_from_first_directory_containing_it(spark, tmp_path):
    newer_dir = write_tables(tmp_path / "newer", movies=[(1, "New")])
    older_dir = write_tables(
        tmp_path / "older", movies=[(1, "Old")], ratings=[(1, 1, 4.0, 0)]
    )
    dataset = Dataset(spark, [newer_dir, older_dir])
    assert (
        dataset.movies.first().title,
        dataset.ratings.count(),
        dataset.optional("holdout_ratings"),
    ) == ("New", 1, None)
    with pytest.raises(MissingInputError, match="holdout_ratings"):
        dataset.table("holdout_ratings")


def test_rating_stats_scan_prunes_unused_columns(spark, sample_dir, capsys):
    movie_rating_stats(spark, sample_dir).explain("formatted")
    assert (
        "ReadSchema: struct<movie_id:bigint,rating:double>" in capsys.readouterr().out
    )


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    line_counts = {"a b+c.csv": 400, "d.csv": 3}
    for name, count in line_counts.items():
        (tmp_path / name).write_text(
            "".join(f"line {i}\n" for i in range(1, count + 1))
        )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 500}):
        lines_df = read_lines(spark, str(tmp_path)).drop("line_id")
    assert_rows(
        lines_df,
        [
            (name, i, f"line {i}")
            for name, count in line_counts.items()
            for i in range(1, count + 1)
        ],
    )


def test_catalog_ingest_overwrites_table_and_saves_rejected_lines(spark, tmp_path):
    input_dir = tmp_path / "movie_lines"
    output_dir = str(tmp_path / "typed")
    input_dir.mkdir()
    # The unclosed quote is synthetic test data.
    (input_dir / "may.csv").write_text(
        'movieId,title,genres\n1,"Ferry, The",Drama\n\n2,"Open,Drama\n'
    )
    for _ in range(2):
        ingest_catalog_csv(spark, tmp_path, output_dir)
    assert_rows(Dataset(spark, output_dir).movies, [(1, "Ferry, The", "Drama")])
    assert_rows(
        spark.read.parquet(f"{output_dir}/rejected_movies.parquet"),
        [("may.csv", 4, '2,"Open,Drama')],
    )


def test_ratings_ingest_writes_each_line_as_accepted_or_rejected(
    spark, odd_dir, tmp_path
):
    validated_df = ingest_ratings_csv(spark, odd_dir, str(tmp_path))
    accepted = validated_df.filter("accepted").select("movie_id", "rating").collect()
    assert_rows(
        Dataset(spark, tmp_path).table("ratings", ["movie_id", "rating"]), accepted
    )
    assert spark.read.parquet(
        f"{tmp_path}/rejected_ratings.parquet"
    ).count() == validated_df.count() - len(accepted)


def test_chunk_files_are_selected_by_glob_pattern(spark, tmp_path):
    for name, rows in {
        "stats_1.csv": "7,4.0,1\n8,,0",
        "stats_2.csv": "7,2.0,3",
        "other.csv": "7,1.0,99",
    }.items():
        (tmp_path / name).write_text(f"movie_id,mean,count\n{rows}\n")
    merged_df = merge_chunk_stats(
        spark, tmp_path, str(tmp_path / "merged"), pattern="stats_*.csv"
    )
    assert_rows(merged_df, [(7, 3.0, 4, 2.5), (8, None, 0, None)])


def test_keyed_table_deduplicates_by_key(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "table"), "id long", "id")
    for batch_df in (
        spark.range(3).union(spark.range(2)),
        spark.range(2, 5),
        spark.range(0),
    ):
        table.append(table.missing(batch_df))
    assert_rows(table.read(), [(key,) for key in range(5)])


def test_keyed_table_does_not_duplicate_rows_left_unindexed_by_interrupted_run(
    spark, tmp_path
):
    def append_batches(*batches) -> KeyedTable:
        table = KeyedTable(spark, str(tmp_path / "table"), "id long", "id")
        for batch_df in batches:
            table.append(table.missing(batch_df))
        return table

    spark.range(4, 6).write.mode("append").parquet(
        append_batches(spark.range(2), spark.range(4)).path
    )
    previous_run_dirs = list((tmp_path / "table" / "_keys").glob("run_*"))
    assert_rows(append_batches(spark.range(3, 8), spark.range(9)).read(), zip(range(9)))
    assert previous_run_dirs and all(run_dir.exists() for run_dir in previous_run_dirs)


def test_keyed_table_skips_files_checked_by_previous_runs(spark, tmp_path):
    def append_missing_ids(stop: int) -> list[int]:
        table = KeyedTable(spark, str(tmp_path / "table"), "id long", "id")
        missing_df = table.missing(spark.range(stop))
        table.append(missing_df)
        return sorted(row.id for row in missing_df.collect())

    assert append_missing_ids(2) == [0, 1]
    for stop in (4, 6):
        checked_files = list((tmp_path / "table").glob("*.parquet"))
        assert append_missing_ids(stop) == [stop - 2, stop - 1]
        # Corrupt the files so any read fails, but preserve size and mtime so the listing is unchanged.
        for file in checked_files:
            file_stat = file.stat()
            file.write_bytes(bytes(file_stat.st_size))
            os.utime(file, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))
    assert append_missing_ids(7) == [6]


def test_merged_table_ignores_replayed_and_partially_written_batches(spark, tmp_path):
    table = MergedTable(
        spark, str(tmp_path), "id long", lambda df: df.agg(F.sum("id").alias("id")), 2
    )
    table.start_with(spark.range(1000, 1001))
    for batch_id in (0, 0, 1, 1, 2):
        table.add(spark.range(10**batch_id, 10**batch_id + 1), batch_id)
    spark.range(5, 6).write.parquet(str(tmp_path / "snapshot_3"))
    assert_rows(table.read(), [(1111,)])


def test_merged_table_deletes_only_stale_snapshots_from_current_run(spark, tmp_path):
    def merge_batches(batch_ids: range) -> list[str]:
        table = MergedTable(
            spark,
            str(tmp_path),
            "id long",
            lambda df: df.agg(F.sum("id").alias("id")),
            1,
        )
        for batch_id in batch_ids:
            table.add(spark.range(1, 2), batch_id)
        assert_rows(table.read(), [(batch_ids.stop,)])
        return sorted(
            snapshot_dir.name.split("_")[1]
            for snapshot_dir in tmp_path.glob("snapshot_*")
        )

    assert merge_batches(range(4)) == ["2", "3"]
    assert merge_batches(range(4, 7)) == ["2", "3", "5", "6"]


def test_fingerprint_changes_only_when_files_change(spark, tmp_path):
    paths = [
        f"{write_tables(tmp_path, movies=[(1, 'A')])}/movies.parquet",
        str(tmp_path / "{store,state}.json"),
    ]
    files.replace_json(spark, str(tmp_path / "state.json"), 1)
    original_fingerprint = files.fingerprint(spark, paths)
    assert files.fingerprint(spark, paths) == original_fingerprint
    files.replace_json(spark, str(tmp_path / "state.json"), 22)
    assert files.fingerprint(spark, paths) != original_fingerprint
