import json

import pytest

from bronzeyard.cli import find_jobs, main


def test_load_retry_tidy_and_validate_end_to_end(spark, tmp_path, capsys):
    area_args = ["--area", str(tmp_path / "area")]
    for _ in range(2):
        main(["synthesize", *area_args, "--batch-id", "run-1", "--seed", "7"], spark)
    runs = list(map(json.loads, capsys.readouterr().out.splitlines()))
    assert [(run["status"], run["raw_record_count"]) for run in runs] == [
        ("Succeeded", 198),
        ("SkippedAlreadyLoaded", 198),
    ]
    main(["tidy", *area_args], spark)
    main(["validate", *area_args], spark)
    stdout = capsys.readouterr().out.replace(" ", "")
    assert "|entity_type|buyers|18|" in stdout and "|run-1|198|" in stdout


def test_streamed_batches_are_skipped_by_later_runs_until_rolled_back(
    spark, area, data_root, tmp_path, capsys
):
    area_args = ["--area", area.root.path]
    data_args = ["--data", str(data_root / "sf0.001")]
    stream_args = [
        "--checkpoint",
        str(tmp_path / "checkpoint"),
        "--environment",
        "staging",
    ]
    main(["land", *area_args, *data_args, *stream_args], spark)
    ingested_count = area.records.read().count()
    main(["serve", *area_args, *data_args], spark)
    main(["reload", *area_args, *data_args, "--preview", "--keep-manifest"], spark)
    assert area.records.read().count() == ingested_count > 0
    assert "only_fetched" in capsys.readouterr().out
    main(["roll-back", *area_args, "staging"], spark)
    assert area.records.read().isEmpty()


def test_runs_job_by_name(spark, odd_dir, tmp_path):
    output_path = str(tmp_path / "result")
    main(["job", "records_by_batch", "--data", odd_dir, "--output", output_path], spark)
    assert spark.read.parquet(output_path).columns == [
        "_ingestion_batch_id",
        "raw_record_count",
    ]
    with pytest.raises(SystemExit):
        main(["job", "no_such_job", "--data", odd_dir], spark)


def test_all_jobs_have_docstrings():
    jobs = find_jobs()
    assert "bronze_ingest_first_run" in jobs
    assert all(job.__doc__ for job in jobs.values())
