import pandas as pd

from flightlens.cli import get_jobs, main
from flightlens.operators.cleaning import clean_completed_flights
from flightlens.storage.formats import scan_csv
from tests.support import create_raw_flights, rows


def test_list_describes_every_job(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(get_jobs())
    assert all(line.endswith(".") for line in lines)


def test_run_writes_result_alongside_job_output(spark, data_root, tmp_path):
    assert (
        main(
            [
                "run",
                "eda_report",
                "--data",
                str(data_root / "sf0.001"),
                "--out",
                str(tmp_path),
            ]
        )
        == 0
    )
    assert set(pd.read_parquet(tmp_path / "result")["section"]) == {
        "overall",
        "month",
        "day_of_week",
        "origin",
    }
    expected_charts = {
        "delay_pairs",
        "delay_rate_by_month",
        "delay_rate_by_day_of_week",
        "delay_rate_by_origin",
    }
    assert {path.stem for path in tmp_path.glob("*.csv")} == expected_charts


def test_merge_reads_directories_recursively(spark, tmp_path, capsys):
    (tmp_path / "tree" / "deep").mkdir(parents=True)
    (tmp_path / "tree" / "a.csv").write_text("Origin,Dest\nAAA,BBB\n")
    (tmp_path / "tree" / "deep" / "b.csv").write_text("Dest,Origin\nDDD,CCC\n")
    assert (
        main(
            ["merge", "--data", str(tmp_path / "tree"), "--out", str(tmp_path / "out")]
        )
        == 0
    )
    assert "|CCC|DDD|" in capsys.readouterr().out.replace(" ", "")


def test_enrich_reads_cleaned_table_and_weather_file(spark, tmp_path, capsys):
    clean_completed_flights(
        create_raw_flights(spark, {}, {}, {"origin": "BBB"})
    ).write.parquet(str(tmp_path / "clean"))
    args = [
        "enrich",
        "--by-origin",
        f"--data={tmp_path}/clean",
        f"--weather={tmp_path}/daily.csv",
    ]
    assert main([*args, f"--out={tmp_path}/out"]) == 1
    assert "daily.csv" in capsys.readouterr().err

    (tmp_path / "daily.csv").write_text("time,station,gust\n2020-03-02,AAA,40\n")
    assert main([*args, f"--out={tmp_path}/out"]) == 0
    assert pd.read_parquet(tmp_path / "out/flights/origin_key=AAA")[
        "wpgt"
    ].tolist() == [40, 40]
    assert rows(scan_csv(spark, f"{tmp_path}/out/origins.csv")) == [
        ("AAA", "2"),
        ("BBB", "1"),
    ]


def test_missing_input_exits_with_error_message(spark, tmp_path, capsys):
    assert (
        main(
            [
                "study",
                "--stage",
                "enrich",
                "--data",
                str(tmp_path),
                "--out",
                str(tmp_path),
            ]
        )
        == 1
    )
    assert "needs the output of stage clean" in capsys.readouterr().err
