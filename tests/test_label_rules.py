"""Test that the delay label rule propagates to every job that labels flights."""

import pandas as pd
import pytest

from flightlens.cli import main
from flightlens.errors import FlightlensError
from flightlens.functions.flights import LabelRule
from flightlens.models.bundle import ModelBundle
from flightlens.operators.imputation import enrich_with_weather
from flightlens.operators.sampling import time_split
from flightlens.queries import inputs, modelling
from flightlens.storage.files import read_json
from flightlens.streaming.flights import clean_arrivals, track_origin_days
from tests.support import (
    ReferenceLogisticRegression,
    create_data_dir,
    average_precision,
    pairwise_auc,
    create_raw_flights,
    rows,
)

INCLUSIVE_15_MIN_RULE = LabelRule(15, inclusive=True)


@pytest.fixture
def data_dir(spark, tmp_path):
    delays = (
        {"arr_delay_minutes": str(minutes)} for minutes in (-5, 0, 10, 15, 20, 30)
    )
    return create_data_dir(tmp_path, flights_raw=create_raw_flights(spark, *delays))


def test_job_without_label_rule_support_rejects_rule_option(spark, data_dir, capsys):
    assert (
        main(
            [
                "run",
                "top_airports",
                "--inclusive",
                f"--data={data_dir}",
                f"--out={data_dir}/out",
            ]
        )
        == 1
    )
    assert "label rule" in capsys.readouterr().err


@pytest.mark.parametrize(
    "job, column", [(clean_arrivals, "delayed"), (track_origin_days, "delayed_flights")]
)
def test_stream_rejects_label_rule_change_on_restart(
    spark, data_dir, tmp_path_factory, job, column
):
    stream_dir = str(tmp_path_factory.mktemp("stream"))
    assert (
        sum(
            value
            for (value,) in rows(
                job(spark, data_dir, stream_dir, INCLUSIVE_15_MIN_RULE), column
            )
        )
        == 3
    )
    with pytest.raises(FlightlensError, match="from_15"):
        job(spark, data_dir, stream_dir)


def test_label_rule_study_applies_each_rule_and_matches_reference_metrics(
    spark, data_root, tmp_path
):
    data_dir = str(data_root / "sf0.001")
    results = modelling.label_rule_study(spark, data_dir, str(tmp_path)).collect()
    assert [row[:2] for row in results] == [(15, False), (15, True), (60, True)]
    for row in results:
        rule_dir = tmp_path / LabelRule(*row[:2]).name
        assert (
            read_json(spark, f"{rule_dir}/report.json")["label_rule"] == rule_dir.name
        )
        builder = ModelBundle.load(spark, f"{rule_dir}/models").builder
        enriched = enrich_with_weather(
            spark.read.parquet(f"{rule_dir}/flights"),
            inputs.load_weather_lookup(spark, data_dir),
        )
        flights = time_split(builder.transform(enriched)).toPandas()
        delay_minutes = flights["arr_delay_minutes"]
        assert (
            flights["delayed"]
            == (delay_minutes >= row[0] if row.inclusive else delay_minutes > row[0])
        ).all()
        train, test = (
            flights[flights["split"] == split] for split in ("train", "test")
        )
        labels = test["delayed"]
        scores = ReferenceLogisticRegression(train, builder.kept).score(test)
        assert row[2:6] == (len(train), train["delayed"].sum(), len(test), labels.sum())
        assert row[6:] == pytest.approx(
            (pairwise_auc(labels, scores), average_precision(labels, scores)), rel=0.01
        )
