"""Experiment on delay propagation between an aircraft's consecutive legs."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.columns import LABEL_COLUMN
from flightlens.evaluation.curves import ranking_metrics
from flightlens.models.sequence import SequenceModel, leg_transitions
from flightlens.operators.sampling import CUTOFF, filter_split, time_split
from flightlens.operators.sequences import ROTATION_KEYS
from flightlens.storage.files import write_report
from flightlens.storage.formats import write_parquet
from flightlens.storage.staging import stage


def propagation_experiment(
    flights_df: DataFrame, output_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Fit the sequence model on legs before the cutoff and write its ``predictions`` for the remaining legs.

    The report compares the model's RMSE with two naive baselines: the mean training delay and the
    previous leg's delay.
    """
    spark = flights_df.sparkSession
    legs_df = time_split(stage(leg_transitions(flights_df)), cutoff)
    model = SequenceModel.fit(filter_split(legs_df, "train"))
    model.save(spark, f"{output_dir}/model")

    passthrough_columns = ("flight_id", *ROTATION_KEYS, "leg_no", "previous_arr_delay")
    predictions_df = model.score(filter_split(legs_df, "test"))
    predictions_df = predictions_df.select(
        *passthrough_columns,
        "predicted_arr_delay",
        "score",
        "arr_delay_minutes",
        LABEL_COLUMN,
    )
    predictions_df = write_parquet(predictions_df, f"{output_dir}/predictions")

    forecasts = {
        "model": F.col("predicted_arr_delay"),
        "training_mean": F.lit(
            filter_split(legs_df, "train").agg(F.avg("arr_delay_minutes")).first()[0]
        ),
        "previous_leg": F.col("previous_arr_delay"),
    }
    rmse_df = predictions_df.agg(
        *(
            F.sqrt(F.avg((forecast - F.col("arr_delay_minutes")) ** 2)).alias(name)
            for name, forecast in forecasts.items()
        )
    )
    metrics_df = ranking_metrics(
        predictions_df.withColumnRenamed(LABEL_COLUMN, "label"), by=[]
    )
    write_report(
        spark,
        output_dir,
        rmse_minutes=rmse_df.first().asDict(),
        **metrics_df.first().asDict(),
    )
    return predictions_df
