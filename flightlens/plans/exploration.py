"""Export the source tables for exploratory data analysis (EDA) charts."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.columns import LABEL_COLUMN
from flightlens.frames import select_available
from flightlens.operators.profiling import delay_overview
from flightlens.operators.sampling import sample_n
from flightlens.session import run_concurrently
from flightlens.storage.formats import write_csv
from flightlens.storage.staging import checkpoint, stage

DELAY_PAIR_COLUMNS = ("flight_id", "dep_delay_minutes", "arr_delay_minutes")


def write_eda_report(flights_df: DataFrame, output_dir: str) -> DataFrame:
    """Write one CSV per chart (month, weekday, origin and the delay scatter plot) and return the delay overview."""
    flights_df = stage(
        select_available(
            flights_df,
            [*DELAY_PAIR_COLUMNS, "month", "day_of_week", "origin", LABEL_COLUMN],
        )
    )
    overview_df = checkpoint(delay_overview(flights_df))
    chart_dfs = {
        "delay_pairs": sample_n(select_available(flights_df, DELAY_PAIR_COLUMNS))
    }
    for section, data_type in {
        "month": "int",
        "day_of_week": "int",
        "origin": "string",
    }.items():
        section_df = overview_df.where(F.col("section") == section).withColumn(
            section, F.col("item").try_cast(data_type)
        )
        chart_dfs[f"delay_rate_by_{section}"] = section_df.select(
            section, "flights", "delay_pct"
        ).orderBy(section)
    write_tasks = [
        partial(write_csv, df, f"{output_dir}/{name}.csv")
        for name, df in chart_dfs.items()
    ]
    run_concurrently(flights_df.sparkSession, write_tasks)
    return overview_df
