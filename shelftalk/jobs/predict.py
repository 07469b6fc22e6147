"""Score new reviews with a saved model."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from shelftalk.jobs.folders import validate_output_path
from shelftalk.models.predictors import Predictor, Target
from shelftalk.operators.totals import compute_totals
from shelftalk.sources import schemas
from shelftalk.sources.files import read_parquet, write_parquet
from shelftalk.sources.scratch import scratch_scope


@scratch_scope()
def run(
    spark: SparkSession,
    target: Target,
    model_path: str,
    input_path: str,
    output_path: str,
) -> dict[str, float]:
    """Overwrite ``output_path`` with predictions for the input Parquet reviews, and return their count and mean."""
    validate_output_path(spark, input_path, output_path)
    validate_output_path(spark, model_path, output_path)
    predictions_df = Predictor.load(spark, model_path, target).predict(
        read_parquet(spark, input_path, schemas.REVIEW)
    )
    write_parquet(predictions_df, output_path)
    output_df = read_parquet(spark, output_path, predictions_df.schema)
    return compute_totals(
        output_df, predictions=F.count("*"), mean=F.avg(target.output)
    ).asDict()
