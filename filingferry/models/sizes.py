"""Document size estimation from index metadata alone, before anything is downloaded."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingferry.models.training import (
    Predictions,
    fit_log_scale_regression,
    report_predictions,
    split_examples,
)
from filingferry.operators.index import get_current_accessions


def predict_sizes(
    filings: DataFrame, sizes: DataFrame, cutoff: date, workspace: str
) -> Predictions:
    """Train on filings dated before ``cutoff`` and return ``predicted_bytes`` for the rest."""
    form = F.upper(F.trim(F.coalesce("submission_type", F.lit(""))))
    features = {
        "form": form,
        "form_family": F.substring_index(form, "/", 1),
        "is_amendment": form.endswith("/A"),
        "xbrl": F.coalesce(F.col("contains_xbrl").cast("string"), F.lit("unknown")),
        "age_years": F.datediff(F.lit(cutoff), "filing_date") / 365.25,
    }
    train_df, test_df = split_examples(
        get_current_accessions(filings).join(sizes, "accession_number", "left"),
        features,
        F.log1p("size_bytes"),
        F.col("filing_date") < cutoff,
        "accession_number",
    )
    scored, metrics = fit_log_scale_regression(train_df, test_df, features, workspace)
    predictions = scored.select(
        "accession_number", F.expm1("prediction").alias("predicted_bytes")
    )
    return report_predictions(predictions, metrics, workspace)
