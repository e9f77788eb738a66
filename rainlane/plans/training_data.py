"""Jobs that prepare training and test data from the panel."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainlane.functions.times import SEASONS
from rainlane.models.experiment import COUNT_LABEL, RISK_LABEL, Experiment
from rainlane.models.features import indicator_name
from rainlane.models.oversampling import synthetic_rows
from rainlane.operators import splitting
from rainlane.operators.city_days import CITY_DAY_KEYS
from rainlane.plans.inputs import Inputs


def chronological_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split city-days chronologically, using the first 80% for training and the rest for testing.

    Rows are ordered by date, city and state, so future days cannot leak into the training set.
    """
    return splitting.chronological_split(
        Inputs(spark, tables_dir).city_days().select(*CITY_DAY_KEYS)
    )


def split_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarise the chronological train/test split: date ranges, row counts, class proportions and class weights."""
    city_days_df = (
        Inputs(spark, tables_dir).city_days().select(*CITY_DAY_KEYS, RISK_LABEL)
    )
    return splitting.split_summary(
        splitting.chronological_split(city_days_df), RISK_LABEL
    )


def yearly_class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the yearly share of high-severity days to detect label drift, which biases a chronological split."""
    city_days_df = (
        Inputs(spark, tables_dir).city_days().withColumn("year", F.year("date"))
    )
    return splitting.class_balance(city_days_df, RISK_LABEL, by=["year"])


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Randomly split city-days 80/20 into training and test sets, stratified by the high-severity label.

    The split uses exact per-class counts and is deterministic across runs.
    """
    return splitting.stratified_split(
        Inputs(spark, tables_dir).city_days().select(*CITY_DAY_KEYS, RISK_LABEL),
        RISK_LABEL,
    )


def feature_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the city-day feature matrix. Features with no training values are kept as null columns.

    Missing values are imputed with training medians, and season is one-hot encoded. Features are not scaled.
    """
    experiment = Experiment.by_time(Inputs(spark, tables_dir).panel())
    numeric_cols = [
        f.name
        for f in experiment.preparation.features
        if f.status != "absent" and f.name != "season"
    ]
    feature_cols = [
        *numeric_cols,
        *[indicator_name("season", season) for season in sorted(SEASONS)],
    ]
    null_cols = {
        name: F.lit(None).cast("double")
        for name in feature_cols
        if name not in experiment.features
    }
    return (
        experiment.prepared()
        .withColumns(null_cols)
        .select(*CITY_DAY_KEYS, "split", RISK_LABEL, COUNT_LABEL, *feature_cols)
    )


def preprocessing_parameters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the preprocessing parameters fitted on the training set: columns, imputation values and categories."""
    return Experiment.by_time(Inputs(spark, tables_dir).panel()).preparation.parameters(
        spark
    )


def smote_oversample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Generate SMOTE samples to balance the two risk classes in the training set.

    Each sample identifies the source row and the neighbour it was interpolated between.
    """
    experiment = Experiment.by_time(Inputs(spark, tables_dir).panel())
    return synthetic_rows(experiment.prepared("train"), experiment.features, RISK_LABEL)
