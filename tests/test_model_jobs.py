"""Test the modelling jobs against reference models fitted on the SQL-derived feature matrix."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Row

from rainlane.models.experiment import (
    COUNT_LABEL,
    RISK_LABEL,
    Experiment,
    select_labelled_rows,
)
from rainlane.models.linear import compute_moments
from rainlane.plans import (
    count_models,
    incremental,
    model_suite,
    risk_models,
    training_data,
)
from rainlane.plans.inputs import Inputs
from rainlane.plans.model_suite import COUNT_FOREST, LINEAR, LOGISTIC, RISK_FOREST
from rainlane.plans.panel import read_panel
from rainlane.sources.csv_files import scan_csv
from tests import direct
from tests.job_runs import SMALL_FOREST, JobRuns
from tests.odd_tables import write_tables
from tests.support import compute_roc_auc, run_reference_query

KEYS = ["city", "state", "date"]
NUMERIC_FEATURES = [
    "month",
    "day_of_week",
    "is_weekend",
    "is_holiday",
    "temperature",
    "precipitation",
    "is_rainy",
]
NUMERIC_FEATURES += ["accident_count_lag1", "prior_count_mean"]

EXACT_JOBS = [
    count_models.linear_count_model,
    count_models.ridge_count_model,
    count_models.lasso_count_model,
    risk_models.logistic_risk_model,
    risk_models.logistic_risk_drivers,
    count_models.per_capita_rate_model,
    count_models.city_count_models,
    count_models.yearly_backtest,
    training_data.smote_oversample,
    model_suite.saved_model_scoring,
    incremental.stream_risk_scoring,
]
# These jobs need data with a predictive signal.
ACCURACY_JOBS = [
    risk_models.full_feature_risk_model,
    risk_models.forest_risk_model,
    count_models.forest_count_model,
    risk_models.forest_feature_importances,
    risk_models.smote_forest_model,
]


@dataclass
class ModelJobScenario:
    """Job results for one dataset, paired with the train/test panel from the reference SQL query."""

    runs: JobRuns
    rows: pd.DataFrame

    @property
    def tables(self):
        return self.runs.tables_dir

    @property
    def train(self):
        return self.rows[self.rows["split"] == "train"]

    @property
    def test(self):
        return self.rows[self.rows["split"] == "test"]

    def x(self, df):
        return prepare_features(df, self.train)

    def by_key(self, job):
        return self.runs.result(job).to_pandas().sort_values(KEYS, ignore_index=True)

    def rows_of(self, job):
        return [Row(**row) for row in self.runs.result(job).to_pylist()]


def prepare_features(df, train, numeric_features=NUMERIC_FEATURES):
    season_indicators = {
        f"season_{name.lower()}": df["season"] == name
        for name in sorted(set(train["season"]))
    }
    medians = train[numeric_features].median().dropna()
    return df[medians.index].fillna(medians).assign(**season_indicators).astype(float)


def mae(errors):
    return errors.abs().mean()


def rmse(errors):
    return (errors**2).mean() ** 0.5


def deduplicate_census_by_population(tables_dir):
    census = pd.read_parquet(f"{tables_dir}/demographics.parquet").query(
        "population > 0"
    )
    return census.sort_values(
        ["population", "density"], ascending=False
    ).drop_duplicates(["city", "state"])


@pytest.fixture(scope="module")
def sample(spark, sample_tables, tmp_path_factory):
    jobs = [*EXACT_JOBS, *ACCURACY_JOBS, model_suite.model_report]
    with JobRuns(
        spark, sample_tables, tmp_path_factory.mktemp("outputs"), jobs
    ) as runs:
        yield ModelJobScenario(
            runs,
            run_reference_query("split_panel", sample_tables).sort_values(
                KEYS, ignore_index=True
            ),
        )


@pytest.fixture(scope="module")
def odd(spark, odd_tables, tmp_path_factory):
    with JobRuns(
        spark, odd_tables, tmp_path_factory.mktemp("outputs"), EXACT_JOBS
    ) as runs:
        yield ModelJobScenario(
            runs,
            run_reference_query("split_panel", odd_tables).sort_values(
                KEYS, ignore_index=True
            ),
        )


@pytest.fixture(scope="module")
def empty_runs(spark, empty_tables, tmp_path_factory):
    with JobRuns(
        spark,
        empty_tables,
        tmp_path_factory.mktemp("outputs"),
        EXACT_JOBS + ACCURACY_JOBS,
    ) as runs:
        yield runs


@pytest.fixture(params=["sample", "odd"])
def case(request):
    return request.getfixturevalue(request.param)


def test_least_squares_and_ridge(case):
    solvers = {
        count_models.linear_count_model: direct.least_squares,
        count_models.ridge_count_model: direct.ridge,
    }
    for job, solve in solvers.items():
        result = case.by_key(job)
        assert (
            result[[*KEYS, COUNT_LABEL]].values.tolist()
            == case.test[[*KEYS, COUNT_LABEL]].values.tolist()
        )
        expected = direct.predict(
            solve(case.x(case.train), case.train[COUNT_LABEL]), case.x(case.test)
        )
        assert result["predicted_count"].to_numpy() == pytest.approx(expected, abs=1e-7)


def test_lasso(spark, case):
    experiment = Experiment.by_time(Inputs(spark, case.tables).panel())
    weights = (
        compute_moments(experiment.prepared("train"), experiment.features, COUNT_LABEL)
        .lasso()
        .weights
    )
    assert (
        direct.lasso_kkt_violation(case.x(case.train), case.train[COUNT_LABEL], weights)
        < 1e-7
    )
    assert 0 in weights
    result = case.by_key(count_models.lasso_count_model)
    assert result["predicted_count"].to_numpy() == pytest.approx(
        direct.predict(weights, case.x(case.test))
    )


def test_logistic_regression(case):
    weights = direct.logistic(case.x(case.train), case.train[RISK_LABEL])
    result = case.by_key(risk_models.logistic_risk_model)
    assert result["probability"].to_numpy() == pytest.approx(
        direct.probability(weights, case.x(case.test)), abs=1e-7
    )
    terms = case.runs.result(risk_models.logistic_risk_drivers).to_pandas()
    assert terms["feature"].tolist() == ["intercept", *case.x(case.train)]
    assert np.log(terms["odds_ratio"].to_numpy()) == pytest.approx(weights, abs=1e-7)


def test_logistic_regression_on_all_features(sample):
    flags = run_reference_query("weather_condition_flags", sample.tables).drop(
        columns=["precipitation", "is_rainy"]
    )
    enriched = ModelJobScenario(
        sample.runs,
        sample.rows.merge(flags).merge(
            deduplicate_census_by_population(sample.tables), "left", KEYS[:2]
        ),
    )
    numeric_features = [name for name in risk_models.ALL_FEATURES if name != "season"]
    weights = direct.logistic(
        prepare_features(enriched.train, enriched.train, numeric_features),
        enriched.train[RISK_LABEL],
    )
    expected = direct.probability(
        weights, prepare_features(enriched.test, enriched.train, numeric_features)
    )
    result = sample.by_key(risk_models.full_feature_risk_model)
    assert result["probability"].to_numpy() == pytest.approx(expected, abs=1e-7)


def test_per_capita_rate_model(case):
    features_df = pd.concat(
        [case.rows[[*KEYS, "split", COUNT_LABEL]], case.x(case.rows)], axis=1
    )
    enriched = ModelJobScenario(
        case.runs,
        features_df.merge(deduplicate_census_by_population(case.tables), on=KEYS[:2]),
    )
    enriched.rows["density"] = enriched.rows["density"].fillna(
        enriched.train["density"].median()
    )
    feature_cols = [*case.x(case.rows), "population", "density"]
    weights = direct.least_squares(
        enriched.train[feature_cols],
        enriched.train[COUNT_LABEL] / enriched.train["population"] * 1e5,
    )
    result = case.by_key(count_models.per_capita_rate_model)
    assert result["predicted_rate"].to_numpy() == pytest.approx(
        direct.predict(weights, enriched.test[feature_cols]), abs=1e-5
    )


def test_per_city_models(case):
    pooled_weights = direct.ridge(case.x(case.train), case.train[COUNT_LABEL])
    train_by_city, test_by_city = (
        dict(list(split.groupby(KEYS[:2]))) for split in (case.train, case.test)
    )
    result = case.rows_of(count_models.city_count_models)
    assert sorted(row[:2] for row in result) == sorted(
        train_by_city.keys() & test_by_city.keys()
    )
    for row in result:
        train = train_by_city[row[:2]]
        test = test_by_city[row[:2]]
        city_errors = test[COUNT_LABEL] - direct.predict(
            direct.ridge(case.x(train), train[COUNT_LABEL]), case.x(test)
        )
        pooled_errors = test[COUNT_LABEL] - direct.predict(pooled_weights, case.x(test))
        assert row[2:] == pytest.approx(
            (
                len(train),
                len(test),
                mae(city_errors),
                rmse(city_errors),
                mae(pooled_errors),
            )
        )


def test_backtest_trains_only_on_prior_years(case):
    result = case.rows_of(count_models.yearly_backtest)
    assert [row.test_year for row in result] == sorted(set(case.rows["year"]))[1:]
    for row in result:
        train = case.rows[case.rows["year"] < row.test_year]
        test = case.rows[case.rows["year"] == row.test_year]
        weights = direct.least_squares(
            prepare_features(train, train), train[COUNT_LABEL]
        )
        errors = test[COUNT_LABEL] - direct.predict(
            weights, prepare_features(test, train)
        )
        baseline_errors = (
            test[COUNT_LABEL] - prepare_features(test, train)["prior_count_mean"]
        )
        assert row[1:] == pytest.approx(
            (len(train), len(test), mae(errors), rmse(errors), mae(baseline_errors))
        )


def test_smote_interpolates_between_nearest_neighbours(case):
    class_counts = case.train[RISK_LABEL].value_counts()
    minority = case.train[case.train[RISK_LABEL] == class_counts.idxmin()]
    vectors = case.x(minority).to_numpy()
    index_by_key = {tuple(key): i for i, key in enumerate(minority[KEYS].values)}
    smote_rows = case.rows_of(training_data.smote_oversample)
    assert sorted(row.sample_no for row in smote_rows) == list(
        range(1, class_counts.max() - class_counts.min() + 1)
    )
    for row in smote_rows:
        base = vectors[index_by_key[row[2:5]]]
        neighbour = vectors[index_by_key[row[5:8]]]
        assert row[2:5] != row[5:8] and 0 <= row.gap < 1
        assert (
            np.linalg.norm(neighbour - base)
            <= np.sort(np.linalg.norm(vectors - base, axis=1))[5] + 1e-9
        )
        assert row.features == pytest.approx(base + row.gap * (neighbour - base))
    assert np.mean([row.gap for row in smote_rows]) == pytest.approx(
        0.5, abs=1.2 / len(smote_rows) ** 0.5
    )


def test_saved_models_score_every_row(case):
    x_train = case.x(case.train)
    x_all = case.x(case.rows)
    result = case.by_key(model_suite.saved_model_scoring)
    expected_probabilities = direct.probability(
        direct.logistic(x_train, case.train[RISK_LABEL]), x_all
    )
    assert result["probability"].to_numpy() == pytest.approx(
        expected_probabilities, abs=1e-7
    )
    assert (result["high_risk"] == (result["probability"] >= 0.5)).all()
    expected_counts = direct.predict(
        direct.least_squares(x_train, case.train[COUNT_LABEL]), x_all
    )
    assert result["predicted_count"].to_numpy() == pytest.approx(
        expected_counts, abs=1e-7
    )


def test_stream_scores_each_reading_once_with_point_in_time_features(spark, case):
    readings = run_reference_query("load_station_weather", case.tables).merge(
        run_reference_query("calendar_days", case.tables)
    )
    readings = (
        readings[readings["date"] > case.train["date"].max()]
        .dropna(subset="state")
        .sort_values(["station", "line_no"])
    )
    panel = case.rows.sort_values(["date", "state"])
    prior_counts = [
        panel[COUNT_LABEL][(panel["city"] == row.city) & (panel["date"] < row.date)]
        for row in readings.itertuples()
    ]
    readings = readings.assign(
        is_rainy=readings["precipitation"] > 0,
        accident_count_lag1=[counts.tail(1).mean() for counts in prior_counts],
        prior_count_mean=[counts.tail(7).mean() for counts in prior_counts],
    )
    expected = direct.probability(
        direct.logistic(case.x(case.train), case.train[RISK_LABEL]), case.x(readings)
    )
    job = incremental.stream_risk_scoring
    initial = case.runs.result(job).to_pandas()
    resumed = job(spark, case.tables, str(case.runs.output_dir(job))).toPandas()
    for result in (initial, resumed):
        assert result.sort_values(["station", "line_no"])[
            "probability"
        ].to_numpy() == pytest.approx(expected, abs=1e-7)


def test_forests_generalize_to_holdout_period(sample):
    logistic_scores = direct.probability(
        direct.logistic(sample.x(sample.train), sample.train[RISK_LABEL]),
        sample.x(sample.test),
    )
    risks = sample.by_key(risk_models.forest_risk_model)
    assert (
        compute_roc_auc(risks[RISK_LABEL], risks["probability"])
        > compute_roc_auc(sample.test[RISK_LABEL], logistic_scores) - 0.05
    )
    counts = sample.by_key(count_models.forest_count_model)
    assert len(risks) == len(counts) == len(sample.test)
    assert mae(counts[COUNT_LABEL] - counts["predicted_count"]) < mae(
        counts[COUNT_LABEL] - sample.train[COUNT_LABEL].mean()
    )


def test_feature_importances_are_normalized_and_ranked(sample):
    importances = sample.runs.result(risk_models.forest_feature_importances).to_pandas()
    assert set(importances["feature"]) == set(sample.x(sample.train))
    assert importances["importance"].sum() == pytest.approx(1)
    assert importances.sort_values("importance_rank")[
        "importance"
    ].is_monotonic_decreasing


def test_smote_forest_metrics_match_saved_predictions(sample):
    (report,) = sample.rows_of(risk_models.smote_forest_model)
    train_counts = sample.rows[RISK_LABEL].value_counts() * 4 // 5
    assert report[:3] == (
        train_counts.sum(),
        train_counts.max() - train_counts.min(),
        len(sample.rows) - train_counts.sum(),
    )
    predictions = pd.read_parquet(
        sample.runs.output_dir(risk_models.smote_forest_model) / "test_predictions"
    )
    predicted_positive = predictions["probability"] >= 0.5
    assert report.accuracy == pytest.approx(
        (predicted_positive == predictions[RISK_LABEL]).mean()
    )
    assert report.precision == pytest.approx(
        predictions[RISK_LABEL][predicted_positive].mean()
    )
    assert report.roc_auc == pytest.approx(
        compute_roc_auc(predictions[RISK_LABEL], predictions["probability"])
    )
    assert report.roc_auc > 0.6


def test_model_report_is_reproducible_from_saved_artifacts(spark, sample):
    output_dir = sample.runs.output_dir(model_suite.model_report)
    report_rows = sample.rows_of(model_suite.model_report)
    report = {row.model: row for row in report_rows}
    assert {row[1:3] for row in report.values()} == {
        (len(sample.train), len(sample.test))
    }
    labelled_df = select_labelled_rows(
        read_panel(spark, str(output_dir / "city_day_panel.csv"))
    )
    for risk_model, count_model in ((LOGISTIC, LINEAR), (RISK_FOREST, COUNT_FOREST)):
        risks = pd.read_parquet(
            output_dir / risk_model / "test_predictions"
        ).sort_values(KEYS)
        counts = pd.read_parquet(
            output_dir / count_model / "test_predictions"
        ).sort_values(KEYS)
        assert report[risk_model].roc_auc == pytest.approx(
            compute_roc_auc(risks[RISK_LABEL], risks["probability"])
        )
        assert report[count_model].rmse == pytest.approx(
            rmse(counts[COUNT_LABEL] - counts["predicted_count"])
        )
        assert report[risk_model].mae is None and report[count_model].roc_auc is None
        rescored = sample.test[KEYS].merge(
            model_suite.score_with_saved_models(
                labelled_df, str(output_dir), risk_model, count_model
            ).toPandas()
        )
        assert rescored["probability"].to_numpy() == pytest.approx(
            risks["probability"].to_numpy()
        )
        assert rescored["predicted_count"].to_numpy() == pytest.approx(
            counts["predicted_count"].to_numpy()
        )
        assert (
            scan_csv(
                spark, str(output_dir / risk_model / "confusion_matrix.csv")
            ).count()
            == 4
        )
        assert (
            scan_csv(
                spark, str(output_dir / risk_model / "classification_report.csv")
            ).count()
            == 5
        )
    assert (
        scan_csv(
            spark, str(output_dir / RISK_FOREST / "feature_importances.csv")
        ).count()
        == 13
    )


@pytest.mark.parametrize("job", EXACT_JOBS + ACCURACY_JOBS)
def test_empty_training_set_returns_no_rows(empty_runs, job):
    assert len(empty_runs.result(job)) == 0


def test_single_class_data_trains_only_count_models(spark, tmp_path):
    accidents = [
        (f"R-{n}", "feed", 1, f"2020-1-{1 + n * n % 17}", *[None] * 6, "Alder", "AA")
        for n in range(30)
    ]
    tables_dir = write_tables(
        tmp_path, accidents=accidents, stations=[("A1", "Alder", "AA")]
    )
    report = model_suite.model_report(spark, tables_dir, forest=SMALL_FOREST).collect()
    assert [set(row[3:]) == {None} for row in report] == [True, True, False, False]
    scores = model_suite.saved_model_scoring(spark, tables_dir).toPandas()
    assert scores.count()[["probability", "high_risk", "predicted_count"]].tolist() == [
        0,
        0,
        9,
    ]
