"""Jobs that train churn models on the customer table.

A job saves its model so that its ``output`` can be passed to the scoring jobs as ``model_dir``.
Runs are recorded under ``experiment`` in ``registry_dir``, by default ``output/registry``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast import files
from holdfast.execution import (
    materialize,
    create_small_dataframe,
    staging,
    run_concurrently,
)
from holdfast.functions.grades import predicts_churn, risk_band
from holdfast.learning import assessment
from holdfast.learning.assessment import EACH_FOLD, NO_FOLD
from holdfast.learning.dummy import fit_dummy_models, score_dummy_models
from holdfast.learning.logistic import (
    MAX_ITERATIONS,
    coefficient_table,
    fit_imputed_logistic,
    fit_logistic,
)
from holdfast.learning.neural import Candidate, TrainedNetwork, train_networks
from holdfast.learning.settings import NETWORK, NetworkSettings
from holdfast.operators.cleaning import (
    filter_labelled_customers,
    filter_clean_complete_customers,
)
from holdfast.operators.decisions import sweep_thresholds
from holdfast.operators.encoding import fit_standardizing_encoders
from holdfast.operators.neighbors import DEFAULT_NEIGHBORS
from holdfast.operators.splitting import (
    count_rows_by_class,
    require_both_classes,
    split_for_training,
)
from holdfast.plans.scoring import publish_scores
from holdfast.plans.tracking import dataset_version, model_location, training_job
from holdfast.policy import DUMMY_STRATEGIES, SEED
from holdfast.sources.models import save_model
from holdfast.sources.registry import Run, load_run_model
from holdfast.sources.sinks import write_csv, write_report
from holdfast.sources.tables import read_table_with_inferred_schema
from holdfast.sources.versions import Versions

DUMMY_EXPERIMENT = "churn-dummy-baseline"
LOGISTIC_EXPERIMENT = "churn-logistic-regression"
PLAIN_LOGISTIC_EXPERIMENT = "churn-logistic-plain"
MLP_EXPERIMENT = "churn-mlp"

_LEARNING_CURVE_SCHEMA = """
    epoch_no int, train_loss double, val_loss double, val_f1 double, val_auc double,
    learning_rate double, is_best boolean"""


def train_dummy_baselines(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    registry_dir: str | None = None,
    experiment: str = DUMMY_EXPERIMENT,
    seed: int = SEED,
) -> DataFrame:
    """Fit and evaluate the three dummy baselines, which ignore the features."""
    runs = {
        f"dummy_{strategy}": Run(
            experiment, f"dummy_{strategy}", {"model_type": "dummy"}
        )
        for strategy in DUMMY_STRATEGIES
    }
    with training_job(spark, list(runs.values()), output, registry_dir) as job:
        raw_df = read_table_with_inferred_schema(spark, data_dir, "subscribers")
        split = job.split(raw_df, filter_labelled_customers(raw_df), seed)
        models = fit_dummy_models(split, seed)
        metrics_df = materialize(
            assessment.figures_per_model(score_dummy_models(models, split.test))
        )
        for model in models:
            runs[model.name].params.update(
                strategy=model.strategy, churn_rate=model.churn_rate
            )
        for row in metrics_df.collect():
            runs[row.model_name].log(assessment.named_quality(row))

        strategy_expr = "replace(model_name, 'dummy_') AS strategy"
        comparison_df = metrics_df.selectExpr(strategy_expr, "* EXCEPT (model_name)")
        write_report(
            comparison_df, f"{job.folder}/comparison", F.desc("f1_score"), "strategy"
        )
        job.write_cards(*runs.values())
    return comparison_df


def train_logistic(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    registry_dir: str | None = None,
    experiment: str = LOGISTIC_EXPERIMENT,
    seed: int = SEED,
    plain: bool = False,
    neighbors: int = DEFAULT_NEIGHBORS,
) -> DataFrame:
    """Cross-validate and train the class-balanced logistic model, then score the test set.

    Balancing improves recall at the default threshold, but overestimates churn probabilities.
    Set ``plain`` to disable it.
    """
    run = _create_logistic_run(experiment, not plain, neighbors)
    with training_job(spark, [run], output, registry_dir) as job:
        raw_df = read_table_with_inferred_schema(spark, data_dir, "subscribers")
        split = job.split(raw_df, filter_labelled_customers(raw_df), seed)
        *fold_models, model = assessment.fit_logistic_models(
            split, EACH_FOLD + NO_FOLD, seed, None if plain else neighbors
        )
        scores = job.assess(run, split, model, fold_models)
        coefficients = coefficient_table(spark, model)
        rank_order = F.asc_nulls_last("importance_rank")
        run_concurrently(
            spark,
            lambda: job.keep_model(run, model),
            lambda: write_report(
                coefficients, f"{job.folder}/coefficients", rank_order
            ),
        )
        job.write_cards(run)
    return scores.withColumn("churn_prediction", predicts_churn())


def publish_plain_logistic(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    registry_dir: str | None = None,
    experiment: str = PLAIN_LOGISTIC_EXPERIMENT,
    balance: bool = False,
    neighbors: int = DEFAULT_NEIGHBORS,
) -> DataFrame:
    """Fit the logistic model on all labelled customers, register it, and score all customers.

    Without class balancing, its probabilities can be treated as calibrated. The scores are computed
    with the model reloaded from the registry and published under ``output/scores``.
    """
    run = _create_logistic_run(experiment, balance, neighbors)
    location = model_location(spark, output, experiment)
    registry_dir = registry_dir or f"{location}/registry"
    with training_job(spark, [run], location, registry_dir) as job:
        raw_df = read_table_with_inferred_schema(spark, data_dir, "subscribers")
        run.params["dataset_version"] = dataset_version(raw_df)
        if balance:
            train_df = split_for_training(
                filter_labelled_customers(raw_df), 0, store=job.stage
            ).rows
            (model,) = fit_imputed_logistic(train_df, neighbors=neighbors)
        else:
            customers = job.stage(filter_labelled_customers(raw_df))
            require_both_classes(count_rows_by_class(customers))
            (model,) = fit_imputed_logistic(customers)
        job.keep_model(run, model)
    registered_model = load_run_model(spark, registry_dir, run_id=run.run_id)
    return publish_scores(raw_df, registered_model, f"{location}/scores")


def _create_logistic_run(experiment: str, balanced: bool, neighbors: int) -> Run:
    params = {
        "model_type": "logistic",
        "max_iter": MAX_ITERATIONS,
        "balanced": balanced,
    }
    return Run(experiment, "logistic", params | {"neighbors": neighbors})


def train_mlp(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    registry_dir: str | None = None,
    experiment: str = MLP_EXPERIMENT,
    settings: NetworkSettings = NETWORK,
) -> DataFrame:
    """Cross-validate and train the MLP, then assign risk bands to the test set."""
    run = Run(experiment, "mlp", {"model_type": "mlp"})
    with training_job(spark, [run], output, registry_dir) as job:
        raw_df = read_table_with_inferred_schema(spark, data_dir, "subscribers")
        split = job.split(
            raw_df, filter_clean_complete_customers(raw_df), settings.seed
        )
        *fold_networks, network = assessment.fit_networks(
            split, EACH_FOLD + NO_FOLD, settings
        )
        scores = job.assess(
            run, split, network.model, [fold.model for fold in fold_networks]
        )
        banded_scores = scores.withColumn("risk_band", risk_band("proba_churn"))
        threshold_sweep = sweep_thresholds(scores, [])
        run_concurrently(
            spark,
            lambda: job.keep_network(run, network),
            lambda: write_csv(banded_scores, f"{job.folder}/risk_bands"),
            lambda: write_report(
                threshold_sweep, f"{job.folder}/threshold_sweep", "threshold_no"
            ),
        )
        job.write_cards(run)
    return banded_scores


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the plain logistic model on all clean, complete customers and rank its coefficients."""
    customers = filter_clean_complete_customers(
        read_table_with_inferred_schema(spark, data_dir, "subscribers")
    )
    require_both_classes(count_rows_by_class(customers))
    (encoder,) = fit_standardizing_encoders(customers)
    return coefficient_table(spark, fit_logistic(customers, encoder))


def mlp_training_history(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: NetworkSettings = NETWORK,
) -> DataFrame:
    """Train the MLP on all clean, complete customers and return its learning curve.

    Weights are checkpointed whenever validation loss reaches a new minimum, so an interrupted job
    retains its best model.
    """
    customers = filter_clean_complete_customers(
        read_table_with_inferred_schema(spark, data_dir, "subscribers")
    )
    checkpoints = Versions(spark, model_location(spark, output, "mlp_weights"))

    def save_checkpoint(network: TrainedNetwork) -> None:
        metadata = network.best_epoch._asdict() | {"workers": network.settings.workers}
        non_null_metadata = {
            name: value for name, value in metadata.items() if value is not None
        }
        with checkpoints.publish() as folder:
            save_model(spark, network.model, folder)
            files.write_json(spark, f"{folder}/epoch.json", non_null_metadata)

    with staging(spark) as stage:
        split = split_for_training(customers, 0, settings.seed, stage)
        (encoder,) = fit_standardizing_encoders(split.train)
        candidates = [Candidate(encoder, settings)]
        (network,) = train_networks(
            split.train, split.train_rows, candidates, on_best=save_checkpoint
        )
    epochs = [(*epoch, epoch is network.best_epoch) for epoch in network.history]
    return create_small_dataframe(spark, epochs, _LEARNING_CURVE_SCHEMA)
