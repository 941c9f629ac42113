"""Training jobs: fit classifiers on prepared or freshly balanced flows, checkpoint, save,
reload and evaluate them, and report.

Every job trains with the data-parallel trainer (``flowsni.operators.training``) or MLlib's
perceptron; rows stay on the executors and only parameters cross to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsni.functions import all_valid, counter_from_text, draw, has_name
from flowsni.operators.encoding import encode_labels as encode_with, scale_features
from flowsni.operators.flows import valid_flows
from flowsni.operators.sampling import assign_split, balance_bernoulli
from flowsni.operators.profiling import label_profile
from flowsni.operators.scoring import DenseNetwork, label_lookup, score
from flowsni.operators.training import Epoch, TrainConfig, TrainState, fit, load_state, preset, save_state
from flowsni.plans.common import tcp_flows
from flowsni.plans.datasets import balanced_rows, prepare_dataset
from flowsni.plans.flow_reports import fit_flow_profile
from flowsni.plans.log_jobs import flow_log_lines
from flowsni.plans.model_reports import score_frame
from flowsni.schema import DEFAULT_SEED, FEATURES, LABEL
from flowsni.sources.datasets import read_dataset, read_dataset_profile, write_dataset
from flowsni.sources.flow_csv import read_flow_csv
from flowsni.sources.flow_logs import classified_lines, good_flows, read_log_files
from flowsni.sources.profiles import Profile, read_profile, write_profile
from flowsni.sources.reports import report_frame, write_report
from flowsni.sources.tables import new_run_folder

SCALED = [f"f{i}" for i in range(len(FEATURES))]


# ----------------------------------------------------------------------------------------
# Building blocks.


def save_model(spark: SparkSession, state: TrainState, profile: Profile, path: str, mode: str = "errorifexists") -> str:
    """Store a trained model with the profile it needs for scoring (``model`` and ``profile``)."""
    save_state(spark, state, f"{path}/model", mode)
    write_profile(spark, profile, f"{path}/profile", mode)
    return path


def load_model(spark: SparkSession, path: str) -> tuple[DenseNetwork, Profile]:
    """A model saved by ``save_model`` and its profile; the output width must match."""
    state = load_state(spark, f"{path}/model")
    profile = read_profile(spark, f"{path}/profile")
    net = state.network()
    if net.n_outputs != profile.n_classes:
        raise ValueError(f"model at {path} has {net.n_outputs} outputs for {profile.n_classes} classes")
    return net, profile


def history_frame(spark: SparkSession, history: Sequence[Epoch]) -> DataFrame:
    return spark.createDataFrame(
        [(h.step, float(h.loss), float(h.accuracy)) for h in history], "step int, loss double, accuracy double"
    )


def accuracy_of(scored: DataFrame) -> DataFrame:
    """One row: share of rows whose prediction is the true class, and the row count."""
    return scored.agg(
        F.avg((F.col("prediction") == F.col("class_id")).cast("double")).alias("accuracy"),
        F.count(F.lit(1)).alias("n_evaluated"),
    )


def train_network(
    train: DataFrame,
    n_classes: int,
    cfg: TrainConfig,
    keys: Sequence[str],
    checkpoint_folder: str | None = None,
    stop_after_rounds: int | None = None,
) -> tuple[TrainState, list[Epoch]]:
    """Fit the network on scaled rows (f0..f5, class_id, keys)."""
    return fit(
        train, n_classes, cfg, SCALED, keys=keys, checkpoint_folder=checkpoint_folder,
        stop_after_rounds=stop_after_rounds,
    )


def _flow_dataset(spark: SparkSession, folder: str, top_n: int = 10) -> tuple[DataFrame, Profile]:
    """The exactly balanced, scaled, split rows of the top ``top_n`` names, cut from their
    lineage by a checkpoint in the shared folder."""
    flows = valid_flows(tcp_flows(spark, folder), [LABEL])
    rows, profile = balanced_rows(flows, top_n, ["flow_id"])
    return rows.checkpoint(eager=True), profile


# ----------------------------------------------------------------------------------------
# Jobs.


def fit_perceptron_classifier(
    spark: SparkSession, folder: str, hidden: int = 32, max_iter: int = 100, seed: int = DEFAULT_SEED
) -> DataFrame:
    """MLlib's multilayer perceptron (sigmoid hidden layer, softmax output, L-BFGS) fitted on
    the train rows of the top-10 dataset; predictions for every test row."""
    rows, profile = _flow_dataset(spark, folder, 10)
    assembled = VectorAssembler(inputCols=SCALED, outputCol="features").transform(rows)
    mlp = MultilayerPerceptronClassifier(
        layers=[len(SCALED), hidden, profile.n_classes], maxIter=max_iter, seed=seed,
        labelCol="class_id", featuresCol="features", solver="l-bfgs",
    )
    model = mlp.fit(assembled.where(F.col("split") == "train"))
    test = model.transform(assembled.where(F.col("split") == "test"))
    return test.select("flow_id", "class_id", F.col("prediction").cast("int").alias("prediction"))


def fit_deep_classifier_sgd(spark: SparkSession, folder: str, iterations: int = 2000) -> DataFrame:
    """The cluster model family (1024:512, ReLU, dropout, decaying SGD, batch 128) stopped
    after ``iterations`` batches; test rows with their prediction and its probability."""
    rows, profile = _flow_dataset(spark, folder, 10)
    cfg = preset("sgd", epochs=None, iterations=iterations)
    state, _ = train_network(rows.where(F.col("split") == "train"), profile.n_classes, cfg, ["flow_id"])
    scored = score(rows.where(F.col("split") == "test"), state.network(), SCALED)
    return scored.select("flow_id", "class_id", "prediction", "probability")


def training_history(spark: SparkSession, folder: str, epochs: int = 20) -> DataFrame:
    """Loss and train accuracy of every epoch of the cluster preset on the top-10 train rows."""
    rows, profile = _flow_dataset(spark, folder, 10)
    _, history = train_network(
        rows.where(F.col("split") == "train"), profile.n_classes, preset("sgd", epochs=epochs), ["flow_id"]
    )
    return history_frame(spark, history)


def train_from_dataset(
    spark: SparkSession, folder: str, dataset: str | None = None, epochs: int = 2, output: str | None = None
) -> DataFrame:
    """Train the single-machine preset (2048:1024:512, Adam, batch 32) on a stored dataset's
    train rows and measure accuracy on its test rows. Builds the dataset first when none is
    given; writes the per-epoch history next to the results."""
    run = output or new_run_folder(spark, "train_from_dataset")
    if dataset is None:
        dataset = f"{run}/dataset"
        prepare_dataset(spark, folder, top_n=10, output=dataset)
    return _train_on_dataset(spark, dataset, epochs, run).select("n_train", "n_evaluated", "n_classes", "accuracy")


def _train_on_dataset(spark: SparkSession, dataset: str, epochs: int, run: str, cfg: TrainConfig | None = None) -> DataFrame:
    """Train on a stored dataset's train rows, write the history and the model, and report on the test rows."""
    profile = read_dataset_profile(spark, dataset)
    train = read_dataset(spark, dataset, "train")
    state, history = train_network(train, profile.n_classes, cfg or preset("adam", epochs=epochs), ["flow_id"])
    history_frame(spark, history).coalesce(1).write.parquet(f"{run}/history")
    save_model(spark, state, profile, f"{run}/saved")
    scored = score(read_dataset(spark, dataset, "test"), state.network(), SCALED, "class_id")
    return scored.agg(
        F.lit(train.count()).cast("long").alias("n_train"),
        F.count(F.lit(1)).alias("n_evaluated"),
        F.lit(profile.n_classes).cast("int").alias("n_classes"),
        F.avg(-F.log(F.greatest("p_true", F.lit(1e-15)))).alias("loss"),
        F.avg((F.col("prediction") == F.col("class_id")).cast("double")).alias("accuracy"),
    )


def train_from_csv(
    spark: SparkSession, path: str, top_n: int = 50, epochs: int = 10, run: str | None = None, cfg: TrainConfig | None = None
) -> DataFrame:
    """Build a dataset of the ``top_n`` most frequent names from flow CSV files, store it, and train the single-machine
    preset on it; returns the loss and accuracy on its test rows."""
    run = run or new_run_folder(spark, "train_from_csv")
    text = read_flow_csv(spark, path)
    flows = text.select("flow_id", F.col("c_tls_SNI").alias(LABEL), *(counter_from_text(f).alias(f) for f in FEATURES))
    rows, profile = balanced_rows(valid_flows(flows, [LABEL]).checkpoint(), top_n, ["flow_id"])
    write_dataset(spark, rows, profile, f"{run}/dataset")
    return _train_on_dataset(spark, f"{run}/dataset", epochs, run, cfg)


def fraction_balanced_rows(flows: DataFrame, profile: Profile, keys: Sequence[str], label_col: str = LABEL,
                            train_fraction: float = 0.8) -> DataFrame:
    """Encode with a stored profile, keep rows by their class's balancing fraction, scale and
    split: every step a narrow projection or filter (the vocabulary is broadcast)."""
    encoded = encode_with(flows, profile, label_col=label_col, keep_fraction=True)
    kept = balance_bernoulli(encoded, "class_fraction", keys)
    return assign_split(scale_features(kept, profile), train_fraction, keys)


def train_from_flows_run(
    spark: SparkSession,
    folder: str,
    top_n: int = 20,
    cfg: TrainConfig | None = None,
    train_fraction: float = 0.8,
    run: str | None = None,
    run_at=None,
) -> tuple[str, DataFrame]:
    """The cluster training workflow; returns the run folder and the stored report.

    Profiles the typed export and stores the profile, reads it back, balances by the stored
    fractions, splits, trains with a checkpoint after every epoch, saves the model with its
    profile, evaluates the test rows and writes the report.
    """
    run = run or new_run_folder(spark, "train_from_flows")
    write_profile(spark, fit_flow_profile(spark, folder, top_n), f"{run}/fitted_profile")
    flows = valid_flows(tcp_flows(spark, folder), [LABEL])
    return run, train_and_report(
        spark, flows, ["flow_id"], LABEL, run, f"{folder}/tcp_flows.parquet", cfg, train_fraction, run_at
    )


def train_and_report(
    spark: SparkSession, flows: DataFrame, keys: Sequence[str], label_col: str, run: str, data_path: str,
    cfg: TrainConfig | None = None, train_fraction: float = 0.8, run_at=None,
) -> DataFrame:
    """Balance valid flows by the profile stored in the run folder, split, train, save, evaluate and report."""
    profile = read_profile(spark, f"{run}/fitted_profile")
    rows = fraction_balanced_rows(flows, profile, keys, label_col, train_fraction)
    rows = rows.select(*keys, *SCALED, "class_id", "split").checkpoint(eager=True)
    state, history = train_network(
        rows.where(F.col("split") == "train"), profile.n_classes, cfg or preset("sgd"), keys,
        checkpoint_folder=f"{run}/checkpoints",
    )
    save_model(spark, state, profile, f"{run}/saved")
    history_frame(spark, history).coalesce(1).write.parquet(f"{run}/history")
    metrics = accuracy_of(score(rows.where(F.col("split") == "test"), state.network(), SCALED))
    report = report_frame(
        spark, metrics, "train", profile.n_classes, profile.k, profile_path=f"{run}/fitted_profile",
        data_path=data_path, train_fraction=train_fraction, run_at=run_at,
    )
    return write_report(report, f"{run}/train_report")


def train_from_log_files(
    spark: SparkSession, path: str, top_n: int = 20, cfg: TrainConfig | None = None, run: str | None = None
) -> DataFrame:
    """The cluster training workflow on a folder of flow log text files. Lines have no flow number, so
    their text is the key of the draws, and equal lines are kept or left out together."""
    run = run or new_run_folder(spark, "train_from_log_files")
    good = classified_lines(read_log_files(spark, path)).where(F.col("reason").isNull() & all_valid())
    flows = good.select("line", "sni", *FEATURES).checkpoint()
    write_profile(spark, label_profile(flows, top_n, label_col="sni"), f"{run}/fitted_profile")
    report = train_and_report(spark, flows, ["line"], "sni", run, path, cfg)
    return report.select("action", "train_fraction", "accuracy", "n_evaluated", "n_classes", "k", "run_at")


def train_and_name_flows(
    spark: SparkSession, folder: str, top_n: int = 20, cfg: TrainConfig | None = None, run: str | None = None
) -> DataFrame:
    """Learn from four fifths of the flows that carry a server name, save the model, load it again and
    name the flows that carry none; the other named flows are scored too, to show how far to trust it."""
    run = run or new_run_folder(spark, "train_and_name_flows")
    part = F.when(~has_name(LABEL), "unnamed").when(draw("split", ["flow_id"]) < 0.8, "train").otherwise("test")
    flows = valid_flows(tcp_flows(spark, folder), ["capture_id", LABEL]).withColumn("part", part).checkpoint()
    profile = label_profile(flows.where("part != 'unnamed'"), top_n)
    train = fraction_balanced_rows(flows.where("part = 'train'"), profile, ["flow_id"])
    state, _ = train_network(train, profile.n_classes, cfg or preset("sgd"), ["flow_id"], f"{run}/checkpoints")
    net, profile = load_model(spark, save_model(spark, state, profile, f"{run}/saved"))
    return score_frame(flows.where("part != 'train'"), net, profile).select(
        "flow_id",
        "capture_id",
        "part",
        F.when(F.col("part") == "test", F.col("class_id")).alias("class_id"),
        "prediction",
        label_lookup(profile.label_of(), "prediction").alias("predicted_label"),
        "probability",
    )


def train_from_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster training job: profile (top 20), balance by fractions, split 80/20, train the
    SGD preset for 20 epochs, checkpoint, save, evaluate and report."""
    _, report = train_from_flows_run(spark, folder)
    return report.select("action", "train_fraction", "accuracy", "n_evaluated", "n_classes", "k", "run_at")


def evaluate_saved_model_on_logs(
    spark: SparkSession, lines: DataFrame, model_path: str, output: str, data_path: str | None = None, run_at=None
) -> DataFrame:
    """Accuracy of a saved model on raw log lines (columns by each file's header), sampled by
    the saved profile's fractions keyed by file and line; writes the report."""
    net, profile = load_model(spark, model_path)
    flows = good_flows(classified_lines(lines)).where(all_valid())
    scored = score_frame(flows, net, profile, label_col="sni")
    kept = scored.where(draw("balance", ["file_name", "line_no"]) < F.least(F.lit(1.0), F.col("class_fraction")))
    report = report_frame(
        spark, accuracy_of(kept), "test", profile.n_classes, profile.k,
        profile_path=f"{model_path}/profile", data_path=data_path, run_at=run_at,
    )
    return write_report(report, output)


def cross_capture_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Train on the typed export as the cluster job does, then load the saved model and
    profile and test them on the raw-text captures."""
    run, _ = train_from_flows_run(spark, folder)
    report = evaluate_saved_model_on_logs(
        spark, flow_log_lines(spark, folder), f"{run}/saved", f"{run}/test_report",
        data_path=f"{folder}/flow_log_lines.parquet",
    )
    return report.select("action", "accuracy", "n_evaluated", "n_classes", "k")


def resume_training_from_checkpoint(
    spark: SparkSession, folder: str, epochs: int = 6, interrupted_after: int = 3
) -> DataFrame:
    """Resume a training run from its newest checkpoint and finish the planned epochs.

    The first run stops after ``interrupted_after`` epochs, as a lost driver would leave it;
    the second starts from the newest complete checkpoint. Returns every epoch's record with
    the run that produced it; seeded rounds make the result equal an uninterrupted run.
    """
    rows, profile = _flow_dataset(spark, folder, 10)
    train = rows.where(F.col("split") == "train")
    cfg = preset("sgd", epochs=epochs)
    ckpt = f"{new_run_folder(spark, 'resume_training')}/checkpoints"
    _, first = train_network(train, profile.n_classes, cfg, ["flow_id"], checkpoint_folder=ckpt,
                             stop_after_rounds=interrupted_after)
    state, second = train_network(train, profile.n_classes, cfg, ["flow_id"], checkpoint_folder=ckpt)
    records = [(h.step, float(h.loss), float(h.accuracy), 1) for h in first]
    records += [(h.step, float(h.loss), float(h.accuracy), 2) for h in second]
    test_acc = accuracy_of(score(rows.where(F.col("split") == "test"), state.network(), SCALED)).first()
    return spark.createDataFrame(
        [(*r, float(test_acc["accuracy"]), int(state.epoch)) for r in records],
        "step int, loss double, accuracy double, run int, final_test_accuracy double, epochs_done int",
    )


def topn_sweep(spark: SparkSession, folder: str, sizes: Sequence[int] = (10, 20, 50), epochs: int = 10) -> DataFrame:
    """For each vocabulary size: an exactly balanced dataset, the SGD preset for ``epochs``
    epochs, and test accuracy."""
    flows = valid_flows(tcp_flows(spark, folder), [LABEL]).checkpoint(eager=True)
    out = []
    for n in sizes:
        rows, profile = balanced_rows(flows, n, ["flow_id"])
        rows = rows.checkpoint(eager=True)
        state, _ = train_network(rows.where(F.col("split") == "train"), profile.n_classes,
                                 preset("sgd", epochs=epochs), ["flow_id"])
        m = accuracy_of(score(rows.where(F.col("split") == "test"), state.network(), SCALED)).first()
        out.append((int(n), profile.n_classes, int(profile.k), int(m["n_evaluated"]), float(m["accuracy"] or 0.0)))
    return spark.createDataFrame(out, "top_n int, n_classes int, k bigint, n_evaluated bigint, accuracy double")
