"""How far a model carries: to later traffic, to other sites, and to exports and logs of every form."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowsni.functions import all_valid, draw, has_name, is_labelled
from flowsni.operators.encoding import encode_labels, scale_features
from flowsni.operators.flows import valid_flows
from flowsni.operators.profiling import label_profile
from flowsni.operators.scoring import label_lookup, score
from flowsni.operators.training import TrainConfig, preset
from flowsni.plans.common import tcp_flows
from flowsni.plans.log_jobs import LINE_KEY, flow_log_lines, ingest_flow_logs, ingest_rotated_logs, valid_log_flows
from flowsni.plans.model_reports import score_frame
from flowsni.plans.training_jobs import (
    SCALED, accuracy_of, fraction_balanced_rows, load_model, save_model, train_and_report, train_network,
)
from flowsni.schema import FEATURES, LABEL
from flowsni.sources.flow_logs import classified_lines, quarantined, usual_columns
from flowsni.sources.profiles import write_profile
from flowsni.sources.reports import report_frame, write_report
from flowsni.sources.tables import new_run_folder, read_table

# Sites whose models are trained at the same time: the many short jobs of a small site leave most of a cluster idle.
SITES_AT_ONCE = 4


def value_at(rows: DataFrame, column: str, place: int) -> int:
    """The value at ``place`` (from 1) of a long column in ascending order.

    Values are counted in ranges of 2 ** 32, then of 2 ** 16 within the range that holds the place, then one by one,
    so no task sorts the rows: it sorts the ranges that occur, at most 65,536 after the first step.
    """
    found = None
    for shift in (32, 16, 0):
        inside = rows if found is None else rows.where(F.shiftright(column, shift + 16) == found)
        counts = inside.groupBy(F.shiftright(column, shift).alias("range")).agg(F.count("*").alias("n"))
        reached = counts.withColumn("until", F.sum("n").over(Window.orderBy("range"))).where(F.col("until") >= place)
        row = reached.orderBy("range").first()
        found, place = row["range"], place - (row["until"] - row["n"])
    return found


def _drawn(keys: list[str]) -> Column:
    """Whether a flow is among those that balance the classes."""
    return draw("balance", keys) < F.least(F.lit(1.0), F.col("class_fraction"))


def accuracy_on_later_traffic(
    spark: SparkSession, folder: str, top_n: int = 20, cfg: TrainConfig | None = None, run: str | None = None
) -> DataFrame:
    """Train on the earlier half of the flows and measure the accuracy on each later day (UTC), to see how fast a model
    ages: the day's flows, those with a name the model knows, those it was tested on and the share it got right."""
    run = run or new_run_folder(spark, "accuracy_on_later_traffic")
    flows = valid_flows(tcp_flows(spark, folder), ["first_ts", LABEL]).withColumn("started", F.unix_micros("first_ts"))
    flows = flows.checkpoint()
    cut = value_at(flows, "started", (flows.count() + 1) // 2)
    past = flows.where(F.col("started") <= cut)
    profile = label_profile(past, top_n)
    train = fraction_balanced_rows(past, profile, ["flow_id"]).select("flow_id", *SCALED, "class_id").checkpoint()
    state, _ = train_network(train, profile.n_classes, cfg or preset("sgd"), ["flow_id"], f"{run}/checkpoints")
    net, profile = load_model(spark, save_model(spark, state, profile, f"{run}/saved"))

    day = F.to_date(F.to_utc_timestamp("first_ts", F.current_timezone())).alias("day")
    later = encode_labels(flows.where(F.col("started") > cut), profile, keep_fraction=True)
    later = later.select("*", day, _drawn(["flow_id"]).alias("drawn"))
    per_day = later.groupBy("day").agg(
        F.count("*").alias("n_flows"), F.count_if(F.col("class_id") > 0).alias("n_known"), F.count_if("drawn").alias("n_evaluated")
    )
    tested = score(scale_features(later.where("drawn"), profile).select("day", "class_id", *SCALED), net, SCALED)
    right = tested.groupBy("day").agg(F.avg((F.col("prediction") == F.col("class_id")).cast("double")).alias("accuracy"))
    return per_day.join(right, "day", "left")


def transfer_between_sites(
    spark: SparkSession, folder: str, top_n: int = 20, cfg: TrainConfig | None = None, run: str | None = None
) -> DataFrame:
    """Train one model per site and let it name the test flows of every site, to learn whether a model from one network
    serves another. Flows of captures without a site form one of their own. Sites with too few flows to train and
    test a model are left out; ``named_right`` counts names exactly as the flows carry them."""
    run = run or new_run_folder(spark, "transfer_between_sites")
    captures = read_table(spark, folder, "captures").select("capture_id", "site").dropDuplicates(["capture_id"])
    flows = valid_flows(tcp_flows(spark, folder), ["capture_id", LABEL]).join(captures, "capture_id", "left")
    flows = flows.select("flow_id", "site", LABEL, *FEATURES).checkpoint()
    labelled = flows.where(is_labelled(LABEL)).select("site").distinct().orderBy("site")

    def site_model(number: int, site: str | None) -> tuple[tuple[str | None, str, int], DataFrame] | None:
        """A site's saved model and its test flows, or nothing where it has too few flows."""
        own = flows.where(F.col("site").eqNullSafe(F.lit(site).cast("string")))
        profile = label_profile(own, top_n)
        rows = fraction_balanced_rows(own, profile, ["flow_id"])
        rows = rows.select("flow_id", "site", LABEL, *FEATURES, *SCALED, "class_id", "split").checkpoint()
        sizes = {r["split"]: r["count"] for r in rows.groupBy("split").count().collect()}
        if len(sizes) < 2:
            return None
        saved = f"{run}/site-{number}"
        state, _ = train_network(rows.where("split = 'train'"), profile.n_classes, cfg or preset("sgd"), ["flow_id"], f"{saved}/checkpoints")
        save_model(spark, state, profile, saved)
        test = rows.where("split = 'test'").select("flow_id", F.col("site").alias("test_site"), LABEL, *FEATURES)
        return (site, saved, sizes["train"]), test

    sites = [r["site"] for r in labelled.collect()]  # a deployment has a few sites
    with ThreadPoolExecutor(SITES_AT_ONCE) as pool:
        found_sites = [m for m in pool.map(site_model, range(len(sites)), sites) if m is not None]
    models, tests = [m for m, _ in found_sites], [t for _, t in found_sites]
    columns = "train_site string, path string, n_train long"
    spark.createDataFrame(models, columns).coalesce(1).write.parquet(f"{run}/sites")

    found = spark.createDataFrame([], "train_site string, test_site string, n_train long, n_evaluated long, named_right double")
    for site, saved, n_train in models:
        net, profile = load_model(spark, saved)
        scored = score_frame(reduce(DataFrame.union, tests), net, profile)
        right = F.coalesce(label_lookup(profile.label_of(), "prediction") == F.col(LABEL), F.lit(False))
        shares = scored.groupBy("test_site").agg(F.count("*").alias("n_evaluated"), F.avg(right.cast("double")).alias("named_right"))
        named = shares.select(
            F.lit(site).cast("string").alias("train_site"), "test_site", F.lit(n_train).cast("long").alias("n_train"),
            "n_evaluated", "named_right",
        )
        found = found.union(named)
    return found


def train_on_all_captures(
    spark: SparkSession, folder: str, top_n: int = 20, cfg: TrainConfig | None = None, run: str | None = None
) -> DataFrame:
    """Train one model on the typed export and on raw logs with and without headers together, and report its accuracy
    on each source. A name that is missing, empty or '-' counts as none in all of them."""
    run = run or new_run_folder(spark, "train_on_all_captures")
    line = F.concat_ws(":", *LINE_KEY)
    parts = {
        "typed": valid_flows(tcp_flows(spark, folder), [LABEL]).withColumn("key", F.col("flow_id").cast("string")),
        "text": ingest_flow_logs(spark, folder, f"{run}/text").withColumns({"key": line, LABEL: F.col("sni")}),
        "rotated": ingest_rotated_logs(spark, folder, output=f"{run}/rotated").withColumns({"key": line, LABEL: F.col("sni")}),
    }
    name = F.when(has_name(LABEL), F.col(LABEL)).alias(LABEL)
    flows = None
    for source, rows in parts.items():
        rows = rows.where(all_valid()).select(F.lit(source).alias("source"), "key", name, *FEATURES)
        flows = rows if flows is None else flows.union(rows)
    flows = flows.checkpoint()
    write_profile(spark, label_profile(flows, top_n), f"{run}/fitted_profile")
    train_and_report(spark, flows, ["key"], LABEL, run, folder, cfg)

    net, profile = load_model(spark, f"{run}/saved")
    balanced = fraction_balanced_rows(flows, profile, ["key"]).select("source", "split", "class_id", *SCALED)
    sizes = flows.groupBy("source").agg(F.count("*").alias("n_flows"))
    tested = score(balanced, net, SCALED).groupBy("source").agg(
        F.count_if(F.col("split") == "train").alias("n_train"),
        F.count_if(F.col("split") == "test").alias("n_evaluated"),
        F.avg(F.when(F.col("split") == "test", (F.col("prediction") == F.col("class_id")).cast("double"))).alias("accuracy"),
    )
    none = F.lit(0).cast("long")
    return sizes.join(tested, "source", "left").select(
        "source", "n_flows", F.coalesce("n_train", none).alias("n_train"), F.coalesce("n_evaluated", none).alias("n_evaluated"), "accuracy"
    )


def accuracy_on_headerless_logs(
    spark: SparkSession, folder: str, top_n: int = 20, cfg: TrainConfig | None = None, run: str | None = None
) -> DataFrame:
    """Train on log files with headers, then test the saved model on files that rotation may have left without one,
    whose fields the profile saved with the model names. Accuracy by where the names came from."""
    run = run or new_run_folder(spark, "accuracy_on_headerless_logs")
    lines = flow_log_lines(spark, folder)
    flows = valid_log_flows(lines).select(*LINE_KEY, "sni", *FEATURES).checkpoint()
    profile = replace(label_profile(flows, top_n, label_col="sni"), columns=usual_columns(lines))
    write_profile(spark, profile, f"{run}/fitted_profile")
    train_and_report(spark, flows, LINE_KEY, "sni", run, f"{folder}/flow_log_lines.parquet", cfg)

    net, profile = load_model(spark, f"{run}/saved")
    names = [raw for _, raw, _ in profile.columns]
    classified = classified_lines(read_table(spark, folder, "rotated_log_lines"), stored_columns=names)
    quarantined(classified).write.parquet(f"{run}/quarantine")
    good = encode_labels(classified.where(F.col("reason").isNull() & all_valid()), profile, "sni", keep_fraction=True)
    kept = scale_features(good.where(_drawn(LINE_KEY)), profile).select("columns_from", "class_id", *SCALED)
    scored = score(kept, net, SCALED).select("columns_from", "class_id", "prediction").checkpoint()
    report = report_frame(
        spark, accuracy_of(scored), "test", profile.n_classes, profile.k,
        profile_path=f"{run}/saved/profile", data_path=f"{folder}/rotated_log_lines.parquet",
    )
    write_report(report, f"{run}/test_report")
    right = F.avg((F.col("prediction") == F.col("class_id")).cast("double"))
    return scored.groupBy("columns_from").agg(F.count("*").alias("n_evaluated"), right.alias("accuracy"))
