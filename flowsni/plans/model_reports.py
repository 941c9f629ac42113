"""Jobs that score flows with stored models: predictions, accuracy, losses, confusion, trust."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsni.functions import all_valid, draw, has_name, is_labelled
from flowsni.operators.encoding import encode_labels as encode_with, scale_features
from flowsni.operators.flows import valid_flows
from flowsni.operators.scoring import DenseNetwork, calibration_bins, class_probabilities, label_lookup, stored_network
from flowsni.operators.scoring import score as score_with
from flowsni.plans.common import load_stored_profile, tcp_flows
from flowsni.plans.flow_reports import _VALID_FLOWS
from flowsni.plans.log_jobs import _VALID_LOG_FLOWS_SQL, flow_log_lines
from flowsni.schema import FEATURES, LABEL
from flowsni.sources.flow_logs import classified_lines, good_flows
from flowsni.sources.profiles import Profile
from flowsni.sources.reports import report_frame, write_report
from flowsni.sources.tables import new_run_folder, read_table

SCALED = [f"f{i}" for i in range(len(FEATURES))]


def load_stored_model(
    spark: SparkSession, folder: str, model_id: int, table: str = "model_weights"
) -> tuple[DenseNetwork, Profile]:
    """A stored model with the profile it was trained on; its output width must match."""
    net, profile_id = stored_network(read_table(spark, folder, table), model_id)
    profile = load_stored_profile(spark, folder, profile_id)
    if net.n_outputs != profile.n_classes or net.n_inputs != len(FEATURES):
        raise ValueError(f"model {model_id} does not fit profile {profile_id}")
    return net, profile


def score_frame(flows: DataFrame, net: DenseNetwork, profile: Profile, label_col: str = LABEL) -> DataFrame:
    """Encode, scale and score valid flows with a model and its profile."""
    encoded = scale_features(encode_with(flows, profile, label_col=label_col, keep_fraction=True), profile)
    return score_with(encoded, net, SCALED, true_class="class_id")


def scored_flows(spark: SparkSession, folder: str, model_id: int) -> tuple[DataFrame, Profile]:
    net, profile = load_stored_model(spark, folder, model_id)
    flows = valid_flows(tcp_flows(spark, folder), ["capture_id", LABEL])
    return score_frame(flows, net, profile), profile


def _accuracy(scored: DataFrame) -> DataFrame:
    return scored.agg(
        F.avg((F.col("prediction") == F.col("class_id")).cast("double")).alias("accuracy"),
        F.count(F.lit(1)).alias("n_evaluated"),
    )


def score_flows(spark: SparkSession, folder: str, model_id: int = 502) -> DataFrame:
    """Every valid flow with its true class, predicted class, probability and predicted name."""
    scored, profile = scored_flows(spark, folder, model_id)
    return scored.select(
        "flow_id",
        "class_id",
        "prediction",
        "probability",
        label_lookup(profile.label_of(), "prediction").alias("predicted_label"),
    )


def evaluate_stored_model(
    spark: SparkSession, folder: str, model_id: int = 501, output: str | None = None, run_at=None
) -> DataFrame:
    """Top-1 accuracy on flows sampled by the stored balancing fractions; writes the report."""
    scored, profile = scored_flows(spark, folder, model_id)
    kept = scored.where(draw("balance", ["flow_id"]) < F.least(F.lit(1.0), F.col("class_fraction")))
    path = output or new_run_folder(spark, "evaluate_stored_model")
    report = report_frame(
        spark, _accuracy(kept), "test", profile.n_classes, profile.k,
        profile_path=f"{folder}/profile_classes.parquet#model={model_id}",
        data_path=f"{folder}/tcp_flows.parquet", run_at=run_at,
    )
    stored = write_report(report, path)
    return stored.select("action", "accuracy", "n_evaluated", "n_classes", "k", "run_at")


def evaluate_stored_model_real_traffic(spark: SparkSession, folder: str, model_id: int = 501) -> DataFrame:
    """Top-1 accuracy on all valid flows, without balancing, as real traffic sees it."""
    scored, profile = scored_flows(spark, folder, model_id)
    return _accuracy(scored).select("accuracy", "n_evaluated", F.lit(profile.n_classes).cast("int").alias("n_classes"))


def confusion_matrix(spark: SparkSession, folder: str, model_id: int = 502) -> DataFrame:
    """Flows per (true class, predicted class) pair."""
    scored, _ = scored_flows(spark, folder, model_id)
    return scored.groupBy(F.col("class_id").alias("true_class"), F.col("prediction").alias("predicted_class")).agg(
        F.count(F.lit(1)).alias("n")
    )


def class_precision_recall(spark: SparkSession, folder: str, model_id: int = 502) -> DataFrame:
    """Per stored class: support, predictions, precision and recall (null when undefined).

    Aggregates to the (N + 1)^2 confusion cells first; everything after is on that small table.
    """
    scored, profile = scored_flows(spark, folder, model_id)
    cells = scored.groupBy("class_id", "prediction").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    support = cells.groupBy("class_id").agg(F.sum("n").alias("support"))
    predicted = cells.groupBy(F.col("prediction").alias("class_id")).agg(F.sum("n").alias("n_predicted"))
    right = cells.where(F.col("class_id") == F.col("prediction")).select("class_id", F.col("n").alias("right"))
    classes = spark.createDataFrame([(c.class_id, c.label) for c in profile.classes], "class_id int, label string")
    j = classes.join(support, "class_id", "left").join(predicted, "class_id", "left").join(right, "class_id", "left")
    sup = F.coalesce("support", F.lit(0)).cast("long")
    npred = F.coalesce("n_predicted", F.lit(0)).cast("long")
    r = F.coalesce("right", F.lit(0)).cast("double")
    return j.select(
        "class_id",
        "label",
        sup.alias("support"),
        npred.alias("n_predicted"),
        F.when(npred > 0, r / npred).alias("precision"),
        F.when(sup > 0, r / sup).alias("recall"),
    )


def cross_entropy_stored_model(spark: SparkSession, folder: str, model_id: int = 501) -> DataFrame:
    """Mean cross-entropy -ln(max(p(true class), 1e-15)) over all valid flows."""
    scored, _ = scored_flows(spark, folder, model_id)
    return scored.agg(
        F.avg(-F.log(F.greatest(F.col("p_true"), F.lit(1e-15)))).alias("loss"),
        F.count(F.lit(1)).alias("n_evaluated"),
    )


def confirm_names_by_server(spark: SparkSession, folder: str, model_id: int = 503) -> DataFrame:
    """Per inferred name of unnamed flows: how many go to a server address that other flows name, and how
    many to one that they call by that very name. Flows are counted by address and name before the lookups."""
    net, profile = load_stored_model(spark, folder, model_id, "wide_model_weights")
    table = tcp_flows(spark, folder)
    unnamed = valid_flows(table, ["s_ip", LABEL]).where(~has_name(LABEL))
    name = label_lookup(profile.label_of(), "prediction").alias("predicted_label")
    inferred = score_frame(unnamed, net, profile).select("s_ip", name).where("predicted_label IS NOT NULL")
    counted = inferred.groupBy("s_ip", "predicted_label").agg(F.count("*").alias("n"))
    known = table.where(has_name(LABEL)).select("s_ip", F.col(LABEL).alias("predicted_label")).distinct()
    checked = counted.join(known.select("s_ip", F.lit(1).alias("known")).distinct(), "s_ip", "left").join(
        known.withColumn("confirmed", F.lit(1)), ["s_ip", "predicted_label"], "left"
    )
    return checked.groupBy("predicted_label").agg(
        F.sum("n").alias("n_flows"),
        F.sum(F.col("n") * F.coalesce("known", F.lit(0))).alias("n_checkable"),
        F.sum(F.col("n") * F.coalesce("confirmed", F.lit(0))).alias("n_confirmed"),
    )


def name_server_addresses(spark: SparkSession, folder: str, model_id: int = 503) -> DataFrame:
    """The likely name behind each server address, from all its unnamed flows together.

    The logarithms of the class probabilities are summed over the flows of an address, so many weak hints count
    as much as a strong one. ``n_agree`` flows would have been given that name by themselves.
    """
    net, profile = load_stored_model(spark, folder, model_id, "wide_model_weights")
    unnamed = valid_flows(tcp_flows(spark, folder), ["s_ip", LABEL]).where(~has_name(LABEL))
    scored = class_probabilities(scale_features(unnamed, profile).select("s_ip", *SCALED), net, SCALED)
    own = F.array_position("probabilities", F.array_max("probabilities")) - 1
    classes = range(net.n_outputs)
    hints = [F.sum(F.log(F.greatest(F.get("probabilities", F.lit(i)), F.lit(1e-15)))) for i in classes]
    votes = [F.count_if(F.col("own") == i) for i in classes]
    per_address = scored.withColumn("own", own).groupBy("s_ip").agg(
        F.count("*").alias("n_flows"), F.array(*hints).alias("hints"), F.array(*votes).alias("votes")
    )
    most = F.array_max("hints")
    named = per_address.withColumn("prediction", (F.array_position("hints", most) - 1).cast("int"))
    total = F.aggregate("hints", F.lit(0.0), lambda s, x: s + F.exp(x - most))
    return named.select(
        "s_ip",
        "n_flows",
        "prediction",
        label_lookup(profile.label_of(), "prediction").alias("predicted_label"),
        (1 / total).alias("probability"),
        F.get("votes", F.col("prediction")).alias("n_agree"),
    )


def traffic_by_server_name(spark: SparkSession, folder: str, model_id: int = 503) -> DataFrame:
    """Flows and bytes per UTC day and server name; flows without a name count under the inferred one."""
    net, profile = load_stored_model(spark, folder, model_id, "wide_model_weights")
    flows = valid_flows(tcp_flows(spark, folder), ["first_ts", LABEL])
    named = flows.where(has_name(LABEL)).withColumns({"name": F.col(LABEL), "inferred": F.lit(0)})
    scored = score_frame(flows.where(~has_name(LABEL)), net, profile)
    unnamed = scored.withColumns({"name": label_lookup(profile.label_of(), "prediction"), "inferred": F.lit(1)})
    day = F.to_date(F.to_utc_timestamp("first_ts", F.current_timezone())).alias("day")
    columns = ["first_ts", "name", "inferred", "c_bytes_uniq", "s_bytes_uniq"]
    return named.select(columns).union(unnamed.select(columns)).groupBy(day, "name").agg(
        F.count("*").alias("n_flows"),
        F.sum("inferred").alias("n_inferred"),
        F.sum("c_bytes_uniq").alias("c_bytes"),
        F.sum("s_bytes_uniq").alias("s_bytes"),
    )


def accuracy_per_capture(spark: SparkSession, folder: str, model_id: int = 502) -> DataFrame:
    """Top-1 accuracy per capture with its site; aggregated before the capture lookup."""
    scored, _ = scored_flows(spark, folder, model_id)
    per = scored.groupBy("capture_id").agg(
        F.count(F.lit(1)).alias("n_flows"),
        F.avg((F.col("prediction") == F.col("class_id")).cast("double")).alias("accuracy"),
    )
    captures = read_table(spark, folder, "captures").select("capture_id", "site").dropDuplicates(["capture_id"])
    return per.join(captures, "capture_id", "left").select("capture_id", "site", "n_flows", "accuracy")


def vantage_accuracy(spark: SparkSession, folder: str, model_id: int = 502) -> DataFrame:
    """Top-1 accuracy of a stored model per capture vantage (edge, core, wifi; null when the
    capture is unknown), with the flows and captures behind it.

    Right predictions and flows are summed per capture first, so the capture lookup and the
    vantage roll-up see one row per capture, never the flows.
    """
    scored, _ = scored_flows(spark, folder, model_id)
    per = scored.groupBy("capture_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("prediction") == F.col("class_id")).alias("right"),
    )
    captures = read_table(spark, folder, "captures").select("capture_id", "vantage").dropDuplicates(["capture_id"])
    return (
        per.join(captures, "capture_id", "left")
        .groupBy("vantage")
        .agg(
            F.count(F.lit(1)).alias("n_captures"),
            F.sum("n").alias("n_flows"),
            (F.sum("right") / F.sum("n")).alias("accuracy"),
        )
        .select("vantage", "n_captures", F.col("n_flows").cast("long"), "accuracy")
    )


def name_unlabelled_flows(spark: SparkSession, folder: str, model_id: int = 502) -> DataFrame:
    """The likely server name of valid flows that carry none (null, empty or '-')."""
    net, profile = load_stored_model(spark, folder, model_id)
    flows = valid_flows(tcp_flows(spark, folder), ["capture_id", LABEL])
    flows = flows.where(~is_labelled(LABEL) | (F.col(LABEL) == "-"))
    scored = score_frame(flows, net, profile)
    return scored.select(
        "flow_id",
        "capture_id",
        "prediction",
        label_lookup(profile.label_of(), "prediction").alias("predicted_label"),
        "probability",
    )


def low_confidence_flows(spark: SparkSession, folder: str, model_id: int = 502, threshold: float = 0.5) -> DataFrame:
    """Per capture: flows scored, flows whose top probability is below the threshold, and the
    mean top probability."""
    scored, _ = scored_flows(spark, folder, model_id)
    return scored.groupBy("capture_id").agg(
        F.count(F.lit(1)).alias("n_flows"),
        F.count_if(F.col("probability") < F.lit(threshold)).alias("n_low"),
        F.avg("probability").alias("mean_top_probability"),
    )


def evaluate_stored_model_on_logs(
    spark: SparkSession, folder: str, model_id: int = 502, output: str | None = None, run_at=None
) -> DataFrame:
    """Accuracy of a stored model on raw log text (columns by each file's header), sampled by
    the stored fractions keyed by file and line; writes the report."""
    net, profile = load_stored_model(spark, folder, model_id)
    flows = good_flows(classified_lines(flow_log_lines(spark, folder))).where(all_valid())
    scored = score_frame(flows, net, profile, label_col="sni")
    kept = scored.where(draw("balance", ["file_name", "line_no"]) < F.least(F.lit(1.0), F.col("class_fraction")))
    report = report_frame(
        spark, _accuracy(kept), "test", profile.n_classes, profile.k,
        profile_path=f"{folder}/profile_classes.parquet#model={model_id}",
        data_path=f"{folder}/flow_log_lines.parquet", run_at=run_at,
    )
    stored = write_report(report, output or new_run_folder(spark, "evaluate_stored_model_on_logs"))
    return stored.select("accuracy", "n_evaluated")


def score_flow_logs(spark: SparkSession, folder: str, model_id: int = 502) -> DataFrame:
    """Every valid raw log line (columns by its file's header) with its true class, predicted
    class, top probability and predicted name, as ``score_flows`` does for the typed export."""
    net, profile = load_stored_model(spark, folder, model_id)
    flows = good_flows(classified_lines(flow_log_lines(spark, folder))).where(all_valid())
    scored = score_frame(flows, net, profile, label_col="sni")
    return scored.select(
        "file_name",
        "line_no",
        "class_id",
        "prediction",
        "probability",
        label_lookup(profile.label_of(), "prediction").alias("predicted_label"),
    )


def calibration_report(spark: SparkSession, folder: str, model_id: int = 502, n_bins: int = 10) -> DataFrame:
    """Per bin of a stored model's top probability on all valid flows: flows, mean top
    probability and observed accuracy. A calibrated model has accuracy close to the mean
    probability in every bin, which is what makes a confidence threshold mean what it says."""
    scored, _ = scored_flows(spark, folder, model_id)
    return calibration_bins(scored, n_bins)


def validate_stored_model(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored model: input, hidden and output widths, its profile's class count, weight
    count, and whether every unit has a bias and one weight per input."""
    w = read_table(spark, folder, "model_weights").dropDuplicates(["model_id", "layer", "out_unit", "in_unit"])
    per_unit = w.groupBy("model_id", "layer", "out_unit").agg(
        F.count_if(F.col("in_unit") < 0).alias("n_bias"),
        F.count_distinct(F.when(F.col("in_unit") >= 0, F.col("in_unit"))).alias("n_in"),
    )
    layer_inputs = w.where(F.col("in_unit") >= 0).groupBy("model_id", "layer").agg(
        F.count_distinct("in_unit").alias("layer_in")
    )
    complete = (
        per_unit.join(layer_inputs, ["model_id", "layer"], "left")
        .groupBy("model_id")
        .agg(F.bool_and((F.col("n_bias") == 1) & (F.col("n_in") == F.coalesce("layer_in", F.lit(0)))).alias("complete"))
    )
    shape = w.groupBy("model_id").agg(
        F.any_value("profile_id").alias("profile_id"),
        F.count_distinct(F.when((F.col("layer") == 1) & (F.col("in_unit") >= 0), F.col("in_unit"))).cast("int").alias("n_inputs"),
        F.count_distinct(F.when(F.col("layer") == 1, F.col("out_unit"))).cast("int").alias("n_hidden"),
        F.count_distinct(F.when(F.col("layer") == 2, F.col("out_unit"))).cast("int").alias("n_outputs"),
        F.count(F.lit(1)).alias("n_weights"),
    )
    classes = (
        read_table(spark, folder, "profile_classes")
        .dropDuplicates(["profile_id", "class_id"])
        .groupBy("profile_id")
        .agg(F.count(F.lit(1)).cast("int").alias("n_classes"))
    )
    j = shape.join(classes, "profile_id", "left").join(complete, "model_id", "left")
    valid = (
        (F.col("n_inputs") == 6)
        & (F.col("n_outputs") == F.col("n_classes"))
        & F.coalesce(F.col("complete"), F.lit(False))
    )
    return j.select(
        "model_id", "profile_id", "n_inputs", "n_hidden", "n_outputs", "n_classes", "n_weights",
        F.coalesce(valid, F.lit(False)).alias("valid"),
    )


# Reference SQL (DuckDB over the tables as views) stating what the jobs above return. The
# network is evaluated relationally: one join of the scaled features with each layer's weights.

def _scored_sql(model_id: int, profile_id: int, flows: str, label: str = "c_tls_sni", key: str = "flow_id") -> str:
    scaled = ", ".join(
        f"sqrt({c} / (SELECT CASE WHEN max(max_value) = 0 THEN 1.0 ELSE max(max_value) END FROM profile_scales "
        f"WHERE profile_id = {profile_id} AND slot = {i}))"
        for i, c in enumerate(FEATURES)
    )
    return f"""
WITH w AS (SELECT DISTINCT layer, out_unit, in_unit, weight FROM model_weights WHERE model_id = {model_id}),
v AS (SELECT DISTINCT class_id, label FROM profile_classes WHERE profile_id = {profile_id} AND class_id > 0),
e AS (SELECT f.*, CAST(coalesce(v.class_id, 0) AS INTEGER) AS class_id, [{scaled}] AS x
      FROM ({flows}) f LEFT JOIN v ON v.label = f.{label}),
xs AS (SELECT {key}, unnest(range(0, 6)) AS slot, unnest(x) AS xv FROM e),
h AS (SELECT xs.{key}, w.out_unit AS unit, sum(w.weight * xs.xv) AS s FROM xs JOIN w ON w.layer = 1 AND w.in_unit = xs.slot
      GROUP BY ALL),
ha AS (SELECT h.{key}, h.unit, greatest(0.0, h.s + b.weight) AS a FROM h
       JOIN w b ON b.layer = 1 AND b.in_unit = -1 AND b.out_unit = h.unit),
z AS (SELECT ha.{key}, w.out_unit AS cls, sum(w.weight * ha.a) AS s FROM ha JOIN w ON w.layer = 2 AND w.in_unit = ha.unit
      GROUP BY ALL),
zl AS (SELECT z.{key}, z.cls, z.s + b.weight AS logit FROM z
       JOIN w b ON b.layer = 2 AND b.in_unit = -1 AND b.out_unit = z.cls),
zm AS (SELECT *, max(logit) OVER (PARTITION BY {key}) AS m FROM zl),
p AS (SELECT {key}, cls, logit, exp(logit - m) / sum(exp(logit - m)) OVER (PARTITION BY {key}) AS p FROM zm),
top AS (SELECT {key}, cls AS prediction, p AS probability FROM p
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY logit DESC, cls) = 1)
SELECT e.*, CAST(top.prediction AS INTEGER) AS prediction, top.probability, pt.p AS p_true,
       (SELECT label FROM v WHERE v.class_id = top.prediction) AS predicted_label
FROM e JOIN top USING ({key}) JOIN p pt ON pt.{key} = e.{key} AND pt.cls = e.class_id"""


def _typed_scored_sql(model_id: int, profile_id: int) -> str:
    return _scored_sql(model_id, profile_id, _VALID_FLOWS)


SCORE_FLOWS_SQL = f"SELECT flow_id, class_id, prediction, probability, predicted_label FROM ({_typed_scored_sql(502, 102)})"

EVALUATE_STORED_MODEL_REAL_TRAFFIC_SQL = f"""
SELECT avg(CASE WHEN prediction = class_id THEN 1.0 ELSE 0.0 END) AS accuracy, count(*) AS n_evaluated,
       CAST((SELECT count(DISTINCT class_id) FROM profile_classes WHERE profile_id = 101) AS INTEGER) AS n_classes
FROM ({_typed_scored_sql(501, 101)})"""

CONFUSION_MATRIX_SQL = f"""
SELECT class_id AS true_class, prediction AS predicted_class, count(*) AS n FROM ({_typed_scored_sql(502, 102)}) GROUP BY ALL"""

CLASS_PRECISION_RECALL_SQL = f"""
WITH s AS ({_typed_scored_sql(502, 102)}),
c AS (SELECT DISTINCT class_id, label FROM profile_classes WHERE profile_id = 102),
sup AS (SELECT class_id, count(*) AS n, count(*) FILTER (WHERE prediction = class_id) AS r FROM s GROUP BY class_id),
pr AS (SELECT prediction AS class_id, count(*) AS n FROM s GROUP BY prediction)
SELECT c.class_id, c.label, CAST(coalesce(sup.n, 0) AS BIGINT) AS support, CAST(coalesce(pr.n, 0) AS BIGINT) AS n_predicted,
       CASE WHEN pr.n > 0 THEN coalesce(sup.r, 0) / pr.n END AS precision,
       CASE WHEN sup.n > 0 THEN sup.r / sup.n END AS recall
FROM c LEFT JOIN sup USING (class_id) LEFT JOIN pr USING (class_id)"""

CROSS_ENTROPY_STORED_MODEL_SQL = f"""
SELECT avg(-ln(greatest(p_true, 1e-15))) AS loss, count(*) AS n_evaluated FROM ({_typed_scored_sql(501, 101)})"""

ACCURACY_PER_CAPTURE_SQL = f"""
SELECT s.capture_id, c.site, count(*) AS n_flows, avg(CASE WHEN prediction = class_id THEN 1.0 ELSE 0.0 END) AS accuracy
FROM ({_typed_scored_sql(502, 102)}) s LEFT JOIN (SELECT DISTINCT capture_id, site FROM captures) c USING (capture_id)
GROUP BY s.capture_id, c.site"""

VANTAGE_ACCURACY_SQL = f"""
SELECT c.vantage, count(DISTINCT s.capture_id) AS n_captures, count(*) AS n_flows,
       avg(CASE WHEN prediction = class_id THEN 1.0 ELSE 0.0 END) AS accuracy
FROM ({_typed_scored_sql(502, 102)}) s LEFT JOIN (SELECT DISTINCT capture_id, vantage FROM captures) c USING (capture_id)
GROUP BY c.vantage"""

NAME_UNLABELLED_FLOWS_SQL = f"""
SELECT flow_id, capture_id, prediction, predicted_label, probability FROM ({_typed_scored_sql(502, 102)})
WHERE c_tls_sni IS NULL OR c_tls_sni IN ('', '-')"""

LOW_CONFIDENCE_FLOWS_SQL = f"""
SELECT capture_id, count(*) AS n_flows, count(*) FILTER (WHERE probability < 0.5) AS n_low,
       avg(probability) AS mean_top_probability
FROM ({_typed_scored_sql(502, 102)}) GROUP BY capture_id"""


def _log_scored_sql(model_id: int, profile_id: int) -> str:
    flows = f"SELECT *, concat(file_name, ':', CAST(line_no AS VARCHAR)) AS line_key FROM ({_VALID_LOG_FLOWS_SQL})"
    return _scored_sql(model_id, profile_id, flows, label="sni", key="line_key")


EVALUATE_STORED_MODEL_ON_LOGS_SQL = f"""
SELECT avg(CASE WHEN prediction = class_id THEN 1.0 ELSE 0.0 END) AS accuracy, count(*) AS n_evaluated
FROM ({_log_scored_sql(502, 102)}) s
WHERE CAST(concat('0x', substr(md5(concat('balance:42:', line_key)), 1, 8)) AS BIGINT) / 4294967296
      < least(1.0, (SELECT max(fraction) FROM profile_classes WHERE profile_id = 102 AND class_id = s.class_id))"""

SCORE_FLOW_LOGS_SQL = f"""
SELECT file_name, line_no, class_id, prediction, probability, predicted_label FROM ({_log_scored_sql(502, 102)})"""

CALIBRATION_REPORT_SQL = f"""
SELECT bin, bin / 10.0 AS p_low, (bin + 1) / 10.0 AS p_high, count(*) AS n_flows,
       avg(probability) AS mean_top_probability, avg(CASE WHEN prediction = class_id THEN 1.0 ELSE 0.0 END) AS accuracy
FROM (SELECT *, CAST(least(floor(probability * 10), 9) AS INTEGER) AS bin FROM ({_typed_scored_sql(502, 102)}))
GROUP BY bin"""

VALIDATE_STORED_MODEL_SQL = """
WITH w AS (SELECT DISTINCT model_id, profile_id, layer, out_unit, in_unit FROM model_weights),
layer_in AS (SELECT model_id, layer, count(DISTINCT in_unit) AS n FROM w WHERE in_unit >= 0 GROUP BY ALL),
unit AS (SELECT model_id, layer, out_unit, count(*) FILTER (WHERE in_unit < 0) AS nb,
                count(DISTINCT in_unit) FILTER (WHERE in_unit >= 0) AS ni FROM w GROUP BY ALL),
complete AS (SELECT u.model_id, bool_and(u.nb = 1 AND u.ni = coalesce(l.n, 0)) AS ok
             FROM unit u LEFT JOIN layer_in l USING (model_id, layer) GROUP BY u.model_id),
shape AS (SELECT model_id, any_value(profile_id) AS profile_id,
                 CAST(count(DISTINCT in_unit) FILTER (WHERE layer = 1 AND in_unit >= 0) AS INTEGER) AS n_inputs,
                 CAST(count(DISTINCT out_unit) FILTER (WHERE layer = 1) AS INTEGER) AS n_hidden,
                 CAST(count(DISTINCT out_unit) FILTER (WHERE layer = 2) AS INTEGER) AS n_outputs,
                 count(*) AS n_weights FROM w GROUP BY model_id),
cls AS (SELECT profile_id, CAST(count(DISTINCT class_id) AS INTEGER) AS n_classes FROM profile_classes GROUP BY ALL)
SELECT s.model_id, s.profile_id, n_inputs, n_hidden, n_outputs, n_classes, n_weights,
       coalesce(n_inputs = 6 AND n_outputs = n_classes AND coalesce(ok, false), false) AS valid
FROM shape s LEFT JOIN cls USING (profile_id) LEFT JOIN complete USING (model_id)"""
