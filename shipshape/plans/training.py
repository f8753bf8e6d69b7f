"""Cleaning, encoding, tree fitting, pruning and scoring jobs over manifests.

Training rows are the manifest rows with a recorded outcome. Features are the
age, with a missing age (NULL or NaN) filled by the mean of every present
manifest age, and the sex code, the place of the stored sex text among the
manifest's distinct sex values sorted by code point (NULL and unseen values
are -1). The fill value and the levels are always learned on the labelled
manifest and reused unchanged for any other table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shipshape.functions import is_numeric_type, nan_to_null
from shipshape.operators import clean, pruning, tree
from shipshape.operators.columns import drop_columns
from shipshape.operators.profile import missing_values
from shipshape.sources.tables import checkpoint_or_persist, new_work_path, read_table

FEATURES = ("age", "sex")
LABEL = "survived"
CLASSES = (0, 1)
CLASS_NAMES = ("Not Survived", "Survived")
# The limited tree of the study: depth 4, 5 rows per leaf, 8 leaves.
LIMITED = {"max_depth": 4, "min_samples_leaf": 5, "max_leaf_nodes": 8}
# Alphas of the accuracy and size study.
SWEEP_ALPHAS = (0.0, 0.0001, 0.0003, 0.001, 0.003, 0.01, 0.03, 0.1)


@dataclass
class Encoding:
    """What scoring reuses from training: the age fill and the sex levels."""

    age_fill: float | None
    sex_levels: DataFrame

    def features(self, df: DataFrame) -> DataFrame:
        """df with ``age`` filled and ``sex`` replaced by its code."""
        fill = F.lit(self.age_fill).cast("double")
        age = F.when(nan_to_null(F.col("age")).isNull(), fill).otherwise(F.col("age"))
        filled = df.withColumn("age", age)
        return clean.encode_category(filled, "sex", self.sex_levels, "sex_code")


def learn_encoding(manifest: DataFrame) -> Encoding:
    """The age fill (a one-row aggregate) and the sex levels of a manifest."""
    age_fill = clean.column_mean(manifest, "age").collect()[0]["mean"]
    levels = checkpoint_or_persist(clean.category_levels(manifest, "sex"))
    return Encoding(age_fill, levels)


def training_matrix(manifest: DataFrame, enc: Encoding | None = None) -> DataFrame:
    """passenger_id, recorded_at, age, sex_code and label of labelled rows."""
    enc = enc or learn_encoding(manifest)
    return (
        enc.features(manifest)
        .where(F.col(LABEL).isNotNull())
        .select("passenger_id", "recorded_at", "age", "sex_code", F.col(LABEL).alias("label"))
    )


def _feature_cols() -> list[Column]:
    return [F.col("age"), F.col("sex_code").cast("double")]


def fit_on(train: DataFrame, **limits) -> tree.TreeModel:
    """Fit on a training matrix; the node table names the features age, sex."""
    m = tree.fit_tree(
        train.select("age", F.col("sex_code").alias("sex"), "label"),
        list(FEATURES),
        "label",
        classes=CLASSES,
        **limits,
    )
    return m


def _manifest(spark, data_dir):
    return read_table(spark, data_dir, "manifest")


def _holdout(spark, data_dir):
    return read_table(spark, data_dir, "manifest_holdout")


def confirmed_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One outcome per holdout passenger: repeated outcome rows count once."""
    out = read_table(spark, data_dir, "holdout_outcomes")
    return out.groupBy("passenger_id").agg(F.max("survived").alias("outcome"))


# --- jobs ---------------------------------------------------------------


def encode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training matrix: filled age, sex code and label per labelled row."""
    return training_matrix(_manifest(spark, data_dir))


def sex_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """(code, level) of the manifest's sex values in code point order."""
    return clean.category_levels(_manifest(spark, data_dir), "sex")


def holdout_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout sex and port codes under the labelled manifest's levels."""
    m = _manifest(spark, data_dir)
    h = _holdout(spark, data_dir)
    sex = clean.category_levels(m, "sex")
    port = clean.category_levels(m, "embarked")
    coded = clean.encode_category(h, "sex", sex, "sex_code")
    coded = clean.encode_category(coded, "embarked", port, "embarked_code")
    return coded.select("passenger_id", "recorded_at", "sex_code", "embarked_code")


def fill_ports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing port codes filled with the commonest port code."""
    m = _manifest(spark, data_dir)
    return clean.impute_mode(m, "embarked").select("passenger_id", "recorded_at", "embarked")


def fill_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing ages filled with the mean age."""
    m = _manifest(spark, data_dir)
    return clean.impute_mean(m, "age").select("passenger_id", "recorded_at", "age")


def clean_table(manifest: DataFrame) -> DataFrame:
    """Fill embarked by its mode and age by its mean, and drop cabin."""
    filled = clean.impute_mean(clean.impute_mode(manifest, "embarked"), "age")
    return drop_columns(filled, ["cabin"])


def clean_manifest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The cleaning stage over the whole manifest, written as a Parquet table
    below ``out_dir`` (a fresh shared folder by default) and read back."""
    out_dir = out_dir or new_work_path(spark, "clean_manifest")
    clean_table(_manifest(spark, data_dir)).write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


def missing_after_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing counts per column of the cleaned manifest."""
    return missing_values(clean_table(_manifest(spark, data_dir)))


def fit_limited_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """The limited tree (depth 4, 5 rows per leaf, 8 leaves) as a node table."""
    return fit_on(training_matrix(_manifest(spark, data_dir)), **LIMITED).to_frame(spark)


def limited_tree_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gini importance of age and sex in the limited tree."""
    return tree.feature_importance(fit_on(training_matrix(_manifest(spark, data_dir)), **LIMITED), spark)


def fit_full_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """The unlimited tree the pruning study starts from, as a node table."""
    return fit_on(training_matrix(_manifest(spark, data_dir))).to_frame(spark)


def fit_pruned_tree(spark: SparkSession, data_dir: str, ccp_alpha: float = 0.001) -> DataFrame:
    """The unlimited tree pruned at ``ccp_alpha``, as a node table."""
    full = fit_on(training_matrix(_manifest(spark, data_dir)))
    return pruning.prune(full, ccp_alpha).to_frame(spark)


def limited_pruning_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost-complexity pruning path of the limited tree."""
    m = fit_on(training_matrix(_manifest(spark, data_dir)), **LIMITED)
    return pruning.pruning_path(m, spark)


def alpha_sweep(spark: SparkSession, data_dir: str, alphas=SWEEP_ALPHAS) -> DataFrame:
    """Size and accuracy of the unlimited tree pruned at each alpha."""
    full = fit_on(training_matrix(_manifest(spark, data_dir)))
    return pruning.alpha_sweep(full, list(alphas))


def limited_tree_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Node-by-node table behind the tree diagram of the limited tree."""
    train = training_matrix(_manifest(spark, data_dir))
    m = fit_on(train, **LIMITED)
    return tree.tree_report(m, train, "label", CLASS_NAMES, _feature_cols())


def holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaf and predicted class of every holdout row under the limited tree."""
    m_df = _manifest(spark, data_dir)
    enc = learn_encoding(m_df)
    model = fit_on(training_matrix(m_df, enc), **LIMITED)
    scored = tree.predict(model, enc.features(_holdout(spark, data_dir)), _feature_cols())
    return scored.select("passenger_id", "recorded_at", "leaf", "prediction")


def _test_rows(spark, data_dir, enc: Encoding) -> DataFrame:
    """Holdout rows with a confirmed outcome, encoded for scoring, collapsed
    to (passenger, features) with their multiplicity ``w``.

    The collapse is a two-phase aggregation before the join, so a passenger
    with many copies sends one row to the join; the outcome side holds one
    row per passenger, so the join never multiplies rows.
    """
    h = enc.features(_holdout(spark, data_dir))
    collapsed = h.groupBy("passenger_id", "age", "sex_code").agg(F.count(F.lit(1)).alias("w"))
    return collapsed.join(confirmed_outcomes(spark, data_dir), "passenger_id")


def holdout_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of the limited tree on holdout rows with confirmed outcomes."""
    m_df = _manifest(spark, data_dir)
    enc = learn_encoding(m_df)
    model = fit_on(training_matrix(m_df, enc), **LIMITED)
    return tree.accuracy(model, _test_rows(spark, data_dir, enc), "outcome", _feature_cols(), weight="w")


def prepare_and_train(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean, encode, fit the limited tree and report its training accuracy
    with the fill values used. The cleaned table, the sex levels and the node
    table are kept below ``out_dir`` (a fresh shared folder by default)."""
    result = train_manifest(_manifest(spark, data_dir))
    out_dir = out_dir or new_work_path(spark, "prepare_and_train")
    result.keep(out_dir)
    return spark.createDataFrame(
        [
            (
                result.model.n_train,
                result.n_correct,
                result.n_correct / result.model.n_train,
                result.model.node_count(),
                result.fills["age"],
                result.fills["embarked"],
            )
        ],
        "n_rows bigint, n_correct bigint, accuracy double, node_count bigint, age_fill double, embarked_fill string",
    )


@dataclass
class PreparedModel:
    """A cleaned table, what cleaning and encoding learned, and the tree."""

    cleaned: DataFrame
    fills: dict
    levels: dict
    model: tree.TreeModel
    n_correct: int

    def encode(self, df: DataFrame) -> DataFrame:
        """Apply the learned fills and codes to another table, so it can be
        scored: missing values take the training fills, and each text
        feature is replaced by its training code (-1 when unseen)."""
        out = df
        for c, value in self.fills.items():
            if c not in out.columns:
                continue
            if is_numeric_type(out.schema[c].dataType):
                out = clean.impute_mean(out, c, F.lit(value))
            else:
                out = clean.impute_mode(out, c, F.lit(value))
        for c, levels in self.levels.items():
            out = clean.encode_category(out, c, levels)
        return out

    def keep(self, out_dir: str) -> None:
        """Write the cleaned table, the level tables and the node table."""
        spark = self.cleaned.sparkSession
        self.cleaned.write.mode("overwrite").parquet(f"{out_dir}/cleaned")
        for c, levels in self.levels.items():
            levels.write.mode("overwrite").parquet(f"{out_dir}/{c}_levels")
        self.model.to_frame(spark).write.mode("overwrite").parquet(f"{out_dir}/tree_nodes")


def clean_encode_fit(
    df: DataFrame,
    label: str,
    features: list[str],
    mode_cols: list[str] = (),
    mean_cols: list[str] = (),
    drop_cols: list[str] = (),
    classes=None,
    **limits,
) -> PreparedModel:
    """Fill ``mode_cols`` by their commonest value and ``mean_cols`` by their
    mean, drop ``drop_cols``, encode the text features by their sorted
    levels, fit a tree on the rows with a label and score it on them.

    Fill values are learned over every row, labelled or not; each is a
    one-row aggregate.
    """
    fills = {}
    for c in mode_cols:
        fills[c] = clean.column_mode(df, c).collect()[0]["mode"]
    if mean_cols:
        means = df.agg(
            *[F.avg(nan_to_null(F.col(c), df.schema[c].dataType).cast("double")).alias(c) for c in mean_cols]
        ).collect()[0]
        for c in mean_cols:
            fills[c] = means[c]
    cleaned = df
    for c in mode_cols:
        cleaned = clean.impute_mode(cleaned, c, F.lit(fills[c]))
    for c in mean_cols:
        cleaned = clean.impute_mean(cleaned, c, F.lit(fills[c]))
    cleaned = drop_columns(cleaned, list(drop_cols))
    text = [f for f in features if not is_numeric_type(cleaned.schema[f].dataType)]
    levels = {f: checkpoint_or_persist(clean.category_levels(cleaned, f)) for f in text}
    coded = cleaned
    for f in text:
        coded = clean.encode_category(coded, f, levels[f])
    train = coded.where(F.col(label).isNotNull()).select(*features, label)
    model = tree.fit_tree(train, features, label, classes=classes, **limits)
    n_correct = sum(max(model.nodes[leaf].counts) for leaf in model.leaves())
    return PreparedModel(cleaned, fills, levels, model, n_correct)


def train_manifest(manifest: DataFrame, **limits) -> PreparedModel:
    """The study's preparation: embarked by mode, age by mean, cabin dropped,
    sex encoded, the limited tree on age and sex."""
    return clean_encode_fit(
        manifest,
        LABEL,
        list(FEATURES),
        mode_cols=["embarked"],
        mean_cols=["age"],
        drop_cols=["cabin"],
        classes=CLASSES,
        **(limits or LIMITED),
    )


def _path_alphas(model: tree.TreeModel) -> list[tuple[int, float, float]]:
    return [(s, float(a), float(i)) for s, a, i in pruning.pruning_path_steps(model)]


def pruning_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Path of the limited tree, then the unlimited tree pruned at each path
    alpha, with its size and accuracy on the training rows."""
    train = training_matrix(_manifest(spark, data_dir))
    limited = fit_on(train, **LIMITED)
    full = fit_on(train)
    path = _path_alphas(limited)
    sweep = pruning.alpha_sweep(full, [a for _, a, _ in path]).collect()
    rows = [
        (s, a, imp, r["node_count"], r["train_accuracy"], r["test_accuracy"])
        for (s, a, imp), r in zip(path, sorted(sweep, key=lambda r: r["step"]))
    ]
    return spark.createDataFrame(
        rows,
        "step bigint, ccp_alpha double, impurity double, node_count bigint, train_accuracy double, test_accuracy double",
    )


def holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pruning study with test accuracy on holdout rows whose outcome was
    confirmed."""
    m_df = _manifest(spark, data_dir)
    enc = learn_encoding(m_df)
    train = training_matrix(m_df, enc)
    limited = fit_on(train, **LIMITED)
    full = fit_on(train)
    alphas = [a for _, a, _ in _path_alphas(limited)]
    test = _test_rows(spark, data_dir, enc)
    return pruning.alpha_sweep(full, alphas, test, "outcome", _feature_cols(), test_weight="w")


def choose_alpha(spark: SparkSession, data_dir: str) -> DataFrame:
    """The study step whose pruned tree scores best on the holdout; ties go to
    the larger alpha, then the larger step."""
    ev = holdout_evaluation(spark, data_dir)
    return (
        ev.where(F.col("test_accuracy").isNotNull())
        .orderBy(F.desc("test_accuracy"), F.desc("ccp_alpha"), F.desc("step"))
        .limit(1)
    )


def latest_holdout_records(holdout: DataFrame) -> DataFrame:
    """Each holdout passenger's record with the latest recorded_at.

    max_by is combined inside each partition before the shuffle, so a
    passenger with many copies costs one partial row per partition.
    """
    cols = [c for c in holdout.columns if c != "passenger_id"]
    latest = holdout.groupBy("passenger_id").agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), F.col("recorded_at")).alias("r")
    )
    return latest.select("passenger_id", *[F.col("r")[c].alias(c) for c in cols])


def score_holdout(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """One prediction per holdout passenger from its latest record, written as
    headed CSV (passenger_id, survived) to ``out_path`` (a fresh shared
    folder by default) and read back."""
    from shipshape.sources.csv import write_csv

    result = train_manifest(_manifest(spark, data_dir))
    latest = latest_holdout_records(_holdout(spark, data_dir))
    scored = tree.predict(result.model, result.encode(latest)).select(
        "passenger_id", F.col("prediction").alias("survived")
    )
    out_path = out_path or new_work_path(spark, "holdout_predictions")
    write_csv(scored, out_path)
    return spark.read.csv(out_path, header=True, schema="passenger_id bigint, survived bigint")


# --- The same results in DuckDB SQL over views named like the tables. ---

_PORT_MODE = (
    "(SELECT embarked FROM manifest WHERE embarked IS NOT NULL "
    "GROUP BY embarked ORDER BY count(*) DESC, embarked LIMIT 1)"
)
_AGE_MEAN = "(SELECT avg(CASE WHEN NOT isnan(age) THEN age END) FROM manifest)"
_FILLED_AGE = f"CASE WHEN age IS NULL OR isnan(age) THEN {_AGE_MEAN} ELSE age END"

FILL_PORTS_SQL = f"""
SELECT passenger_id, recorded_at, coalesce(embarked, {_PORT_MODE}) AS embarked FROM manifest
"""

FILL_AGES_SQL = f"""
SELECT passenger_id, recorded_at, {_FILLED_AGE} AS age FROM manifest
"""

CLEAN_MANIFEST_SQL = f"""
SELECT passenger_id, voyage_id, survived, pclass, name, sex, {_FILLED_AGE} AS age, sibsp, parch,
  ticket, fare, coalesce(embarked, {_PORT_MODE}) AS embarked, boarded_at, recorded_at
FROM manifest
"""

MISSING_AFTER_CLEANING_SQL = f"""
WITH cleaned AS ({CLEAN_MANIFEST_SQL}),
c AS (
  SELECT count(*) AS n,
    count(*) FILTER (WHERE passenger_id IS NULL) AS passenger_id,
    count(*) FILTER (WHERE voyage_id IS NULL) AS voyage_id,
    count(*) FILTER (WHERE survived IS NULL) AS survived,
    count(*) FILTER (WHERE pclass IS NULL) AS pclass,
    count(*) FILTER (WHERE name IS NULL) AS name,
    count(*) FILTER (WHERE sex IS NULL) AS sex,
    count(*) FILTER (WHERE age IS NULL OR isnan(age)) AS age,
    count(*) FILTER (WHERE sibsp IS NULL) AS sibsp,
    count(*) FILTER (WHERE parch IS NULL) AS parch,
    count(*) FILTER (WHERE ticket IS NULL) AS ticket,
    count(*) FILTER (WHERE fare IS NULL OR isnan(fare)) AS fare,
    count(*) FILTER (WHERE embarked IS NULL) AS embarked,
    count(*) FILTER (WHERE boarded_at IS NULL) AS boarded_at,
    count(*) FILTER (WHERE recorded_at IS NULL) AS recorded_at
  FROM cleaned)
SELECT column_name, CAST(missing_count AS BIGINT) AS missing_count,
  CASE WHEN n = 0 THEN NULL
       ELSE round_even(CAST(missing_count AS DOUBLE) / n * CAST(1e4 AS DOUBLE), 0) / CAST(1e4 AS DOUBLE) + 0.0
  END AS missing_rate
FROM c UNPIVOT (missing_count FOR column_name IN (
  passenger_id, voyage_id, survived, pclass, name, sex, age, sibsp, parch,
  ticket, fare, embarked, boarded_at, recorded_at))
"""

_LEVELS = (
    "(SELECT CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS code, v AS level "
    "FROM (SELECT DISTINCT {c} AS v FROM manifest WHERE {c} IS NOT NULL))"
)

SEX_LEVELS_SQL = f"""
SELECT code, level FROM {_LEVELS.format(c="sex")} ORDER BY code
"""

HOLDOUT_CODES_SQL = f"""
SELECT h.passenger_id, h.recorded_at,
  CAST(coalesce(s.code, -1) AS INTEGER) AS sex_code,
  CAST(coalesce(e.code, -1) AS INTEGER) AS embarked_code
FROM manifest_holdout h
LEFT JOIN {_LEVELS.format(c="sex")} s ON h.sex = s.level
LEFT JOIN {_LEVELS.format(c="embarked")} e ON h.embarked = e.level
"""

ENCODE_FEATURES_SQL = f"""
SELECT m.passenger_id, m.recorded_at, {_FILLED_AGE} AS age,
  CAST(coalesce(s.code, -1) AS INTEGER) AS sex_code, m.survived AS label
FROM manifest m LEFT JOIN {_LEVELS.format(c="sex")} s ON m.sex = s.level
WHERE m.survived IS NOT NULL
"""
