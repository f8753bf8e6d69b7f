"""Cross-validation of pruned trees on the labelled manifest."""

from __future__ import annotations

from collections.abc import Sequence
from statistics import mean, stdev

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shipshape.functions import nan_to_null
from shipshape.operators import pruning, tree
from shipshape.plans import training
from shipshape.sources.tables import checkpoint_or_persist, read_table


def fold_tables(manifest: DataFrame, folds: int) -> tuple[DataFrame, DataFrame]:
    """Training and test rows of every fold, encoded by what its other folds teach.

    Rows are collapsed to their distinct (fold, age, sex, label) first; only
    these are copied, once for each fold that trains on them. Both tables hold
    ``fold``, ``age``, ``sex`` (its code), ``label`` and the multiplicity ``w``.
    """
    fold = F.pmod("passenger_id", F.lit(folds)).cast("int").alias("own")
    age = nan_to_null(F.col("age")).alias("known_age")
    rows = manifest.select(fold, age, F.col("sex").alias("level"), F.col(training.LABEL).alias("label"))
    rows = checkpoint_or_persist(rows.groupBy(*rows.columns).agg(F.count("*").alias("w")))
    every = F.explode(F.sequence(F.lit(0), F.lit(folds - 1))).alias("fold")
    spread = rows.select(every, "*")
    learned = spread.where("fold != own")
    fills = learned.groupBy("fold").agg((F.sum(F.col("known_age") * F.col("w")) / F.sum(F.when(F.col("known_age").isNotNull(), F.col("w")))).alias("fill"))
    # One row per fold and distinct level.
    by_level = Window.partitionBy("fold").orderBy("level")
    levels = learned.where("level IS NOT NULL").select("fold", "level").distinct().withColumn("code", F.row_number().over(by_level) - 1)
    coded = spread.where("label IS NOT NULL").join(fills, "fold", "left").join(levels, ["fold", "level"], "left")
    coded = coded.select(
        "fold", "own", F.coalesce("known_age", "fill", F.lit(0.0)).alias("age"), F.coalesce("code", F.lit(-1)).cast("double").alias("sex"), "label", "w"
    )
    coded = checkpoint_or_persist(coded)
    return coded.where("fold != own"), coded.where("fold = own")


def fold_accuracies(train: DataFrame, test: DataFrame, alphas: Sequence[float]) -> list[list[float]]:
    """For each alpha the accuracy in every fold that has rows to train on and to test."""
    models = tree.fit_trees(train, training.FEATURES, "label", "fold", weight="w", classes=training.CLASSES)
    per_leaf = None
    for fold, model in models.items():
        counts = tree.leaf_class_counts(model, test.where(F.col("fold") == fold), "label", weight="w").withColumn("fold", F.lit(fold))
        per_leaf = counts if per_leaf is None else per_leaf.unionByName(counts)
    reached: dict[int, list] = {}
    for r in per_leaf.collect() if per_leaf is not None else []:  # a row per leaf and class
        reached.setdefault(r["fold"], []).append(r)
    found = [[] for _ in alphas]
    for fold, rows in sorted(reached.items()):
        for place, pruned in enumerate(pruning.prune_at(models[fold], alphas)):
            right = sum(r["rows"] for r in rows if pruned.prediction(pruning.leaf_above(pruned, r["leaf"])) == r["label"])
            found[place].append(right / sum(r["rows"] for r in rows))
    return found


def cross_validate_pruning(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Mean and deviation of the held-out accuracy at each alpha of the limited tree's pruning path.

    All records of a passenger share a fold. An unlimited tree is grown for
    each fold on the other ones, all trees together, and pruned at every alpha.
    """
    manifest = read_table(spark, data_dir, "manifest")
    limited = training.fit_on(training.training_matrix(manifest), **training.LIMITED)
    alphas = [float(alpha) for _, alpha, _ in pruning.pruning_path_steps(limited)]
    scores = fold_accuracies(*fold_tables(manifest, folds), alphas)
    rows = [(i, a, mean(s) if s else None, stdev(s) if len(s) > 1 else None) for i, (a, s) in enumerate(zip(alphas, scores, strict=True))]
    return spark.createDataFrame(rows, "step bigint, ccp_alpha double, mean_accuracy double, std_accuracy double")
