"""Models fitted with Spark ML on the cleaned traffic readings."""

from __future__ import annotations

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Baseline categories of the accident model and the categories given their own coefficient.
ROAD_BASE, ROAD_LEVELS = "Dry", ("Wet", "Snowy", "Damaged")
AREA_BASE, AREA_LEVELS = "Camden", ("Chelsea", "Islington", "Southwark", "Kensington")


def accident_count_model(traffic: DataFrame) -> DataFrame:
    """``(feature, coefficient)`` of an unpenalised Poisson regression of accident counts.

    Fitted by iteratively reweighted least squares (Spark's GLM), whose normal equations are
    aggregated over the partitions. Categories without any row get no coefficient; the list
    of present categories is a small distinct set read to the driver.
    """
    rows = traffic.where(
        F.col("accident_count").isNotNull() & F.col("vehicle_count").isNotNull() & F.col("avg_speed_kmh").isNotNull()
    )
    present = {(r[0], r[1]) for r in rows.select(F.lit("road_condition"), "road_condition").union(
        rows.select(F.lit("area"), "area")).distinct().collect()}
    names = ["vehicles_per_1000", "speed_per_100"]
    cols = [(F.col("vehicle_count") / 1000.0).alias(names[0]), (F.col("avg_speed_kmh") / 100.0).alias(names[1])]
    for column, levels in (("road_condition", ROAD_LEVELS), ("area", AREA_LEVELS)):
        for level in levels:
            if (column, level) in present:
                name = f"{column}={level}"
                names.append(name)
                cols.append((F.col(column) == level).cast("double").alias(name))
    data = rows.select(F.col("accident_count").cast("double").alias("label"), *cols)
    assembled = VectorAssembler(inputCols=names, outputCol="features").transform(data)
    glm = GeneralizedLinearRegression(family="poisson", link="log", maxIter=100, tol=1e-12, regParam=0.0)
    model = glm.fit(assembled)
    if model.summary.numIterations >= glm.getMaxIter():
        raise RuntimeError("the accident model did not converge")
    coefs = [("intercept", float(model.intercept))] + [(n, float(c)) for n, c in zip(names, model.coefficients)]
    return traffic.sparkSession.createDataFrame(coefs, "feature string, coefficient double")


LEVELS = ("Low", "Medium", "High")


def _features(df: DataFrame) -> DataFrame:
    v, s = F.col("vehicle_count"), F.col("avg_speed_kmh")
    return df.select(
        "*",
        F.coalesce(v.cast("double"), F.lit(-1.0)).alias("_v"),
        F.coalesce(s, F.lit(-1000.0)).alias("_s"),
        v.isNull().cast("double").alias("_vn"),
        s.isNull().cast("double").alias("_sn"),
    )


def congestion_classifier(labelled: DataFrame, test: DataFrame) -> DataFrame:
    """Train a decision tree on ``labelled`` and label ``test``: ``(row_seq, congestion_level, predicted)``.

    Features are the vehicle count and speed, a missing value replaced by a value outside
    their range and flagged by its own feature, so the tree can learn how missing values
    behave. ``test``'s labels are only carried through to the output.
    """
    assemble = VectorAssembler(inputCols=["_v", "_s", "_vn", "_sn"], outputCol="features")
    train = assemble.transform(_features(labelled)).withColumn(
        "label", F.array_position(F.array(*[F.lit(x) for x in LEVELS]), F.col("congestion_level")).cast("double") - 1
    )
    tree = DecisionTreeClassifier(maxDepth=10, maxBins=1024, minInstancesPerNode=1, seed=7)
    model = tree.fit(train)
    scored = model.transform(assemble.transform(_features(test)))
    predicted = F.element_at(F.array(*[F.lit(x) for x in LEVELS]), F.col("prediction").cast("int") + 1)
    return scored.select("row_seq", "congestion_level", predicted.alias("predicted"))
