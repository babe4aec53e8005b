"""Enrolment propensity: an unpenalised logistic regression with intercept.

The model is MLlib's ``GeneralizedLinearRegression`` with a binomial family
and logit link, which fits by iteratively reweighted least squares: each
iteration is one distributed aggregation, and only the coefficients reach the
driver.  IRLS converges to the exact maximum-likelihood fit, unlike a
regularised or early-stopped gradient fit.

When the features separate the classes, wholly or in part, the likelihood has no
maximum and the coefficients grow without end.  A fit that exists takes about
ten steps, so one that hasn't settled after ``MOST_STEPS`` fails the job rather
than reporting a meaningless result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PROPENSITY_FEATURES = ("volume", "recruits", "intent")
MOST_STEPS = 25


class SeparableData(ValueError):
    """Enrolled and non-enrolled members are perfectly separated by the features."""


def _fit_one(members: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    # A feature with one value says nothing and would leave the fit undetermined.
    ranges = members.agg(F.avg(label).alias("share"), *[(F.min(f) < F.max(f)).alias(f) for f in features]).first()
    features = [f for f in features if ranges[f]]
    if ranges["share"] in (None, 0.0, 1.0):
        raise SeparableData("only one class present; the enrolment model cannot be fitted")
    if not features:
        return members.withColumn("propensity", F.lit(ranges["share"]))
    data = members.select(
        "*", F.col(label).cast("double").alias("_label"),
        *[F.col(f).cast("double").alias(f"_x{i}") for i, f in enumerate(features)],
    )
    assembled = VectorAssembler(
        inputCols=[f"_x{i}" for i in range(len(features))], outputCol="_features"
    ).transform(data)
    glm = GeneralizedLinearRegression(
        family="binomial", link="logit", featuresCol="_features", labelCol="_label",
        predictionCol="propensity", linkPredictionCol="_eta", maxIter=MOST_STEPS, tol=1e-8,
        regParam=0.0, fitIntercept=True,
    )
    model = glm.fit(assembled)
    scored = model.transform(assembled)
    if model.summary.numIterations >= MOST_STEPS:
        raise SeparableData("the features separate enrolled from non-enrolled members, at least in part")
    return scored.drop("_label", "_features", "_eta", *[f"_x{i}" for i in range(len(features))])


def fit_propensity(members: DataFrame, features: Sequence[str] = PROPENSITY_FEATURES,
                   label: str = "enrolled", by: Sequence[str] = ()) -> DataFrame:
    """Add ``propensity``, the fitted probability that ``label`` is 1.

    With ``by``, each group (a month, say) gets its own model; groups are few,
    so they are fitted one after another, each fit distributed.
    """
    if not by:
        return _fit_one(members, features, label)
    groups = [r.asDict() for r in members.select(*by).distinct().collect()]
    fitted = None
    for group in groups:
        cond = None
        for key, value in group.items():
            c = F.col(key) == F.lit(value)
            cond = c if cond is None else cond & c
        part = _fit_one(members.where(cond), features, label)
        fitted = part if fitted is None else fitted.unionByName(part)
    if fitted is None:
        return members.withColumn("propensity", F.lit(None).cast("double"))
    return fitted
